"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.texts import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns a, b); ``component`` is its smallest node.

    Each round names every node after its smallest neighbour and replaces the links by those
    between names, until no link is left.  Minima are taken before the shuffle, and joins on a
    node with very many links are split by adaptive execution, so no task holds a whole component.
    """
    links, rounds = links.where("a <> b").select("a", "b"), []
    while True:
        step = saved(links.union(links.select("b", "a")).groupBy(F.col("a").alias("node"))
                     .agg(F.least(F.col("node"), F.min("b")).alias("name")), "names")
        rounds.append(step)
        to_a, to_b = step.toDF("a", "name_a"), step.toDF("b", "name_b")
        links = saved(links.join(to_a, "a").join(to_b, "b").where("name_a <> name_b")
                      .select(F.least("name_a", "name_b").alias("a"), F.greatest("name_a", "name_b").alias("b"))
                      .distinct(), "links")
        if links.isEmpty():
            break
    names = rounds[0].toDF("node", "component")
    for step in rounds[1:]:
        names = (names.join(step.toDF("component", "name"), "component", "left")
                 .select("node", F.coalesce("name", "component").alias("component")))
    smallest = names.groupBy("component").agg(F.min("node").alias("smallest"))
    return names.join(smallest, "component").select("node", F.col("smallest").alias("component"))
