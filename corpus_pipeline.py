"""From raw documents to token ids: quality, near copies, benchmark leaks, personal data, encoding.

``run(spark, folder)`` reads the folder's ``documents``, ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.decontamination import drop_benchmark_leaks
from botsieve.llm.near_duplicates import near_duplicates
from botsieve.llm.pieces import encode_documents
from botsieve.llm.quality_classifier import fit_quality, keep_good
from botsieve.llm.queries import HELD_OUT, model_file, read
from botsieve.llm.surrogates import replace_personal_data
from botsieve.llm.texts import saved


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return keep_good(docs, fit_quality(docs, read(spark, sf_dir, "labels").where(f"not {HELD_OUT}")))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; rows that share an id stay or go together."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_benchmark_leaks(docs, read(spark, sf_dir, "benchmark"))


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced, and their length brought up to date."""
    return replace_personal_data(docs, key="corpus surrogates").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids of every text, and the text decoded from them."""
    return encode_documents(docs, model_file())


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark_leaks", unleaked_documents),
    ("personal_data", private_documents),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each written to the cluster's shared folder before the next reads it."""
    docs = read(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
