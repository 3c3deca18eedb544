"""The physical plans keep their shape: pruned scans, pushed filters, hash aggregation,
bounded broadcasts and partial top-k limits."""

import pytest

from botsieve.plans import bursts, detection


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_topic_scan_is_pruned_and_filtered(spark, tables):
    import re

    physical = _plan(detection.batch_combined_alerts(spark, tables))
    assert "EqualTo(topic,adlog.actions)" in physical
    read = set(re.findall(r"(\w+):\w+", re.search(r"ReadSchema: struct<([^>]*)>", physical).group(1)))
    assert read == {"payload", "topic"}
    assert "SortAggregate" not in physical and "ObjectHashAggregate" not in physical


def test_payloads_are_trimmed_once(spark, tables):
    assert _plan(detection.batch_combined_alerts(spark, tables)).split("== Initial Plan ==")[0].count("trim(") == 1


def test_detectors_use_hash_aggregation_without_joins(spark, tables):
    for job in (detection.reason_alerts, detection.per_batch_combined_alerts, detection.alert_rule_explanations):
        physical = _plan(job(spark, tables))
        assert "HashAggregate" in physical
        for absent in ("SortAggregate", "ObjectHashAggregate", "SortMergeJoin", "Union"):
            assert absent not in physical, (job.__name__, absent)


def test_panes_are_not_repeated_for_each_span_that_holds_them(spark):
    actions = spark.createDataFrame([(1000, "1", "a", "click")] * 40 + [(1300, "2", "a", "view")], "unix_time long, category_id string, ip string, type string")
    counts = bursts.sliding_counts(actions)
    physical = _plan(counts.where("events > 30"))
    assert physical.index("explode(sequence") < physical.index("Aggregate")  # the tree begins with its last step
    found = {r["span"]: (r["events"], r["clicks"], r["views"], r["category_count"]) for r in counts.collect()}
    assert found == {span: (40, 40, 0, 1) for span in range(710, 1010, 10)} | {span: (1, 0, 1, 1) for span in range(1010, 1310, 10)}
