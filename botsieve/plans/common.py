"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsieve.session import table_path
from botsieve.sources.topic import ACTION_TOPIC, decode_messages, read_messages


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def actions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed action table."""
    return table(spark, tables_dir, "ad_actions")


def topic_actions(spark: SparkSession, tables_dir: str, topics=ACTION_TOPIC, keep=None) -> DataFrame:
    """Decoded actions of the topic table's messages in ``topics``."""
    messages = read_messages(spark, table_path(tables_dir, "ad_messages"), topics)
    if keep is None:
        return decode_messages(messages)
    return decode_messages(messages, keep)
