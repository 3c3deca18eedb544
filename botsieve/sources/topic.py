"""The action topic: messages as a table, as a file stream, or from Kafka.

Every form yields the same message columns, so decoding and detection never
know where the messages came from:
``msg_key, payload, topic, topic_partition, msg_offset, broker_time, time_type``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsieve.functions.decode import decoded_rows
from botsieve.functions.timecols import epoch_to_timestamp

ACTION_TOPIC = "adlog.actions"
REPLAY_TOPIC = "adlog.actions.replay"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("time_type", T.IntegerType()),
    ]
)

MESSAGE_ID = ["topic", "topic_partition", "msg_offset"]
STARTS = "topic string, topic_partition int, first_offset long"


def _topics(df: DataFrame, topics: Iterable[str] | str | None) -> DataFrame:
    if topics is None:
        return df
    if isinstance(topics, str):
        topics = [topics]
    return df.where(F.col("topic").isin(list(topics)))


def stream_path(path: str) -> str:
    """A file-stream path for ``path``: folders as they are, a single file as a glob.

    Spark's file stream watches folders; a one-character glob makes it watch
    exactly one file without copying it.
    """
    if path.endswith(("/", "*", "]")) or "." not in path.rsplit("/", 1)[-1]:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_messages(spark: SparkSession, path: str, topics: Iterable[str] | str | None = None) -> DataFrame:
    """Messages stored as Parquet, optionally only those of ``topics`` (pushed to the scan)."""
    return _topics(spark.read.schema(MESSAGE_SCHEMA).parquet(path), topics)


def stream_messages(
    spark: SparkSession,
    path: str,
    topics: Iterable[str] | str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages landed as Parquet files, read as a stream; each file is read once."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _topics(reader.parquet(stream_path(path)), topics)


def starting_offsets(spark: SparkSession, path: str, start: str | dict[str, dict[int, int]], log: str) -> DataFrame | None:
    """Where a stream over landed messages starts: ``topic, topic_partition, first_offset``; None for the beginning.

    ``start`` is ``earliest``, ``latest`` (one past the last message held now) or offsets by topic and
    partition.  The answer is stored at ``log`` when it is first asked for and stays the same from then on,
    so that a restarted stream doesn't skip what arrived while it was down.
    """
    if start == "earliest":
        return None
    try:
        spark.read.text(f"{log}/_SUCCESS")  # missing after a first start that broke off
    except AnalysisException:
        if start == "latest":
            first = read_messages(spark, path).groupBy("topic", "topic_partition").agg((F.max("msg_offset") + 1).alias("first_offset"))
        else:
            rows = [(topic, partition, offset) for topic, offsets in start.items() for partition, offset in offsets.items()]
            first = spark.createDataFrame(rows, STARTS)
        first.coalesce(1).write.mode("overwrite").parquet(log)
    return spark.read.schema(STARTS).parquet(log)


def stream_from_offsets(spark: SparkSession, path: str, topics: Iterable[str] | str | None, start: str | dict[str, dict[int, int]],
                        log: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """:func:`stream_messages` from the offsets of :func:`starting_offsets` on; partitions not named there count from their first message."""
    messages = stream_messages(spark, path, topics, max_files_per_trigger)
    first = starting_offsets(spark, path, start, log)
    if first is None:
        return messages
    known = messages.join(F.broadcast(first), ["topic", "topic_partition"], "left")  # one row for each partition of a topic
    return known.where(F.col("first_offset").isNull() | (F.col("msg_offset") >= F.col("first_offset"))).select(*messages.columns)


def kafka_source_options(
    servers: str, topics: Iterable[str] | str, starting_offsets: str = "latest", **options: str
) -> dict[str, str]:
    """Reader options of a Kafka subscription to ``topics`` (comma-separated when several)."""
    subscribe = topics if isinstance(topics, str) else ",".join(topics)
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": subscribe,
        "startingOffsets": starting_offsets,
        **options,
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows (key, value, topic, partition, offset, timestamp, timestampType) as messages."""
    return records.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("timestampType").alias("time_type"),
    )


def kafka_messages(
    spark: SparkSession,
    servers: str,
    topics: Iterable[str] | str,
    starting_offsets: str = "latest",
    stream: bool = True,
    **options: str,
) -> DataFrame:
    """Subscribe to Kafka topics and rename the record columns to the message shape.

    Needs the spark-sql-kafka connector on the classpath.  ``starting_offsets``
    is ``latest``, ``earliest`` or Kafka's per-partition JSON (see
    :func:`botsieve.operators.offsets.starting_offsets_json`).  Kafka splits
    reads by topic partition; pass ``minPartitions`` to parse a topic with
    few partitions on more cores.
    """
    reader = (spark.readStream if stream else spark.read).format("kafka")
    for key, value in kafka_source_options(servers, topics, starting_offsets, **options).items():
        reader = reader.option(key, value)
    return from_kafka_records(reader.load())


def decode_messages(messages: DataFrame, keep: Iterable[str] = MESSAGE_ID) -> DataFrame:
    """Lenient decode of each message's payload into the action fields plus ``ts``.

    One row per message; undecodable payloads give NULL fields.  ``keep`` lists
    message columns carried through (``is_object`` is always added).
    """
    return decoded_rows(messages, "payload", list(keep)).withColumn("ts", epoch_to_timestamp("unix_time"))


def payload_strings(messages: DataFrame) -> DataFrame:
    """Each message's payload as UTF-8 text, the key dropped."""
    return messages.select(*MESSAGE_ID, F.col("payload").cast("string").alias("payload"))
