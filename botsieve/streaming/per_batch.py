"""Stateless per-batch detection: each micro-batch is judged on its own.

The original jobs scored every 10 s batch with no memory of earlier ones, so
an address's alert depends on how its actions fell into batches and can
repeat.  ``start_per_batch`` keeps that behaviour on Structured Streaming:
a processing-time trigger, ``foreachBatch``, no state, and a checkpoint so a
restart neither repeats nor skips a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from botsieve.config import PER_BATCH_TRIGGER_SECONDS
from botsieve.sinks.alerts import write_alert_batch


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_seconds: int | None = PER_BATCH_TRIGGER_SECONDS,
    query_name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hand every micro-batch of ``stream`` (and its id) to ``handle``, a caller-supplied sink.

    The checkpoint records completed batches, so after a restart ``handle``
    sees each batch at least once; a sink that overwrites per batch id (as
    :func:`botsieve.sinks.write_alert_batch` does) makes the result exactly-once.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def start_per_batch(
    actions: DataFrame,
    detect: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    trigger_seconds: int | None = PER_BATCH_TRIGGER_SECONDS,
    ttl_seconds: int | None = None,
    time_col: str = "datets",
    query_name: str | None = None,
    trigger: dict | None = None,
    job: str | None = None,
) -> StreamingQuery:
    """Run ``detect`` on every micro-batch of ``actions`` and append its alerts to ``target``.

    ``detect`` maps a batch of typed actions to alerts with ``ip`` and
    ``time_col`` (and ``reason`` for reason-coded detectors).  Alerts are
    written with no TTL by default, as the stateless jobs wrote them.  ``job`` names
    the writer in a shared alert table; the checkpoint does by default.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_alert_batch(detect(batch), target, batch_id, ttl_seconds=ttl_seconds, time_col=time_col, job=job or checkpoint)

    return start_batches(actions, handle, checkpoint, trigger_seconds, query_name, trigger)
