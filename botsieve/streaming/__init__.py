"""Structured Streaming runners: stateful windowed detectors and stateless per-batch jobs."""
from botsieve.streaming.per_batch import start_batches, start_per_batch

__all__ = [
    "start_batches",
    "start_per_batch",
]
