"""Sinks: the alert table (files or Cassandra) and the action topic (Kafka)."""

__all__ = []
