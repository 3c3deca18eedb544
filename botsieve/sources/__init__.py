"""Sources: the action topic, spooled log files, typed action tables and the events table."""

from botsieve.sources.topic import (
    ACTION_TOPIC,
    REPLAY_TOPIC,
    MESSAGE_SCHEMA,
    decode_messages,
    kafka_messages,
    payload_strings,
    read_messages,
    stream_messages,
)
from botsieve.sources.actions import counted_actions, with_event_time
from botsieve.sources.events import actions_from_events

__all__ = [
    "ACTION_TOPIC",
    "REPLAY_TOPIC",
    "MESSAGE_SCHEMA",
    "decode_messages",
    "kafka_messages",
    "payload_strings",
    "read_messages",
    "stream_messages",
    "counted_actions",
    "with_event_time",
    "actions_from_events",
]
