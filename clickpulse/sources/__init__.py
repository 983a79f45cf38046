"""Readers and writers for topics (Kafka or dumps of it) and stored tables."""

from clickpulse.sources.tables import (
    read_dau_blocks,
    read_events_table,
    table_path,
)
from clickpulse.sources.topics import (
    distinct_messages,
    read_kafka_topic,
    read_topic_dump,
    read_topic_stream,
    write_kafka_messages,
)

__all__ = [
    "distinct_messages",
    "read_dau_blocks",
    "read_events_table",
    "read_kafka_topic",
    "read_topic_dump",
    "read_topic_stream",
    "table_path",
    "write_kafka_messages",
]
