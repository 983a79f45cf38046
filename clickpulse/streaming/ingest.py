"""The processor: raw messages in, the events table and the dead-letter table out.

One read feeds both tables. Each message is decoded, validated and timed once; valid messages
with a usable time go to the events table, rejects go to the dead-letter table with their reason
and original payload, and valid messages whose time cannot be read are set aside with their payload and counted.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import SERVED_COUNTRIES
from clickpulse.operators.decode import decode_events, normalize_timestamps
from clickpulse.operators.messages import dead_letter_messages, valid_event_messages
from clickpulse.operators.quality import dead_letter_records, event_table_rows, validate_events
from clickpulse.schemas import ENVELOPE
from clickpulse.sources.topics import MESSAGE_KEY, read_topic_dump, read_topic_stream
from clickpulse.streaming.keys import record_keys, unseen_messages
from clickpulse.streaming.sinks import TopicWriter, publish_batch, run_stream, write_batch_partition


@dataclass
class IngestCounts:
    messages: int
    loaded: int
    rejected: int
    set_aside: int


def route_messages(
    messages: DataFrame, dedupe: bool = True, countries: Iterable[str] = SERVED_COUNTRIES
) -> DataFrame:
    """Decode, validate and time each message; copies collapse to one row per message.

    ``dedupe=False`` skips the collapse for input that already holds one row per message (a
    stream de-duplicated upstream).

    The payload is carried on only for rejects (it becomes their ``raw_data``) and for messages whose
    time is broken, so the de-duplicating shuffle does not move the payload of the others. Copies are identical
    rows, so a plain ``distinct`` over the projection drops them with a hash aggregation.
    """
    timed = normalize_timestamps(validate_events(decode_events(messages), countries))
    keep_payload = F.when(~F.col("is_valid") | F.col("ts_broken"), F.col("value")).alias("value")
    narrow = timed.select(
        *MESSAGE_KEY,
        "record_ts",
        "is_valid",
        "malformed",
        "error_code",
        "error_message",
        "ts_broken",
        "event_ts",
        "timestamp",
        "event_type",
        "user_id",
        "page_url",
        "button_id",
        "country",
        "device_type",
        keep_payload,
    )
    return narrow.distinct() if dedupe else narrow


def set_aside_path(events_path: str) -> str:
    """Where valid messages with a broken time are kept, beside the events table."""
    return f"{events_path.rstrip('/')}_set_aside"


def _write(df: DataFrame, path: str, batch_id: int | None) -> None:
    if batch_id is None:
        df.write.mode("errorifexists").parquet(path)
    else:
        write_batch_partition(df, path, batch_id)


def _publish(messages: DataFrame, topic: str | TopicWriter, batch_id: int | None) -> None:
    if batch_id is None and not callable(topic):
        messages.write.mode("errorifexists").parquet(topic)
    else:
        publish_batch(messages, topic, batch_id or 0)


def ingest_messages(
    messages: DataFrame,
    events_path: str,
    dead_letters_path: str,
    batch_id: int | None = None,
    clock: Column | None = None,
    dedupe: bool = True,
    valid_topic: str | TopicWriter | None = None,
    dead_letter_topic: str | TopicWriter | None = None,
    countries: Iterable[str] = SERVED_COUNTRIES,
    keys_path: str | None = None,
) -> IngestCounts:
    """Route ``messages`` (a batch) into the two tables and return the counts.

    Valid messages whose time cannot be read go to ``<events_path>_set_aside`` with their payload.

    Without ``batch_id`` the tables are written to new folders (an existing folder is an error,
    never overwritten), and a rerun on the same input into fresh folders gives the same tables;
    with it, only that batch's partition is replaced (the streaming sink). The topics, when
    given, also receive the valid events and the dead letters as messages (see ``publish_batch``).
    With ``keys_path``, which needs a ``batch_id``, the messages' keys are recorded there once all else is written.
    """
    routed = route_messages(messages, dedupe, countries).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        obs = Observation("ingest")
        observed = routed.observe(
            obs,
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("is_valid") & ~F.col("ts_broken"), 1)).alias("loaded"),
            F.count(F.when(~F.col("is_valid"), 1)).alias("rejected"),
            F.count(F.when(F.col("is_valid") & F.col("ts_broken"), 1)).alias("set_aside"),
        )
        _write(event_table_rows(observed.where(F.col("is_valid"))), events_path, batch_id)
        dead = dead_letter_records(routed.where(~F.col("is_valid")), clock=clock)
        _write(dead, dead_letters_path, batch_id)
        aside = routed.where(F.col("is_valid") & F.col("ts_broken"))
        _write(aside.select(*MESSAGE_KEY, "record_ts", "value"), set_aside_path(events_path), batch_id)
        if valid_topic:
            _publish(valid_event_messages(routed.where(F.col("is_valid"))), valid_topic, batch_id)
        if dead_letter_topic:
            _publish(dead_letter_messages(routed.where(~F.col("is_valid")), clock), dead_letter_topic, batch_id)
        if keys_path:
            record_keys(routed, keys_path, batch_id)
        m = obs.get
        return IngestCounts(int(m["messages"]), int(m["loaded"]), int(m["rejected"]), int(m["set_aside"]))
    finally:
        routed.unpersist()


def ingest_topic_dump(spark: SparkSession, raw_path: str, events_path: str, dead_letters_path: str) -> IngestCounts:
    """Batch job: a dump of the raw topic into the events and dead-letter tables."""
    return ingest_messages(read_topic_dump(spark, raw_path), events_path, dead_letters_path)


def start_ingest_stream(
    spark: SparkSession,
    source: str | DataFrame,
    events_path: str,
    dead_letters_path: str,
    checkpoint: str,
    counts_path: str | None = None,
    trigger: dict | None = None,
    keys_path: str | None = None,
    valid_topic: str | TopicWriter | None = None,
    dead_letter_topic: str | TopicWriter | None = None,
    countries: Iterable[str] = SERVED_COUNTRIES,
):
    """The continuously running processor.

    ``source`` is a folder of raw dump files or a streaming DataFrame with the envelope schema
    (e.g. ``read_kafka_topic``). A second delivery of a message is dropped exactly, however late
    it comes, by checking the store of seen message keys (``keys_path``, next to the checkpoint by
    default; see ``clickpulse.streaming.keys``). Each micro-batch then writes its own partition of
    both tables, so a retried batch or a restart leaves no lost or repeated rows. Per-batch counts
    go to ``counts_path`` when given. ``valid_topic`` and ``dead_letter_topic`` are folders of messages,
    or functions that publish them, for instance to Kafka.
    """
    stream = read_topic_stream(spark, source) if isinstance(source, str) else source
    keys_path = keys_path or f"{checkpoint.rstrip('/')}_keys"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        counts = ingest_messages(
            unseen_messages(session, batch.select(*ENVELOPE.fieldNames()), keys_path, batch_id),
            events_path,
            dead_letters_path,
            batch_id=batch_id,
            dedupe=False,
            valid_topic=valid_topic,
            dead_letter_topic=dead_letter_topic,
            countries=countries,
            keys_path=keys_path,
        )
        if counts_path:
            row = [(counts.messages, counts.loaded, counts.rejected, counts.set_aside)]
            frame = session.createDataFrame(row, "messages long, loaded long, rejected long, set_aside long")
            write_batch_partition(frame.coalesce(1), counts_path, batch_id)

    return run_stream(stream.writeStream.foreachBatch(process), checkpoint, trigger)
