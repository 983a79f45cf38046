"""Loading topics into their stored tables, continuously or as a backfill.

A load decodes each message once, appends the rows that parse and type to its table, and skips
and counts the rest. Run with an ``availableNow`` trigger it is a resumable backfill: the
checkpoint records which files were loaded, so a rerun picks up only new ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpulse.operators.dead_letters import decode_dead_letter_messages
from clickpulse.operators.decode import decode_events, normalize_timestamps
from clickpulse.operators.rates import decode_rate_messages
from clickpulse.schemas import COUNTRY_RATE, DEAD_LETTER, ENVELOPE, EVENTS_TABLE
from clickpulse.sources.topics import MESSAGE_KEY, read_topic_stream
from clickpulse.streaming.keys import record_keys, unseen_messages
from clickpulse.streaming.sinks import run_stream, write_batch_partition


def event_load_rows(messages: DataFrame) -> DataFrame:
    """Event-topic messages typed for the events table, with ``loaded``.

    No validation: negative or zero ids and unknown countries load as they are. Missing text
    becomes '', a missing user id 0, a missing time the epoch; a message that does not decode or
    has a broken time does not load.
    """
    timed = normalize_timestamps(decode_events(messages))
    return timed.select(
        *MESSAGE_KEY,
        (~F.col("malformed") & ~F.col("ts_broken")).alias("loaded"),
        F.coalesce(F.col("event_type"), F.lit("")).alias("event_type"),
        F.coalesce(F.col("user_id"), F.lit(0).cast("bigint")).alias("user_id"),
        F.coalesce(F.col("page_url"), F.lit("")).alias("page_url"),
        F.coalesce(F.col("button_id"), F.lit("")).alias("button_id"),
        F.col("event_ts").alias("timestamp"),
        F.coalesce(F.col("country"), F.lit("")).alias("country"),
        "device_type",
    )


def rate_load_rows(messages: DataFrame) -> DataFrame:
    """Rate-topic messages typed for the rate log, with ``loaded``."""
    return decode_rate_messages(messages).drop("record_ts")


def dead_letter_load_rows(messages: DataFrame) -> DataFrame:
    """Dead-letter-topic messages typed for the dead-letter table, with ``loaded``."""
    return decode_dead_letter_messages(messages).drop("record_ts", "is_object")


LOADERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "events": event_load_rows,
    "rates": rate_load_rows,
    "dead_letters": dead_letter_load_rows,
}

_MESSAGE_FIELDS = [ENVELOPE["src_partition"], ENVELOPE["src_offset"]]

# Columns of each loaded table: the message key, then the typed fields.
LOADED_SCHEMAS: dict[str, StructType] = {
    "events": StructType(_MESSAGE_FIELDS + list(EVENTS_TABLE.fields)),
    "rates": StructType(_MESSAGE_FIELDS + list(COUNTRY_RATE.fields)),
    "dead_letters": StructType(_MESSAGE_FIELDS + list(DEAD_LETTER.fields)),
}


class TooManyBrokenMessages(ValueError):
    """A batch held more messages that cannot be parsed or typed than the load tolerates."""


def load_batch(
    typed: DataFrame,
    table_path: str,
    batch_id: int,
    counts_path: str | None = None,
    max_broken: int | None = None,
    dedupe: bool = True,
) -> tuple[int, int]:
    """Append the loaded rows of one batch; return (loaded, skipped) messages.

    With ``max_broken`` set, a batch that skips more messages fails after its rows are written
    but before the stream commits it, so the batch is retried (or the stream stops) instead of
    silently losing a burst of unreadable messages. ``dedupe=False`` skips collapsing copies for
    input that holds one row per message already (a stream de-duplicated upstream).
    """
    typed = (typed.distinct() if dedupe else typed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        obs = Observation("load")
        observed = typed.observe(
            obs,
            F.count(F.when(F.col("loaded"), 1)).alias("loaded"),
            F.count(F.when(~F.col("loaded"), 1)).alias("skipped"),
        )
        write_batch_partition(observed.where(F.col("loaded")).drop("loaded"), table_path, batch_id)
        loaded, skipped = int(obs.get["loaded"]), int(obs.get["skipped"])
        if counts_path:
            frame = typed.sparkSession.createDataFrame([(loaded, skipped)], "loaded long, skipped long")
            write_batch_partition(frame.coalesce(1), counts_path, batch_id)
        if max_broken is not None and skipped > max_broken:
            raise TooManyBrokenMessages(f"batch {batch_id}: {skipped} broken messages, more than {max_broken}")
        return loaded, skipped
    finally:
        typed.unpersist()


def start_topic_load(
    spark: SparkSession,
    source: str | DataFrame,
    kind: str,
    table_path: str,
    checkpoint: str,
    counts_path: str | None = None,
    trigger: dict | None = None,
    max_broken: int | None = None,
    keys_path: str | None = None,
):
    """Load a topic (``kind`` is events, rates or dead_letters) into its table, batch by batch.

    Second deliveries of a message are dropped exactly, however late, against the store of seen
    message keys (``keys_path``, next to the checkpoint by default); each batch replaces only its
    own partition.
    """
    typer = LOADERS[kind]
    stream = read_topic_stream(spark, source) if isinstance(source, str) else source
    keys_path = keys_path or f"{checkpoint.rstrip('/')}_keys"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = unseen_messages(session, batch.select(*ENVELOPE.fieldNames()), keys_path, batch_id)
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            load_batch(typer(new), table_path, batch_id, counts_path, max_broken, dedupe=False)
            record_keys(new, keys_path, batch_id)
        finally:
            new.unpersist()

    return run_stream(stream.writeStream.foreachBatch(process), checkpoint, trigger)
