"""Watching the running processor: messages it lost, and countries that fell silent."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.config import SERVED_COUNTRIES
from clickpulse.operators.decode import decode_events
from clickpulse.operators.quality import validate_events
from clickpulse.sources.topics import MESSAGE_KEY
from clickpulse.streaming.sinks import run_stream


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that a stream takes on when it starts."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before) if before is not None else spark.conf.unset(name)


def lost_messages(raw: DataFrame, published: DataFrame, wait: str = "10 minutes") -> DataFrame:
    """Messages of the stream ``raw`` that the stream ``published`` does not hold.

    ``published`` names the message (``src_partition``, ``src_offset``) behind each record of the output topics, with
    the ``record_ts`` of that message. A message is reported once, when the raw topic is more than ``wait`` past
    it; only messages younger than that are kept in state. Copies count once on either side.
    """
    columns = [*MESSAGE_KEY, "record_ts"]
    # A group closes at its time plus the delay; one more millisecond keeps messages of exactly ``wait`` open.
    delay = f"{wait} 1 millisecond"
    read = raw.select(*columns, F.lit(False).alias("published")).withWatermark("record_ts", delay)
    found = published.select(*columns, F.lit(True).alias("published")).withWatermark("record_ts", delay)
    # A record without a full message key stands for no message.
    both = read.unionByName(found.dropna(subset=MESSAGE_KEY))
    return both.groupBy(*columns).agg(F.max("published").alias("published")).where(~F.col("published")).select(*columns)


def start_lost_message_report(raw: DataFrame, published: DataFrame, out_path: str, checkpoint: str, wait: str = "10 minutes", trigger: dict | None = None):
    """Append each lost message to ``out_path`` once, also over restarts.

    The later of the two topics' clocks counts, since the last messages published may be older than the last ones read.
    """
    writer = lost_messages(raw, published, wait).writeStream.outputMode("append").format("parquet").option("path", out_path)
    with _setting(raw.sparkSession, "spark.sql.streaming.multipleWatermarkPolicy", "max"):
        return run_stream(writer, checkpoint, trigger)


def silences(raw: DataFrame, minutes: int = 30, countries: Iterable[str] = SERVED_COUNTRIES) -> DataFrame:
    """Times of more than ``minutes`` in which a source partition had no valid message of a country.

    Any message of the stream ``raw`` moves the clock, so the alert comes during the silence. Each silence gives one row:
    ``src_partition``, ``country``, ``last_seen`` and ``alert_at``. State is one open session per partition and country. A message that comes late, but
    less than ``minutes`` behind the clock, still counts.
    """
    # Times count in whole milliseconds, as the clock does. One of them lets messages with the latest time seen still
    # arrive in the next batch.
    timed = raw.withColumn("record_ts", F.date_trunc("millisecond", "record_ts")).withWatermark("record_ts", "1 millisecond")
    valid = validate_events(decode_events(timed), countries).where("is_valid")
    # A session ends ``minutes`` after its last message, and is given out once the clock is past its end.
    session = F.session_window("record_ts", f"{minutes} minutes")
    sessions = valid.groupBy("src_partition", "country", session).agg(F.max("record_ts").alias("last_seen"))
    return sessions.select("src_partition", "country", "last_seen", F.col("session_window.end").alias("alert_at"))


def start_silence_alerts(
    raw: DataFrame, out_path: str, checkpoint: str, minutes: int = 30, countries: Iterable[str] = SERVED_COUNTRIES, trigger: dict | None = None
):
    """Append each alert to ``out_path`` once, also over restarts. Sessions are merged before they are shuffled, set for this stream."""
    writer = silences(raw, minutes, countries).writeStream.outputMode("append").format("parquet").option("path", out_path)
    with _setting(raw.sparkSession, "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true"):
        return run_stream(writer, checkpoint, trigger)
