"""Token ids of a corpus in Parquet files that allow selective reads.

A folder holds the documents in id order, each with its place in the whole id stream, its number of
tokens and its ids as a list column. Ids are dictionary- or delta-encoded by Parquet, row groups are
small, and pages carry indexes, so reading a range of documents or only the counts touches little.
A second small table gives each file's first place in the stream.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.rows import text_slices
from clickpulse.llm.storage import process_cache, read_table
from clickpulse.llm.word_ids import WordIds
from clickpulse.session import new_run_dir

# Stands between words that are encoded together; every vocabulary has an id for this character.
_SEPARATOR = "\0"
# Words that are encoded alone: with white space beyond ASCII, the separator, or what may be a special token.
_ODD = re.compile(r"<\||[^\S ]|\0")


def _encoder(path: str, known_words: int) -> tuple[WordIds, bool]:
    """The encoder of this process, and whether its vocabulary reads upper case as lower.

    The vocabulary drops white space, so that a text's ids are its words' ids in turn.
    """
    cache = process_cache("token_words")
    if (path, known_words) not in cache:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        (mark,) = tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids

        def encoded(words: list[str]) -> dict[str, bytes]:
            """Ids of distinct words, many per call but for odd ones."""
            odd = [w for w in words if _ODD.search(w)] if _ODD.search(" ".join(words)) else []
            found = {w: np.array(tokenizer.encode(w, add_special_tokens=False).ids, np.uint32).tobytes() for w in odd}
            plain = [w for w in words if w not in found]
            blocks = [f" {_SEPARATOR} ".join((*plain[k : k + 100], "")) for k in range(0, len(plain), 100)]
            coded = tokenizer.encode_batch_fast(blocks, add_special_tokens=False)
            ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(block.ids, np.uint32) for block in coded)])
            ends, packed = (4 * np.flatnonzero(ids == mark)).tolist(), ids.tobytes()
            found |= {w: packed[a:b] for w, a, b in zip(plain, [0, *(end + 4 for end in ends)], ends)}
            return {w: found[w] for w in words} if odd else found

        stops = {w.encode(): ids for w, ids in encoded([",", "."]).items()}

        def learn(words: list[bytes]) -> list[bytes]:
            """Ids of words; a comma or full stop after an ASCII letter or digit is a word of its own."""
            stems = [w[:-1] if w[-1:] in stops and w[-2:-1].isalnum() else w for w in words]
            known = {w: encoder.known.get(w) for w in stems}
            new = [w for w, ids in known.items() if ids is None]
            known.update(zip(new, encoded([w.decode() for w in new]).values()))
            return [known[stem] if len(stem) == len(w) else known[stem] + stops[w[-1:]] for stem, w in zip(stems, words)]

        encoder = WordIds(learn, pa.binary(), known_words)
        cache.clear()
        read = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        cache[path, known_words] = encoder, all(read(c) == c.lower() for c in string.ascii_uppercase)
    return cache[path, known_words]


def _text_ids(encoder: WordIds, any_case: bool, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in one array, and where each text's begin and end.

    White space at a text's start or end gives an empty word, which has no ids.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts) if any_case else texts)
    return encoder.encode_words(words.values.cast(pa.binary()), words.offsets.to_numpy())


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    known_words: int = 600_000,
    row_group_bytes: int = 16 << 20,
) -> None:
    """Encode every text and write ``<path>/tokens`` and ``<path>/files``; ``path`` must not exist.

    Each document's ids end with ``end_id``; null and empty texts have that id alone. Files follow the
    order of ids, null first, and rows with equal ids stay together in no fixed order. Other columns are
    not written. The vocabulary must drop white space. ``known_words`` bounds the words a worker remembers.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoder, any_case), start = _encoder(tokenizer_file, known_words), 0
        for part in text_slices(batches, "text"):
            ids, bounds = _text_ids(encoder, any_case, part["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            places, counts = pa.array(start + bounds[:-1]), pa.array(np.diff(bounds))
            yield pa.record_batch({"id": part["id"], "start_in_file": places, "n_tokens": counts, "token_ids": lists})
            start += int(bounds[-1])

    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = own.schema["id"].dataType.simpleString()
    ordered = own.repartitionByRange("id").sortWithinPartitions("id")
    tokens = ordered.mapInArrow(encoded, f"id {kind}, start_in_file long, n_tokens long, token_ids array<int>")
    (
        tokens.write.option("parquet.writer.version", "v2")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.enable.dictionary", "true")
        .option("parquet.page.size", 1 << 17)
        .parquet(f"{path}/tokens")
    )
    stored = docs.sparkSession.read.parquet(f"{path}/tokens").select("id", "n_tokens", F.col("_metadata.file_name").alias("file"))
    sizes = stored.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"), F.min("id").alias("first_id"))
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))  # one row per file
    starts.write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start`` in the whole stream, ``n_tokens`` and ``token_ids`` of every document.

    Spark reads only the columns and row groups a query needs.
    """
    files = spark.read.parquet(f"{path}/files").select(F.col("file").alias("of"), F.col("start").alias("file_start"))
    tokens = spark.read.parquet(f"{path}/tokens").select("*", F.col("_metadata.file_name").alias("file"))
    placed = tokens.join(files, F.col("file") == F.col("of"))
    return placed.select("id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "token_ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["token_ids"]
        ids, bounds = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        kept = {name: batch[name] for name in ("id", "start", "n_tokens")}
        yield pa.record_batch({**kept, "ids_crc32": pa.array(sums, pa.int64())})


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids, read the files back, and report each one's place and checksum."""
    path = new_run_dir(spark, "tokens")
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary)
    sums = read_token_files(spark, path).mapInArrow(_checksums, "id long, start long, n_tokens long, ids_crc32 long")
    return sums.withColumnRenamed("id", "doc_id")
