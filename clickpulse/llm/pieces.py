"""SentencePiece encoding and decoding with work shared between words that begin alike.

Marked words (a word with the space before it) are encoded once each. New ones are sorted, which lays
them out as a trie in depth-first order, and a forward pass runs along each word: for every prefix it
keeps the last piece of that prefix's encoding. The next word starts from the table of the prefix it
shares with the one before.

The forward rule fits byte-pair models, whose encodings are no maximum of summed scores. A sequence of
pieces is the model's encoding exactly if every two neighbours, encoded together, come out as
themselves; so each prefix has one possible last piece, and the ids equal the library's own.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.rows import text_slices
from clickpulse.llm.storage import process_cache, read_table
from clickpulse.llm.word_ids import WordIds

MARK = "▁"  # stands for a space inside pieces
_NEVER = float("-inf")


class PieceModel:
    """A byte-pair SentencePiece model: ids of texts, and texts of ids."""

    def __init__(self, path: str, known_words: int = 300_000):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
        size = self.library.get_piece_size()
        self.ids = {self.library.id_to_piece(i): i for i in range(size) if not any(kind(i) for kind in special)}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.tails = {piece[k:] for piece in self.ids for k in range(len(piece))}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.surface = [self.library.id_to_piece(i).replace(MARK, " ").encode() for i in range(size)]
        for i in range(size):
            if self.library.is_control(i):
                self.surface[i] = b""
        for b, i in enumerate(self.bytes):
            self.surface[i] = bytes([b])
        self.grown: dict[str, tuple[list, list] | None] = {}
        self.joins: dict[str, dict[str, bool]] = {}  # answers of ``follows``, by right and left piece
        self.n_joins = 0
        self.surfaces = pa.array(self.surface, pa.large_binary())
        self.words = WordIds(self.learn, pa.large_string(), known_words)

    def edges(self, piece: str) -> tuple[list, list] | None:
        """How a piece's first and last part grow while it is merged: (part, score of the merge that takes it).

        The whole piece comes last, taken by nothing. None if merging does not end in the piece itself.
        """
        if piece not in self.grown:
            parts, first, last = list(piece), [], []
            while len(parts) > 1:
                pairs = [(self.scores.get(a + b, _NEVER), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
                score, i = max(pairs)
                if score == _NEVER:
                    break
                if i == 0:
                    first.append((parts[0], score))
                if -i == len(parts) - 2:
                    last.append((parts[-1], score))
                parts[-i : 2 - i] = [parts[-i] + parts[1 - i]]
            whole = [(piece, _NEVER)]
            self.grown[piece] = (first + whole, last + whole) if len(parts) == 1 else None
        return self.grown[piece]

    def follows(self, left: str, right: str) -> bool:
        """Whether two pieces stand side by side in an encoding; an empty left is a word's start.

        Merges run from the best score down. The pair holds unless, at some moment, the parts that touch
        would rather merge with each other than into their own pieces.
        """
        own, after = self.edges(left) if left else None, self.edges(right)
        if not left or after is None or own is None:
            return after is not None and not left
        i = j = 0
        while True:
            (a, taken_a), (b, taken_b) = own[1][i], after[0][j]
            joined = self.scores.get(a + b, _NEVER)
            if joined > taken_a and joined >= taken_b:  # of equal merges the leftmost goes first
                return False
            if taken_a == taken_b == _NEVER:
                return True
            i, j = (i + 1, j) if taken_a >= taken_b else (i, j + 1)

    def packed(self, word: str, starts: list[int]) -> bytes:
        """Ids of a word from its forward table."""
        out: list[int] = []
        end = len(word)
        while end:
            piece = word[starts[end] : end]
            found = self.ids.get(piece)
            out += [found] if found is not None else [self.bytes[b] for b in reversed(piece.encode())]
            end = starts[end]
        return array("i", reversed(out)).tobytes()

    def learn(self, words: list[str]) -> list[bytes]:
        """Packed ids of distinct words, given without the mark before them, in one walk over their trie."""
        if self.n_joins > self.words.most_words:
            self.joins.clear()
            self.grown.clear()
            self.n_joins = 0
        found_ids: dict[str, bytes] = {}
        ids, tails, joins = self.ids, self.tails, self.joins
        before, starts = "", [0]  # starts[n]: where the last piece of the first n characters begins
        for own in sorted(words):
            if own.startswith(MARK):  # runs of spaces have pieces of equal score: left to the library
                found_ids[own] = np.array(self.library.encode(own.replace(MARK, " ")), np.int32).tobytes()
                continue
            word = MARK + own
            shared = len(os.path.commonprefix((before, word)))
            del starts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                found, start = [end - 1], end - 2
                while start >= 0 and (piece := word[start:end]) in tails:
                    if piece in ids:
                        found.append(start)
                    start -= 1
                for start in reversed(found):
                    left, piece = word[starts[start] : start], word[start:end]
                    known = joins.get(piece)
                    if known is None:
                        known = joins[piece] = {}
                    holds = known.get(left)
                    if holds is None:
                        holds = known[left] = self.follows(left, piece)
                        self.n_joins += 1
                    if holds:
                        starts.append(start)
                        break
            found_ids[own] = self.packed(word, starts)
            before = word
        return [found_ids[word] for word in words]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin and end; an empty text has none."""
        split = []
        for text in texts:
            marked = text.replace(" ", MARK)
            if marked.startswith(MARK) or MARK * 2 in marked:
                split.append(re.findall(f"{MARK}({MARK}*[^{MARK}]*)", MARK + marked))
            else:
                split.append(marked.split(MARK) if marked else [])
        return self.words.encode(split)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of ids laid out as ``encode`` returns them, each without the space that encoding puts before it."""
        if not len(ids):
            return [""] * (len(bounds) - 1)
        _, offsets, values = self.surfaces.take(pa.array(ids)).buffers()
        ends = np.frombuffer(offsets, np.int64)[bounds].tolist()
        return [values[a:b].to_pybytes().decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends, ends[1:])]


def _model(path: str) -> PieceModel:
    cache = process_cache("piece_models")
    if path not in cache:
        cache.clear()
        cache[path] = PieceModel(path)
    return cache[path]


def _mapped(docs: DataFrame, column: str, added: dict[str, str], run: Callable[[pa.Array], list[pa.Array]], parts: Callable) -> DataFrame:
    """``docs`` with the columns ``added`` (names and types) computed from ``column`` of each of a task's ``parts``."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, *run(part[column])], [*part.schema.names, *added])

    kept = docs.drop(*added)
    schema = [*((f.name, f.dataType.simpleString()) for f in kept.schema), *added.items()]
    return kept.mapInArrow(mapped, ", ".join(f"`{name}` {kind}" for name, kind in schema))


def encode_pieces(
    docs: DataFrame, model_file: str, text_col: str = "text", out: str = "token_ids", same: str | None = None
) -> DataFrame:
    """``docs`` with the model's ids of each text; null and empty texts have none. ``out`` is replaced.

    With ``same`` a column of that name says whether decoding the ids gives the text back, the model's own
    space mark read as a space.
    """

    def run(column: pa.Array) -> list[pa.Array]:
        model, texts = _model(model_file), [t or "" for t in column.to_pylist()]
        ids, bounds = model.encode(texts)
        found = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))]
        if same:
            decoded = model.decode(ids, bounds)
            found.append(pa.array([back == text.replace(MARK, " ") for back, text in zip(decoded, texts)]))
        return found

    return _mapped(docs, text_col, {out: "array<int>"} | ({same: "boolean"} if same else {}), run, lambda b: text_slices(b, text_col))


def decode_pieces(docs: DataFrame, model_file: str, ids_col: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the text of each row's ids; null ids give an empty text. ``out`` is replaced.

    A text comes back as it was, but for the model's own space mark, which comes back as a space.
    """

    def run(lists: pa.Array) -> list[pa.Array]:
        filled = lists.fill_null([])
        bounds = filled.offsets.to_numpy()
        ids = filled.values.to_numpy()[bounds[0] : bounds[-1]]
        return [pa.array(_model(model_file).decode(ids, bounds - bounds[0]), pa.string())]

    return _mapped(docs, ids_col, {out: "string"}, run, iter)


def piece_file(tokenizer_dir: str | None = None) -> str:
    """The model file in the folder given, or in the one TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, their number, and whether decoding them gives the text back."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode_pieces(docs, piece_file(), same="round_trip")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "round_trip")
