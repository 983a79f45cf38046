"""Ids of texts put together from the ids of their words, each distinct word being encoded once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa


class WordIds:
    """Remembers the ids of words, up to ``most_words`` of them or those of one call."""

    def __init__(self, learn: Callable[[list], list[bytes]], kind: pa.DataType, most_words: int):
        self.learn = learn  # packed 32-bit ids of distinct words
        self.kind = kind
        self.most_words = most_words
        self.known: dict = {}

    def encode(self, split: Sequence[Sequence]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as their words, in one array, and where each text's begin and end."""
        return self.encode_words(pa.array(list(chain.from_iterable(split)), self.kind), np.cumsum([0, *map(len, split)]))

    def encode_words(self, words: pa.Array, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts given as all their words in one array, and where each text's begin and end."""
        if not ends[-1]:
            return np.zeros(0, np.int32), ends
        numbered = words.dictionary_encode()
        distinct, known = numbered.dictionary.to_numpy(zero_copy_only=False).tolist(), self.known  # faster than to_pylist
        new = [w for w in distinct if w not in known]
        if len(known) + len(new) > self.most_words:
            known.clear()
            new = distinct
        known.update(zip(new, self.learn(new), strict=True))
        packed = pa.array([known[w] for w in distinct], pa.large_binary()).take(numbered.indices)
        _, offsets, values = packed.buffers()
        bounds = np.frombuffer(offsets, np.int64)[ends] // 4
        return np.frombuffer(values, np.int32, bounds[-1]), bounds
