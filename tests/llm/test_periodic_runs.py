"""Periodic runs against a brute-force search, on texts made up for the tests."""

import hashlib

import numpy as np
import pytest

from clickpulse.llm import periodic_runs


def brute_force_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by trying every period at every place."""
    smallest = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                smallest.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda r: (r[0], r[2]))


def made_up_words(draw: np.random.Generator) -> np.ndarray:
    """Words from few kinds, looped, looped with a fault, or loops of loops."""
    kind, n = draw.integers(4), int(draw.integers(1, 120))
    if kind == 0:
        return draw.integers(0, 2, n)
    if kind == 1:
        words = np.resize(draw.integers(0, 2, int(draw.integers(1, 20))), n)
        words[draw.integers(0, n)] = draw.integers(0, 3)
        return words
    if kind == 2:
        return np.concatenate([np.tile(draw.integers(0, 3, draw.integers(1, 9)), draw.integers(1, 9)) for _ in range(5)])
    return np.tile(np.repeat([0, 1, 0, 2], [draw.integers(2, 12), 1, draw.integers(0, 3), 1]), 8)


def test_runs_match_brute_force():
    draw = np.random.default_rng(4)
    for _ in range(600):
        words = made_up_words(draw)
        assert [tuple(r) for r in periodic_runs.find_runs(words).tolist()] == brute_force_runs(words.tolist())


def test_wavelet_tree_matches_sorting():
    draw = np.random.default_rng(5)
    values = draw.permutation(200)
    tree = periodic_runs.WaveletTree(values, 200)
    left = draw.integers(0, 199, 300)
    right = draw.integers(left + 1, 201)
    bound, place = draw.integers(0, 201, 300), draw.integers(0, right - left)
    cut = [np.sort(values[a:b]) for a, b in zip(left, right)]
    assert tree.below(left, right, bound).tolist() == [int((c < x).sum()) for c, x in zip(cut, bound)]
    assert tree.nth(left, right, place).tolist() == [int(c[k]) for c, k in zip(cut, place)]


@pytest.mark.parametrize("chunk_chars", [1, 1 << 20])
def test_documents(spark, chunk_chars):
    draw = np.random.default_rng(6)
    texts = [" ".join(f"w{w}" for w in made_up_words(draw)) for _ in range(60)]
    texts += [None, "", " \n\t", "a a a a a a", "a a a a a", "é é\t" * 7, texts[0], "x " * 30_000 + "end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'o' AS runs", "1 AS `a b`")
    got = {r.doc_id: r for r in periodic_runs.with_runs(docs, chunk_chars=chunk_chars).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_force_runs(words) if i < len(texts) - 1 else [(0, 30_000, 1)]
        again = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert (got[i].n_words, got[i].text, got[i]["a b"]) == (len(words), text, 1)
        assert got[i].collapsed == b" ".join(w for j, w in enumerate(words) if j not in again).decode()


def test_report(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b " * 5), (2, "a b c"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in periodic_runs.run_report(docs).collect()}
    lines = [(0, 6, 1), (0, 35, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1), (28, 6, 1)]
    digest = hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in lines).encode()).hexdigest()
    assert got[1] == (6, 0, 6, 1, 6000, digest, hashlib.sha256(b"a b").hexdigest())
    nothing = hashlib.sha256().hexdigest()
    assert got[2] == (0, None, None, None, None, nothing, hashlib.sha256(b"a b c").hexdigest())
    assert got[3] == (0, None, None, None, None, nothing, nothing)
    assert periodic_runs.run_report(docs.where("false")).collect() == []
