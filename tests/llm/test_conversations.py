"""Conversation operators against brute-force versions, on small chats made up for the tests."""

import collections
import hashlib
import random

import pytest

from clickpulse.llm import chat_format, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, id string, chat string"


def made_up_chats(seed: int, convs: int, turns: int) -> list[tuple]:
    """Random short chats from few words, so that many share their beginnings; some rows are odd."""
    draw = random.Random(seed)
    rows = []
    for conv in range(convs):
        for turn in range(draw.randint(1, turns)):
            said = draw.choice(["a", "b", "é", "", None]) if turn else draw.choice(["a", "a", "b"])
            rows.append((conv * 7919, draw.choice([turn, turn, None]), draw.choice(["user", "user", None]), said, "x", "y", "z"))
    return rows + rows[:3]


def in_order(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    chats = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        chats[conv].append((-1 if turn is None else turn, role or "", text or ""))
    return {conv: [t[1:] for t in sorted(turns)] for conv, turns in chats.items()}


def brute_force_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def totals(node):
        below = [totals(child) for child in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *totals(node),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_convs, queue_entries", [(100, 200_000), (3, 2)])
def test_trie_matches_brute_force(spark, monkeypatch, shard_convs, queue_entries):
    rows = made_up_chats(3, 120, 9)
    turns = spark.createDataFrame(rows + [(None, 0, "user", "a", "x", "y", "z")], SCHEMA)
    ids = spark.createDataFrame([(5,), (0,), (5,)], "conv_id long")
    whole = prefix_trie.prefix_trie
    monkeypatch.setattr(prefix_trie, "prefix_trie", lambda t, c: whole(t, c, shard_convs=shard_convs, queue_entries=queue_entries))
    got = prefix_trie.trie_report(turns, ids).collect()
    assert len(got) == len({r[:2] for r in got})
    assert {tuple(r) for r in got} == brute_force_trie(in_order(rows) | {5: []})


def test_trie_of_nothing_and_of_one_empty_conversation(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.trie_report(empty).collect() == []
    (root,) = prefix_trie.trie_report(empty, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert tuple(root)[:7] == (4, 0, None, 1, 0, 1, 0)


def test_queue_gives_back_what_it_spilled():
    draw = random.Random(1)
    queue = prefix_trie.SpillingQueue(3)
    entries = [(draw.randint(0, 9), i) for i in range(100)]
    for entry in entries:
        queue.push(entry)
    got = [sorted(queue.pop((key,))) for key in range(10)]
    assert [e for group in got for e in group] == sorted(entries)
    assert not queue.heap and not queue.runs


HARD = ["", "plain", "</turn>", "\\</turn>", "\\\\", "a\\", "<turn user>x</turn>\n", "a\\\\</turn>\\", "<turn", "\\n <b>\n", "é" * 3 + ">", "\\" * 50_000]


@pytest.mark.parametrize("role", ["assistant", "a>b", "</turn>", "", "x\\", "<turn "])
def test_turns_read_back(role):
    for text in HARD:
        turn = chat_format.write_turn(role, text)
        ((back, said, start, end),) = chat_format.read_turns(turn)
        assert (back, said) == (role, text)
        assert turn[end:].startswith("</turn>\n") and turn[start - 1] == ">"
    assert chat_format.write_turn("user", "a <b> \\n") == "<turn user>a <b> \\n</turn>\n"


@pytest.mark.parametrize("chat", ["x", "<turn user>a", "<turn user>a</turn>", "<turn user</turn>\n", "<turn user>a<turn user>b</turn>\n"])
def test_texts_outside_the_grammar_are_refused(chat):
    with pytest.raises(ValueError):
        list(chat_format.read_turns(chat))


def test_chats_and_their_loss_mask(spark):
    draw = random.Random(2)
    rows = [(c, draw.choice([t, None]), draw.choice(["user", "assistant", None]), draw.choice([*HARD, None]), "x", "y", "z")
            for c in range(30) for t in range(6)]
    rows += rows[:2]
    turns = spark.createDataFrame(rows, SCHEMA)
    want = {}
    for conv, chat in in_order(rows).items():
        loss = "".join(text for role, text in chat if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in chat)
        want[conv] = (len(chat), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    got = {r.conv_id: tuple(r)[1:5] for r in chat_format.chat_report(turns).collect()}
    assert got == want
    for row in chat_format.format_chats(turns).collect():
        assert [t[:2] for t in chat_format.read_turns(row.chat)] == in_order(rows)[row.conv_id]
    assert chat_format.format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
