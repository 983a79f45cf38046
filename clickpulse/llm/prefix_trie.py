"""The trie of conversations' shared beginnings, with totals of every subtree.

A node is a distinct sequence of first turns, known by a hash chained over them. Totals travel from the
leaves to the root by time-forward processing: nodes are sorted by reverse level order, and each leaves
its total for its parent in a priority queue that spills to disk, where the parent finds it when its turn
comes.

Nodes are dealt to shards that tasks walk one after another. A node's class is the order of magnitude of its
conversations, and a shard is a connected part of one class, so that it holds few nodes per level however
many conversations share a beginning. Classes are walked from small to large: the totals of shards' top
nodes are summed by parent and wait there for the next class.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.rows import batch_rows, row_batches
from clickpulse.llm.storage import stored

_ROOT = bytes(16)
_SALTS = 64  # tasks that share the rows of one common node


class SpillingQueue:
    """A priority queue of tuples that holds at most ``most`` of them in memory.

    The others lie in sorted runs in unnamed temporary files, of which only the first entries are in memory.
    """

    def __init__(self, most: int):
        self.most = most
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []  # first entry, number and file of each run
        self.count = 0

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.heap, entry)
        if len(self.heap) > self.most:
            run = tempfile.TemporaryFile()
            for held in sorted(self.heap):
                pickle.dump(held, run)
            run.seek(0)
            self.heap, self.count = [], self.count + 1
            heapq.heappush(self.runs, (pickle.load(run), self.count, run))

    def pop(self, key: tuple) -> Iterator[tuple]:
        """Take out the entries that begin with ``key``, which no entry left comes before."""
        size = len(key)
        while self.heap and self.heap[0][:size] == key:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][:size] == key:
            entry, number, run = self.runs[0]
            try:
                heapq.heapreplace(self.runs, (pickle.load(run), number, run))
            except EOFError:
                run.close()
                heapq.heappop(self.runs)
            yield entry


_PATHS = pa.schema([("conv", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                    ("weight", pa.int64()), ("last", pa.bool_())])


def _paths(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Every conversation's nodes from the root on, given its turns in order."""
    for conv, rows in groupby(turns, itemgetter(0)):
        at = (conv, 0, _ROOT, None, 0)
        for _, is_turn, role, text in rows:
            if is_turn:
                yield (*at, False)
                depth, parent, name, said = at[1] + 1, at[2], role.encode(), text.encode()
                node = hashlib.blake2b(b"%b%d:%b%b" % (parent, len(name), name, said), digest_size=16).digest()
                at = (conv, depth, node, parent, len(said))
        yield (*at, True)


_TOTALS = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("top", pa.bool_()), ("conv_id", pa.int64()),
                     ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                     ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64())])


def _passed_up(nodes: Iterable[tuple], most: int) -> Iterator[tuple]:
    """Totals of sorted nodes. A node's row is given out by its parent, which knows its own conversation."""
    queue = SpillingQueue(most)
    for shard, depth, node, parent, above, weight, conv, convs, children, leaves, saved in nodes:
        for _, _, child, child_depth, *totals in queue.pop((-depth, node)):
            children, leaves, saved = children + 1, leaves + totals[3], saved + totals[4]
            yield child, node, False, totals[0], child_depth, conv, *totals[1:]
        own = (conv, convs, children, leaves or 1, saved + (convs - 1) * weight)
        if node == shard:
            yield node, parent, True, conv, depth, above, *own[1:]
        else:
            queue.push((1 - depth, parent, node, depth, *own))


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    shard_convs: int = 100,
    queue_entries: int = 200_000,
) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    Nodes: ``node`` (its hash), ``conv_id`` (the smallest conversation that starts with it) and ``depth``,
    which together name it; ``parent_conv_id``, null for the root; ``n_convs``; ``n_children``; ``n_leaves``
    and ``saved``, over its subtree with itself. ``saved`` sums, for each node, the UTF-8 bytes of its last
    text times its conversations but one: what storing the text once would save. Ends: ``conv_id``, ``node``.

    Turns follow ``turn_col``, null first, then role and text; repeated rows are turns too. Null roles and
    texts count as empty; rows with a null id belong to no conversation. ``conversations`` may name (in
    ``id_col``) conversations without turns, which end at the root. Without conversations there is no node.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col)]
    own = turns.select(F.col(id_col).cast("long").alias("conv"), F.lit(True).alias("is_turn"), F.col(turn_col).alias("turn"),
                       text[0].alias("role"), text[1].alias("text"))
    if conversations is not None:
        named = conversations.select(F.col(id_col).cast("long").alias("conv"), F.lit(False).alias("is_turn")).distinct()
        own = own.unionByName(named, allowMissingColumns=True)
    ordered = own.where("conv is not null").repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    kind = "conv long, depth long, node binary, parent binary, weight long, last boolean"
    walked = ordered.select("conv", "is_turn", "role", "text").mapInArrow(lambda b: row_batches(_paths(batch_rows(b)), _PATHS), kind)
    paths = stored(walked, "trie-paths")

    # Nodes of many conversations, once per salt, so that no task joins all their rows.
    common = stored(
        paths.groupBy("node").agg(F.count("*").alias("n"), F.min("conv").alias("least")).where(F.col("n") > shard_convs), "trie-common"
    )
    size = F.greatest(F.lit(1), F.floor(F.log(float(shard_convs), F.col("n"))).cast("int"))
    copies = common.select("node", "least", size.alias("class"), F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    salted = paths.withColumn("salt", F.pmod(F.xxhash64("conv"), F.lit(_SALTS)).cast("int"))
    classed = salted.join(copies, ["node", "salt"], "left").withColumn("class", F.coalesce("class", F.lit(0)))
    down = Window.partitionBy("conv").orderBy("depth")
    top = F.lag("class").over(down).eqNullSafe(F.col("class"))
    marked = classed.withColumns({"top": ~top, "above": F.when(~top, F.lag("least").over(down))})
    dealt = marked.withColumn("shard", F.last(F.when(F.col("top"), F.col("node")), ignorenulls=True).over(down))
    nodes = stored(
        dealt.groupBy("shard", "depth", "node", "parent", "above", "weight", "class").agg(
            F.min("conv").alias("conv"), F.count("*").alias("convs")
        ),
        "trie-nodes",
    )

    done: list[DataFrame] = []
    for k in range(1 + (common.select(F.max(size)).first()[0] or 0)):
        level = nodes.where(F.col("class") == k)
        if done:
            tops = reduce(DataFrame.unionByName, done).where(F.col("top") & F.col("parent").isNotNull())
            sums = tops.groupBy(F.col("parent").alias("node")).agg(
                F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("saved")
            )
            level = level.join(sums, "node", "left")
        else:
            level = level.withColumns(dict.fromkeys(("children", "leaves", "saved"), F.lit(None).cast("long")))
        totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "leaves", "saved")]
        walk = level.repartition("shard").sortWithinPartitions("shard", F.desc("depth"), "node")
        rows = walk.select("shard", "depth", "node", "parent", "above", "weight", "conv", "convs", *totals)
        summed = rows.mapInArrow(
            lambda b: row_batches(_passed_up(batch_rows(b), queue_entries), _TOTALS),
            "node binary, parent binary, top boolean, conv_id long, depth long, parent_conv_id long, "
            "n_convs long, n_children long, n_leaves long, saved long",
        )
        done.append(stored(summed, "trie-totals"))
    trie = reduce(DataFrame.unionByName, done).drop("parent", "top")
    return trie, paths.where("last").select(F.col("conv").alias("conv_id"), "node")


_ENDS = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])


def _ends(parts: Iterable[tuple]) -> Iterator[tuple]:
    for node, rows in groupby(parts, itemgetter(0)):
        digest, between = hashlib.sha256(), b""
        for _, ids in rows:
            digest.update(between + ids.encode())
            between = b","
        yield node, digest.hexdigest()


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, with a digest of the conversations that end at each.

    ``ends_sha256`` covers their ids in decimal, ascending and joined by commas. Ids are joined in blocks
    first, so that few rows of a common ending meet in one task.
    """
    trie, ends = prefix_trie(turns, conversations)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy("node", F.floor(F.col("conv_id") / 4096).alias("block")).agg(ids.alias("ids"))
    ordered = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    digests = ordered.mapInArrow(lambda b: row_batches(_ends(batch_rows(b)), _ENDS), "node binary, ends_sha256 string")
    return trie.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
