"""The trie of all conversations' beginnings, built like a burst trie.

Conversations that begin alike share the nodes of their common turns. Equal conversations are
merged first. Then each waits in a container, with others that continue alike, under the heads
of the trie: a container that is too large bursts by its conversations' next turn and leaves a
head in its place. The count of conversations behind each beginning tells all heads at once.
What is left of a container is sorted and swept into nodes in one task; heads sum up what lies
below them.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.saved import saved

#: Bytes of a turn's digest and of a node's key.
_WIDTH = 16
_ROOT = bytes(_WIDTH)
#: Conversation ids in one piece of a list.
_IDS = 1 << 16
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, capacity: int = 4096, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row for each distinct beginning (of any number of turns, none included).

    Columns: conv_id, the smallest of the conversations that begin so; depth, the number of turns;
    parent_conv_id, that of the beginning one turn shorter; n_convs; n_children, the beginnings
    one turn longer; n_leaves, the beginnings below (or this one) that nothing continues;
    saved_bytes, the text that need not be stored again as it is shared, here and below; and
    ends_sha256, a digest of the ascending, comma-joined ids of the conversations that end here.

    ``conversations`` may name (in ``conv_col``) conversations without turns. Turns are equal if
    role and text are; null ones count as empty. A null turn number comes first and equal numbers
    follow in an order of their own that is always the same; repeated rows are separate turns;
    rows without an id are left out. Without conversations there is no root. ``capacity`` is the
    number of different conversations in a container; only speed depends on it. One conversation's
    turns, at 24 bytes each, pass through one task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    digest = F.unhex(F.substr(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), F.lit(1), F.lit(2 * _WIDTH)))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    whole = saved(rows.mapInArrow(_whole, "seq binary, conv_id long, path binary, sizes binary"), "conversations")

    lists = whole.repartitionByRange("seq", "conv_id").sortWithinPartitions("seq", "conv_id")
    lists = lists.mapInArrow(_id_lists, "seq binary, conv_id long, n long, ids binary, path binary, sizes binary")
    lists = lists.repartition("seq").sortWithinPartitions("seq", "conv_id")
    distinct = saved(lists.mapInArrow(_distinct, "seq binary, conv_id long, n long, ends_sha256 string, path binary, sizes binary"), "distinct-conversations")

    begin = distinct.select("seq", "conv_id", "n", "path", "sizes").mapInArrow(_beginnings, "seq binary, depth int, key binary, next binary, size long, conv_id long, n long")
    heads = begin.groupBy("key").agg(F.count("*").alias("behind"), *(F.min(c).alias(c) for c in ("depth", "size", "conv_id")), F.sum("n").alias("n_convs"))
    heads = saved(heads.where((F.col("behind") > capacity) | (F.col("depth") == 0)).drop("behind"), "trie-heads")

    # Each conversation waits below the last head on its path; some end right there.
    last = begin.select("seq", "key", "depth", "next").join(heads.select("key", F.col("conv_id").alias("head_conv")), "key")
    last = last.groupBy("seq").agg(F.max(F.struct("depth", "head_conv", "next")).alias("head"))
    placed = saved(distinct.join(last, "seq").select("head.next", "path", "sizes", "seq", "conv_id", "n", "ends_sha256", F.col("head.depth").alias("head_depth"), "head.head_conv"), "containers")
    waiting = placed.where("next IS NOT NULL").repartition("next").sortWithinPartitions("next", "path")
    node = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
    nodes = saved(waiting.mapInArrow(_sweep, f"{node}, heads array<binary>"), "trie-nodes")
    return nodes.select(_NODE).unionByName(_head_nodes(heads, nodes, placed.where("next IS NULL")).select(_NODE))


def _head_nodes(heads: DataFrame, nodes: DataFrame, ended: DataFrame) -> DataFrame:
    """The heads as nodes, from what their containers hold. They are few, as each has more than a
    container's fill of conversations behind it."""
    tops = nodes.where("heads IS NOT NULL").select("heads", "n_leaves", "saved_bytes")
    below = tops.groupBy("heads").agg(F.count("*").alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_bytes").alias("saved"))
    below = saved(below, "trie-containers")
    chains = below.select(F.posexplode("heads").alias("at", "key"), "heads").select("key", F.slice("heads", F.lit(1), F.col("at") + 1).alias("chain")).dropDuplicates(["key"])
    own = saved(heads.join(chains, "key", "left").withColumn("chain", F.coalesce("chain", F.array("key"))), "trie-chains")
    zero = F.lit(0).cast("long")
    parts = below.select("leaves", "saved", F.explode("heads").alias("key")).unionByName(
        own.select(zero.alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), F.explode("chain").alias("key"))
    )
    sums = parts.groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved_bytes"))
    parent = F.try_element_at("chain", F.lit(-2))
    children = below.select(F.element_at("heads", -1).alias("key"), "n").unionByName(own.where("depth > 0").select(parent.alias("key"), F.lit(1).cast("long").alias("n")))
    children = children.groupBy("key").agg(F.sum("n").alias("n_children"))
    ends = ended.select(F.col("seq").alias("key"), "ends_sha256")
    parents = heads.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = own.withColumn("parent", F.when(F.col("depth") > 0, parent)).join(parents, "parent", "left")
    found = found.join(sums, "key").join(children, "key", "left").join(ends, "key", "left")
    return found.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", zero).alias("n_children"),
        F.greatest("leaves", F.lit(1)).alias("n_leaves"),
        "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _keys(path: bytes) -> list[bytes]:
    """The keys of the root and of every beginning of a conversation."""
    keys = [_ROOT]
    for at in range(0, len(path), _WIDTH):
        keys.append(hashlib.blake2b(keys[-1] + path[at : at + _WIDTH], digest_size=_WIDTH).digest())
    return keys


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].to_pylist() for c in columns))


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], at_most: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == at_most:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order to conversations: the digests and text sizes of their turns."""

    def rows():
        for conv, turns in itertools.groupby(_rows(batches, "conv_id", "digest", "size"), itemgetter(0)):
            found = [(digest, size) for _, digest, size in turns if digest is not None]
            path = b"".join(digest for digest, _ in found)
            yield _keys(path)[-1], conv, path, np.array([size for _, size in found], "<i8").tobytes()

    yield from _batches(rows(), ["seq", "conv_id", "path", "sizes"], [pa.binary(), pa.int64(), pa.binary(), pa.binary()])


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of the ascending id lists of equal conversations, so that the ids of a large group
    are put into text by many tasks."""

    def rows():
        seq, ids, first = None, [], None
        for key, conv, path, sizes in _rows(batches, "seq", "conv_id", "path", "sizes"):
            if key != seq or len(ids) == _IDS:
                if ids:
                    yield seq, ids[0], len(ids), ",".join(map(str, ids)).encode(), *first
                seq, ids, first = key, [], (path, sizes)
            ids.append(conv)
        if ids:
            yield seq, ids[0], len(ids), ",".join(map(str, ids)).encode(), *first

    yield from _batches(rows(), ["seq", "conv_id", "n", "ids", "path", "sizes"], [pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()], 64)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all equal conversations, with the digest of their ids."""

    def rows():
        seq = None
        for key, conv, some, ids, path, sizes in _rows(batches, "seq", "conv_id", "n", "ids", "path", "sizes"):
            if key != seq:
                if seq is not None:
                    yield seq, least, n, digest.hexdigest(), *first
                seq, least, n, digest, first = key, conv, 0, hashlib.sha256(), (path, sizes)
            elif n:
                digest.update(b",")
            digest.update(ids)
            n += some
        if seq is not None:
            yield seq, least, n, digest.hexdigest(), *first

    yield from _batches(rows(), ["seq", "conv_id", "n", "ends_sha256", "path", "sizes"], [pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary()])


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for seq, conv, n, path, sizes in _rows(batches, "seq", "conv_id", "n", "path", "sizes"):
            keys = _keys(path)
            for depth, (key, then, size) in enumerate(zip(keys, [*keys[1:], None], [0, *np.frombuffer(sizes, "<i8").tolist()])):
                yield seq, depth, key, then, size, conv, n

    yield from _batches(rows(), ["seq", "depth", "key", "next", "size", "conv_id", "n"], [pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()])


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each container, whose conversations come in the order of their turns. The first
    node of a container also names the heads above it."""
    empty = hashlib.sha256().hexdigest()

    def rows():
        columns = "next", "head_depth", "head_conv", "path", "sizes", "conv_id", "n", "ends_sha256"
        for (_, head, parent_of_top), waiting in itertools.groupby(_rows(batches, *columns), itemgetter(0, 1, 2)):
            nodes: list[list] = []  # conv_id, parent's place, convs, children, leaves, saved, ends, size
            open_: list[int] = []
            before = b""

            def close(depth: int) -> None:
                while len(open_) > depth:
                    node = nodes[open_.pop()]
                    node[4] = node[4] or 1
                    node[5] += (node[2] - 1) * node[7]
                    if open_:
                        up = nodes[open_[-1]]
                        up[0] = min(up[0], node[0])
                        up[2] += node[2]
                        up[3] += 1
                        up[4] += node[4]
                        up[5] += node[5]

            depths = []
            for *_, path, sizes, conv, n, ends in waiting:
                turns = len(path) // _WIDTH
                same = head
                while same < min(turns, len(before) // _WIDTH) and path[same * _WIDTH : (same + 1) * _WIDTH] == before[same * _WIDTH : (same + 1) * _WIDTH]:
                    same += 1
                close(same - head)
                for depth, size in enumerate(np.frombuffer(sizes, "<i8")[same:].tolist(), same + 1):
                    nodes.append([conv, open_[-1] if open_ else -1, 0, 0, 0, 0, empty, size])
                    depths.append(depth)
                    open_.append(len(nodes) - 1)
                nodes[-1][2], nodes[-1][6] = n, ends
                before = path
            close(0)
            heads = _keys(before[: head * _WIDTH])
            for depth, (conv, up, n, children, leaves, kept, ends, _) in zip(depths, nodes):
                yield conv, depth, nodes[up][0] if up >= 0 else parent_of_top, n, children, leaves, kept, ends, heads if up < 0 else None

    yield from _batches(rows(), [*_NODE, "heads"], [*[pa.int64()] * 7, pa.string(), pa.list_(pa.binary())])
