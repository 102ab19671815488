"""Similar documents: an exact Jaccard self-join on word shingles by vertical partitioning.

The global order of n-grams is the order of their hashes. Cut into fragments, it splits every
document's set the same way. Two similar documents differ in so few n-grams that some of their
fragments must be equal: those find the candidates. Their overlap is then counted fragment by
fragment and summed for each pair, which ends early once the rest can't make up for what is
missing. Equal sets are one node throughout, and each task returns only links that join groups,
so large groups of copies never turn into pairs. No task holds more than two bounded blocks of a
group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parity.llm.components import Forest, components, linked_to
from parity.llm.encoder import in_chunks
from parity.llm.saved import concluded, discard, grown, saved

_SMALL = 64
#: Fewest and most fragments whose members are counted, and the members that one holds at most on
#: average. With more in each, the counts of unlike sets look alike.
_PARTS, _MOST_PARTS, _PER_PART = 64, 4096, 4
_STRIDE = 4096
#: Bytes of text hashed in one go; a task needs about 15 times as much memory.
_CHUNK_BYTES = 1 << 20
#: In one block: documents that share a fragment, and shingles of a group of candidates (where a
#: document counts as ``_LEAST_SHINGLES`` at least).
_BLOCK_HOLDERS, _BLOCK_SHINGLES, _LEAST_SHINGLES = 16384, 1 << 19, 256
#: Members of a list that all its blocks hold, to link the blocks with each other.
_ANCHORS = 16
_M1, _M2, _M3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_M1_INVERSE = np.uint64(pow(int(_M1), -1, 1 << 64))


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles (distinct runs of ``words`` words; a shorter text
    is one shingle) and component_id, the smallest id reachable over links.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Two
    documents link when their intersection is at least ``percent`` % of their union. Texts that
    are null or without words link with nothing. Rows with the same id are separate documents;
    one without an id can link others but never names a component (alone, its component is null).
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in in_chunks(batch, "text", _CHUNK_BYTES):
                rows = [_described(s, percent) for s in shingle_sets(chunk["text"], words)]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()))]
                yield pa.RecordBatch.from_arrays([chunk["doc_id"], *columns], names=["doc_id", "n", "key", "signs", "counts"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    described = saved(texts.mapInArrow(describe, f"doc_id {id_type}, n long, key binary, signs array<long>, counts binary"), "shingles")
    sets = described.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first_doc"), *[F.first(c).alias(c) for c in ("n", "signs", "counts")])
    profiles = saved(sets.withColumn("node", F.monotonically_increasing_id()), "profiles")
    # What later steps need is small; signs and counts go as soon as candidates are known.
    sizes = saved(described.select("doc_id", "n", "key"), "sizes")
    discard(described)
    sets = saved(profiles.select("node", "n", "key", "first_doc"), "sets")

    # Documents with an equal fragment meet; what their counts by fragment allow makes them candidates.
    signs = profiles.select("node", F.explode("signs").alias("sign"))
    holders = signs.withColumn("total", F.count("*").over(Window.partitionBy("sign"))).where("total > 1")
    holders = saved(holders.select(F.col("sign").alias("list"), "node", F.lit(1).alias("weight"), "total"), "holders")

    def close(placed: DataFrame) -> DataFrame:
        met = placed.join(grown(profiles.select("node", "n", "counts")), "node").select("place", "node", "n", "counts")
        met = met.repartition("place").sortWithinPartitions("place", "n", "node")
        return met.mapInArrow(lambda b: _candidates(b, percent), "a long, b long")

    candidates = concluded(lambda: components(_links(holders, _BLOCK_HOLDERS, close)), "candidates")
    discard(holders)
    discard(profiles)

    # Each group of candidates meets with its whole sets.
    groups = sets.join(grown(candidates), "node").select(F.col("root").alias("list"), "node", F.greatest("n", F.lit(_LEAST_SHINGLES)).alias("weight"))
    totals = groups.groupBy("list").agg(F.sum("weight").alias("total")).where(F.col("total") > _BLOCK_SHINGLES)
    groups = saved(groups.join(F.broadcast(totals), "list", "left").withColumn("total", F.coalesce("total", "weight")), "groups")

    def similar(placed: DataFrame) -> DataFrame:
        named = placed.join(grown(sets.select("node", "key", F.col("first_doc").alias("doc"))), "node")
        met = texts.join(grown(named), F.col("doc_id").eqNullSafe(F.col("doc"))).select("place", "node", "key", "text")
        met = met.repartition("place").sortWithinPartitions("place", "node")
        return met.mapInArrow(lambda b: _linked(b, words, percent), "a long, b long")

    linked = concluded(lambda: components(_links(groups, _BLOCK_SHINGLES, similar)), "linked").withColumnRenamed("root", "first_node")

    nodes = sets.select("node", "key", "first_doc").join(grown(linked), "node", "left").withColumn("first_node", F.coalesce("first_node", "node"))
    names = nodes.groupBy("first_node").agg(F.min("first_doc").alias("component_id"))
    named = nodes.join(grown(names), "first_node").select("key", "component_id")
    found = sizes.select("doc_id", "n", F.when(F.col("n") > 0, F.col("key")).alias("key")).join(grown(named), "key", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _links(members: DataFrame, at_most: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) that connect all members (list, node, weight, total) whose lists hold a chain
    of links between them. ``compare`` finds the links among the nodes of each place.

    Lists that weigh more than ``at_most`` are cut into blocks with some members in common, which
    joins the blocks of a dense group. What is then outside a list's largest tree meets every
    other block, so that no pair of separate trees is left out.
    """
    zero = F.lit(0).cast("long")

    def blocks(total: str) -> Column:
        return F.greatest(F.lit(1), F.ceil(F.col(total) / at_most)).cast("long")

    def every(total: str) -> Column:
        return F.sequence(zero, blocks(total) - 1)

    anchor = F.pmod(F.xxhash64("node", F.lit(1)), F.ceil(F.col("total") / F.col("weight") / _ANCHORS)) == 0
    own = F.when(anchor, every("total")).otherwise(F.array(F.pmod(F.xxhash64("node"), blocks("total"))))
    placed = members.select("list", "node", F.explode(own).alias("block"))
    found = saved(compare(placed.select(F.xxhash64("list", "block").alias("place"), "node")), "block-links")
    long = members.where(F.col("total") > at_most)
    if long.isEmpty():
        return found

    long = saved(long.join(grown(components(found)), "node", "left").withColumn("root", F.coalesce("root", "node")), "long-lists")
    trees = long.groupBy("list", "root").agg(F.sum("weight").alias("tree"))
    lists = trees.groupBy("list").agg(F.max_by("root", F.struct("tree", "root")).alias("main"), F.max("tree").alias("inside"), F.sum("tree").alias("all"))
    lists = lists.where("all > inside").select("list", "main", "inside", (F.col("all") - F.col("inside")).alias("outside"))
    long = long.join(F.broadcast(lists), "list").withColumn("out", F.col("root") != F.col("main"))
    block = F.pmod(F.xxhash64("node"), F.when(F.col("out"), blocks("outside")).otherwise(blocks("inside")))
    long = long.withColumn("block", block)

    def pair(low: Column, high: Column, inside: bool) -> Column:
        return F.xxhash64("list", low, high, F.lit(inside))

    with_inside = F.transform(every("inside"), lambda other: pair(F.col("block"), other, True))
    with_outside = F.transform(every("outside"), lambda other: pair(F.least("block", other), F.greatest("block", other), False))
    from_inside = F.transform(every("outside"), lambda other: pair(other, F.col("block"), True))
    places = F.when(F.col("out"), F.concat(with_inside, with_outside)).otherwise(from_inside)
    return found.union(saved(compare(long.select(F.explode(places).alias("place"), "node")), "block-links"))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[bounds] = True  # words end with their text
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    word = inside[starts] if len(starts) else np.empty(0, bool)
    starts, ends = starts[word], ends[word]
    # A word's hash is a polynomial in its bytes, from running sums over the whole batch.
    lower = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    low, high = _powers(_M1, len(data))
    sums = np.zeros(len(low) * len(high) + 1, np.uint64)
    terms = sums[1:]
    np.multiply.outer(high, low, out=terms.reshape(len(high), len(low)))
    terms[len(data) :] = 0
    terms[: len(data)] *= lower + np.uint8(1)  # no byte of a text is 255
    np.cumsum(terms, out=terms)
    hashes = sums[ends] - sums[starts]
    del sums, terms, lower
    low, high = _powers(_M1_INVERSE, len(data))
    hashes *= low[starts % _STRIDE] * high[starts // _STRIDE]  # makes it the same wherever the word stands
    hashes = _mixed(hashes + (ends - starts).astype(np.uint64) * _M2)
    first = np.searchsorted(starts, bounds)
    for a, b in zip(first[:-1], first[1:]):
        run = min(words, b - a)
        if not run:
            yield np.empty(0, np.uint64)
            continue
        total = np.full(b - a - run + 1, run, np.uint64)
        for k in range(run):
            total = total * _M3 + hashes[a + k : b - run + k + 1]
        yield np.unique(_mixed(total))


def _powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to n of ``base`` as products: of one below ``_STRIDE`` and a multiple of it."""
    low = np.cumprod(np.concatenate([[np.uint64(1)], np.full(_STRIDE, base)]))
    high = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n // _STRIDE, low[-1])]))
    return low[:-1], high


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _M2
    x = (x ^ (x >> np.uint64(29))) * _M1
    return x ^ (x >> np.uint64(32))


def _fragment(x: np.ndarray, n: int) -> np.ndarray:
    return ((x >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)


def _described(x: np.ndarray, percent: int) -> tuple[int, bytes, list[int], bytes]:
    """Size, identity, signs and counts by fragment of one set.

    A similar set differs in at most d = n * (100 - percent) / percent members. Cut into more
    than d + 1 fragments that hold something, at least one fragment is equal in both. Of the
    fragments' hashes the d + 1 smallest are enough, as both sets leave out at most as many
    from the top as must be equal. Sizes double from one grid of fragments to the next; a set
    that a smaller one of the grid below may resemble joins that grid too. Sets under 64
    members use the members themselves as fragments.
    """
    n = len(x)
    if not n:
        return 0, b"", [], b""
    d = n * (100 - percent) // percent
    per_fragment = max(1.0, percent / (4 * (100 - percent))) if percent < 100 else 4
    signs = []
    for grid in {_grid(n), _grid(-(-n * percent // 100))}:
        if grid < 0:
            found = x
        else:
            part = _fragment(x, int((_SMALL << grid) / per_fragment))
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            found = np.add.reduceat(x * _M3, starts)
        signs.append(np.sort(_mixed(found + np.uint64(grid + 2)))[: d + 1])
    parts = _parts(n)
    counts = np.bincount(_fragment(x, parts).astype(np.int64), minlength=parts).astype("<u2")
    return n, hashlib.blake2b(x.tobytes(), digest_size=16).digest(), np.concatenate(signs).view(np.int64).tolist(), counts.tobytes()


def _parts(n: int) -> int:
    """A power of two, so that neighbouring fragments add up to those of a smaller set."""
    return min(_MOST_PARTS, max(_PARTS, 1 << (-(-n // _PER_PART) - 1).bit_length()))


def _grid(n: int) -> int:
    return (n // _SMALL).bit_length() - 1


def by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The runs of rows with the same first column, which the rows are sorted by."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[0].column(0)[0].as_py() != keys[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _may_link(n: np.ndarray, counts: list[bytes], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whether the counts by fragment of set ``i`` and of others, in order of size, allow enough overlap."""
    parts = np.array([len(c) // 2 for c in counts])
    # For each number of fragments, the sets with as many or more, added up to that number.
    first, folded = {}, {}
    for size in np.unique(parts)[::-1].tolist():
        start = int(np.searchsorted(parts, size))
        end = int(np.searchsorted(parts, size, "right"))
        own = np.frombuffer(b"".join(counts[start:end]), "<u2").reshape(-1, size)
        larger = [x.reshape(len(x), size, -1).sum(axis=2, dtype=np.uint16) for x in list(folded.values())[-1:]]
        first[size], folded[size] = start, np.concatenate([own, *larger])

    def may_link(i: int, rest: np.ndarray) -> np.ndarray:
        need = percent * (n[rest] + n[i])
        found = np.minimum(n[rest], n[i]) * (100 + percent) >= need
        shared = np.minimum(parts[rest], parts[i])
        for size in np.unique(shared[found]).tolist():
            some = np.flatnonzero(found & (shared == size))
            table, start = folded[size], first[size]
            most = np.minimum(table[rest[some] - start], table[i - start]).sum(axis=1, dtype=np.int64)
            found[some] = most * (100 + percent) >= need[some]
        return found

    return may_link


def _candidates(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between documents with an equal fragment whose other fragments may overlap enough."""
    forest = Forest()
    for table in by_key(batches):
        node, n = table["node"].to_numpy(), table["n"].to_numpy()
        group = linked_to(len(node), _may_link(n, table["counts"].to_pylist(), percent))
        links = [(a, b) for a, b in zip(node.tolist(), node[group].tolist()) if a != b and forest.join(a, b)]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])


def _linked(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links from each candidate to the first document that links reach in the same place."""

    def read(batches):
        for batch in batches:
            for chunk in in_chunks(batch, "text", _CHUNK_BYTES):
                sets = [x.tobytes() for x in shingle_sets(chunk["text"], words)]
                keys = [hashlib.blake2b(x, digest_size=16).digest() for x in sets]
                mine = pa.array([a == b for a, b in zip(keys, chunk["key"].to_pylist())])  # not a namesake's text
                yield pa.RecordBatch.from_arrays([chunk["place"], chunk["node"], pa.array(sets, pa.large_binary())], names=["place", "node", "set"]).filter(mine)

    for table in by_key(read(batches)):
        node, first = np.unique(table["node"].to_numpy(), return_index=True)
        sets = table["set"].take(pa.array(first)).to_pylist()
        group = linked_sets([np.frombuffer(x, np.uint64) for x in sets], percent)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[group])], names=["a", "b"])


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one it reaches over links of at least ``percent`` % similarity."""
    sizes = np.array([len(x) for x in sets])
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n > 1  # others overlap with nothing
    place = np.cumsum(shared) - 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared[column]], place[column[shared[column]]]
    # A bit for each set and shared member, in the order of hashes; a fragment is a stretch of words.
    step = int(shared.sum()) // 512 + 1
    parts = np.zeros((8, len(sets), step), np.uint64)
    np.bitwise_or.at(parts, (column // 64 // step, row, column // 64 % step), np.uint64(1) << (column % 64).astype(np.uint64))
    del row, column, place, shared
    left = np.array([np.bitwise_count(p).sum(axis=1, dtype=np.int64) for p in parts])
    left = left[::-1].cumsum(axis=0)[::-1] - left  # members in the fragments still to come

    def similar(i: int, rest: np.ndarray) -> np.ndarray:
        need = -(-percent * (sizes[rest] + sizes[i]) // (100 + percent))
        alive = np.flatnonzero(np.minimum(sizes[rest], sizes[i]) >= need)
        overlap = np.zeros(len(alive), np.int64)
        for part, more in zip(parts, left):
            overlap += np.bitwise_count(part[rest[alive]] & part[i]).sum(axis=1, dtype=np.int64)
            can = overlap + np.minimum(more[rest[alive]], more[i]) >= need[alive]
            alive, overlap = alive[can], overlap[can]
        found = np.zeros(len(rest), bool)
        found[alive] = True
        return found

    return linked_to(len(sets), similar)
