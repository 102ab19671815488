"""Packing of documents into training sequences along a space-filling curve.

Each document is a point: its token counts, hashed to a short vector and projected to three
dimensions. A Hilbert curve puts nearby points next to each other, so sequences cut along
the curve hold documents with similar words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parity.llm.encoder import in_chunks, ship_tokenizer, with_end, worker_encoder
from parity.llm.saved import saved

_BUCKETS = 256
_DIMENSIONS = 3
_BITS = 16
#: Bytes of text encoded and placed in one go.
_CHUNK_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut the corpus, laid out along the curve, into sequences of ``length`` ids.

    Returns one row per piece: doc_id, start (the document's ids before the piece), length,
    doc_tokens (with the end id), sequence_id, offset (in the sequence, without gaps) and ids
    (little-endian unsigned 32-bit). Only the very last sequence can be shorter and need
    padding. A null or empty text is a document of the end id alone; repeated ids stay
    separate documents; an empty table gives no pieces. Only the id and text columns are read.
    """
    shipped = ship_tokenizer(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shipped)
        wide = max(encoder.largest_id, end_id) >= 1 << 16
        for batch in batches:
            for chunk in in_chunks(batch, "text", _CHUNK_BYTES):
                ids, bounds = with_end(*encoder.encode(chunk["text"]), end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        chunk["row"],
                        chunk["doc_id"],
                        pa.array(hilbert_keys(_points(ids, bounds), _BITS)),
                        pa.array(np.diff(bounds)),
                        _binaries(ids.astype("<u4" if wide else "<u2"), bounds),
                    ],
                    names=["row", "doc_id", "curve", "doc_tokens", "ids"],
                )

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    encoded = saved(texts.mapInArrow(encode, f"row long, doc_id {id_type}, curve long, doc_tokens long, ids binary"), "encoded")

    # Places along the curve: running sums inside each range of the curve, then range bases.
    ordered = encoded.select("row", "curve", "doc_tokens").repartitionByRange("curve", "row").sortWithinPartitions("curve", "row")
    local = saved(ordered.mapInArrow(_running_sums, "row long, part int, before long, doc_tokens long"), "curve-order")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    bases = local.groupBy("part").agg(F.sum("doc_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    places = local.join(F.broadcast(bases), "part").select("row", (F.col("base") + F.col("before")).alias("place"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield _pieces(batch, length)

    return encoded.join(places, "row").select("doc_id", "place", "doc_tokens", "ids").mapInArrow(
        cut, f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def _running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        sizes = batch["doc_tokens"].to_numpy()
        before = total + np.cumsum(sizes) - sizes
        total += int(sizes.sum())
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(np.full(len(sizes), part, np.int32)), pa.array(before), batch["doc_tokens"]], names=["row", "part", "before", "doc_tokens"]
        )


def _pieces(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Cut each document where its ids cross from one sequence to the next."""
    place, size = batch["place"].to_numpy(), batch["doc_tokens"].to_numpy()
    first = place // length
    counts = (place + size - 1) // length - first + 1
    doc = np.repeat(np.arange(len(size)), counts)
    sequence = first[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.maximum(place[doc], sequence * length)
    sizes = np.minimum(place[doc] + size[doc], (sequence + 1) * length) - begin
    data = b"".join(batch["ids"].to_pylist())
    ids = np.frombuffer(data, f"<u{len(data) // int(size.sum())}").astype("<u4")
    # Pieces follow one another in the same order as the ids do.
    return pa.RecordBatch.from_arrays(
        [
            batch["doc_id"].take(pa.array(doc)),
            pa.array(begin - place[doc]),
            pa.array(sizes),
            pa.array(size[doc]),
            pa.array(sequence),
            pa.array(begin - sequence * length),
            _binaries(ids, np.concatenate([[0], np.cumsum(sizes)])),
        ],
        names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
    )


def _binaries(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    ends = pa.py_buffer((bounds * ids.itemsize).astype(np.int64).tobytes())
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, ends, pa.py_buffer(ids.tobytes())]).cast(pa.binary())


def _points(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each document as a cell of the curve's grid, one column per dimension."""
    n = len(bounds) - 1
    bucket = np.repeat(np.arange(n) * _BUCKETS, np.diff(bounds))
    bucket += (ids * np.uint32(2654435761)) >> np.uint32(24)
    vectors = np.log1p(np.bincount(bucket, minlength=n * _BUCKETS).reshape(n, _BUCKETS))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    directions = np.random.default_rng(7).standard_normal((_BUCKETS, _DIMENSIONS))
    spread = 1 / (1 + np.exp(-1.7 * vectors @ directions))  # about even over 0 to 1
    return np.minimum((spread * (1 << _BITS)).astype(np.int64), (1 << _BITS) - 1)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of grid cells (rows of ``cells``), after J. Skilling,
    "Programming the Hilbert curve" (2004): undo the curve's reflections and rotations from
    the highest bit down, Gray-decode, then interleave the bits."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for shift in range(bits - 1, 0, -1):
        low = (1 << shift) - 1
        for i in range(n):
            inverted = (x[i] >> shift & 1).astype(bool)
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(inverted, x[0] ^ low, x[0] ^ swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        flips ^= np.where(x[n - 1] >> shift & 1, (1 << shift) - 1, 0)
    x ^= flips
    keys = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> shift & 1)
    return keys
