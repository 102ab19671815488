"""Compression of vectors to short codes, with results that are the same on every machine.

Vectors become whole numbers and are cut into parts; each part is replaced by the index of the
nearest entry of its codebook. Distances come from matrix products: whole numbers are split
into limbs so small that float64 products are exact, and put together again in 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parity.llm.saved import saved

#: Vectors handled at a time.
_ROWS = 8192


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks (part, entry, position) behind them.

    Components become floor(scale * x). Codebooks start as the vectors with the ``entries``
    smallest ids and follow their members' floored mean ``rounds`` times; the first of equally
    near entries counts, and an entry without members stays. The codes have the columns ``row``
    (a struct of all columns but the vector), ``code`` (array<int>, one index a part) and
    ``error`` (squared distance to the entries).

    Left out are vectors that are null, hold null or non-finite components, have another length
    than most, or are so large that an error might not fit 64 bits (from 2^18 at 64 components
    and a scale of 256). A length that ``parts`` doesn't divide is filled up with zeros. Repeated
    rows count as often as they occur. Without vectors there are no codes and no entries.
    """
    fine = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < 1 << 40))  # NaN is greater than any number
    others = F.struct(*(F.col(f"`{c}`") for c in vectors.columns if c != vector_col))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    whole = saved(vectors.where(fine & (F.size(vector_col) > 0)).select(others.alias("row"), whole.alias("x")), "whole-vectors")
    lengths = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else parts
    largest = 1 << ((62 - length.bit_length()) // 2 - 1)
    whole = whole.where((F.size("x") == length) & F.forall("x", lambda v: F.abs(v) < largest))

    first = whole.orderBy(f"row.{id_col}", "x").limit(entries).select("x").collect()
    books = _parts(np.array([r["x"] for r in first], np.int64).reshape(len(first), length), parts)
    for _ in range(rounds if first else 0):
        books = _next_books(whole, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(a, _ROWS) for a in range(0, len(batch), _ROWS)):
                code, error = nearest(_parts(_matrix(some["x"]), parts), books)
                codes = pa.ListArray.from_arrays(pa.array(np.arange(0, code.size + 1, parts), pa.int32()), pa.array(code.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([some["row"], codes, pa.array(error.sum(axis=1))], names=["row", "code", "error"])

    schema = T.StructType([whole.schema["row"], T.StructField("code", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    return whole.mapInArrow(encode, schema), books


def _next_books(whole: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the floored mean of the parts that are nearest to it."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for some in (batch.slice(a, _ROWS) for a in range(0, len(batch), _ROWS)):
                x = _parts(_matrix(some["x"]), parts)
                for p, code in enumerate(nearest(x, books)[0].T):
                    count[p] += np.bincount(code, minlength=entries)
                    member = np.eye(entries, dtype=np.int64)[:, code]
                    total[p] += exact_product(member, x[p])
        place = np.flatnonzero(np.repeat(count.ravel() > 0, width))
        columns = [place, np.repeat(count.ravel(), width)[place], total.ravel()[place]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["place", "n", "total"])

    sums = whole.select("x").mapInArrow(add, "place long, n long, total long").groupBy("place").agg(F.sum("n"), F.sum("total"))
    flat = books.ravel().copy()
    for place, n, total in sums.collect():  # one row for each number in the codebooks
        flat[place] = total // n
    return flat.reshape(books.shape)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _parts(x: np.ndarray, parts: int) -> np.ndarray:
    """Vectors (row, component) as (part, row, position)."""
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % parts)))
    return np.ascontiguousarray(x.reshape(len(x), parts, x.shape[1] // parts).transpose(1, 0, 2))


def nearest(x: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For vectors (part, row, position), the first nearest entry of each part's codebook and the
    squared distance to it, both as (row, part)."""
    codes, errors = [], []
    for part, book in zip(x, books):
        distance = (book * book).sum(axis=1) - 2 * exact_product(part, book.T)
        code = distance.argmin(axis=1)
        codes.append(code)
        errors.append(distance[np.arange(len(code)), code] + (part * part).sum(axis=1))
    return np.stack(codes, axis=1), np.stack(errors, axis=1)


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of 64-bit integers, exact if it fits 64 bits, by float64 products of
    limbs: sums of limb products stay below 2^53."""
    bits = (53 - a.shape[1].bit_length()) // 2
    total = np.zeros((a.shape[0], b.shape[1]), np.int64)
    high = _limbs(b, bits)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(high):
            if bits * (i + j) < 64:  # beyond that nothing is left of it in 64 bits
                total += (x @ y).astype(np.int64) << bits * (i + j)
    return total


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` in limbs of ``bits`` bits, lowest first; the last one has the sign."""
    limbs = []
    while x.size and (x.max() >= 1 << bits or x.min() <= -1 << bits):
        limbs.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*limbs, x.astype(np.float64)]
