"""Token ids as flat binary files that training jobs memory-map.

A corpus becomes one file set per partition, in ascending order of document id:

* ``<name>.ids``      little-endian unsigned integers, 16 bits if the vocabulary allows, else 32
* ``<name>.offsets``  unsigned 64-bit: where each document's ids begin in ``.ids``, and their end
* ``<name>.docs``     signed 64-bit document ids (the smallest value stands for null)

The manifest lists the file sets with each one's base, the number of ids in all file sets
before it (a prefix sum), so a document's place in the corpus is its base plus its offset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parity.llm.encoder import in_chunks, ship_tokenizer, with_end, worker_encoder
from parity.llm.saved import run_folder, saved

_NULL_ID = np.iinfo(np.int64).min
_MANIFEST = "part int, name string, width int, n_docs long, n_tokens long"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text, append ``end_id`` to each document and write the file sets.

    ``folder`` must be reachable by all executors. Returns the manifest (part, name, width in
    bytes, n_docs, n_tokens, base). A null or empty text is a document of the end id alone;
    rows with the same id (or none) stay separate documents, ordered by text; an empty table
    writes no files. A repeated task writes files under new names, and only those of the
    attempt that Spark commits appear in the manifest.
    """
    shipped = ship_tokenizer(docs.sparkSession, tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shipped)
        width = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
        store, at = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        n_docs = n_tokens = 0
        files: dict[str, pa.NativeFile] = {}
        for batch in batches:
            for chunk in in_chunks(batch, "text"):
                if not files:
                    store.create_dir(at, recursive=True)
                    files = {k: store.open_output_stream(f"{at}/{name}.{k}") for k in ("ids", "offsets", "docs")}
                    files["offsets"].write(np.zeros(1, "<u8").tobytes())
                ids, bounds = with_end(*encoder.encode(chunk["text"]), end_id)
                files["ids"].write(ids.astype(f"<u{width}").tobytes())
                files["offsets"].write((bounds[1:] + n_tokens).astype("<u8").tobytes())
                files["docs"].write(pc.fill_null(chunk["id"], _NULL_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                n_docs += len(chunk)
                n_tokens += len(ids)
        for f in files.values():
            f.close()
        if n_docs:
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "name": [name], "width": pa.array([width], pa.int32()), "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    order = ["id", F.xxhash64("text")]  # the hash spreads rows that share one id
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    manifest = saved(texts.repartitionByRange(*order).sortWithinPartitions("id", "text").mapInArrow(write, _MANIFEST), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file set
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """The documents of a manifest: doc_id, start (ids of all documents before it), n_tokens
    and ids (little-endian unsigned 32-bit), read from the memory-mapped files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = not ("://" in folder or folder.startswith("file:"))
        store, at = (fs.LocalFileSystem(), folder) if local else fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                load = _loader(store, f"{at}/{row['name']}")
                offsets, docs = load("offsets", "<u8").astype(np.int64), load("docs", "<i8")
                ids = load("ids", f"<u{row['width']}")
                cuts = np.searchsorted(offsets, np.arange(0, offsets[-1], 1 << 21))
                for a, b in zip(cuts, [*cuts[1:], len(docs)]):  # about two million ids at once
                    if b > a:
                        some = ids[offsets[a] : offsets[b]].astype("<u4")
                        ends = 4 * (offsets[a : b + 1] - offsets[a])
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(docs[a:b], mask=docs[a:b] == _NULL_ID),
                                pa.array(offsets[a:b] + row["base"]),
                                pa.array(np.diff(offsets[a : b + 1])),
                                pa.Array.from_buffers(pa.large_binary(), b - a, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(some.tobytes())]).cast(pa.binary()),
                            ],
                            names=["doc_id", "start", "n_tokens", "ids"],
                        )

    return manifest.repartition(max(1, manifest.count()), "part").mapInArrow(read, _DOCUMENTS)


def _loader(store: fs.FileSystem, path: str):
    """Reads one file of a set as an array: memory-mapped on a mounted folder, else fetched."""

    def load(kind: str, dtype: str) -> np.ndarray:
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(f"{path}.{kind}", dtype, "r")
        with store.open_input_file(f"{path}.{kind}") as f:
            return np.frombuffer(f.read(), dtype)

    return load


def token_folder(spark: SparkSession) -> str:
    """A new folder for token files that all executors share."""
    return run_folder(spark, "tokens")
