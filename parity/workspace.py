"""Shared folders for job outputs and lineage cuts.

Jobs that must leave tables behind (targets, rejects, findings, stream sinks and
stream checkpoints) write them under one shared folder. On a cluster that folder
is the one named by ``spark.checkpoint.dir`` (every executor can reach it). Only
a local session without that setting gets a fresh private folder, as in tests.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_SUBDIR = "parity-output"


def shared_root(spark: SparkSession) -> str:
    """The shared folder of this session: ``spark.checkpoint.dir`` when the cluster names
    one, else the folder given to ``setCheckpointDir``; a local session without either
    gets a fresh private folder. The folder is stable across sessions, so streaming
    checkpoints and landed tables under it let a restarted job resume."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds one folder per context below the folder it was given.
        return posixpath.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
        )
    base = tempfile.mkdtemp(prefix="parity-")
    sc.setCheckpointDir(base)
    return base


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, e.g. ``output_path(spark, "copy", "stock_item")``."""
    return os.path.join(shared_root(spark), _OUTPUT_SUBDIR, *parts)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder and read back, for steps that read it several
    times and must see the same rows in the same places each time."""
    path = output_path(df.sparkSession, name, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def data_tag(data_dir: str) -> str:
    """A short stable name for a data folder, so jobs over different folders keep their
    outputs apart and a rerun over the same folder replaces its own outputs."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder of a job over ``data_dir`` under the shared folder."""
    return output_path(spark, data_tag(data_dir), *parts)
