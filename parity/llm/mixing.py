"""Mixing of sources to target weights.

Each source's documents are dealt at random into blocks. A source's target says how many
blocks it gives, whole passes over the source first. A tree of multivariate hypergeometric
draws splits these block quotas among the output shards: each node divides its quotas between
its two halves, so that every shard gets a random share and the shares add up exactly. Each
shard takes its own stretch of every source's permuted blocks and shuffles them locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parity.llm.saved import saved

#: Blocks of all sources together, and documents in a block at least (as far as there are any).
_BLOCKS = 4096
_BLOCK_DOCS = 64


def n_words(text: Column) -> Column:
    """The number of words, runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], budget: float, most: float) -> DataFrame:
    """Add each source's target to a table of one row per source (source, source_size).

    The sources in order of name (null last) get ``weights`` in turn and share ``budget``
    times all sizes. No target exceeds ``most`` times the source's size; what is cut off goes
    to the others by weight: the level at which all shares fit is found from the sources in
    order of the level that fills them.
    """
    in_turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (in_turn % len(weights) + 1).cast("int"))
    by_level = Window.orderBy("full", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(most))
        .withColumn("full", F.col("cap") / F.col("weight"))
        .withColumn("left", budget * F.sum("source_size").over(everything) - F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap"))
        .withColumn("level", F.col("left") / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.min_by(F.when(F.col("full") > F.col("level"), F.col("level")), F.when(F.col("full") > F.col("level"), F.col("full"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "n_docs", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    budget: float = 1.0,
    most: float = 2.0,
    n_shards: int = 64,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Decide how often, and into which output shards, each document goes.

    Returns the rows of ``docs`` with size (words), source_size, target (of its source) and
    shards: one entry for each time the mix takes the document, at most ``most`` rounded up
    (with whole ``most``, at most ``most``). Each source's taken words miss its target by less
    than the smallest document that the last block leaves out. A null source is a source of its
    own; a null or empty text has size 0; equal rows are taken alike; reruns agree. Existing
    columns called like the new ones are replaced.
    """
    new = ["size", "source_size", "target", "shards"]
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    sized = saved(docs.select(F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size"), order.alias("order")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    share = F.ceil(_BLOCKS * F.col("source_size") / F.greatest(F.lit(1), F.sum("source_size").over(Window.partitionBy())))
    per_source = (
        source_targets(sources, weights, budget, most)
        .withColumn("n_blocks", F.greatest(F.lit(1), F.least(share, F.ceil(F.col("n_docs") / _BLOCK_DOCS))).cast("long"))
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    )
    per_source = saved(per_source.drop("n_docs"), "sources")

    def with_block(rows: DataFrame, source: str, order: Column) -> DataFrame:
        named = per_source.withColumnRenamed("source", "__source")
        return rows.join(named, F.col(source).eqNullSafe(F.col("__source")), "left").drop("__source").withColumn("__block", F.pmod(order, F.col("n_blocks")))

    # The last pass takes whole blocks while they fit, then fits documents of one more block.
    blocks = with_block(sized, "source", F.col("order")).groupBy("source", "__block", "passes", "rest").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("__block").rowsBetween(Window.unboundedPreceding, 0))
    blocks = saved(blocks.withColumn("room", F.col("rest") - so_far + F.col("words")), "blocks")
    partial = blocks.where("room > 0 AND room < words").select("source", "__block", "room")
    chosen = saved(_fit_documents(with_block(sized, "source", F.col("order")), partial), "last-block")

    draws = blocks.withColumn("times", F.col("passes") + F.when(F.col("room") > 0, 1).otherwise(0)).where("times > 0")
    draws = draws.select("source", "__block", "passes", (F.col("room") < F.col("words")).alias("fitted"), F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("time"))
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "__block", "time"), "__block", "time")
    draws = draws.withColumn("draw", F.row_number().over(permuted) - 1).withColumn("fitted", F.col("fitted") & (F.col("time") > F.col("passes")))
    draws = saved(draws, "draws")
    placed = draws.join(_shard_draws(draws, n_shards, seed), (draws["source"].eqNullSafe(F.col("of"))) & (draws["draw"] == F.col("nth")))
    shards = placed.groupBy("source", "__block").agg(
        F.sort_array(F.collect_list(F.when(~F.col("fitted"), F.col("shard")))).alias("__whole"), F.max(F.when(F.col("fitted"), F.col("shard"))).alias("__fitted")
    )
    shards = saved(shards, "block-shards").withColumnsRenamed({"source": "__of", "__block": "__of_block"})

    kept = [c for c in docs.columns if c not in new]
    rows = docs.select(*kept, n_words(F.col(text_col)).alias("size"), order.alias("__order"))
    rows = with_block(rows, source_col, F.col("__order"))
    rows = rows.join(shards, F.col(source_col).eqNullSafe(F.col("__of")) & (F.col("__block") == F.col("__of_block")), "left")
    mine = F.col(source_col).eqNullSafe(F.col("__chosen_of")) & (F.col("__order") == F.col("__chosen"))  # sources may share a document
    rows = rows.join(chosen, mine, "left")
    fitted = F.when(F.col("__taken"), F.array("__fitted")).otherwise(F.array().cast("array<int>"))
    none = F.array().cast("array<int>")
    return rows.select(*kept, "size", "source_size", "target", F.concat(F.coalesce("__whole", none), fitted).alias("shards"))


def shuffled_shards(mixed: DataFrame, id_col: str = "doc_id", seed: int = 1) -> DataFrame:
    """One row for each time a document is taken, gathered by shard and in random order there."""
    taken = mixed.select(*[c for c in mixed.columns if c != "shards"], F.posexplode("shards").alias("__copy", "shard"))
    order = F.xxhash64(F.lit(seed), "shard", id_col, "__copy")
    return taken.withColumn("__random", order).repartitionByRange("shard", "__random").sortWithinPartitions("shard", "__random").drop("__random", "__copy")


def _fit_documents(sized: DataFrame, partial: DataFrame) -> DataFrame:
    """Of one block a source, documents in random order as long as they fit into its room."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order")
        room, taken = rows["room"].iloc[0], []
        for size in rows["size"]:
            taken.append(size <= room)
            room -= size * taken[-1]
        return pd.DataFrame({"__chosen_of": rows["source"], "__chosen": rows["order"], "__taken": taken})

    one = partial.withColumnsRenamed({"source": "of", "__block": "of_block"})
    rows = sized.join(one, F.col("source").eqNullSafe(F.col("of")) & (F.col("__block") == F.col("of_block")))
    rows = rows.groupBy("source", "order", "room").agg(F.sum("size").alias("size"))  # equal rows are taken alike
    return rows.groupBy("source").applyInPandas(fit, "__chosen_of string, __chosen long, __taken boolean").where("__taken").distinct()


def _shard_draws(draws: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Which shard gets each source's nth draw. Every shard walks down the tree on its own; a
    node's draws come from a generator seeded by the node, so all walks agree."""
    quotas = draws.groupBy("source").agg(F.count("*").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()  # one row per source
    names, totals = [q["source"] for q in quotas], np.array([q["n"] for q in quotas], np.int64)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, quota = shard_quota(totals, n_shards, int(shard), seed)
                yield pd.DataFrame({"of": names, "first": first, "n": quota, "shard": int(shard)})

    stretches = draws.sparkSession.range(n_shards if quotas else 0).mapInPandas(walk, "of string, first long, n long, shard int").where("n > 0")
    return stretches.select("of", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("nth"))


def shard_quota(totals: np.ndarray, n_shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first draw and the number of draws of one shard, for each source."""
    low, high = 0, n_shards
    first, quota = np.zeros_like(totals), totals.copy()
    while high - low > 1:
        middle = (low + high) // 2
        sample = int(quota.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(quota, sample)
        if shard < middle:
            high, quota = middle, left
        else:
            low, first, quota = middle, first + left, quota - left
    return first, quota
