"""Mixing sources to target weights with exact block quotas.

*Targets.*  Each source may give up to `repeats` times its words.  The wanted
total is shared by weight; what a source cannot give is shared again by weight
among the others.

*Blocks.*  A source's documents are dealt into blocks of about `BLOCK` documents
and the blocks are put in a random order.  Whole passes over all blocks are
drawn first, then blocks in that order until one does not fit; of that one the
longest documents that still fit are taken.  What is then still owed comes from
the following blocks in the same way, without the documents that are too long for
it, until the target is reached or no document fits.

*Shards.*  The number of blocks that each source owes is split between the two
halves of the output shards by a multivariate hypergeometric draw, and so on
down to single shards.  Every shard so gets its exact quota of each source, in
the proportions of a random deal, and the shards draw disjoint runs of the
permuted blocks.  Rows are then shuffled within each shard only.  The draw is made
for groups of sources first and then within each group by a task of its own, so
there may be any number of sources.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditwh.sources.warehouse import stored

#: Documents of a block on average.
BLOCK = 1024
#: Groups of sources whose blocks are dealt by one task each.
GROUPS = 64
#: Output shards at least, and words of a shard on average if there are more.
SHARDS, SHARD_WORDS = 64, 1 << 26


def targets(sources: DataFrame, total: float, repeats: int) -> DataFrame:
    """`sources` (source_size, weight and others) with their target: shares of `total` by
    weight, none above `repeats` times its size.

    All sources below their limit get the same number of words per weight.  That level
    rises while more sources reach their limits, which takes a few passes."""
    limit = F.col("source_size") * float(repeats)
    level, full, known = 0.0, None, -1
    while full != known:
        known = full
        reached = limit <= F.col("weight") * level
        full, given, weight = sources.agg(
            F.count_if(reached),
            F.coalesce(F.sum(F.when(reached, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~reached, F.col("weight"))), F.lit(0.0)),
        ).first()
        if not weight:
            return sources.withColumn("target", limit)
        level = max(level, (total - given) / weight)
    return sources.withColumn("target", F.least(limit, F.col("weight") * level))


def _split(
    owed: np.ndarray, draws: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, sources, blocks of each) for shards that draw `draws` of the `owed` blocks."""
    waiting = [(0, len(draws), np.flatnonzero(owed), owed[owed > 0])]
    before = np.concatenate([[0], np.cumsum(draws)])
    while waiting:
        start, end, sources, left = waiting.pop()
        if not len(sources):
            continue
        if end - start == 1:
            yield start, sources, left
            continue
        middle = (start + end) // 2
        drawn = rng.multivariate_hypergeometric(left, before[middle] - before[start], method="marginals")
        for part in ((start, middle, drawn), (middle, end, left - drawn)):
            waiting.append((*part[:2], sources[part[2] > 0], part[2][part[2] > 0]))


def shard_quotas(owed: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks that each shard (row) draws from each source (column)."""
    quotas = np.zeros((shards, len(owed)), np.int64)
    draws = np.diff(int(owed.sum()) * np.arange(shards + 1) // shards)
    for shard, sources, blocks in _split(owed, draws, rng):
        quotas[shard, sources] = blocks
    return quotas


def _dealt_runs(owed: DataFrame, shards: int, seed: int) -> DataFrame:
    """(source_key, place, shard) of every block that the sources owe, where `place` counts
    a source's blocks from 0."""
    grouped = owed.withColumn("group", F.pmod(F.xxhash64("source_key"), F.lit(GROUPS)).cast("int"))
    totals = np.zeros(GROUPS, np.int64)
    for group, blocks in grouped.groupBy("group").agg(F.sum("owed")).collect():
        totals[group] = blocks

    def deal(sources: pd.DataFrame) -> pd.DataFrame:
        group = int(sources["group"].iloc[0])
        sources = sources.sort_values("source_key", ignore_index=True)
        # Every task repeats the draw between the groups, with the same seed.
        draws = shard_quotas(totals, shards, np.random.default_rng(seed))[:, group]
        parts = list(_split(sources["owed"].to_numpy(np.int64), draws, np.random.default_rng([seed, group])))
        runs = pd.DataFrame(
            {
                "source": np.concatenate([found for _, found, _ in parts]),
                "shard": np.repeat([shard for shard, _, _ in parts], [len(found) for _, found, _ in parts]),
                "blocks": np.concatenate([blocks for _, _, blocks in parts]),
            }
        ).sort_values(["source", "shard"])
        runs["start"] = runs.groupby("source")["blocks"].cumsum() - runs["blocks"]
        runs["source_key"] = sources["source_key"].to_numpy()[runs["source"]]
        return runs[["source_key", "shard", "start", "blocks"]]

    runs = grouped.groupBy("group").applyInPandas(deal, "source_key string, shard int, start long, blocks long")
    return runs.select("source_key", "shard", F.expr("explode(sequence(start, start + blocks - 1))").alias("place"))


def _last_block(group: pd.DataFrame) -> pd.DataFrame:
    """The documents that fill what a source still owes, longest first."""
    group = group.sort_values(["size", "doc_id"], ascending=[False, True])
    room, chosen = group["room"].iloc[0], []
    for size in group["size"]:
        chosen.append(size <= room)
        room -= size if size <= room else 0
    return group.loc[chosen, ["doc_id", "source_key", "size"]]


def _filled(dealt: DataFrame, blocks: DataFrame, owed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(blocks that give what is `owed` beyond whole passes, documents chosen from
    the partly drawn ones).  `owed` has each source_key, its owed words and the place of
    the last block that was looked at.  Of a block with `most`, longer documents are left out."""
    spark = dealt.sparkSession
    docs = dealt.select("source_key", "doc_id", "size", "block").join(blocks.drop("passes"), ["source_key", "block"])
    drawn = spark.createDataFrame([], "source_key string, block long, partial boolean, most double")
    chosen = spark.createDataFrame([], "source_key string, doc_id long")
    upto = Window.partitionBy("source_key").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    while not (owed := stored(owed.filter("owed >= 1"))).isEmpty():
        fitting = docs.join(owed, "source_key").filter("place > last AND size <= owed")
        part = stored(
            fitting.groupBy("source_key", "block", "place", "longest", "owed", "last")
            .agg(F.sum("size").alias("words"))
            .filter("words > 0 OR last < 0")
            .withColumn("room", F.col("owed") - F.sum("words").over(upto) + F.col("words"))
            .filter("room > 0")
            .withColumn("partial", F.col("room") < F.col("words"))
            .withColumn("most", F.expr("CASE WHEN longest > owed THEN owed END"))
        )
        split = part.filter("partial").select("source_key", "block", "place", "room")
        picked = stored(
            fitting.select("source_key", "doc_id", "size", "block")
            .join(split, ["source_key", "block"])
            .groupBy("source_key")
            .applyInPandas(_last_block, "doc_id long, source_key string, size long")
        )
        drawn = drawn.unionByName(part.select(*drawn.columns))
        chosen = chosen.unionByName(picked.select(*chosen.columns))
        taken = picked.groupBy("source_key").agg(F.sum("size").alias("taken"))
        left = F.col("room") - F.coalesce("taken", F.lit(0))
        owed = split.join(taken, "source_key", "left").select("source_key", left.alias("owed"), F.col("place").alias("last"))
    return drawn, chosen


def _recipe(sized: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Per source: its size, target, whole passes, the rest beyond them and its number of blocks."""
    in_part = (1 << 33) - 1  # the lower bits of an increasing id count the rows of a partition
    sources = stored(
        sized.groupBy("source", "source_key")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        .orderBy(F.col("source").asc_nulls_last())
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit(in_part)).alias("row"))
    )
    parts = sources.groupBy("part").count()
    earlier = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    turn = ((F.col("earlier") + F.col("row")) % len(weights) + 1).cast("int")
    weighted = sources.join(parts.select("part", earlier.alias("earlier")), "part").withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(weight)) for weight in weights]), turn)
    )
    words = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    return stored(
        targets(weighted, min(share, repeats) * words, repeats)
        .withColumn("passes", F.expr("IF(source_size > 0, CAST(floor(target / source_size + 1e-9D) AS INT), 0)"))
        .withColumn("rest", F.expr("greatest(0D, target - passes * source_size)"))
        .select("source_key", "source_size", "target", "passes", "rest", F.expr(f"1 + documents div {BLOCK}").alias("blocks"))
    )


def _dealt(rows: DataFrame, recipe: DataFrame, seed: int) -> DataFrame:
    """`rows` (doc_id, source_key and others) with their source's recipe and their block."""
    return rows.join(recipe, "source_key").withColumn(
        "block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), "blocks")
    )


def _placed(dealt: DataFrame, drawn: DataFrame, chosen: DataFrame, size: Column) -> DataFrame:
    """`dealt` rows with `shards`, the output shard of each of their copies.  `size`,
    the words of a row, is worked out only in blocks with documents that are too long."""
    placed = dealt.join(drawn, ["source_key", "block"], "left").join(chosen, ["source_key", "doc_id"], "left")
    left_out = F.when(F.col("partial"), F.col("chosen").isNull()).when(F.col("most").isNotNull(), size > F.col("most"))
    copies = (
        F.when(F.col("shards").isNull(), F.array().cast("array<int>"))
        .when(left_out, F.expr("slice(shards, 1, passes)"))
        .otherwise(F.col("shards"))
    )
    return placed.withColumn("shards", copies)


def _words(text: str) -> Column:
    """The number of words of a text column."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _source_key() -> Column:
    """The source as a join key that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _draw(
    docs: DataFrame, weights: Sequence[float], share: float, repeats: int, shards: int | None, seed: int
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(sized documents, recipe of each source, drawn blocks, documents chosen from
    the partly drawn blocks).  Blocks are about a thousandth of the documents, so
    they usually reach the texts by broadcast, when Spark finds them small enough."""
    sized = stored(
        docs.filter("doc_id IS NOT NULL").select(
            "doc_id",
            "source",
            _source_key(),
            _words("text").alias("size"),
        )
    )
    recipe = _recipe(sized, weights, share, repeats)
    dealt = _dealt(sized, recipe, seed)
    order = Window.partitionBy("source_key").orderBy(F.xxhash64(F.lit(seed + 1), "block"), "block")
    blocks = stored(
        dealt.groupBy("source_key", "block", "passes")
        .agg(F.max("size").alias("longest"))
        .withColumn("place", F.row_number().over(order) - 1)
    )
    owed = recipe.select("source_key", F.col("rest").alias("owed"), F.lit(-1).alias("last"))
    beyond, chosen = _filled(dealt, blocks, owed)
    chosen = chosen.distinct().withColumn("chosen", F.lit(True))
    blocks = stored(
        blocks.join(beyond, ["source_key", "block"], "left")
        .withColumn("more", F.col("partial").isNotNull().cast("int"))
        .filter("passes > 0 OR more > 0")
        .withColumn("before", F.sum("more").over(Window.partitionBy("source_key").orderBy("place")) - F.col("more"))
    )
    held = stored(
        blocks.groupBy("source_key").agg(
            F.sum(F.col("passes") + F.col("more")).alias("owed"), F.count(F.lit(1)).alias("held")
        )
    )
    if shards is None:
        words = recipe.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
        shards = max(SHARDS, int(words) // SHARD_WORDS)
    copies = (
        blocks.join(held, "source_key")
        .withColumn("copy", F.expr("explode(sequence(1, passes + more))"))
        .withColumn("place", F.expr("(copy - 1) * held + IF(copy > passes, before, place)"))
    )
    drawn = (
        copies.join(_dealt_runs(held, shards, seed), ["source_key", "place"])
        .groupBy("source_key", "block", "partial", "most")
        .agg(F.expr("transform(array_sort(collect_list(struct(copy, shard))), c -> c.shard)").alias("shards"))
    )
    return sized, recipe, stored(drawn), stored(chosen)


def plan_mixture(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    shards: int | None = None,
    seed: int = 1,
) -> DataFrame:
    """One row per row of `docs` (doc_id, text, source; other columns are
    ignored): doc_id, source, size (its words), source_size, target (of its
    source), shards (the output shard of each copy that the mix takes) and taken
    (its words times its copies).

    Sources in code-point order, NULL last, take the weights in turn.  Together
    they give `share` times all words.  NULL and empty texts have no words; they
    follow their block.  Rows that repeat a doc_id are counted one by one; rows
    without one are left out.  An empty input gives an empty result.  Reruns give the same plan.
    Where `shards` is not given, their number grows with the mix.
    """
    sized, recipe, drawn, chosen = _draw(docs, weights, share, repeats, shards, seed)
    return _placed(_dealt(sized, recipe, seed), drawn, chosen, F.col("size")).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "shards",
        (F.col("size") * F.size("shards")).alias("taken"),
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
    shards: int | None = None,
    seed: int = 1,
) -> DataFrame:
    """The rows of `docs` as often as `plan_mixture` takes them, each shard in one
    partition and in random order; the columns stay as they are."""
    _, recipe, drawn, chosen = _draw(docs, weights, share, repeats, shards, seed)
    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", _source_key(), F.struct("*").alias("row"))
    copies = _placed(_dealt(rows, recipe, seed), drawn, chosen, _words("row.text")).select(
        "row", "doc_id", F.posexplode("shards").alias("copy", "shard")
    )
    return (
        copies.repartition("shard")
        .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "doc_id", "copy"))
        .select("row.*")
    )
