"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least `percent` hundredths; documents that are linked directly
or through others form one component.

*Tensored banding.*  An ordinary index with T tables of K minhashes needs T*K
minhashes a document.  Here two collections of `bands` short groups are made,
and every pair (one group of each collection) keys a table: `bands` squared
tables from 2 * bands * `rows` minhashes, about a square root of the usual work.

*Leaders.*  Texts with the same shingle set are one vertex.  In each shared
bucket every vertex is compared, on full shingle sets, with the bucket's leader:
the vertex with the most bucket-mates over all tables, which is the most central
text of a group of copies.  This joins large groups in linear time.

*The others.*  Texts that share a bucket but no component may still be linked to
each other, as two copies among many texts with one long passage in common.
Their shingles are put in order, rarest first.  Of two sets that need `o` common
shingles to be similar enough, the first `size - o + 1` of each must then share
one.  So only texts that share such a shingle are compared, and every pair of
them is, unless it is in one component by then.  A common passage comes last in
the order and brings no texts together that it does not make similar.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditwh.llm.key_filter import split_by_keys
from creditwh.llm.shingles import mixed, word_shingles
from creditwh.operators.graph import connected_components
from creditwh.sources.warehouse import stored

#: Members of a list that are compared with all others in the first round; each
#: later round takes `FASTER` times as many.
FIRST, FASTER = 4, 8
#: Ratio of the largest to the smallest set of one size class.
CLASS = 1.025


def _group_hashes(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """MinHash group values, one row for each of the two collections."""
    collections, bands, rows = factors.shape
    least = np.full(factors.size, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1 << 14):
        block = shingles[None, start : start + (1 << 14)]
        np.minimum(least, (factors.reshape(-1, 1) * block).min(axis=1), out=least)
    value = np.zeros((collections, bands), np.uint64)
    for column in np.moveaxis(least.reshape(factors.shape), 2, 0):
        value = mixed(value + column)
    return value.view(np.int64)


def _sketches(docs: DataFrame, width: int, bands: int, rows: int, seed: int) -> DataFrame:
    """(doc_id, n_shingles, digest of the shingle set, first, second)."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 2**63, (2, bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = word_shingles(text, width)
                if len(found):
                    digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                    out.append((doc_id, len(found), digest, *_group_hashes(found, factors)))
                else:
                    out.append((doc_id, 0, None, None, None))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "digest", "first", "second"])

    return docs.select("doc_id", "text").mapInPandas(
        sketch,
        "doc_id long, n_shingles long, digest binary, first array<long>, second array<long>",
    )


def _shingle_sets(docs: DataFrame, vertices: DataFrame, width: int) -> DataFrame:
    """(vertex, shingles) of the given vertices, from the whole texts."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for vertex, digest, text in zip(batch["vertex"], batch["digest"], batch["text"]):
                found = word_shingles(text, width)
                if hashlib.blake2b(found.tobytes(), digest_size=16).digest() == bytes(digest):
                    out.append((vertex, found.view(np.int64)))
            yield pd.DataFrame(out, columns=["vertex", "shingles"])

    vertices = vertices.select("doc_id", "vertex", "digest")
    texts, _ = split_by_keys(docs.select("doc_id", "text"), vertices, "doc_id")
    texts = texts.join(vertices, "doc_id")
    return texts.select("vertex", "digest", "text").mapInPandas(sets, "vertex long, shingles array<long>")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough on their full shingle sets."""
    common = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - common
    return (
        pairs.join(sets.toDF("a", "of_a"), "a")
        .join(sets.toDF("b", "of_b"), "b")
        .filter(100 * common >= percent * either)
        .select("a", "b")
    )


def _labelled(entries: DataFrame, components: DataFrame) -> DataFrame:
    """`entries` with the component of their vertex, which is itself without a link."""
    return entries.join(components, "vertex", "left").withColumn("component", F.coalesce("component", "vertex"))


def _prefix_lists(sets: DataFrame, percent: int) -> DataFrame:
    """(key, vertex, own, other, size of the key's list), so that any two of `sets` that are
    similar enough share a key, with `own` and `other` exchanged.  Keys name a shingle and the size classes of both
    sets, because the number of shingles needed in common depends on both sizes."""
    each = sets.select("vertex", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    ordered = (
        each.join(common, "shingle")
        .groupBy("vertex", "n")
        .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("shared"))
    )

    def size_class(size: str) -> str:
        return f"int(floor(ln({size}) / ln({CLASS}D)))"

    lists = (
        ordered.withColumn("own", F.expr(size_class("n")))
        .withColumn("other", F.explode(F.expr(
            f"sequence({size_class(f'({percent} * n + 99) div 100')}, {size_class(f'100 * n div {percent}')})"
        )))
        .withColumn("needed", F.expr(
            f"int(ceil({percent} * (n + floor(power({CLASS}D, other))) / {100 + percent}))"
        ))
        .withColumn("shared", F.expr("slice(shared, 1, greatest(0, size(shared) - needed + 1))"))
        .select("vertex", "own", "other", F.explode("shared.shingle").alias("shingle"))
        .select(F.expr("xxhash64(least(own, other), greatest(own, other), shingle)").alias("key"), "vertex", "own", "other")
    )
    lists = stored(lists)
    sizes = lists.groupBy("key").agg(
        F.count(F.lit(1)).alias("size"), F.expr("min(own) < max(own) OR bool_or(own = other)").alias("both")
    )
    return stored(lists.join(sizes.filter("size > 1 AND both").drop("both"), "key"))


def _with_all_links(components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """`components` joined by every link between two of `sets`."""
    lists = _prefix_lists(sets, percent)
    start, end = 0, FIRST
    while True:
        labelled = _labelled(lists.filter(F.col("size") > start), components)
        unsettled = (
            labelled.groupBy("key")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"))
            .filter("low < high")
        )
        members = stored(
            labelled.join(unsettled.select("key"), "key")
            .withColumn("place", F.expr("pmod(xxhash64(key, vertex), size)"))
            .filter(F.col("place") >= start)
        )
        if members.isEmpty():
            return components
        one, other = members.filter(F.col("place") < end).alias("one"), members.alias("other")
        pairs = one.join(other, F.expr(
            "one.key = other.key AND one.own = other.other AND one.other = other.own AND one.component != other.component "
            "AND (one.place < other.place OR one.place = other.place AND one.vertex < other.vertex)"
        )).select(F.expr("least(one.vertex, other.vertex)").alias("a"), F.expr("greatest(one.vertex, other.vertex)").alias("b"))
        found = stored(_links(pairs.distinct(), sets, percent))
        if not found.isEmpty():
            components = stored(connected_components(components.unionAll(found)).toDF("vertex", "component"))
        start, end = end, FASTER * end


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    bands: int = 8,
    rows: int = 3,
    seed: int = 1,
) -> DataFrame:
    """One row per row of `docs` (doc_id, text; other columns are ignored):
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links,
    its own included) and kept (whether it is that document).

    A text with fewer than `width` words is one shingle.  NULL, empty and blank
    texts have no shingles and no links.  Rows that repeat a doc_id are compared
    by their own texts; rows without a doc_id are left out.  An empty input gives
    an empty result.

    With the default 64 tables of 6 minhashes, a pair of similarity 0.85 shares
    no table with a probability of 0.1 %, one of 0.8 with 0.6 %.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    sketches = stored(
        _sketches(docs, width, bands, rows, seed).withColumn("row", F.monotonically_increasing_id())
    )
    same_set = sketches.filter("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("vertex"))
    members = stored(sketches.drop("first", "second").join(same_set, "digest", "left"))
    vertices = sketches.join(same_set.select("vertex"), F.col("row") == F.col("vertex")).drop("row")

    tables = F.explode(F.sequence(F.lit(0), F.lit(bands**2 - 1)))
    entries = vertices.select("vertex", "first", "second", tables.alias("pair")).select(
        "vertex", "pair", F.expr(f"xxhash64(pair, first[pair div {bands}], second[pair % {bands}])").alias("key")
    )
    shared = stored(entries.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"))
    entries, _ = split_by_keys(entries, shared, "key")
    entries = stored(entries.join(shared, "key"))
    centrality = entries.groupBy("vertex").agg(F.sum("size").alias("mates"))
    candidates = stored(vertices.join(centrality, "vertex"))
    sets = stored(_shingle_sets(docs, candidates, width))

    entries = entries.join(candidates.select("vertex", "mates"), "vertex")
    leaders = entries.groupBy("key").agg(F.max(F.struct("mates", "vertex")).getField("vertex").alias("leader"))
    others = stored(entries.join(leaders, "key").filter("vertex != leader").select("key", "vertex", "leader"))
    pairs = others.select(F.least("vertex", "leader").alias("a"), F.greatest("vertex", "leader").alias("b")).distinct()
    components = stored(connected_components(_links(pairs, sets, percent)).toDF("vertex", "component"))
    unsettled = (
        _labelled(others, components)
        .groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("low < high")
    )
    open_vertices = others.join(unsettled, "key", "left_semi").select("vertex").distinct()
    components = _with_all_links(components, stored(sets.join(open_vertices, "vertex", "left_semi")), percent)

    labelled = members.join(components, "vertex", "left").withColumn(
        "component", F.coalesce("component", "vertex", "row")
    )
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component").select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that `near_duplicates` keeps, one for each component,
    with their columns as they are.  Of rows that repeat a kept doc_id, one stays."""
    rows = near_duplicates(docs, **options).groupBy("doc_id")
    marked = stored(
        rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("kept").alias("kept")).filter("kept = 0 OR rows > 1")
    )
    docs = docs.filter(docs["doc_id"].isNotNull())
    perhaps, once = split_by_keys(docs, marked, "doc_id")
    once = once.unionAll(perhaps.join(marked, "doc_id", "left_anti").select(*perhaps.columns))
    repeated = marked.filter("kept > 0")
    if repeated.isEmpty():
        return once
    repeated = perhaps.join(repeated, "doc_id", "left_semi").select(*perhaps.columns)
    return once.unionAll(repeated.dropDuplicates(["doc_id"]))
