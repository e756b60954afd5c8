"""The trie of all conversation prefixes: which openings are shared, and by how many.

A node stands for a distinct sequence of first turns (role, text).  Turns become
fixed-size ids, and a conversation becomes rows of `WIDTH` positional id columns.
One `ROLLUP` over those columns aggregates the prefixes of all lengths together;
longer conversations continue in further rows, which are grouped by the key of the
node that the row before them ended in.  So neither texts nor whole conversations
are ever gathered, and the number of steps does not depend on their lengths.

A node is named by its smallest conversation and its depth.  A conversation that
names a node also names all deeper ones on its way, a chain.  What lies below a node
is therefore a sum over its conversations of what their chains hold, which a second
`ROLLUP` adds up, less the part of the node's own chain above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditwh.sources.warehouse import stored

#: Turn-id columns of a row.
WIDTH = 8
#: Turns of one conversation that are numbered in one group.
SLICE = 4096
#: Nodes with the most children, whose names are broadcast.
BUSIEST = 1000

# An id is 16 bytes of a SHA-256 over role and text, then the text's length in 4 bytes.
TURNS = """
SELECT conv_id, turn, floor(turn / {slice}) AS slice,
       unhex(concat(left(sha2(concat(octet_length(r), ':', r, t), 256), 32), lpad(hex(octet_length(t)), 8, '0'))) AS id
FROM (SELECT conv_id, turn, coalesce(role, '') AS r, coalesce(text, '') AS t FROM {turns})
WHERE conv_id IS NOT NULL
"""

POSITIONS = """
SELECT conv_id, id, coalesce(earlier, 0) + row_number() OVER (PARTITION BY conv_id, slice ORDER BY turn, id) - 1 AS place
FROM {turns} LEFT JOIN (
    SELECT conv_id, slice, sum(n) OVER (PARTITION BY conv_id ORDER BY slice
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM (SELECT conv_id, slice, count(*) AS n FROM {turns} GROUP BY conv_id, slice)
) USING (conv_id, slice)
"""

# The key of a prefix: 128 bits, the exclusive or of hashes of its turns with their places.
FIRST_HASH, SECOND_HASH = "xxhash64(id, place)", "xxhash64(place, 'prefix', id)"

ROWS = f"""
SELECT conv_id, block, ids,
       coalesce(bit_xor(a) OVER earlier, 0L) AS a, coalesce(bit_xor(b) OVER earlier, 0L) AS b,
       bit_xor(a) OVER whole AS end_a, bit_xor(b) OVER whole AS end_b
FROM (
    SELECT conv_id, block, transform(array_sort(collect_list(IF(id IS NULL, NULL, struct(place, id)))), x -> x.id) AS ids,
           coalesce(bit_xor(IF(id IS NULL, 0L, {FIRST_HASH})), 0L) AS a,
           coalesce(bit_xor(IF(id IS NULL, 0L, {SECOND_HASH})), 0L) AS b
    FROM (SELECT conv_id, id, place, place div {WIDTH} AS block FROM {{places}})
    GROUP BY conv_id, block
)
WINDOW earlier AS (PARTITION BY conv_id ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       whole AS (PARTITION BY conv_id)
"""


def _numbered_turns(turns: DataFrame) -> DataFrame:
    spark = turns.sparkSession
    ids = stored(spark.sql(TURNS, turns=turns.select("conv_id", "turn", "role", "text"), slice=SLICE))
    return spark.sql(POSITIONS, turns=ids)


def _rollup(rows: DataFrame, sums: str) -> DataFrame:
    """`sums` for every prefix: its row's key (block, a, b), its last `id` and its depth."""
    ids = [f"t{i}" for i in range(1, WIDTH + 1)]
    columns = ", ".join(f"get(ids, {i}) AS t{i + 1}" for i in range(WIDTH))
    level = f"{WIDTH} - bit_count(grouping_id())"
    grouped = rows.sparkSession.sql(
        f"""SELECT block, a, b, {level} AS level, {", ".join(ids)}, {sums}
            FROM (SELECT *, {columns} FROM {{rows}}) GROUP BY block, a, b, ROLLUP({", ".join(ids)})""",
        rows=rows,
    )
    last = f"get(array({', '.join(ids)}), level - 1)"
    # A row's empty prefix is a node only at the start; a shorter conversation has no longer prefixes.
    return grouped.withColumn("id", F.expr(f"IF(level = 0, NULL, {last})")).filter(
        "IF(level = 0, block = 0, id IS NOT NULL)"
    )


def _node_keys(prefixes: DataFrame) -> DataFrame:
    """`prefixes` with depth, their own key and their parent's."""
    ids = ", ".join(f"t{i}" for i in range(1, WIDTH + 1))

    def key(start: str, value: str, upto: str) -> str:
        turns = f"slice(array({ids}), 1, greatest({upto}, 0))"
        hashes = f"transform({turns}, (id, i) -> {value.replace('place', f'block * {WIDTH} + i')})"
        return f"aggregate({hashes}, {start}, (x, y) -> x ^ y)"

    return prefixes.selectExpr(
        "*",
        f"block * {WIDTH} + level AS depth",
        *(f"{key(s, h, 'level')} AS key_{s}" for s, h in (("a", FIRST_HASH), ("b", SECOND_HASH))),
        *(f"{key(s, h, 'level - 1')} AS parent_{s}" for s, h in (("a", FIRST_HASH), ("b", SECOND_HASH))),
    )


def _end_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 over the ids of the conversations that end in each node.

    Ids are joined to texts of up to 65,536 first, so that one task has only those to
    read for a conversation that occurs very often."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["end_a"], batch["end_b"], batch["ids"]):
                if (a, b) == current:
                    state.update(b"," + ids.encode())
                    continue
                if current is not None:
                    done.append((*current, state.hexdigest()))
                current, state = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["key_a", "key_b", "ends"])
        if current is not None:
            yield pd.DataFrame([(*current, state.hexdigest())], columns=["key_a", "key_b", "ends"])

    texts = (
        rows.filter("block = 0")
        .groupBy("end_a", "end_b", F.expr("shiftright(conv_id, 16)").alias("part"))
        .agg(F.expr("array_join(array_sort(collect_list(conv_id)), ',')").alias("ids"))
    )
    ordered = texts.repartition("end_a", "end_b").sortWithinPartitions("end_a", "end_b", "part")
    return ordered.mapInPandas(digest, "key_a long, key_b long, ends string")


NODES = """
SELECT *, coalesce(lag(conv_id) OVER chain = conv_id, false) AS continues,
       coalesce(sum(saved) OVER (PARTITION BY conv_id ORDER BY depth ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L)
         AS saved_above
FROM (
    SELECT n.key_a, n.key_b, n.parent_a, n.parent_b, n.conv_id, n.depth, n.n_convs,
           coalesce(c.n_children, 0L) AS n_children,
           (n.n_convs - 1) * coalesce(CAST(conv(hex(substring(n.id, 17, 4)), 16, 10) AS BIGINT), 0L) AS saved
    FROM {nodes} n LEFT JOIN (
        SELECT parent_a, parent_b, depth - 1 AS depth, count(*) AS n_children
        FROM {nodes} WHERE depth > 0 GROUP BY parent_a, parent_b, depth
    ) c ON n.key_a = c.parent_a AND n.key_b = c.parent_b AND n.depth = c.depth
)
WINDOW chain AS (PARTITION BY conv_id ORDER BY depth)
"""


def _parents(nodes: DataFrame) -> DataFrame:
    """(conv_id, depth, parent_conv_id) of every node.

    Only the top of a chain has to look its parent up.  The parents with the most
    children are broadcast, so that no task gets all children of one node."""
    names = nodes.selectExpr("key_a AS parent_a", "key_b AS parent_b", "depth + 1 AS depth", "conv_id AS name", "n_children")
    busiest = names.orderBy(F.desc("n_children")).limit(BUSIEST).drop("n_children")
    keys = ["parent_a", "parent_b", "depth"]
    tops = nodes.filter("NOT continues AND depth > 0").select("conv_id", *keys)
    tried = tops.join(F.broadcast(busiest), keys, "left")
    rest = tried.filter("name IS NULL").drop("name").join(names.drop("n_children"), keys)
    found = tried.filter("name IS NOT NULL").select("conv_id", "depth", "name")
    return found.unionByName(rest.select("conv_id", "depth", "name")).withColumnRenamed("name", "parent_conv_id")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct conversation prefix, from the empty one on.

    `turns` holds conv_id, turn, role and text, and may hold other columns.  Turns are
    ordered by `turn`, NULL first, then by content; a NULL role or text counts as
    empty, and repeated rows are turns of their own.  `conversations` (conv_id) may name
    further conversations, which have no turns.  Rows without conv_id take no part.
    Without any conversation there is no node.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens (bytes of turns that the members share, summed over the
    subtree: all but one copy of each node's last text) and ends_sha256, a digest of the
    members that end here.
    """
    spark = turns.sparkSession
    places = _numbered_turns(turns)
    if conversations is not None:
        empty = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        places = places.unionByName(empty.selectExpr("conv_id", "CAST(NULL AS BINARY) AS id", "0L AS place"))
    rows = stored(spark.sql(ROWS, places=places))

    prefixes = _rollup(rows, "min(conv_id) AS conv_id, count(*) AS n_convs")
    nodes = stored(_node_keys(prefixes).drop("a", "b", *(f"t{i}" for i in range(1, WIDTH + 1))))
    nodes = stored(spark.sql(NODES, nodes=nodes))

    chains = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.expr("n_children = 0")).alias("leaves"))
    below = _rollup(
        rows.join(chains, "conv_id", "left"),
        "min(conv_id) AS conv_id, coalesce(sum(saved), 0L) AS saved_below, coalesce(sum(leaves), 0L) AS n_leaves",
    ).selectExpr("conv_id", f"block * {WIDTH} + level AS depth", "saved_below", "n_leaves")
    nothing = hashlib.sha256(b"").hexdigest()
    return (
        nodes.join(below, ["conv_id", "depth"])
        .join(_parents(nodes), ["conv_id", "depth"], "left")
        .join(_end_digests(rows), ["key_a", "key_b"], "left")
        .selectExpr(
            "conv_id",
            "CAST(depth AS BIGINT) AS depth",
            "IF(continues, conv_id, parent_conv_id) AS parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_below - saved_above AS saved_tokens",
            f"coalesce(ends, '{nothing}') AS ends_sha256",
        )
    )
