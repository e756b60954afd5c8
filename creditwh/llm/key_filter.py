"""A filter of fixed size for the keys of a join.

Joining long texts with a list of some of their ids shuffles every text, once
the list is too long to broadcast.  Here the ids set bits in a bitmap whose size
does not depend on their number, and only rows that hit a set bit need the join.
Very many ids fill the bitmap; then more rows take the join, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, 8 MB.
BITS = 1 << 26
#: Bits that one row of Spark's bitmap functions holds.
ROW_BITS = 1 << 15


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose `key` may be among those of `keys`, rows whose `key` is not).

    Rows with a NULL key are among the second.  Columns stay as they are.
    """

    def bit(column):
        return F.pmod(F.xxhash64(column), F.lit(BITS))

    set_bits = keys.filter(F.col(key).isNotNull()).select(bit(F.col(key)).alias("bit"))
    maps = set_bits.groupBy(F.shiftright("bit", 15).alias("map")).agg(
        F.bitmap_construct_agg(F.col("bit").bitwiseAND(ROW_BITS - 1)).alias("bits")
    )
    own = bit(rows[key])
    place = own.bitwiseAND(ROW_BITS - 1).cast("int")
    byte = F.substring(maps["bits"], F.shiftright(place, 3) + 1, F.lit(1))
    hit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), place.bitwiseAND(7)) == 1
    hit = rows[key].isNotNull() & F.coalesce(hit, F.lit(False))
    tested = rows.join(F.broadcast(maps), F.shiftright(own, 15) == maps["map"], "left")
    columns = [rows[f"`{name}`"] for name in rows.columns]
    return tested.filter(hit).select(*columns), tested.filter(~hit).select(*columns)
