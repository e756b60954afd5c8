"""How the values of every column are distributed, in one pass over each table.

All figures come from sketches of bounded size that tasks merge, so neither long
tables nor columns of many values need a shuffle of their values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Size of the sketch that counts distinct values, as a power of two: right to about 1 %.
DISTINCT_SIZE = 14
#: Ranks of quantiles are right to one part in this many.
QUANTILE_ACCURACY = 1000
#: A text is frequent from this share of the values on.  The sketch of `TRACKED` texts is
#: right to far less than half a percent, so no text below 1 % is taken for one.
FREQUENT, TRACKED = 0.015, 4096


def _column_figures(field: T.StructField) -> str:
    """SQL for one column: a struct of its name and figures."""
    column, kind = f"`{field.name}`", field.dataType
    quantiles, frequent = "CAST(NULL AS ARRAY<DOUBLE>)", "CAST(NULL AS ARRAY<STRUCT<item: STRING, count: BIGINT>>)"
    real = f"{column} IS NOT NULL"
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        real += f" AND NOT isnan({column})"
    if isinstance(kind, T.NumericType):
        number = f"CAST({column} AS DOUBLE)"
        quartiles = f"approx_percentile({number}, array(0.25D, 0.5D, 0.75D), {QUANTILE_ACCURACY}) FILTER (WHERE {real})"
        ends = (f"array({end}({number}) FILTER (WHERE {real}))" for end in ("min", "max"))
        quantiles = f"concat({next(ends)}, {quartiles}, {next(ends)})"
    if isinstance(kind, T.StringType):
        frequent = f"approx_top_k({column}, 100, {TRACKED}) FILTER (WHERE {real})"
    return f"""struct('{field.name}' AS column_name, count(*) FILTER (WHERE {real}) AS n,
        hll_sketch_estimate(hll_sketch_agg(xxhash64({column}), {DISTINCT_SIZE}) FILTER (WHERE {real})) AS approx_distinct,
        {quantiles} AS quantiles, {frequent} AS frequent)"""


def profile_distributions(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column, over values that are neither NULL nor NaN: about how many are
    distinct (within 5 %); for numbers, minimum, quartiles (ranks within 1 %) and maximum;
    for texts, all that make up 2 % of the values or more, and none below 1 %.
    Both lists are NULL for other types and for columns without values."""

    def figures(name: str, table: DataFrame) -> DataFrame:
        columns = ", ".join(map(_column_figures, table.schema.fields))
        return table.selectExpr(f"inline(array({columns}))").withColumn("table_name", F.lit(name))

    return reduce(DataFrame.unionByName, (figures(name, table) for name, table in tables.items())).selectExpr(
        "table_name",
        "column_name",
        "coalesce(approx_distinct, 0L) AS approx_distinct",
        "IF(n > 0, quantiles, NULL) AS quantiles",
        f"IF(n > 0, transform(filter(frequent, f -> f.count >= {FREQUENT} * n), f -> f.item), NULL) AS frequent_values",
    )
