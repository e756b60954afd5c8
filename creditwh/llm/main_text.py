"""The main text of web pages, without what surrounds it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditwh.llm.block_labeller import BlockLabeller
from creditwh.llm.html_blocks import page_blocks

#: Pages whose words fill the layouts that the labeller learns from.
SAMPLE = 100


def main_text(pages: DataFrame, seed: int = 1) -> Column:
    """A column for any DataFrame with an `html` column: the article of the page
    without menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one.  NULL, empty pages and pages without
    main text give an empty text.  The labeller is trained here, on layouts
    filled with words of at most `SAMPLE` of `pages` (html).
    """
    marked = pages.filter("html IS NOT NULL").select("html", F.xxhash64(F.lit(seed), "html").alias("mark"))
    marks = [row["mark"] for row in marked.select("mark").distinct().orderBy("mark").limit(SAMPLE).collect()]
    some = marked.filter(F.col("mark").isin(marks)).groupBy("mark").agg(F.min("html").alias("html")).orderBy("mark")
    words = [word for row in some.collect() for block in page_blocks(row["html"]) for word in block.text.split()]
    labeller = BlockLabeller(seed).fit(sorted(words)[:: 1 + len(words) // 20_000])

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return pd.Series(labeller.main_text(html.tolist()), dtype=object)

    return texts(F.col("html"))
