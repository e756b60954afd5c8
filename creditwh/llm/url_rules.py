"""Verdicts on URLs: rules by host and path first, learned token rules beyond.

URLs that a given rule decides are examples.  FP-growth mines the combinations of
URL tokens that go with a verdict; rules with enough support and confidence are
kept under their rarest token, and a URL meets only the rules whose token it
has.  Many URLs share one set of frequent tokens, so each set is matched once.

Every token with enough support takes part.  Tokens that always stand together in the
examples have the same rules, alone or with each other, so they become one item; a token
that stands in every example tells nothing.  This keeps the combinations few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditwh.sources.warehouse import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first `://`, A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What lies between the host and the query; empty without a `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct words of a URL, marked by where they stand."""
    words = [
        F.transform(F.filter(F.split(part, r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.concat(F.lit(mark), w))
        for mark, part in (("host ", host), ("path ", path))
    ]
    return F.array_distinct(F.concat(*words))


def _given(rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest given rule that fits `host` and `path`."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, host, path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = (F.concat(F.lit("."), F.col("host")).endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _items(examples: DataFrame, least: float, kinds: int) -> dict[str, str]:
    """The item of each token with at least `least` of the examples' URLs.

    `examples` holds each of the `kinds` distinct sets of tokens once, with its URLs.  The
    number of results is bounded by the support and the length of a URL, not by the data."""
    places = (
        examples.withColumn("place", F.xxhash64("tokens"))
        .select(F.explode("tokens").alias("token"), "place", "urls")
        .groupBy("token")
        .agg(F.sum("urls").alias("urls"), F.count(F.lit(1)).alias("kinds"), F.expr("bit_xor(place)").alias("places"))
        .filter((F.col("urls") >= least) & (F.col("kinds") < kinds))
    )
    same = Window.partitionBy("urls", "kinds", "places")
    return {row["token"]: row["item"] for row in places.select("token", F.min("token").over(same).alias("item")).collect()}


def _learned(examples: DataFrame, support: float, confidence: float) -> DataFrame:
    """(key, tokens, verdict, confidence, support) of the mined rules."""
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(
        examples.select(F.concat("tokens", F.array(F.concat(F.lit("verdict "), "verdict"))).alias("items"))
    )
    single = mined.freqItemsets.filter("size(items) = 1").select(F.col("items")[0].alias("key"), "freq")
    rules = mined.associationRules.select(
        F.col("antecedent").alias("tokens"),
        F.regexp_extract(F.col("consequent")[0], "^verdict (.*)$", 1).alias("verdict"),
        "confidence",
        "support",
    ).filter(F.col("verdict") != "")
    rules = rules.filter(~F.exists("tokens", lambda t: t.startswith("verdict ")))
    rarest = Window.partitionBy("tokens", "verdict").orderBy("freq", "key")
    return (
        rules.withColumn("key", F.explode("tokens"))
        .join(single, "key")
        .withColumn("place", F.row_number().over(rarest))
        .filter("place = 1")
        .drop("place", "freq")
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    default: str = "allow",
    support: float = 0.01,
    confidence: float = 0.8,
) -> DataFrame:
    """One row per row of `pages` (page_id, url; other columns are ignored):
    page_id, host, path, rule (the given rule that decided, else NULL) and verdict.

    `rules` are (verdict, host, path).  A rule fits its host and all subdomains,
    if the path starts with the rule's; the longest wins.  Other URLs get the
    verdict of the most confident mined rule that they fit, or `default`.  NULL
    and malformed URLs have an empty host and path.  Without any URL that a given
    rule decides, nothing is mined.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("given", _given(rules)).select("page_id", "host", "path", "given.rule", "given.verdict")
    tokens = judged.withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    examples = tokens.filter("verdict IS NOT NULL").groupBy("tokens").agg(F.count(F.lit(1)).alias("urls"))
    decided, kinds = examples.agg(F.coalesce(F.sum("urls"), F.lit(0)), F.count(F.lit(1))).first()
    items = _items(examples, support * decided, kinds)
    known, item_of = F.array(*map(F.lit, items)).cast("array<string>"), F.lit(None).cast("map<string,string>")
    if items:
        item_of = F.create_map(*[F.lit(x) for pair in items.items() for x in pair])
    frequent = F.transform(F.array_intersect("tokens", known), lambda token: F.element_at(item_of, token))
    judged = stored(tokens.withColumn("tokens", F.array_sort(F.array_distinct(frequent))))
    if not decided:
        return judged.withColumn("verdict", F.lit(default)).drop("tokens")

    mined = stored(_learned(judged.filter("verdict IS NOT NULL"), support, confidence))
    sets = judged.filter("verdict IS NULL").select("tokens").distinct()
    best = (
        sets.withColumn("key", F.explode("tokens"))
        .join(mined.withColumnRenamed("tokens", "needed"), "key")
        .filter(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max(F.struct("confidence", "support", "verdict")).getField("verdict").alias("learned"))
    )
    return judged.join(best, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "learned", F.lit(default)).alias("verdict")
    )
