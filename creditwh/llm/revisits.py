"""Resolving web-archive revisits that a server answered with "not modified".

Such a record has headers and no body.  Its body is that of the latest earlier
full response for the same page, if the validators (ETag, else Last-Modified)
agree; the headers that a 304 answer may update replace the stored ones.

The as-of join works in time slices: the last response of every slice is carried
forward over slices, and only within a slice are records put in order.  So a page
that was fetched millions of times is not ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditwh.sources.warehouse import stored

#: Headers that a "not modified" answer updates.
UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
_URL = r"(?s)^([^:/?#]+)://([^/?#]*)([^#]*).*$"


def canonical_url(url: Column) -> Column:
    """A URL with its scheme and host in lower case, without the default port and
    the fragment, and with `/` for an empty path; others stay as they are."""
    scheme, host = (F.lower(F.regexp_extract(url, _URL, n)) for n in (1, 2))
    host = F.when(scheme == "https", F.regexp_replace(host, ":443$", "")).otherwise(F.regexp_replace(host, ":80$", ""))
    rest = F.regexp_replace(F.regexp_extract(url, _URL, 3), r"^(?=\?|$)", "/")
    return F.when(url.rlike(_URL), F.concat(scheme, F.lit("://"), host, rest)).otherwise(url)


def header_map(block: Column) -> Column:
    """A header block as a map from lower-case names; values of a repeated name
    are joined by a comma."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), "\r?\n"), lambda line: F.instr(line, ":") > 1)
    fields = F.transform(
        lines,
        lambda line: F.struct(
            F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"),
            F.trim(F.regexp_replace(line, "^[^:]*:", "")).alias("value"),
        ),
    )
    names = F.array_distinct(F.transform(fields, lambda field: field["name"]))

    def values(name: Column) -> Column:
        return F.array_join(F.transform(F.filter(fields, lambda f: f["name"] == name), lambda f: f["value"]), ", ")

    return F.map_from_arrays(names, F.transform(names, values))


def resolve_revisits(records: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """One row per revisit of `records`, which hold record_id (unique), type
    (`response` or `revisit`), url, date (timestamp), status, headers (text) and
    payload; other columns are ignored.

    Returns record_id, url (canonical), date, outcome, response_id, headers (a
    map) and payload.  The outcome is `resolved`, `validators differ`,
    `no validator` (nothing to compare) or `no earlier response`; only resolved
    revisits get merged headers and a payload, the others keep their own headers.

    A full response has status 200 and a payload.  It must be strictly earlier;
    of several at one time the largest record_id counts.  Revisits without url or
    date have no earlier response.  An empty input gives an empty result.
    """
    known = records.select(
        "record_id", "type", canonical_url(F.col("url")).alias("url"), "date", "status", "headers", "payload"
    )
    full = known.filter("type = 'response' AND status = 200 AND payload IS NOT NULL")
    revisits = known.filter("type = 'revisit'").drop("payload", "type", "status")

    at = F.struct(F.col("date").alias("at"), F.col("record_id").alias("id"))
    events = full.select("url", "date", at.alias("response"), F.lit(None).cast("string").alias("revisit"))
    events = events.unionAll(
        revisits.select("url", "date", F.lit(None).cast(events.schema["response"].dataType), F.col("record_id").cast("string"))
    ).filter("url IS NOT NULL AND date IS NOT NULL")
    events = events.withColumn("time", F.unix_micros("date")).withColumn(
        "slice", F.floor(F.col("time") / (slice_seconds * 1_000_000))
    )
    by_slice = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy("url", "slice")
        .agg(F.max("response").alias("last"))
        .select("url", "slice", F.max("last").over(by_slice).alias("carried"))
    )
    within = Window.partitionBy("url", "slice").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    latest = stored(
        events.withColumn("found", F.max("response").over(within))
        .filter("revisit IS NOT NULL")
        .join(carried, ["url", "slice"])
        .select("revisit", F.coalesce("found", "carried").getField("id").alias("response_id"))
        .filter("response_id IS NOT NULL")
    )
    earlier = full.select(
        F.col("record_id").alias("response_id"),
        header_map(F.col("headers")).alias("old"),
        F.col("payload").alias("body"),
    )
    joined = (
        revisits.withColumn("new", header_map(F.col("headers")))
        .withColumn("revisit", F.col("record_id").cast("string"))
        .join(latest, "revisit", "left")
        .join(earlier, "response_id", "left")
    )

    def same(name: str) -> Column:
        return F.regexp_replace(F.col("new")[name], "^W/", "") == F.regexp_replace(F.col("old")[name], "^W/", "")

    agrees = F.coalesce(same("etag"), same("last-modified"))
    outcome = (
        F.when(F.col("response_id").isNull(), "no earlier response")
        .when(agrees.isNull(), "no validator")
        .when(agrees, "resolved")
        .otherwise("validators differ")
    )
    updates = F.map_filter("new", lambda name, _: name.isin(*UPDATED))
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.map_contains_key(updates, name)), updates)
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "date",
        "outcome",
        "response_id",
        F.when(resolved, merged).otherwise(F.col("new")).alias("headers"),
        F.when(resolved, F.col("body")).alias("payload"),
    )
