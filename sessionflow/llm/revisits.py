"""Resolves web-archive revisit records to the response they refer to.

A crawler that gets "304 Not Modified" stores only the new headers. The body is that of the
latest earlier full response for the same canonical URL. The match is an as-of join. Its
validators (entity tag, else modification date, else payload digest) are compared, and the
new headers are merged over the stored ones where HTTP permits it.

One URL can hold a third of all captures. The join therefore runs within slices of time that
hold about equally many captures, and the latest response before each slice is carried in from
a small table with one row per URL and slice.

Captures have ``record_id``, ``url``, ``captured_at`` (timestamp), ``kind`` (``response`` or
``revisit``), ``headers`` (map of strings) and ``body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.storage import stored

SLICES = 200
_TRACKING = r"(?i)^(utm_[a-z]+|ref|fbclid|gclid|sessionid|phpsessid)="
_BODY_HEADERS = ("content-length", "content-encoding", "content-type", "content-range", "transfer-encoding")
_HOP_HEADERS = ("connection", "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "upgrade")


def canonical_url(url: Column) -> Column:
    """Host and path in one spelling: no scheme, ``www``, default port, fragment, tracking or final slash.

    Query parameters are sorted. NULL stays NULL.
    """
    bare = F.regexp_replace(F.btrim(url), r"^(?i)[a-z]+://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\d?\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    kept = F.filter(F.array_sort(F.split(query, "&")), lambda p: (p != "") & ~p.rlike(_TRACKING))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def lower_names(headers: Column) -> Column:
    """Headers under lower-case names; of names that differ in case only, the last value counts."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(pairs, lambda e: e["key"]))
    return F.map_from_arrays(
        names, F.transform(names, lambda n: F.element_at(F.filter(pairs, lambda e: e["key"] == n), -1)["value"])
    )


def merged_headers(stored_headers: Column, new: Column) -> Column:
    """Stored headers updated by those of a 304 that do not describe a body or a connection."""
    allowed = F.map_filter(new, lambda k, _: ~k.isin(*_BODY_HEADERS, *_HOP_HEADERS))
    return F.map_concat(F.map_filter(stored_headers, lambda k, _: ~F.map_contains_key(allowed, k)), allowed)


def validators(stored_headers: Column, new: Column) -> Column:
    """True or false as the strongest validator that both sides have agrees or not; NULL without one."""

    def pair(name: str, read=lambda v: v) -> Column:
        return read(F.try_element_at(stored_headers, F.lit(name))) == read(F.try_element_at(new, F.lit(name)))

    tag = pair("etag", lambda v: F.regexp_replace(v, "^W/", ""))
    return F.coalesce(tag, pair("last-modified"), pair("x-payload-digest"))


def latest_earlier_response(captures: DataFrame, slices: int = SLICES) -> DataFrame:
    """``url_key``, ``captured_at`` and ``response_id`` for every distinct pair of the first two.

    The response is strictly earlier, NULL where there is none. Of responses at the same time
    the one with the largest id counts.
    """
    time = F.unix_micros("captured_at")
    bounds = captures.agg(F.percentile_approx(time, [k / slices for k in range(1, slices)], 10_000)).first()[0]
    number = F.size(F.filter(F.lit(bounds or []).cast("array<bigint>"), lambda b: b < time))
    points = (
        captures.groupBy("url_key", number.alias("slice"), "captured_at")
        .agg(F.max(F.when(F.col("kind") == "response", F.col("record_id"))).alias("own"))
    )
    points = stored(points, "capture-points")
    before = Window.partitionBy("url_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = points.where("own IS NOT NULL").groupBy("url_key", "slice").agg(F.max_by("own", "captured_at").alias("last"))
    every = points.select("url_key", "slice").distinct().join(last, ["url_key", "slice"], "left")
    carried = every.select("url_key", "slice", F.last("last", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy("url_key", "slice").orderBy("captured_at").rowsBetween(Window.unboundedPreceding, -1)
    rolled = points.select("url_key", "slice", "captured_at", F.last("own", ignorenulls=True).over(within).alias("near"))
    return rolled.join(carried, ["url_key", "slice"]).select("url_key", "captured_at", F.coalesce("near", "carried").alias("response_id"))


def each_once(responses: DataFrame) -> DataFrame:
    """``responses`` with one row per ``response_id``.

    Ids are counted without the bodies. Only rows of repeated ids, usually none, are then grouped.
    The repeated ids are stored, so that Spark knows their size and shuffles no bodies to look up a few.
    """
    counts = responses.groupBy("response_id").count().where(F.col("count") > 1)
    repeated = stored(counts.select("response_id"), "repeated-responses")
    single = responses.join(repeated, "response_id", "left_anti")
    return single.unionAll(responses.join(repeated, "response_id", "left_semi").dropDuplicates(["response_id"]))


def resolve(captures: DataFrame, slices: int = SLICES) -> DataFrame:
    """One row per revisit: its ids, ``outcome``, merged ``headers`` and the ``body`` it stands for.

    ``outcome`` is ``resolved``, ``unchecked`` (no validator on both sides), ``changed`` (the
    validators disagree, so no body is given) or ``missing`` (no earlier response, also for a
    NULL URL or time, and responses without an id are not referred to). Headers of unresolved
    revisits stay their own. A response that is stored repeatedly counts once; a repeated
    revisit is returned as often as it is stored.
    """
    keyed = captures.select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "captured_at", "kind",
        lower_names(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"), "body",
    )
    placed = keyed.where("url_key IS NOT NULL AND captured_at IS NOT NULL")
    points = latest_earlier_response(placed.select("record_id", "url_key", "captured_at", "kind"), slices)
    revisits = keyed.where("kind = 'revisit'").drop("kind", "body")
    responses = keyed.where("kind = 'response'").select(
        F.col("record_id").alias("response_id"), F.col("headers").alias("stored_headers"), F.col("body").alias("stored_body")
    )
    # Revisits without a response also join by their own ids; NULLs alone would all meet in one task.
    placed_revisits = revisits.join(points, ["url_key", "captured_at"], "left").withColumn("dealt_by", F.coalesce("response_id", "record_id"))
    wanted = each_once(responses).withColumn("dealt_by", F.col("response_id"))
    matched = placed_revisits.join(wanted, ["response_id", "dealt_by"], "left")
    same = validators(F.col("stored_headers"), F.col("headers"))
    outcome = (
        F.when(F.col("response_id").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    )
    usable = F.col("outcome").isin("resolved", "unchecked")
    return matched.withColumn("outcome", outcome).select(
        "record_id", "url_key", "captured_at", "response_id", "outcome",
        F.when(usable, merged_headers(F.col("stored_headers"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(usable, F.col("stored_body")).alias("body"),
    )
