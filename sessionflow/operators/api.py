"""Validation of the ingest API's request bodies: single events and all-or-nothing bulk envelopes.

The API posts each request as JSON text. An event object is valid when ``user_id`` and
``item_id`` are present whole numbers (integers, floats without fraction, digit strings or
booleans), ``event_type`` is exactly one of the three known types (case and spaces matter),
``timestamp`` is absent, null, 0, false, empty or a whole number, and ``session_id`` is
absent, null or a string. A missing or falsy time takes the request's receive time. Unknown
fields are dropped.

All checks are column expressions over a VARIANT parsed once per body, run in stages (see
``sessionflow.functions.json_fields``). A bulk envelope is checked with ``forall``-style
array functions and flattened with ``posexplode``, so nothing shuffles.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from sessionflow.functions.json_fields import (
    classify_fields,
    is_falsy_time,
    kind,
    pick_fields,
    whole_number,
    with_document,
)
from sessionflow.functions.metrics import observation
from sessionflow.functions.time import to_epoch_ms
from sessionflow.schema import EVENT_TYPES, OLD_EVENT_TYPES

SINGLE_ROUTE = "/ingest"
BULK_ROUTE = "/ingest/bulk"

NOT_AN_OBJECT = "body is not a JSON object"
NOT_A_LIST = "events must be a list"
ITEM_NOT_AN_OBJECT = "event is not a JSON object"
BAD_USER = "user_id must be a whole number"
BAD_ITEM = "item_id must be a whole number"
BAD_TYPE = "event_type must be one of: " + ", ".join(EVENT_TYPES)
BAD_TIME = "timestamp must be a whole number"
BAD_SESSION = "session_id must be a string"

# The part of a request that each broken rule is about.
PARTS = {
    NOT_AN_OBJECT: "body",
    NOT_A_LIST: "events",
    ITEM_NOT_AN_OBJECT: "events",
    BAD_USER: "user_id",
    BAD_ITEM: "item_id",
    BAD_TYPE: "event_type",
    BAD_TIME: "timestamp",
    BAD_SESSION: "session_id",
}

EVENT_FIELDS = ("user_id", "item_id", "event_type", "timestamp", "session_id")


TypeReader = Callable[[Column], Column]


def type_as_sent(text: Column) -> Column:
    """The event type just as the client wrote it."""
    return text


def repaired_type(text: Column) -> Column:
    """The event type without white space around it, in lower case and under its present name."""
    trimmed = F.lower(F.btrim(text, F.lit(" \t\n\r")))
    present = F.create_map(*[F.lit(name) for pair in OLD_EVENT_TYPES.items() for name in pair])
    return F.coalesce(F.try_element_at(present, trimmed), trimmed)


def _clock(received_at: str = "received_at") -> Column:
    return to_epoch_ms(received_at)


def _counted(checked: DataFrame, what: str, ok: Column) -> tuple[DataFrame, Observation]:
    """Counts accepted and rejected requests as rows pass, before they are split.

    Besides reporting the counts, the observation keeps Spark from pushing the split's filter
    below the validation stages, which would evaluate them twice and without staging.
    """
    obs = observation(what)
    counted = checked.observe(obs, F.count_if(ok).alias("accepted"), F.count_if(~ok).alias("rejected"))
    return counted, obs


def _normalized(k: Column, clock_ms: Column, allowed: tuple[str, ...], read_type: TypeReader) -> Column:
    """Stage 3: typed values and per-field verdicts from classified fields ``k``."""

    def v(name: str) -> Column:
        return k[name]

    def kd(name: str) -> Column:
        return k[f"{name}_kind"]

    type_text = F.when(kd("event_type") == F.lit("STRING"), read_type(F.try_variant_get(v("event_type"), "$", "string")))
    falsy = is_falsy_time(v("timestamp"), kd("timestamp"))
    session_kind = kd("session_id")
    return F.struct(
        whole_number(v("user_id"), kd("user_id")).alias("user_id"),
        whole_number(v("item_id"), kd("item_id")).alias("item_id"),
        type_text.alias("event_type"),
        F.coalesce(type_text.isin(*allowed), F.lit(False)).alias("type_ok"),
        F.when(falsy, clock_ms).otherwise(whole_number(v("timestamp"), kd("timestamp"))).alias("timestamp"),
        (~falsy & (kd("timestamp") == F.lit("BOOLEAN"))).alias("time_is_true"),
        F.when(session_kind == F.lit("STRING"), F.try_variant_get(v("session_id"), "$", "string")).alias("session_id"),
        (v("session_id").isNull() | session_kind.isin("VOID", "STRING")).alias("session_ok"),
    )


def _finished(n: Column, is_obj: Column, not_object_reason: str) -> Column:
    """Stage 4: the normalized event and ``reasons``, the list of broken rules."""
    problems = [
        (~is_obj, not_object_reason),
        (is_obj & n["user_id"].isNull(), BAD_USER),
        (is_obj & n["item_id"].isNull(), BAD_ITEM),
        (is_obj & ~n["type_ok"], BAD_TYPE),
        (is_obj & n["timestamp"].isNull(), BAD_TIME),
        (is_obj & ~n["session_ok"], BAD_SESSION),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(text)) for c, text in problems]), lambda r: r.isNotNull())
    return F.struct(*[n[c].alias(c) for c in EVENT_FIELDS], reasons.alias("reasons"))


def _single(requests: DataFrame, allowed: tuple[str, ...] = EVENT_TYPES, read_type: TypeReader = type_as_sent) -> DataFrame:
    """Single-event requests with ``_n`` (normalized fields) and ``_event`` (event and reasons)."""
    cols = requests.columns
    body = F.col("body")
    parsed = with_document(requests.where(F.col("route") == F.lit(SINGLE_ROUTE)), body, cols)
    picked = parsed.select(*cols, "_doc", pick_fields(F.col("_doc"), EVENT_FIELDS).alias("_f"))
    typed = picked.select(*cols, "_doc", classify_fields(F.col("_f"), EVENT_FIELDS).alias("_k"))
    normal = typed.select(*cols, "_doc", _normalized(F.col("_k"), _clock(), allowed, read_type).alias("_n"))
    obj = F.col("_doc").isNotNull()
    return normal.select(*cols, obj.alias("_is_object"), "_n", _finished(F.col("_n"), obj, NOT_AN_OBJECT).alias("_event"))


def validate_schema(requests: DataFrame) -> DataFrame:
    """Per single-event request: ``accepted`` and ``reasons`` (empty when accepted)."""
    return _single(requests).select(
        "request_id", (F.size("_event.reasons") == 0).alias("accepted"), F.col("_event.reasons").alias("reasons")
    )


def validate_event_type(requests: DataFrame) -> DataFrame:
    """Per single-event request whose body is a JSON object: ``type_ok``."""
    bodies, _ = _counted(_single(requests), "type_check", F.col("_is_object"))
    return bodies.where("_is_object").select("request_id", F.col("_n.type_ok").alias("type_ok"))


def default_timestamp(requests: DataFrame) -> DataFrame:
    """Per single-event request whose body is a JSON object: the resolved event ``timestamp``.

    ``true`` passes validation as the number 1, but it is no time: here it gives NULL.
    """
    bodies, _ = _counted(_single(requests), "time_check", F.col("_is_object"))
    return bodies.where("_is_object").select("request_id", F.when(~F.col("_n.time_is_true"), F.col("_n.timestamp")).alias("timestamp"))


@dataclass
class Ingested:
    """Accepted events and set-aside requests of one ingest run.

    ``counts()`` gives the numbers of accepted and rejected requests once either DataFrame
    has been written or otherwise computed.
    """

    accepted: DataFrame
    rejected: DataFrame
    observation: Observation

    def counts(self) -> dict[str, int]:
        return {k: int(v) for k, v in self.observation.get.items()}


def ingest_events(requests: DataFrame) -> Ingested:
    """Single-event requests split into accepted events and rejected requests with reasons.

    Requests repeated by client retries carry their own request id and each yield a row.
    """
    ok = F.size("_event.reasons") == 0
    checked, obs = _counted(_single(requests), "ingest_single", ok)
    accepted = checked.where(ok).select("request_id", *[F.col(f"_event.{c}").alias(c) for c in EVENT_FIELDS])
    rejected = checked.where(~ok).select("request_id", "route", F.col("_event.reasons").alias("reasons"))
    return Ingested(accepted, rejected, obs)


def _checked_envelopes(requests: DataFrame, allowed: tuple[str, ...] = EVENT_TYPES, read_type: TypeReader = type_as_sent) -> DataFrame:
    """Bulk requests with ``_events`` (checked events) and ``_reasons`` (empty when accepted)."""
    cols = requests.columns
    body = F.col("body")
    parsed = with_document(requests.where(F.col("route") == F.lit(BULK_ROUTE)), body, cols)
    listed = parsed.select(*cols, "_doc", F.try_variant_get(F.col("_doc"), "$.events", "array<variant>").alias("_items"))
    clock = _clock()
    picked = listed.select(
        *cols, "_doc",
        F.transform("_items", lambda e: F.struct(
            F.coalesce(kind(e).startswith("OBJECT"), F.lit(False)).alias("is_obj"),
            pick_fields(e, EVENT_FIELDS).alias("f"))).alias("_items"),
    )
    typed = picked.select(
        *cols, "_doc",
        F.transform("_items", lambda s: F.struct(s["is_obj"].alias("is_obj"), classify_fields(s["f"], EVENT_FIELDS).alias("k"))).alias("_items"),
    )
    normal = typed.select(
        *cols, "_doc",
        F.transform("_items", lambda s: F.struct(s["is_obj"].alias("is_obj"), _normalized(s["k"], clock, allowed, read_type).alias("n"))).alias("_items"),
    )
    checked = normal.select(
        *cols, "_doc",
        F.transform("_items", lambda s: _finished(s["n"], s["is_obj"], ITEM_NOT_AN_OBJECT)).alias("_events"),
    )
    item_reasons = F.flatten(
        F.transform(
            "_events",
            lambda c, i: F.transform(c["reasons"], lambda r: F.concat(F.lit("events["), i.cast("string"), F.lit("]: "), r)),
        )
    )
    reasons = (
        F.when(F.col("_doc").isNull(), F.array(F.lit(NOT_AN_OBJECT)))
        .when(F.col("_events").isNull(), F.array(F.lit(NOT_A_LIST)))
        .otherwise(item_reasons)
    )
    return checked.select(*cols, "_events", reasons.alias("_reasons"))


@dataclass
class BulkIngested:
    """Flattened events of accepted envelopes, their per-request counts and rejected envelopes."""

    accepted: DataFrame
    counts: DataFrame
    rejected: DataFrame
    observation: Observation


def ingest_bulk(requests: DataFrame) -> BulkIngested:
    """Bulk envelopes: all events valid, or the whole envelope is rejected; ``[]`` is valid."""
    ok = F.size("_reasons") == 0
    env, obs = _counted(_checked_envelopes(requests), "ingest_bulk", ok)
    good = env.where(ok)
    accepted = good.select("request_id", F.posexplode("_events").alias("position", "_e")).select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        *[F.col(f"_e.{c}").alias(c) for c in EVENT_FIELDS],
    )
    counts = good.select("request_id", F.size("_events").cast("long").alias("events"))
    rejected = env.where(~ok).select("request_id", "route", F.col("_reasons").alias("reasons"))
    return BulkIngested(accepted, counts, rejected, obs)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """The requests of both routes that are not accepted, with all their columns."""
    single, _ = _counted(_single(requests), "rejected_single", F.size("_event.reasons") == 0)
    bulk, _ = _counted(_checked_envelopes(requests), "rejected_bulk", F.size("_reasons") == 0)
    columns = [F.col(f"`{c}`") for c in requests.columns]
    return single.where(F.size("_event.reasons") > 0).select(*columns).unionByName(bulk.where(F.size("_reasons") > 0).select(*columns))


def checked_requests(requests: DataFrame, read_type: TypeReader = type_as_sent) -> tuple[DataFrame, Observation]:
    """Every request of both routes with its verdict, and an observation of the verdicts' counts.

    ``read_type`` turns the event type that a client sent into the one that is judged and kept.
    Columns: ``request_id``, ``route``, ``accepted``, ``reasons`` (the distinct parts that broke
    a rule, ascending), ``body`` (of rejected requests) and ``events`` (of accepted ones).
    """
    columns = ["request_id", "route", "body", F.col("_texts"), F.col("_events")]
    single = _single(requests, read_type=read_type).select("*", F.col("_event.reasons").alias("_texts"), F.array("_event").alias("_events"))
    texts = F.coalesce(F.flatten("_events.reasons"), F.col("_reasons"))
    bulk = _checked_envelopes(requests, read_type=read_type).select("*", texts.alias("_texts"))
    accepted = F.size("_texts") == 0
    both, obs = _counted(single.select(*columns).unionByName(bulk.select(*columns)), "ingest", accepted)
    part = F.create_map(*[F.lit(text) for pair in PARTS.items() for text in pair])
    events = F.transform("_events", lambda e: F.struct(*[e[c].alias(c) for c in EVENT_FIELDS]))
    checked = both.select(
        "request_id",
        "route",
        accepted.alias("accepted"),
        F.array_sort(F.array_distinct(F.transform("_texts", lambda text: part[text]))).alias("reasons"),
        F.when(~accepted, F.col("body")).alias("body"),
        F.when(accepted, events).alias("events"),
    )
    return checked, obs


def ingest_outcomes(requests: DataFrame) -> DataFrame:
    """Requests and yielded events per (route, accepted); other routes count as rejected."""
    single_ok = F.size("_event.reasons") == 0
    single = _single(requests).select(
        "route", single_ok.alias("accepted"), F.when(single_ok, 1).otherwise(0).cast("long").alias("_events")
    )
    bulk_ok = F.size("_reasons") == 0
    bulk = _checked_envelopes(requests).select(
        "route", bulk_ok.alias("accepted"), F.when(bulk_ok, F.size("_events")).otherwise(0).cast("long").alias("_events")
    )
    other = requests.where(~F.col("route").isin(SINGLE_ROUTE, BULK_ROUTE) | F.col("route").isNull()).select(
        "route", F.lit(False).alias("accepted"), F.lit(0).cast("long").alias("_events")
    )
    return (
        single.unionByName(bulk)
        .unionByName(other)
        .groupBy("route", "accepted")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("_events").cast("long").alias("events"))
    )
