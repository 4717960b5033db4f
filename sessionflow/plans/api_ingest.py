"""Validation and ingest reports over the API's request log (``ingest_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators import api
from sessionflow.plans.jobs import ingest_requests, recover_requests
from sessionflow.sources.tables import read_table, spread
from sessionflow.sources.workspace import run_folder


def requests(spark: SparkSession, tables: str) -> DataFrame:
    """The API request log, spread over the cores for parsing."""
    return spread(read_table(spark, tables, "ingest_requests"), "request_id")


def validate_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Per single-event request: accepted, and the reasons when not."""
    return api.validate_schema(requests(spark, tables))


def validate_event_type(spark: SparkSession, tables: str) -> DataFrame:
    """Per single-event object body: whether its type is exactly a known type."""
    return api.validate_event_type(requests(spark, tables))


def default_timestamp(spark: SparkSession, tables: str) -> DataFrame:
    """Per single-event object body: its event time, the receive time when missing or falsy."""
    return api.default_timestamp(requests(spark, tables))


def ingest_events(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted single events with their request id."""
    return api.ingest_events(requests(spark, tables)).accepted


def ingest_bulk(spark: SparkSession, tables: str) -> DataFrame:
    """Events of accepted bulk envelopes with request id and array position."""
    return api.ingest_bulk(requests(spark, tables)).accepted


def ingest_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Requests and yielded events per route and outcome."""
    return api.ingest_outcomes(requests(spark, tables))


def ingest_and_store(spark: SparkSession, tables: str) -> DataFrame:
    """Stores accepted events and rejected requests in one run; returns what became of each request."""
    run = ingest_requests(requests(spark, tables), run_folder(spark, "ingest"))
    stored = F.coalesce(F.size("events"), F.lit(0)).cast("long").alias("events")
    return run.requests.select("request_id", "route", "accepted", stored, "reasons")


def recover_rejected_requests(spark: SparkSession, tables: str) -> DataFrame:
    """The events of rejected requests whose only fault was an event type in an old name or other writing."""
    folder = run_folder(spark, "recovery")
    api.rejected_requests(requests(spark, tables)).write.parquet(f"{folder}/rejected")
    return recover_requests(spark.read.parquet(f"{folder}/rejected"), folder).events


def _json_whole_sql(path: str) -> str:
    """SQL for the lenient integer rule on one JSON field of ``doc``."""
    kind, text = f"json_type(doc, '{path}')", f"json_extract_string(doc, '{path}')"
    number = f"TRY_CAST({text} AS DOUBLE)"
    return (
        f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS BIGINT) "
        f"WHEN {kind} = 'DOUBLE' AND {number} = floor({number}) AND abs({number}) < 9.2e18 THEN CAST({number} AS BIGINT) "
        f"WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) "
        f"WHEN {kind} = 'BOOLEAN' THEN CASE WHEN {text} = 'true' THEN 1 ELSE 0 END END"
    )


def _checked_sql(source: str) -> str:
    """A ``checked`` CTE over ``source``, a CTE with ``doc`` (the event JSON) and ``clock``."""
    ts_kind, ts_text = "json_type(doc, '$.timestamp')", "json_extract_string(doc, '$.timestamp')"
    falsy = (
        f"({ts_kind} IS NULL OR {ts_kind} = 'NULL' "
        f"OR ({ts_kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST({ts_text} AS DOUBLE) = 0) "
        f"OR ({ts_kind} = 'BOOLEAN' AND {ts_text} = 'false') OR ({ts_kind} = 'VARCHAR' AND {ts_text} = ''))"
    )
    return f"""checked AS (
  SELECT *, is_object AND user_id IS NOT NULL AND item_id IS NOT NULL
            AND COALESCE(event_type IN ('view', 'addtocart', 'transaction'), FALSE)
            AND "timestamp" IS NOT NULL AND session_ok AS valid
  FROM (
    SELECT {source}.*, COALESCE(json_type(doc) = 'OBJECT', FALSE) AS is_object,
           {_json_whole_sql('$.user_id')} AS user_id,
           {_json_whole_sql('$.item_id')} AS item_id,
           CASE WHEN json_type(doc, '$.event_type') = 'VARCHAR' THEN json_extract_string(doc, '$.event_type') END AS event_type,
           CASE WHEN {falsy} THEN clock ELSE {_json_whole_sql('$.timestamp')} END AS "timestamp",
           CASE WHEN json_type(doc, '$.session_id') = 'VARCHAR' THEN json_extract_string(doc, '$.session_id') END AS session_id,
           json_type(doc, '$.session_id') IS NULL OR json_type(doc, '$.session_id') IN ('NULL', 'VARCHAR') AS session_ok
    FROM {source})
)"""


def _single_requests_sql() -> str:
    return f"""
WITH req AS (
  SELECT request_id, epoch_us(received_at) // 1000 AS clock,
         CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS doc
  FROM ingest_requests WHERE route = '/ingest'
), {_checked_sql("req")}
"""


def _bulk_requests_sql() -> str:
    return f"""
WITH env AS (
  SELECT request_id, epoch_us(received_at) // 1000 AS clock,
         CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS doc
  FROM ingest_requests WHERE route = '/ingest/bulk'
), lists AS (
  SELECT request_id, clock,
         CASE WHEN json_type(doc, '$.events') = 'ARRAY' THEN from_json(json_extract(doc, '$.events'), '["JSON"]') END AS items
  FROM env
), elements AS (
  SELECT request_id, clock, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS doc
  FROM lists WHERE items IS NOT NULL
), {_checked_sql("elements")}, accepted AS (
  SELECT request_id, len(items) AS n FROM lists
  WHERE items IS NOT NULL AND request_id NOT IN (SELECT request_id FROM checked WHERE NOT valid)
)
"""


# Single-event requests checked field by field, as plain SQL over the JSON text.
SINGLE_REQUESTS_SQL = _single_requests_sql()

VALIDATE_EVENT_TYPE_SQL = SINGLE_REQUESTS_SQL + """
SELECT request_id, COALESCE(event_type IN ('view', 'addtocart', 'transaction'), FALSE) AS type_ok
FROM checked WHERE is_object"""

DEFAULT_TIMESTAMP_SQL = SINGLE_REQUESTS_SQL + 'SELECT request_id, "timestamp" FROM checked WHERE is_object'

INGEST_EVENTS_SQL = SINGLE_REQUESTS_SQL + """
SELECT request_id, user_id, item_id, event_type, "timestamp", session_id FROM checked WHERE valid"""

# Bulk envelopes: elements of accepted envelopes (a list whose elements are all valid events).
BULK_REQUESTS_SQL = _bulk_requests_sql()

INGEST_BULK_SQL = BULK_REQUESTS_SQL + """
SELECT request_id, position, user_id, item_id, event_type, "timestamp", session_id FROM checked
WHERE request_id IN (SELECT request_id FROM accepted)"""

INGEST_OUTCOMES_SQL = f"""
WITH single AS ({SINGLE_REQUESTS_SQL} SELECT request_id, valid FROM checked),
bulk AS ({BULK_REQUESTS_SQL} SELECT request_id, n FROM accepted)
SELECT r.route,
       CASE WHEN r.route = '/ingest' THEN s.valid WHEN r.route = '/ingest/bulk' THEN b.request_id IS NOT NULL
            ELSE FALSE END AS accepted,
       COUNT(*) AS requests,
       CAST(SUM(CASE WHEN r.route = '/ingest' AND s.valid THEN 1
                     WHEN r.route = '/ingest/bulk' AND b.request_id IS NOT NULL THEN b.n ELSE 0 END) AS BIGINT) AS events
FROM ingest_requests r
LEFT JOIN single s ON r.route = '/ingest' AND s.request_id = r.request_id
LEFT JOIN bulk b ON r.route = '/ingest/bulk' AND b.request_id = r.request_id
GROUP BY 1, 2"""


def _validate_schema_sql() -> str:
    reasons = [
        ("NOT is_object", api.NOT_AN_OBJECT),
        ("is_object AND user_id IS NULL", api.BAD_USER),
        ("is_object AND item_id IS NULL", api.BAD_ITEM),
        ("is_object AND NOT COALESCE(event_type IN ('view', 'addtocart', 'transaction'), FALSE)", api.BAD_TYPE),
        ('is_object AND "timestamp" IS NULL', api.BAD_TIME),
        ("is_object AND NOT session_ok", api.BAD_SESSION),
    ]
    cases = ", ".join(f"CASE WHEN {cond} THEN '{text}' END" for cond, text in reasons)
    return SINGLE_REQUESTS_SQL + f"""
SELECT request_id, valid AS accepted, list_filter([{cases}], lambda r: r IS NOT NULL) AS reasons
FROM checked"""


# Per single-event request: accepted, and the broken rules in the library's wording and order.
VALIDATE_SCHEMA_SQL = _validate_schema_sql()


def _broken_parts_sql() -> str:
    """SQL for the names of the fields that break a rule in one event of ``checked``."""
    rules = {
        "user_id": "user_id IS NULL",
        "item_id": "item_id IS NULL",
        "event_type": "NOT COALESCE(event_type IN ('view', 'addtocart', 'transaction'), FALSE)",
        "timestamp": '"timestamp" IS NULL',
        "session_id": "NOT session_ok",
    }
    return ", ".join(f"CASE WHEN is_object AND {broken} THEN '{name}' END" for name, broken in rules.items())


# What became of every request, with the distinct parts that broke a rule.
INGEST_AND_STORE_SQL = f"""
WITH single AS ({SINGLE_REQUESTS_SQL}
  SELECT request_id, '/ingest' AS route, 1 AS n, [CASE WHEN NOT is_object THEN 'body' END, {_broken_parts_sql()}] AS parts
  FROM checked
), bulk AS ({BULK_REQUESTS_SQL}
  SELECT env.request_id, '/ingest/bulk' AS route, COALESCE(any_value(len(items)), 0) AS n,
         flatten(list([CASE WHEN env.doc IS NULL THEN 'body' WHEN items IS NULL THEN 'events'
                            WHEN NOT is_object THEN 'events' END, {_broken_parts_sql()}])) AS parts
  FROM env JOIN lists USING (request_id) LEFT JOIN checked USING (request_id) GROUP BY env.request_id
), verdicts AS (
  SELECT request_id, route, n, list_sort(list_distinct(parts)) AS reasons FROM (FROM single UNION ALL FROM bulk)
)
SELECT request_id, route, len(reasons) = 0 AS accepted,
       CAST(CASE WHEN len(reasons) = 0 THEN n ELSE 0 END AS BIGINT) AS events, reasons
FROM verdicts"""


# DuckDB lower-cases some letters to ASCII that Spark keeps apart, so only ASCII types are repaired.
_REPAIRED_SQL = r"""
SELECT *, is_object AND user_id IS NOT NULL AND item_id IS NOT NULL AND "timestamp" IS NOT NULL AND session_ok
          AND COALESCE(repaired IN ('view', 'addtocart', 'transaction'), FALSE) AS passes
FROM (
  SELECT *, CASE lower(trim(event_type, E' \t\n\r')) WHEN 'page_view' THEN 'view' WHEN 'add_to_cart' THEN 'addtocart'
                 WHEN 'purchase' THEN 'transaction' ELSE lower(trim(event_type, E' \t\n\r')) END AS repaired
  FROM (SELECT * REPLACE (CASE WHEN regexp_full_match(event_type, '[\x00-\x7f]*') THEN event_type END AS event_type) FROM checked)
)"""

# Requests that pass with repaired types and did not pass before; bulk requests as a whole.
RECOVER_REJECTED_REQUESTS_SQL = f"""
WITH single AS ({SINGLE_REQUESTS_SQL} SELECT *, 0 AS position FROM ({_REPAIRED_SQL})),
bulk AS ({BULK_REQUESTS_SQL} {_REPAIRED_SQL}),
judged AS (
  SELECT request_id, position, user_id, item_id, repaired, "timestamp", session_id, passes, valid FROM single
  UNION ALL SELECT request_id, position, user_id, item_id, repaired, "timestamp", session_id, passes, valid FROM bulk
)
SELECT request_id, position, user_id, item_id, repaired AS event_type, "timestamp", session_id FROM judged
QUALIFY bool_and(passes) OVER (PARTITION BY request_id) AND NOT bool_and(valid) OVER (PARTITION BY request_id)"""
