"""Importing the historical text log."""

from __future__ import annotations

import pandas as pd

from sessionflow.operators import raw_log
from sessionflow.plans import raw_log as raw_plans
from sessionflow.sources.raw_log import read_raw_csv
from tests.helpers import assert_same_rows, duck, rows_of

# A made-up log: header in mixed case with an extra column; types in several spellings.
SAMPLE_CSV = """Timestamp,VisitorId,Event,ItemId,Extra
1700000000000,1,VIEW,10,
1700000030000,1,AddToCart,10,
1700000060000,1,transaction,10,77
1700000090000,2,search,11,
1700000120000,2,,11,
1700000150000,2, view,11,
"""


def test_csv_import_keeps_known_types(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(SAMPLE_CSV, encoding="utf-8")
    raw = read_raw_csv(spark, str(path))
    assert raw.columns == ["timestamp", "visitorid", "event", "itemid", "extra"]
    assert raw.count() == 6
    assert [r.event for r in raw.collect()][-1] == " view"
    got = raw_log.import_raw_events(raw).orderBy("timestamp").collect()
    assert [tuple(r) for r in got] == [
        (1, 10, "view", 1700000000000),
        (1, 10, "addtocart", 1700000030000),
        (1, 10, "transaction", 1700000060000),
    ]


def test_csv_keeps_empty_apart_from_null(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text('timestamp,visitorid,event,itemid\n1,2,"",4\n1,2,,4\n1, 2 ,\tview,x\n', encoding="utf-8")
    got = [tuple(r) for r in read_raw_csv(spark, str(path)).collect()]
    assert got == [("1", "2", "", "4"), ("1", "2", None, "4"), ("1", " 2 ", "\tview", "x")]


def test_csv_header_with_byte_order_mark(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text("\ufeffTIMESTAMP,ItemId,visitorID,EVENT\n5,6,7,view\n", encoding="utf-8")
    raw = read_raw_csv(spark, str(path))
    assert raw.columns == ["timestamp", "itemid", "visitorid", "event"]
    assert [tuple(r) for r in raw_log.import_raw_events(raw).collect()] == [(7, 6, "view", 5)]


def test_integer_text(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("+4",), ("1.0",), ("abc",), ("",), (None,), ("99999999999999999999",)], "t string")
    assert [r[0] for r in df.select(raw_log.integer_text("t")).collect()] == [12, -3, 4, None, None, None, None, None]


def test_normalize_event_type_is_full_unicode_lower(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_events.parquet")
    got = raw_log.normalize_event_type(raw_log.normalize_columns(raw)).toPandas()
    src = raw.toPandas()
    expected = pd.DataFrame({
        "user_id": src["visitorid"], "item_id": src["itemid"],
        "event_type": src["event"].map(lambda s: s.lower() if isinstance(s, str) else s),
        "timestamp": src["timestamp"],
    })
    assert rows_of(got) == rows_of(expected)


def test_lookalikes_never_pass(spark):
    df = spark.createDataFrame([("vİew",), ("ｖｉｅｗ",), ("VIEW",), ("view ",)], "event_type string")
    kept = [r.event_type for r in raw_log.filter_event_types(raw_log.normalize_event_type(df)).collect()]
    assert kept == ["view"]


def test_import_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        con = duck(folder)
        for name in ("normalize_columns", "filter_event_types", "sessions_from_raw_log"):
            expected = con.execute(getattr(raw_plans, name.upper() + "_SQL")).df()
            assert_same_rows(getattr(raw_plans, name)(spark, folder), expected)
        assert_same_rows(raw_log.import_raw_events(raw_plans.raw_events(spark, folder)),
                         con.execute(raw_plans.IMPORT_RAW_EVENTS_SQL).df())
