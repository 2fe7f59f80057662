"""Hand-worked cases for edge conditions, on rows built inside the tests."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.functions.text import decode_utf8, split_words
from tidepool.operators import backtest as B
from tidepool.operators import pageviews as PV
from tidepool.operators import quakes as Q
from tidepool.operators import words as W
from tidepool.tables import ENVELOPE

UTC = dt.timezone.utc
# Every character Python's str.split() treats as whitespace.
PY_WHITESPACE = [chr(c) for c in range(0x110000) if chr(c).isspace()]


def envelope(spark, values, topic="t"):
    ts = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [(None, v, topic, 0, i, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_whitespace_class_matches_python(spark):
    text = "".join(f"a{w}" for w in PY_WHITESPACE) + "b"
    got = spark.createDataFrame([(text,)], "t string").select(split_words(F.col("t"))).first()[0]
    assert got == text.split()


@settings(max_examples=25, deadline=None)
@given(st.text(alphabet=st.sampled_from(["a", "B", ",", "é", "蛚", " ", "\t", "　",
                                         "\x1f", " ", "​", "\n"]), max_size=40))
def test_split_equals_python_split(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(split_words(F.col("t"))).first()[0]
    assert got == text.split()


def test_split_small_case(spark):
    df = spark.createDataFrame([(" a  b\tA c\x1fd, ",), ("",)], "t string")
    got = [r[0] for r in df.select(split_words(F.col("t"))).collect()]
    assert got == [["a", "b", "A", "c", "d,"], []]


def test_decode_rejects_bad_utf8(spark):
    df = spark.createDataFrame([(b"hey",), (b"\xff\xfe",), (b"",), (None,)], "v binary")
    assert [r[0] for r in df.select(decode_utf8(F.col("v"))).collect()] == ["hey", None, "", None]


def test_count_and_lookup(spark):
    texts = W.decode_text(envelope(spark, [b"a b a", b"A"]))
    ws = W.words(texts)
    counts = {r["word"]: r["count"] for r in W.count_words(ws).collect()}
    assert counts == {"a": 2, "b": 1, "A": 1}
    got = {r["word"]: r["count"] for r in W.lookup_words(spark, ws, ["a", "A", "z", "a", None]).collect()}
    assert got == {"a": 2, "A": 1, "z": 0}


def test_json_pair_escapes(spark):
    counts = spark.createDataFrame([('q"\\\n', 3)], "word string, count long")
    import json
    assert json.loads(W.counts_as_json(counts).first()["json"]) == {'q"\\\n': 3}


def test_map_and_forward(spark):
    texts = W.decode_text(envelope(spark, [b"hey", b"", b"\xff", None]))
    emitted, forwarded = W.map_and_forward(texts, "YOLO")
    assert sorted(r["value"] for r in emitted.collect()) == ["YOLO", "heyYOLO"]
    assert sorted(r["value"] for r in forwarded.collect()) == ["", "hey"]


def test_page_view_reasons(spark):
    # Made-up messages covering each rejection reason.
    values = [None, b"\xff", b"{oops", b"[1]", b'{"id":"/a"}', b'{"id":5,"user":"u"}',
              b'{"id":"/a","user":1}', b'{"user":null,"id":"/Home ","x":1}']
    got = [(r["id"], r["user"], r["error"]) for r in
           PV.decode_page_views(envelope(spark, values)).orderBy("offset").collect()]
    assert got == [(None, None, "null_value"), (None, None, "bad_utf8"), (None, None, "bad_json"),
                   (None, None, "bad_json"), (None, None, "missing_field"),
                   (None, None, "wrong_type"), (None, None, "wrong_type"), ("/Home ", None, None)]


def test_page_view_counts_repeat_visits(spark):
    views = PV.accepted(PV.decode_page_views(envelope(
        spark, [b'{"id":"p1","user":"u1"}', b'{"id":"p1","user":"u1"}', b'{"id":"p2","user":"u1"}'])))
    assert {r["id"]: r["views"] for r in PV.count_views(views).collect()} == {"p1": 2, "p2": 1}


def _polls(spark, bodies):
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 2, tzinfo=UTC), "2026-03-02T00:00:00", 200, b)
         for i, b in enumerate(bodies)],
        "poll_id long, polled_at timestamp, start_time string, http_status int, body string")


def test_geometry_cases_and_axes(spark):
    body = ('{"features":[{"id":"a","properties":{"title":"x"}},'
            '{"id":"b","properties":{},"geometry":null},'
            '{"id":"c","properties":{},"geometry":{"coordinates":[120.5,23.25,10.0]}}]}')
    checked = Q.check_polls(_polls(spark, [body, "{oops"]))
    flat = {r["event_id"]: (r["latitude"], r["longitude"]) for r in Q.flatten(checked).collect()}
    assert flat == {"a": (0.0, 0.0), "b": (None, None), "c": (23.25, 120.5)}
    swapped = {r["event_id"]: (r["latitude"], r["longitude"])
               for r in Q.flatten(checked, swap_axes=True).collect()}
    assert swapped["c"] == (120.5, 23.25)
    assert [(r["poll_id"], r["reason"]) for r in Q.rejected_polls(checked).collect()] == [(1, "bad_json")]


def test_last_feature(spark):
    body = '{"features":[{"id":"x"},{"id":"y"},{"id":"z"}]}'
    got = Q.last_feature(Q.check_polls(_polls(spark, [body, '{"features":[]}']))).collect()
    assert [(r["poll_id"], r["pos"], r["event_id"]) for r in got] == [(0, 2, "z")]


def test_location_key_parse(spark):
    df = spark.createDataFrame([("1.5,2.5",), ("1.5",), ("a,b",)], "k string")
    lat, lon, ok = Q.parse_location_key(F.col("k"))
    assert [tuple(r) for r in df.select(lat, lon, ok).collect()] == \
        [(1.5, 2.5, True), (None, None, False), (None, None, False)]


def test_location_key_law_for_awkward_doubles(spark):
    vals = [(1e-4, -0.0005), (12345678.9, -1e-7), (0.1, 180.0), (-89.9999, 5e-324)]
    counts = spark.createDataFrame(vals, "latitude double, longitude double")
    for r in Q.location_key_roundtrip(counts).collect():
        assert r["ok"] and r["parsed_latitude"] == r["latitude"] and r["parsed_longitude"] == r["longitude"]
        assert "E" not in r["key"]


def _bars(spark, closes, opens=None):
    opens = opens or closes
    start = dt.datetime(2026, 1, 1, 21, tzinfo=UTC)
    rows = [("S", start + dt.timedelta(days=i), float(o), float(max(o, c)), float(min(o, c)), float(c), 1.0)
            for i, (o, c) in enumerate(zip(opens, closes))]
    return spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, "
                                       "low double, close double, volume double")


def test_tie_is_no_cross(spark):
    bars = _bars(spark, [10, 9, 8, 10, 13, 14, 11, 8, 7])
    sig = [(r["ts"].day, r["side"]) for r in B.signals(bars, 2, 3).orderBy("ts").collect()]
    assert sig == [(7, "sell")]


def test_trade_and_equity(spark):
    bars = _bars(spark, [10, 9, 8, 11, 13, 14, 11, 8, 7], [10, 10, 9, 8, 11, 13, 14, 12, 8])
    ledger = B.trade_ledger(bars, 2, 3).orderBy("entry_ts").collect()
    assert [(t["side"], t["entry_price"]) for t in ledger] == [(1, 11.0), (-1, 12.0)]
    assert abs(ledger[0]["ret"] - 0.086727) < 1e-6 and ledger[1]["exit_ts"] is None
    summary = B.summarize(B.trade_ledger(bars, 2, 3), bars).first()
    assert abs(summary["final_equity"] - 10867.27) < 0.01
    assert summary["trades"] == 2 and summary["closed_trades"] == 1 and summary["max_drawdown"] == 0.0


def _samples(spark, rows):
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 2, tzinfo=UTC), m, lab, v) for i, (m, lab, v) in enumerate(rows)],
        "seq long, ts timestamp, metric string, labels map<string,string>, value double")
