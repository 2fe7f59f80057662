"""Record decoding, equity curves, and live jobs that stop and continue."""

from __future__ import annotations

import datetime as dt
import json
import random
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tidepool.operators import backtest as B
from tidepool.operators.bars import distinct_bars, normalize, window_rollup
from tidepool.operators.records import Field, decode_records
from tidepool.plans import jobs, market
from tidepool.session import run_folder
from tidepool.streaming.bars import BARS, bars_to_recompute
from tidepool.tables import read_table, table_path


def test_declared_record(spark):
    record = {"name": Field(), "size": Field("integer", nullable=True),
              "share": Field("number", optional=True, default=0.5)}
    cases = [
        (b'{"name": "a", "size": 3, "share": 1, "more": []}', ("a", 3, 1.0, None)),
        (b'{"name": "a", "size": null}', ("a", None, 0.5, None)),
        (b'{"name": "a", "size": 2.0}', ("a", 2, 0.5, None)),
        (None, (None, None, None, "null_value")),
        (b"\xff", (None, None, None, "bad_utf8")),
        (b"[1]", (None, None, None, "bad_json")),
        (b'{"name": "a", "size": 3} {}', (None, None, None, "bad_json")),
        (b'{"size": "x"}', (None, None, None, "missing_field")),
        (b'{"name": null, "size": 3}', (None, None, None, "wrong_type")),
        (b'{"name": "a", "size": 3.5}', (None, None, None, "wrong_type")),
        (b'{"name": "a", "size": 99999999999999999999}', (None, None, None, "wrong_type")),
        (b'{"name": "a", "size": 3, "share": null}', (None, None, None, "wrong_type")),
    ]
    messages = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "offset bigint, value binary")
    got = decode_records(messages, record, ["offset"]).orderBy("offset").collect()
    assert [tuple(row)[1:] for row in got] == [want for _, want in cases]


def test_topic_records_hold_the_declared_members(spark, data_dir):
    got = jobs.decode_topics(spark, f"{data_dir}/odd").toPandas()
    assert not got.duplicated(["topic", "partition", "offset"]).any()
    assert (got.record.isna() == got.error.notna()).all() and got.error.notna().any()
    members = got[got.error.isna()].groupby("topic").record.agg(lambda r: set(map(tuple, map(json.loads, r))))
    assert members.to_dict() == {"page_views": {("id", "user", "ref")},
                                 "users": {("first_name", "last_name", "email")}}


def test_equity_curve_follows_the_trades(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    curve = jobs.write_equity_curve(spark, base).toPandas().sort_values(["symbol", "ts"])
    trades = market.trade_ledger(spark, base).toPandas()
    closes = market.clean_bars(spark, base).toPandas().set_index(["symbol", "ts"]).close
    for symbol, bars in curve.groupby("symbol"):
        own, peak = trades[trades.symbol == symbol].sort_values("entry_ts"), 10_000.0
        for bar in bars.itertuples():
            realised = 10_000.0
            for ret in own[own.exit_ts <= bar.ts].ret:
                realised = realised * (1 + ret) if realised and ret > -1 else 0.0
            held = own[(own.entry_ts <= bar.ts) & ~(own.exit_ts <= bar.ts)]
            equity, position = realised, 0
            if len(held):
                position = held.side.iloc[0]
                change = closes[symbol, bar.ts] / held.entry_price.iloc[0] - 1
                equity = max(0.0, realised * (1 + position * change - 0.002))
            peak = max(peak, equity)
            assert bar.position == position
            assert (bar.realised, bar.equity, bar.drawdown) == pytest.approx((realised, equity, 1 - equity / peak))
    last = curve.groupby("symbol").realised.last()
    final = market.sma_crossover_backtest(spark, base).toPandas().set_index("symbol").final_equity
    pd.testing.assert_series_equal(last.sort_index(), final.sort_index(), check_names=False)


def test_indicator_takes_a_users_function(spark, data_dir):
    bars = market.clean_bars(spark, f"{data_dir}/sf0.001")
    got = B.series_indicator(bars, lambda closes: closes.cummax()).toPandas()
    want = got.sort_values("ts").groupby("symbol").close.cummax()
    assert len(got) and (got.value == want.reindex(got.index)).all()


def _crossings(bars: pd.DataFrame) -> set:
    """Signals by exact fractions, bar by bar."""
    found = set()
    for symbol, own in bars.sort_values("ts").groupby("symbol"):
        closes = [Fraction(repr(c)) for c in own.close.tolist()]
        gaps = [sum(closes[i - 9:i + 1]) * 2 - sum(closes[i - 19:i + 1]) for i in range(19, len(closes))]
        for i, (a, b) in enumerate(zip(gaps, gaps[1:]), start=20):
            if a * b < 0:
                found.add((symbol, own.ts.iloc[i], "buy" if b > 0 else "sell"))
    return found


def _deliver(spark, base, name, landed, part, parts):
    """Land every ``parts``-th row of a table, as a poller would over time."""
    rows = read_table(spark, base, name)
    (rows.where(F.pmod(F.xxhash64("seq" if name == "telemetry" else "poll_id"), F.lit(parts)) == part)
     .write.mode("append").parquet(table_path(landed, name)))


def test_live_orders_do_not_depend_on_arrival(spark, data_dir):
    base, root = f"{data_dir}/sf0.001", run_folder(spark, "test_live_orders")
    for part in range(3):  # bars arrive out of order, over three runs
        _deliver(spark, base, "bar_polls", f"{root}/landed", part, 3)
        got = jobs.publish_live_orders(spark, f"{root}/landed", f"{root}/job").toPandas()
    want = _crossings(market.bar_ingest(spark, base).toPandas())
    assert want and set(got[["symbol", "ts", "side"]].itertuples(index=False, name=None)) == want

    topic = spark.read.parquet(f"{root}/job/orders_topic").toPandas()
    assert (topic.value == b"cancel").any()  # orders that a late bar overturned
    latest = topic.sort_values("batch_id").drop_duplicates(["key", "ts"], keep="last")
    stand = latest[latest.value != b"cancel"]
    assert {(bytes(k).decode(), t, bytes(v).decode()) for k, t, v in zip(stand.key, stand.ts, stand.value)} == want
    jobs.publish_live_orders(spark, f"{root}/landed", f"{root}/job")
    assert spark.read.parquet(f"{root}/job/orders_topic").count() == len(topic)


def test_bar_topic_matches_the_bar_table(spark, data_dir):
    base = f"{data_dir}/odd"
    got = jobs.publish_bars(spark, base).toPandas()
    assert (got.key == got.value).all()
    records = pd.DataFrame(map(json.loads, got.value))
    assert (pd.to_datetime(records.datetime).dt.tz_localize(None) == got.ts).all()
    records = records.rename(columns=str.lower).assign(symbol=records.Name, ts=got.ts)
    assert_same_rows(records, market.bar_ingest(spark, base).toPandas(),
                     ["symbol", "ts", "open", "high", "low", "close", "volume"])


def test_kpi_reports_continue_after_a_restart(spark, data_dir):
    base, root = f"{data_dir}/odd", run_folder(spark, "test_kpi_reports")
    for part in range(2):
        _deliver(spark, base, "telemetry", f"{root}/landed", part, 2)
        total, daily = jobs.total_kpis(spark, f"{root}/landed", f"{root}/job").first()
        assert total == daily > 0
    reports = spark.read.parquet(f"{root}/job/kpi_reports").orderBy("batch_id").toPandas().total
    assert reports.is_monotonic_increasing and reports.iloc[0] < reports.iloc[-1]


def test_windows_expire_by_poll_however_the_stream_is_cut(spark):
    # Made-up bars: the second of each bar's time, poll by poll.
    arrivals = [[0, 9, 10], [44], [100], [5], [45, 6, 41], [41, 99]]
    polls = []
    for n, seconds in enumerate(arrivals):
        for i, second in enumerate(seconds):
            bar = {"t": f"2026-03-02T10:{second // 60:02}:{second % 60:02}Z",
                   "o": second, "h": second + 1, "l": second - 1, "c": second, "v": 1}
            polls.append((10 * n + (i if n == 0 else 0), n, json.dumps({f"S{i}" if n == 0 else "S0": bar})))
    rows = spark.createDataFrame(polls, "poll_id bigint, n int, body string").select(
        "poll_id", F.timestamp_seconds(F.col("n") + 1_772_445_600).alias("polled_at"), "body", "n")
    want = window_rollup(normalize(rows)).toPandas()
    assert want[want.symbol == "S0"].bars.sum() == 6  # 5 and 6 s come after 100 s was seen

    for cuts in ([range(6)], [range(2), range(2, 4), range(4, 6)], [[n] for n in range(6)]):
        root = run_folder(spark, "test_poll_windows")
        for part in cuts:
            (rows.where(F.col("n").isin(list(part))).drop("n")
             .write.mode("append").parquet(table_path(f"{root}/landed", "bar_polls")))
            got = jobs.roll_up_bars(spark, f"{root}/landed", f"{root}/job")
        assert_same_rows(got.toPandas(), want, list(want.columns))


def test_only_bars_near_new_ones_are_recomputed(spark):
    """Signals of the recomputed stretch equal those of the whole history; made-up closes."""
    start = dt.datetime(2026, 3, 2, 15)
    draw = random.Random(4)

    def bar(symbol, at, batch):
        close = float(draw.randint(90, 110))
        return (1, start, symbol, at, close, close, close, close, 1.0, batch, at.date())

    # One symbol has a bar every 30 minutes, the other five a day.
    history = [bar("BUSY", start + dt.timedelta(minutes=30 * i), 0) for i in range(2000)]
    history += [bar("RARE", start + dt.timedelta(days=i // 5, minutes=i % 5), 0) for i in range(200)]
    late = [bar("BUSY", start + dt.timedelta(days=20, minutes=1), 1),
            bar("RARE", start + dt.timedelta(days=21, minutes=9), 1)]
    stored = spark.createDataFrame(history + late, BARS).cache()
    near, moved = bars_to_recompute(stored, stored.where("batch_id = 1"))
    assert 80 < near.count() < 1500
    inside = "ts >= first AND ts <= last"
    assert moved.count() == 2
    whole = B.live_signals(distinct_bars(stored))
    before = B.live_signals(distinct_bars(stored.where("batch_id = 0")))
    found = B.live_signals(near).join(moved, "symbol").where(inside).select(whole.columns)
    assert sorted(found.collect()) == sorted(whole.join(moved, "symbol").where(inside).select(whole.columns).collect())
    # Nothing outside the stretch has moved.
    outside = f"NOT ({inside})"
    assert sorted(whole.join(moved, "symbol").where(outside).select(whole.columns).collect()) == sorted(
        before.join(moved, "symbol").where(outside).select(whole.columns).collect())
