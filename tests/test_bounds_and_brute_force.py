"""Jobs without exact SQL: approximate answers checked against exact ones
within their stated error, and order-dependent helpers checked against a
plain Python computation."""

from __future__ import annotations

import json
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for
from tidepool.operators import backtest as B
from tidepool.operators.sequence import next_in_order, prior_running_max
from tidepool.plans import market, pageviews, quakes


@pytest.mark.parametrize("data_set", ["sf0.001", "odd", "sf0.1"])
def test_unique_visitors_within_bound(spark, data_dir, data_set):
    base = f"{data_dir}/{data_set}"
    got = {r["id"]: r["visitors"] for r in pageviews.page_unique_visitors_approx(spark, base).collect()}
    exact = duck_for(base).execute(pageviews.PAGE_UNIQUE_VISITORS_EXACT_SQL).df()
    assert len(got) == len(exact)
    for page, n in zip(exact["id"], exact["visitors"]):
        if n <= 10:
            assert got[page] == n, page
        else:
            assert abs(got[page] - n) <= 0.1 * n, page


def test_location_key_law(spark, data_dir):
    rows = quakes.location_key_roundtrip(spark, f"{data_dir}/odd").collect()
    assert rows and all(r["ok"] and r["parsed_latitude"] == r["latitude"]
                        and r["parsed_longitude"] == r["longitude"] for r in rows)


def test_feed_ingest_values_equal_records(spark, data_dir):
    base = f"{data_dir}/odd"
    got = quakes.quake_feed_ingest(spark, base).toPandas()
    flat = quakes.quake_flatten(spark, base).toPandas().set_index(["poll_id", "pos"])
    for _, r in got.iterrows():
        rec = json.loads(r.value)
        assert set(rec) == {"title", "place", "type", "mag", "magType", "time", "latitude", "longitude"}
        f = flat.loc[(r.poll_id, r.pos)]
        for k, v in rec.items():
            fv = f[k]
            assert (v is None and (fv is None or (isinstance(fv, float) and math.isnan(fv)))) or v == fv


def test_time_ranges_tile(spark, data_dir):
    base = f"{data_dir}/odd"
    a = quakes.quake_time_range(spark, base, "2026-03-05T00:00:00", "2026-03-12T00:00:00")
    b = quakes.quake_time_range(spark, base, "2026-03-12T00:00:00", "2026-03-25T00:00:00")
    c = quakes.quake_time_range(spark, base, "2026-03-05T00:00:00", "2026-03-25T00:00:00")
    assert a.unionAll(b).exceptAll(c).count() == 0 and c.exceptAll(a.unionAll(b)).count() == 0


def _brute_backtest(closes, opens, fast, slow):
    n = len(closes)
    cents = [round(c * 100) for c in closes]
    sign = [None] * n
    for i in range(n):
        if i + 1 >= slow:
            d = slow * sum(cents[i - fast + 1:i + 1]) - fast * sum(cents[i - slow + 1:i + 1])
            sign[i] = (d > 0) - (d < 0)
    fills = []
    for i in range(1, n - 1):
        if sign[i - 1] is not None and sign[i] is not None:
            if sign[i - 1] < 0 < sign[i]:
                fills.append((1, opens[i + 1]))
            elif sign[i - 1] > 0 > sign[i]:
                fills.append((-1, opens[i + 1]))
    equity, ruined = 10_000.0, False
    for (side, entry), (_, exit_) in zip(fills, fills[1:]):
        r = exit_ / entry
        ret = side * (r - 1) - 0.002 * (1 + r)
        ruined = ruined or ret <= -1
        equity = 0.0 if ruined else equity * (1 + ret)
    return len(fills), equity


def test_parameter_sweep_matches_brute_force(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    got = market.sma_parameter_sweep(spark, base).toPandas()
    clean = duck_for(base).execute(market.PRICE_HISTORY_LOAD_SQL + " ORDER BY symbol, ts").df()
    assert len(got) == 8 * clean.symbol.nunique()
    for _, r in got.iterrows():
        s = clean[clean.symbol == r.symbol]
        trades, equity = _brute_backtest(list(s.close), list(s.open), int(r.fast), int(r.slow))
        assert r.trades == trades, (r.symbol, r.fast, r.slow)
        assert abs(r.final_equity - equity) <= 1e-6 * max(1.0, equity), (r.symbol, r.fast, r.slow)


def test_sweep_pair_equals_single_backtest(spark, data_dir):
    base = f"{data_dir}/odd"
    sweep = market.sma_parameter_sweep(spark, base).where("fast = 10 AND slow = 20").toPandas()
    single = market.sma_crossover_backtest(spark, base).toPandas()
    assert_same_rows(sweep, single, ["symbol", "trades", "final_equity"])


def test_prior_running_max_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(g, o, rng.randint(0, 1000)) for g in ("a", "b") for o in rng.sample(range(200), 150)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {(r["g"], r["o"]): r["m"] for r in
           prior_running_max(df, ["g"], "o", "v", "m", bucket_size=16).collect()}
    for g, o, _ in rows:
        prior = [v for g2, o2, v in rows if g2 == g and o2 < o]
        assert got[(g, o)] == (max(prior) if prior else None)


def test_next_in_order_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 50)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, t long")
    got = {r["id"]: r["next_id"] for r in next_in_order(df, ["t", "id"], ["id"], ranges=7).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    for (a, _), (b, _) in zip(order, order[1:]):
        assert got[a] == b
    assert got[order[-1][0]] is None


def test_series_indicator_runs_user_function(spark, data_dir):
    bars = market.clean_bars(spark, f"{data_dir}/odd")

    def cumulative_return(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"symbol": pdf.symbol, "ts": pdf.ts,
                             "growth": pdf.close / pdf.close.iloc[0]})
    got = B.apply_series_indicator(bars, cumulative_return, "symbol string, ts timestamp, growth double")
    first = got.groupBy("symbol").agg(F.min_by("growth", "ts").alias("g")).collect()
    assert got.count() == bars.count() and all(abs(r["g"] - 1.0) < 1e-12 for r in first)


def test_word_count_equals_python_split_on_documents(spark, data_dir):
    from collections import Counter

    from tidepool.operators import words as W
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = {r["word"]: r["count"] for r in W.count_words(W.words(docs, "text")).collect()}
    expected = Counter()
    for row in docs.select("text").toLocalIterator():
        if row["text"] is not None:
            expected.update(row["text"].split())
    assert got == dict(expected)
