"""One odd value loses its own record at most, never its neighbours or the job.

All values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidepool.operators import backtest, bars, pageviews, quakes
from tidepool.plans import jobs
from tidepool.tables import QUAKE_POLLS

NOW = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def polls(spark, *bodies):
    return spark.createDataFrame([(i, NOW, "2026-03-02T11:59:55", 200, b) for i, b in enumerate(bodies)], QUAKE_POLLS)


def test_repeated_member_stays_in_its_feature(spark):
    body = ('{"features": [{"id": "a", "properties": {"mag": 1, "mag": 2}}, {"id": "b", "id": "c"},'
            ' {"id": "d", "properties": {"mag": 4}}]}')
    found = quakes.flatten(quakes.check_polls(polls(spark, body))).select("event_id", "mag").collect()
    assert sorted(map(tuple, found)) == [("a", 2.0), ("c", None), ("d", 4.0)]


def test_repeated_member_stays_in_its_bar(spark):
    bar = '{"t": "2026-03-02T15:00:00Z", "o": 1, "h": 1, "l": 1, "c": 1, "v": 1%s}'
    body = '{"ABCD": %s, "EFGH": %s}' % (bar % "", bar % ', "v": 7')
    found = bars.normalize(polls(spark, body)).select("symbol", "volume").collect()
    assert sorted(map(tuple, found)) == [("ABCD", 1.0), ("EFGH", 7.0)]


def test_repeated_member_in_a_field_of_the_wrong_type(spark):
    message = spark.createDataFrame([("page_views", 0, 0, b'{"id": {"a": 1, "a": 2}, "user": "u1"}')],
                                    "topic string, partition int, offset long, value binary")
    assert pageviews.decode_page_views(message).first()["error"] == "wrong_type"


def test_event_times_out_of_range(spark):
    times = [2 ** 63 - 1, -2 ** 63, 253_402_300_800_000, 0]
    body = json.dumps({"features": [{"id": str(i), "properties": {"time": t}} for i, t in enumerate(times)]})
    flat = quakes.flatten(quakes.check_polls(polls(spark, body)))
    found = {r.time: r.event_time is None for r in flat.collect()}
    assert found == {times[0]: True, times[1]: True, times[2]: True, 0: False}
    quakes.magnitude_daily(flat).collect()


def test_alert_report_of_a_quiet_period(spark, data_dir):
    report = jobs.report_alerts(spark, f"{data_dir}/sf0.001", "1990-01-01 00:00:00", "1990-01-02 00:00:00")
    assert report.columns == ["poll_id", "pos", "time", "place", "cdi", "tsunami"]
    assert report.collect() == []


def test_signals_at_extreme_prices(spark):
    shape = [5.0] * 20 + [4.0] * 5 + [9.0] * 15 + [1.0] * 20

    def sides(exponent):
        rows = [("ABCD", NOW + dt.timedelta(minutes=i), float(f"{c}e{exponent}")) for i, c in enumerate(shape)]
        found = backtest.live_signals(spark.createDataFrame(rows, "symbol string, ts timestamp, close double"))
        return [r.side for r in found.orderBy("ts").collect()]

    assert sides(0) == ["buy", "sell"]
    assert sides(-9) == sides(14) == sides(0)
    assert sides(-20) == sides(17) == []


def test_exact_decimals_of_prices(spark):
    prices = spark.createDataFrame([(0.1 + 0.2,), (1e17,), (float("nan"),), (None,)], "p double")
    found = [r[0] for r in prices.select(backtest.as_written(F.col("p"))).collect()]
    assert str(found[0]) == "0.30000000000000004" and found[1:] == [None] * 3
