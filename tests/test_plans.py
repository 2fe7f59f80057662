"""Physical plans keep the shape the jobs are designed for: the work stays
in the JVM, per-symbol windows share one exchange, filters reach the scan,
and order scans reuse their input exchange."""

from __future__ import annotations

import re

from tidepool.plans import market, pageviews, topics, words

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]


def final_plan(df) -> str:
    qe = df._jdf.queryExecution()
    qe.toRdd().count()
    return qe.executedPlan().toString().split("== Initial Plan ==")[0]


def exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|rangepartitioning|SinglePartition|RoundRobin)", plan)


def test_word_count_stays_in_the_jvm(spark, data_dir):
    plan = final_plan(words.word_count(spark, f"{data_dir}/sf0.001"))
    assert not any(n in plan for n in PYTHON_NODES)
    # One exchange deduplicates messages, one combines the word counts.
    assert len(exchanges(plan)) <= 2


def test_symbol_windows_share_one_exchange(spark, data_dir):
    for job in (market.sma, market.crossover_signals, market.trade_ledger, market.rolling_volatility):
        found = exchanges(final_plan(job(spark, f"{data_dir}/sf0.001")))
        assert found == ["hashpartitioning(symbol#" + found[0].split("#", 1)[1]], (job.__name__, found)


def test_page_view_decode_parses_once(spark, data_dir):
    plan = final_plan(pageviews.page_view_count(spark, f"{data_dir}/sf0.001"))
    assert plan.count("from_json") == 1


def test_audit_reads_the_logs_once(spark, data_dir):
    plan = final_plan(topics.topic_partition_audit(spark, f"{data_dir}/sf0.001"))
    assert "ReusedExchange" in plan
