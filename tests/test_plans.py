"""Physical plans: parse once, prune columns, push filters, no Python in hot paths."""

from __future__ import annotations

from trendstream.plans import relay, results, trends


def _formatted(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_count_path_parses_once_without_python(spark, sf001):
    df = trends.trending_hashtags(spark, sf001)
    plan = _formatted(df)
    assert plan.count("parseJson") == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    # One exchange on the counting key; a narrow scan may add one spreading exchange.
    assert plan.count("hashpartitioning") - plan.count("hashpartitioning(wire_offset") == 1
    assert plan.count("hashpartitioning(wire_offset") <= 1
    assert "TakeOrderedAndProject" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("value:binary" in r and "msg_key" not in r and "arrived_at" not in r for r in read)


def test_per_kind_top_k_limits_groups_before_the_shuffle(spark, sf001):
    plan = _formatted(trends.top_k_per_kind(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "partial_count" in plan


def test_relay_topic_filter_reaches_the_scan(spark, sf001):
    plan = _formatted(relay.analyze_fulltext_topic(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,fulltext)]" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("topic:string" in r and "value:binary" in r and "arrived_at" not in r for r in read)


def test_latest_snapshot_aggregates_partially(spark, sf001):
    plan = _formatted(results.latest_snapshot(spark, sf001))
    assert "partial_max_by" in plan


def _final_scans(df) -> int:
    import re
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return len(re.findall(r"FileScan parquet [^\n]*?(status_wire|text_relay|result_wire)", final))
