"""Physical plan shape of the hot paths."""

from authwatch import BruteForceRule, detect
from authwatch.plans import detection


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_time_detection_is_one_shuffle_without_python(spark, data_root):
    events = spark.read.parquet(f"{data_root}/sf0.001/auth_events.parquet")
    plan = _plan(detect(events, BruteForceRule(5, 60)))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan


def test_rule_sets_share_one_scan_and_shuffle(spark, data_root):
    plan = _plan(detection.detect_serial(spark, f"{data_root}/sf0.001"))
    assert plan.count("Exchange") == 1
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1


def test_failure_filter_reaches_the_scan(spark, data_root):
    plan = _plan(detection.brute_force_alerts(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(source_type), IsNotNull(outcome), EqualTo(source_type,ssh), EqualTo(outcome,failure)" in plan


def test_backfill_reads_only_its_day(spark, data_root):
    plan = _plan(detection.backfill_alerts_for_day(spark, f"{data_root}/sf0.001"))
    assert "GreaterThanOrEqual(timestamp," in plan and "LessThan(timestamp," in plan


def test_arrival_order_counts_partition_by_sequence_chunk(spark, data_root):
    # Small chunks, so the input spans several of them.
    spark.conf.set("authwatch.split.arrivals", "301")
    try:
        plan = _plan(detection.arrival_order_alerts(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("authwatch.split.arrivals")
    assert "hashpartitioning(_kn" in plan and "_c#" in plan.split("hashpartitioning(_kn", 1)[1].split(")", 1)[0]


def test_horizon_rule_partitions_by_time_chunk(spark, data_root):
    plan = _plan(detection.custom_rule_alerts(spark, f"{data_root}/sf0.001"))
    exchange = plan.split("hashpartitioning(", 1)[1].split(")", 1)[0]
    assert "_kn" in exchange and "_c" in exchange
