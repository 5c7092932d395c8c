"""Trailing-window detection: hand-derived cases and properties."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from authwatch import SLIDING_WINDOW, BruteForceRule, Scope, detect
from authwatch.operators.detect import detect_scopes, failure_counts
from authwatch.operators.rules import GuessedPasswordRule
from tests.events import auth_rows, brute_force_counts, failures

SPLITS = [None, 1, 7, 3600]

CASES = {
    # name: (times, alerts over all time, alerts with 30-second buckets)
    "below_threshold": ([0, 1, 2, 3], [], []),
    "no_cooldown": ([0, 1, 2, 3, 4, 5, 6], [(4, 5), (5, 6), (6, 7)], [(4, 5), (5, 6), (6, 7)]),
    "edge_excluded": ([0, 15, 30, 45, 60], [], []),
    "just_inside": ([0, 15, 30, 45, 59.999999], [(59.999999, 5)], []),
    "ties": ([7, 7, 7, 7, 7, 7], [(7, 5), (7, 6)], [(7, 5), (7, 6)]),
    "straddles_bucket": ([27, 28, 29, 30, 31], [(31, 5)], []),
    "bucket_undercount": ([28, 29, 30, 31, 32, 33, 34], [(32, 5), (33, 6), (34, 7)], [(34, 5)]),
    "two_bursts": ([0, 1, 2, 3, 4, 100, 101, 102, 103, 104], [(4, 5), (104, 5)], [(4, 5), (104, 5)]),
    "before_epoch": ([-2, -1, 0, 1, 2], [(2, 5)], []),
}


def _alerts(df):
    return sorted((r["timestamp"], r["count"]) for r in df.collect())


@pytest.mark.parametrize("split", SPLITS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_hand_derived_cases(spark, name, split):
    times, whole, bucketed = CASES[name]
    events = failures(spark, times)
    rule = BruteForceRule(threshold=5, window_seconds=60)
    got = detect(events, rule, split_seconds=split)
    assert _alerts(got) == sorted((float(t), c) for t, c in whole)
    got_b = detect(events, rule, SLIDING_WINDOW, split_seconds=split)
    assert _alerts(got_b) == sorted((float(t), c) for t, c in bucketed)
    assert {r["window_seconds"] for r in got_b.collect()} <= {60}


def test_success_does_not_reset(spark):
    rows = [("ssh", "a", "failure", t) for t in [0, 1, 2, 3]] + [("ssh", "a", "success", 3.5), ("ssh", "a", "failure", 4)]
    assert _alerts(detect(auth_rows(spark, rows), BruteForceRule(5, 60))) == [(4.0, 5)]


@pytest.mark.parametrize(
    "odd",
    [("SSH", "failure"), ("http", "failure"), ("ssh", None), ("ssh ", "failure"), ("ssh", "FAILURE")],
)
def test_one_non_matching_row_prevents_alert(spark, odd):
    rows = [("ssh", "a", "failure", t) for t in [0, 1, 2, 3]] + [(odd[0], "a", odd[1], 4)]
    assert _alerts(detect(auth_rows(spark, rows), BruteForceRule(5, 60))) == []


def test_split_addresses_do_not_alert(spark):
    rows = [("ssh", "a" if t % 2 else "b", "failure", t) for t in range(5)]
    assert _alerts(detect(auth_rows(spark, rows), BruteForceRule(5, 60))) == []


def test_null_address_is_a_key(spark):
    got = detect(failures(spark, [0, 1, 2, 3, 4], ip=None), BruteForceRule(5, 60)).collect()
    assert [(r["source_ip"], r["timestamp"], r["count"]) for r in got] == [(None, 4.0, 5)]


def test_two_rules_keep_their_own_counts(spark):
    events = failures(spark, [0, 1, 2, 3, 4])
    got = detect(events, [BruteForceRule(4, 60), BruteForceRule(5, 60), BruteForceRule(5, 60)])
    assert _alerts(got) == [(3.0, 4), (4.0, 5), (4.0, 5), (4.0, 5)]


def test_default_rule_and_bucket_window_label(spark):
    events = failures(spark, [0, 1, 2, 3, 4])
    got = detect(events, BruteForceRule()).collect()
    assert [(r["timestamp"], r["count"], r["window_seconds"]) for r in got] == [(4.0, 5, 10)]
    got = detect(events, BruteForceRule(5, 60), Scope("b30", bucket_seconds=30)).collect()
    assert [(r["timestamp"], r["count"], r["window_seconds"], r["strategy"]) for r in got] == [(4.0, 5, 60, "b30")]


def test_invalid_rule_parameters_are_refused():
    for bad in [dict(threshold=0), dict(window_seconds=-1), dict(threshold=None), dict(window_seconds=1.5)]:
        with pytest.raises(ValueError):
            BruteForceRule(**bad)


def test_row_order_and_partitioning_do_not_matter(spark):
    times = [0, 1, 1, 2, 3, 3, 3, 5, 50, 61, 62, 63, 64, 65]
    events = failures(spark, times)
    a = _alerts(detect(events, BruteForceRule(5, 60)))
    b = _alerts(detect(events.repartition(5).orderBy("timestamp", ascending=False), BruteForceRule(5, 60)))
    assert a == b and a


row = st.tuples(
    st.sampled_from(["ssh", "ssh", "ssh", "SSH", "http"]),
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["failure", "failure", "success", None]),
    st.one_of(st.none(), st.integers(-40, 200).map(float), st.integers(-400, 2000).map(lambda x: x / 10)),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=40), window=st.sampled_from([1, 5, 30]), bucket=st.sampled_from([None, 7, 30]))
def test_counts_match_definition(spark, rows, window, bucket):
    expected = brute_force_counts(rows, window, bucket)
    events = auth_rows(spark, rows)
    for split in (None, 1, 2, 7):
        got = failure_counts(events, window, bucket_seconds=bucket, split_seconds=split).collect()
        assert {r["event_seq"]: r["count"] for r in got} == expected


@pytest.mark.parametrize("split", SPLITS)
def test_successes_are_judged_but_not_counted(spark, split):
    rows = [("ssh", "a", "failure", t) for t in (0, 10, 20)] + [("ssh", "a", "success", t) for t in (20, 299, 300)]
    rows += [("ssh", "a", "failure", 301), ("ssh", "b", "success", 30), ("http", "a", "success", 30)]
    got = detect(auth_rows(spark, rows), [GuessedPasswordRule(3, 300), BruteForceRule(3, 300)], split_seconds=split)
    found = sorted((r["rule"], r["timestamp"], r["count"]) for r in got.collect())
    guessed = "success_after_failures"
    assert found == [("ssh_brute_force", 20.0, 3), ("ssh_brute_force", 301.0, 3), (guessed, 20.0, 3), (guessed, 299.0, 3)]


@pytest.mark.parametrize("split", SPLITS)
def test_a_scope_with_keys_counts_each_of_them_apart(spark, split):
    events = failures(spark, [0, 1, 20, 21, 40]).withColumn("site", F.when(F.col("timestamp") % 20 == 1, "x"))
    scopes = [Scope("per_site", keys=("site",)), Scope("all")]
    got = detect_scopes(events, [BruteForceRule(3, 60)], scopes, split_seconds=split)
    found = sorted((r["strategy"], r["timestamp"], r["count"]) for r in got.collect())
    assert found == [("all", 20.0, 3), ("all", 21.0, 4), ("all", 40.0, 5), ("per_site", 40.0, 3)]
