"""Arrival-order counting: permanent eviction, no upper time edge."""

import heapq

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from authwatch.plans.detection import _arrival
from authwatch.functions.timecols import MICROS
from tests.events import auth_rows, brute_force_counts, failures


def reference(rows, window):
    """Per address, in list order: add t, drop every time <= t - W; count."""
    live = {}
    out = {}
    w = round(window * MICROS)
    for i, (stype, ip, oc, t) in enumerate(rows):
        if stype != "ssh" or oc != "failure" or t is None:
            continue
        us = round(t * MICROS)
        h = live.setdefault(ip, [])
        heapq.heappush(h, us)
        while h and h[0] <= us - w:
            heapq.heappop(h)
        out[i] = len(h)
    return out


def _counts(df):
    return {r["event_seq"]: r["count"] for r in df.collect()}


def test_late_row_counts_newer_rows(spark):
    got = _counts(_arrival(failures(spark, [100, 101, 102, 103, 0]), 60))
    assert [got[i] for i in range(5)] == [1, 2, 3, 4, 5]


def test_eviction_is_permanent(spark):
    got = _counts(_arrival(failures(spark, [0, 1, 2, 3, 100, 4]), 60))
    assert [got[i] for i in range(6)] == [1, 2, 3, 4, 1, 2]


def test_sorted_input_equals_event_time_counts(spark):
    rows = [("ssh", ip, "failure", t) for t, ip in [(0, "a"), (1, "a"), (1, "b"), (2, "a"), (61, "a"), (61.5, None), (62, None)]]
    assert _counts(_arrival(auth_rows(spark, rows), 60)) == brute_force_counts(rows, 60)


row = st.tuples(
    st.sampled_from(["ssh", "ssh", "http"]),
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["failure", "failure", "success"]),
    st.one_of(st.none(), st.integers(-20, 120).map(float)),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=40), window=st.sampled_from([1, 10, 30]))
def test_matches_reference(spark, rows, window):
    assert _counts(_arrival(auth_rows(spark, rows), window)) == reference(rows, window)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=60), window=st.sampled_from([1, 10, 30]), split=st.sampled_from([1, 2, 3, 7]))
def test_sequence_chunks_match_reference(spark, rows, window, split):
    assert _counts(_arrival(auth_rows(spark, rows), window, split_seq=split)) == reference(rows, window)


def test_carries_cross_several_chunks(spark):
    # A far-future failure first, then failures that never reach it, then
    # late rows: live entries have to cross every chunk boundary.
    times = [1000, 0, 1, 2, 3, 4, 5, 6, 7, 8, 70, 71, 72, 2000, 3, 4]
    rows = [("ssh", "a", "failure", float(t)) for t in times]
    expected = reference(rows, 60)
    for split in (1, 2, 3, 5, None):
        assert _counts(_arrival(auth_rows(spark, rows), 60, split_seq=split)) == expected


def test_physical_order_and_partitions_do_not_matter(spark, data_root):
    from pyspark.sql import functions as F

    from authwatch.plans.common import auth_events

    events = auth_events(spark, f"{data_root}/odd")
    shuffled = events.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    for split in (101, None):
        assert _counts(_arrival(shuffled, 60, split_seq=split)) == _counts(_arrival(events, 60, split_seq=split))
