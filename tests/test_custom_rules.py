"""User-written stateful rules: time chunks for rules with a horizon."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from authwatch.operators.custom import SuccessAfterFailures, run_rule
from authwatch.plans.common import auth_events
from tests.events import auth_rows


def reference(rows, threshold, window):
    """The rule over each address's events sorted by (time, position)."""
    out = []
    timed = sorted(((t, i, st_, ip, oc) for i, (st_, ip, oc, t) in enumerate(rows) if t is not None))
    for ip in {r[3] for r in timed}:
        rule = SuccessAfterFailures(threshold=threshold, window_seconds=window)
        for t, i, st_, addr, oc in timed:
            if addr != ip:
                continue
            alert = rule.evaluate({"source_type": st_, "source_ip": addr, "outcome": oc, "timestamp": t, "event_seq": i})
            if alert:
                out.append((alert["source_ip"] or "", alert["failures_before"], alert["timestamp"]))
    return sorted(out)


def _got(df):
    return sorted((r.source_ip or "", r.failures_before, r.timestamp) for r in df.collect())


def test_failures_before_a_chunk_count_after_it(spark):
    rows = [("ssh", "a", "failure", t) for t in (3290.0, 3590.0, 3595.0, 3599.0)]
    rows += [("ssh", "a", "success", 3601.0), ("ssh", "a", "success", 3889.5)]
    rule = SuccessAfterFailures(threshold=3, window_seconds=300.0)
    got = _got(run_rule(auth_rows(spark, rows), rule, split_seconds=3600))
    assert got == [("a", 3, 3601.0), ("a", 3, 3889.5)]
    assert got == _got(run_rule(auth_rows(spark, rows), rule, split_seconds=None))


row = st.tuples(
    st.sampled_from(["ssh", "ssh", "http"]),
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["failure", "failure", "success"]),
    st.one_of(st.none(), st.integers(-20, 60).map(float)),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, max_size=50), window=st.sampled_from([1.0, 5.0, 12.0]), split=st.sampled_from([1, 3, 10]))
def test_chunks_match_one_pass(spark, rows, window, split):
    rule = SuccessAfterFailures(threshold=2, window_seconds=window)
    assert _got(run_rule(auth_rows(spark, rows), rule, split_seconds=split)) == reference(rows, 2, window)


def test_odd_tables_same_with_and_without_chunks(spark, data_root):
    events = auth_events(spark, f"{data_root}/odd").where("timestamp IS NOT NULL")
    rule = SuccessAfterFailures(threshold=3, window_seconds=300.0)
    chunked = _got(run_rule(events, rule, split_seconds=600))
    assert chunked == _got(run_rule(events, rule, split_seconds=None))
    assert len(chunked) > 0


def test_a_horizon_needs_time_order(spark):
    import pytest

    rows = [("ssh", "a", "failure", 1.0)]
    with pytest.raises(ValueError):
        run_rule(auth_rows(spark, rows), SuccessAfterFailures(), order=("event_seq",), split_seconds=60)


def test_chunked_rule_ignores_physical_order(spark, data_root):
    from pyspark.sql import functions as F

    events = auth_events(spark, f"{data_root}/odd").where("timestamp IS NOT NULL")
    shuffled = events.repartition(5, F.rand(11)).sortWithinPartitions(F.rand(13))
    rule = SuccessAfterFailures(threshold=3, window_seconds=300.0)
    assert _got(run_rule(shuffled, rule, split_seconds=600)) == _got(run_rule(events, rule, split_seconds=600))
