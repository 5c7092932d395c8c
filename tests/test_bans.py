"""Bans against replaying each address's logins one by one."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from authwatch.operators.bans import ban_replay
from authwatch.plans.common import auth_events
from tests.events import auth_rows


def one_by_one(rows: list[tuple], threshold: int, window: float, length: float) -> list[tuple]:
    """rows: (seq, source type, address, outcome, time)."""
    bans, until, recent = [], {}, {}
    for time, _, kind, ip, outcome in sorted((r[4], r[0], *r[1:4]) for r in rows if r[4] is not None and r[1] == "ssh"):
        if outcome not in ("failure", "success"):
            continue
        us = round(time * 1e6)
        if ip in until and us < until[ip][0]:
            until[ip][1][2 + (outcome == "success")] += 1
        elif outcome == "failure":
            recent[ip] = [t for t in recent.get(ip, []) if t > us - window * 1e6] + [us]
            if len(recent[ip]) >= threshold:
                ban = [ip or "", time, 0, 0]
                bans.append(ban)
                until[ip] = us + length * 1e6, ban
    return sorted(map(tuple, bans))


def found(df) -> list[tuple]:
    return sorted((r[0] or "", *r[1:]) for r in df.collect())


row = st.tuples(
    st.sampled_from(["ssh", "ssh", "ssh", "http"]),
    st.sampled_from(["a", "a", None]),
    st.sampled_from(["failure", "failure", "success", "FAILURE"]),
    st.one_of(st.none(), st.integers(0, 60).map(float), st.integers(0, 60).map(lambda x: x + 0.5)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=60))
def test_small_cases(spark, rows):
    got = found(ban_replay(auth_rows(spark, rows), threshold=3, window_seconds=4, ban_seconds=6))
    assert got == one_by_one([(i, *r) for i, r in enumerate(rows)], 3, 4, 6)


def test_given_tables(spark, data_root):
    for folder in ("odd", "sf0.01"):
        events = auth_events(spark, f"{data_root}/{folder}")
        columns = ["event_seq", "source_type", "source_ip", "outcome", "timestamp"]
        rows = [tuple(r) for r in events.select(columns).collect()]
        expected = one_by_one([(*r[:4], r[4]) for r in rows], 5, 60, 600)
        assert expected and found(ban_replay(events)) == expected
