"""Attack sessions and the alert timeline against plain computations."""

import random
from collections import defaultdict

from authwatch.operators.sessions import alert_timeline, attack_sessions

ALERTS = "source_ip string, strategy string, timestamp double, count long"


def _alerts():
    rng = random.Random(8)
    rows = [
        (rng.choice(["a", "b", None]), rng.choice(["serial", None]), 1772000000 + rng.randint(0, 400) * 450.0, rng.choice([5, 9, None]))
        for _ in range(300)
    ]
    return [*rows, ("a", "serial", None, 50)]


def test_sessions_split_at_longer_gaps_only(spark):
    rows, expected = _alerts(), []
    for ip in ("a", "b", None):
        session = []
        for _, _, t, n in sorted((r for r in rows if r[0] == ip and r[2] is not None), key=lambda r: r[2]):
            if session and t - session[-1][0] > 1800:
                expected.append((ip, session))
                session = []
            session.append((t, n))
        expected.append((ip, session))
    got = {tuple(r) for r in attack_sessions(spark.createDataFrame(rows, ALERTS)).collect()}
    assert len(expected) > 10
    assert got == {
        (ip, s[0][0], s[-1][0], len(s), max((n for _, n in s if n is not None), default=None)) for ip, s in expected
    }


def test_timeline_counts_alerts_and_addresses(spark):
    rows, groups = _alerts(), defaultdict(list)
    for ip, strategy, t, _ in rows:
        if t is not None:
            groups[int(t // 3600) * 3600, strategy].append(ip)
    found = alert_timeline(spark.createDataFrame(rows, ALERTS)).selectExpr("unix_seconds(hour) h", "strategy", "alert_count", "source_count")
    assert {tuple(r) for r in found.collect()} == {(h, s, len(v), len(set(v))) for (h, s), v in groups.items()}
