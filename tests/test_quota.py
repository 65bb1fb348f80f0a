"""The sliding-window quota against a naive loop on built requests with bursts,
equal times, repeated log lines and an unlimited endpoint."""

import datetime as dt
import random

from sheetwise.operators.quota import quota


def naive(rows, limits, window=3600):
    rows = {r[0]: r for r in rows}.values()
    out = {}
    groups = {}
    for rid, client, ep, ts in rows:
        groups.setdefault((client, ep), []).append((ts, rid))
    for (client, ep), items in groups.items():
        acc = []
        for ts, rid in sorted(items):
            if ep not in limits:
                out[rid] = (True, None)
                continue
            acc = [a for a in acc if a > ts - dt.timedelta(seconds=window)]
            ok = len(acc) < limits[ep]
            if ok:
                acc.append(ts)
            out[rid] = (ok, max(0, limits[ep] - len(acc)))
    return out


def test_quota_matches_naive(spark):
    rnd = random.Random(3)
    t0 = dt.datetime(2025, 1, 1)
    rows, rid = [], 0
    for client in ("c1", "c2", "hot"):
        t = t0
        for _ in range(400 if client == "hot" else 80):
            t += dt.timedelta(seconds=rnd.choice([0, 1, 5, 30, 200, 4000, 9000]))
            rid += 1
            rows.append((rid, client, rnd.choice(["upload", "analyze", "health"]), t))
    rows += rows[:15]  # the same log lines twice
    df = spark.createDataFrame(rows, "request_id long, client_key string, endpoint string, ts timestamp")
    limits = {"upload": 3, "analyze": 5}
    got = {r["request_id"]: (r["allowed"], r["remaining"]) for r in quota(df, limits).collect()}
    want = naive(rows, limits)
    assert got == want
    assert any(not a for a, _ in want.values())
