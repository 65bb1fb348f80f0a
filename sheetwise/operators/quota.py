"""Sliding-window request quota per (client, endpoint).

A request is allowed iff fewer than ``limit`` earlier *accepted* requests of the same
client and endpoint lie in (ts - window, ts]; rejected requests do not count, so each
decision depends on the previous ones and a sequence is decided in order.

To spread one client's sequence over tasks, it is cut between clock hours (for a one-hour
window). A request's window reaches back at most into the previous hour. If that hour and
the one before hold no more requests than the limit, all requests of the previous hour
were accepted whatever came earlier, so the next piece starts from them. Each task goes
through its pieces in order and keeps only the accepted requests of one window.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Accepted requests per client and endpoint within the window; other endpoints are free.
DEFAULT_LIMITS = {"upload": 10, "analyze": 100}
WINDOW_SECONDS = 3600

RESULT_SCHEMA = "request_id long, allowed boolean, remaining int"


def decide(ts_us: np.ndarray, ids: np.ndarray, limit: int, window_us: int, fixed: np.ndarray | None = None):
    """Decisions for one ordered sequence. ``fixed`` (optional) holds 1/0 for requests
    already decided (accepted/rejected) and -1 for requests to decide."""
    order = np.lexsort((ids, ts_us))
    allowed = np.zeros(len(ts_us), dtype=bool)
    remaining = np.zeros(len(ts_us), dtype=np.int64)
    acc = deque()
    for i in order:
        t = ts_us[i]
        while acc and acc[0] <= t - window_us:
            acc.popleft()
        if fixed is not None and fixed[i] >= 0:
            ok = bool(fixed[i])
        else:
            ok = len(acc) < limit
        if ok:
            acc.append(t)
        allowed[i] = ok
        remaining[i] = max(0, limit - len(acc))
    return allowed, remaining


def quota(requests: DataFrame, limits: dict[str, int] | None = None, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Quota decision for every request (repeated request ids are decided once).

    Input columns: request_id, client_key, endpoint, ts. Output adds ``allowed`` and
    ``remaining`` (null for endpoints without a limit).
    """
    limits = dict(limits or DEFAULT_LIMITS)
    reqs = requests.select("request_id", "client_key", "endpoint", "ts").dropDuplicates(["request_id"])
    lim_map = F.create_map(*[F.lit(x) for kv in limits.items() for x in kv])
    limited = reqs.where(F.col("endpoint").isin(list(limits)))
    free = reqs.where(~F.col("endpoint").isin(list(limits))).select(
        "request_id", "client_key", "endpoint", "ts", F.lit(True).alias("allowed"), F.lit(None).cast("int").alias("remaining")
    )
    key = ["client_key", "endpoint"]
    bucket_us = int(window_seconds) * 1_000_000
    lim = limited.withColumn("_us", F.unix_micros("ts")).withColumn("_hour", F.floor(F.col("_us") / bucket_us))
    hours = lim.groupBy(*key, "_hour").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*key).orderBy("_hour")
    back = lambda i: F.when(F.lag("_hour", i).over(order) >= F.col("_hour") - 2, F.lag("_n", i).over(order))
    two = F.coalesce(back(1), F.lit(0)) + F.coalesce(back(2), F.lit(0))
    seg = hours.withColumn("_start", (two <= lim_map[F.col("endpoint")]).cast("int")).withColumn(
        "_seg", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    own = seg.select(*key, "_hour", "_seg", F.lit(False).alias("_known"))
    before = seg.where("_start = 1").select(*key, (F.col("_hour") - 1).alias("_hour"), "_seg", F.lit(True).alias("_known"))
    work = lim.join(own.union(before), [*key, "_hour"]).withColumn("_limit", lim_map[F.col("endpoint")])

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        piece, accepted = None, deque()
        for part in parts:
            ids, allowed, remaining = [], [], []
            for rid, client, endpoint, seg, known, t, limit in part.itertuples(index=False, name=None):
                if piece != (client, endpoint, seg):
                    piece = (client, endpoint, seg)
                    accepted.clear()
                while accepted and accepted[0] <= t - bucket_us:
                    accepted.popleft()
                ok = known or len(accepted) < limit
                if ok:
                    accepted.append(t)
                if not known:
                    ids.append(rid)
                    allowed.append(ok)
                    remaining.append(max(0, limit - len(accepted)))
            yield pd.DataFrame({"request_id": ids, "allowed": allowed, "remaining": remaining})

    n = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    pieces = work.select("request_id", *key, "_seg", "_known", "_us", "_limit").repartition(n, *key, "_seg")
    decided = pieces.sortWithinPartitions(*key, "_seg", "_us", "request_id").mapInPandas(run, RESULT_SCHEMA)
    out = limited.join(decided, "request_id").select("request_id", "client_key", "endpoint", "ts", "allowed", "remaining")
    return out.unionByName(free)
