"""The request quota decided continuously while the request log streams in.

State per bucket of (client, endpoint) sequences holds the requests not yet decided
and the accepted request times of the last window. A request is decided only once every request
that could precede it has arrived: log lines arrive at most ``max_lateness`` after
their request time, so with the watermark on the log time at W every request with
ts < W - max_lateness is known. Decisions are then made in (ts, request_id) order
exactly as the batch quota does, and each is emitted once. An event-time timeout
wakes a client's state when the watermark passes its oldest waiting request.

When the landed log ends, the watermark stops; ``flush`` decides the requests still
waiting, continuing from the accepted requests already emitted.
"""

from __future__ import annotations

import os
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from sheetwise.operators.quota import DEFAULT_LIMITS, WINDOW_SECONDS, decide
from sheetwise.sources.fs import list_names
from sheetwise.streaming.jobs import REQUEST_SCHEMA, read_landed

OUT_SCHEMA = "request_id long, client_key string, endpoint string, ts_us long, allowed boolean, remaining int"
MAX_LATENESS_US = (3 * 24 + 1) * 3600 * 1_000_000


BUCKET_STATE_SCHEMA = "pend_id array<long>, pend_key array<string>, pend_us array<long>, acc_key array<string>, acc_us array<long>"
SEP = "\u0001"


def _decider(limits: dict[str, int], window_us: int, lateness_us: int):
    """State function for one bucket of (client, endpoint) sequences.

    Sequences are hashed into a bounded number of buckets so that each micro-batch
    calls Python once per bucket rather than once per client. The bucket state holds
    the waiting requests and, per sequence, the accepted request times that can still
    fall within a future request's window.
    """

    def step(key, batches, state):
        if state.exists:
            pid, pkey, pus, akey, aus = state.get
            pend = {int(r): (k, int(u)) for r, k, u in zip(pid, pkey, pus)}
            acc: dict[str, deque] = {}
            for k, u in zip(akey, aus):
                acc.setdefault(k, deque()).append(int(u))
        else:
            pend, acc = {}, {}
        for pdf in batches:
            keys = (pdf["client_key"] + SEP + pdf["endpoint"]).to_numpy()
            for rid, k, us in zip(pdf["request_id"].to_numpy(), keys, pdf["ts_us"].to_numpy()):
                pend.setdefault(int(rid), (k, int(us)))
        wm = state.getCurrentWatermarkMs()
        safe = wm * 1000 - lateness_us if wm and wm > 0 else None
        ready = sorted((us, rid, k) for rid, (k, us) in pend.items() if safe is not None and us < safe)
        out_id, out_key, out_us, out_ok, out_rem = [], [], [], [], []
        for us, rid, k in ready:
            del pend[rid]
            limit = limits[k.split(SEP, 1)[1]]
            q = acc.setdefault(k, deque())
            while q and q[0] <= us - window_us:
                q.popleft()
            ok = len(q) < limit
            if ok:
                q.append(us)
            out_id.append(rid)
            out_key.append(k)
            out_us.append(us)
            out_ok.append(ok)
            out_rem.append(max(0, limit - len(q)))
        if safe is not None:
            # Every request still to come has ts >= safe: older accepted times are spent.
            for k in list(acc):
                q = acc[k]
                while q and q[0] <= safe - window_us:
                    q.popleft()
                if not q:
                    del acc[k]
        floor_ms = (wm if wm and wm > 0 else 0) + 1
        if pend or acc:
            ids = list(pend)
            akeys = [k for k, q in acc.items() for _ in q]
            auss = [u for q in acc.values() for u in q]
            state.update((ids, [pend[i][0] for i in ids], [pend[i][1] for i in ids], akeys, auss))
            wake = min(u for _, u in pend.values()) + lateness_us if pend else max(auss) + window_us + lateness_us
            state.setTimeoutTimestamp(max(floor_ms, wake // 1000 + 1))
        else:
            state.remove()
        if out_id:
            client, endpoint = zip(*(k.split(SEP, 1) for k in out_key))
            yield pd.DataFrame({
                "request_id": out_id, "client_key": client, "endpoint": endpoint, "ts_us": out_us,
                "allowed": out_ok, "remaining": pd.array(out_rem, dtype="Int32"),
            })

    return step


def quota_stream(
    spark: SparkSession,
    source_dir: str,
    out_path: str,
    checkpoint: str,
    limits: dict[str, int] | None = None,
    window_seconds: int = WINDOW_SECONDS,
    lateness_us: int = MAX_LATENESS_US,
    files_per_batch: int = 1,
) -> DataFrame:
    """Run the streaming quota over the landed log, then flush; returns all decisions."""
    limits = dict(limits or DEFAULT_LIMITS)
    log = read_landed(spark, source_dir, REQUEST_SCHEMA, files_per_batch).withWatermark("logged_at", "0 seconds")
    # Log lines written twice are exact copies (same log time): dropped within the watermark.
    once = log.dropDuplicatesWithinWatermark(["request_id"])
    reqs = once.select("request_id", "client_key", "endpoint", F.unix_micros("ts").alias("ts_us"), "logged_at")
    limited = reqs.where(F.col("endpoint").isin(list(limits)))
    # Endpoints without a limit are decided at once and need no state.
    free = reqs.where(~F.col("endpoint").isin(list(limits))).select(
        "request_id", "client_key", "endpoint", "ts_us", F.lit(True).alias("allowed"), F.lit(None).cast("int").alias("remaining")
    )
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    bucket = F.pmod(F.xxhash64("client_key", "endpoint"), F.lit(n_buckets)).alias("_bucket")
    decided = limited.select("*", bucket).groupBy("_bucket").applyInPandasWithState(
        _decider(limits, window_seconds * 1_000_000, lateness_us), OUT_SCHEMA, BUCKET_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    ).unionByName(free)
    stream_out = os.path.join(out_path, "stream")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(stream_out, f"batch={batch_id}"))

    q = decided.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    flushed = flush(spark, source_dir, stream_out, os.path.join(out_path, "flush"), limits, window_seconds)
    emitted = _read_or_empty(spark, stream_out)
    return emitted.unionByName(flushed).select(
        "request_id", "client_key", "endpoint", F.timestamp_micros("ts_us").alias("ts"), "allowed", "remaining"
    )


def _read_or_empty(spark: SparkSession, path: str) -> DataFrame:
    if any(n.startswith("batch=") for n in list_names(spark, path)):
        return spark.read.schema(OUT_SCHEMA).parquet(path).select(*[c.split()[0] for c in OUT_SCHEMA.split(", ")])
    return spark.createDataFrame([], OUT_SCHEMA)


def flush(spark: SparkSession, source_dir: str, emitted_path: str, flush_path: str, limits: dict[str, int], window_seconds: int) -> DataFrame:
    """Decide the requests still waiting when the log ended (idempotent: rewrites ``flush_path``)."""
    window_us = window_seconds * 1_000_000
    emitted = _read_or_empty(spark, emitted_path)
    log = spark.read.schema(REQUEST_SCHEMA).parquet(source_dir).dropDuplicates(["request_id"])
    waiting = log.join(emitted.select("request_id"), "request_id", "left_anti").select(
        "request_id", "client_key", "endpoint", F.unix_micros("ts").alias("ts_us"), F.lit(-1).alias("fixed")
    )
    first_wait = waiting.groupBy("client_key", "endpoint").agg(F.min("ts_us").alias("_from"))
    recent = (
        emitted.join(first_wait, ["client_key", "endpoint"])
        .where(F.col("ts_us") > F.col("_from") - window_us)
        .select("request_id", "client_key", "endpoint", "ts_us", F.col("allowed").cast("int").alias("fixed"))
    )
    lim_map = F.create_map(*[F.lit(x) for kv in limits.items() for x in kv])
    work = waiting.unionByName(recent).withColumn("_limit", lim_map[F.col("endpoint")])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lim = pdf["_limit"].iloc[0]
        if pd.isna(lim):
            allowed = np.ones(len(pdf), dtype=bool)
            remaining = pd.array([None] * len(pdf), dtype="Int32")
        else:
            allowed, rem = decide(pdf["ts_us"].to_numpy(), pdf["request_id"].to_numpy(), int(lim), window_us, pdf["fixed"].to_numpy())
            remaining = pd.array(rem, dtype="Int32")
        out = pd.DataFrame({"request_id": pdf["request_id"], "client_key": pdf["client_key"], "endpoint": pdf["endpoint"],
                            "ts_us": pdf["ts_us"], "allowed": allowed, "remaining": remaining})
        return out[pdf["fixed"].to_numpy() < 0]

    decided = work.groupBy("client_key", "endpoint").applyInPandas(run, OUT_SCHEMA)
    decided.write.mode("overwrite").parquet(flush_path)
    return spark.read.parquet(flush_path)
