"""Cleaning operators on built rows with nulls, repeats and edge cases."""

from pyspark.sql import functions as F

from sheetwise.operators import cleaning as C


def test_repeats_ffill_interpolate(spark):
    rows = [
        (1, 1, "a", 10.0), (1, 2, None, None), (1, 3, "a", 10.0), (1, 4, None, 40.0), (1, 5, "b", None), (1, 6, None, None),
        (2, 1, None, None), (2, 2, None, None),
        (3, 1, None, None), (3, 2, "x", 5.0),
    ]
    df = spark.createDataFrame(rows, "f long, row_no long, cat string, v double")
    kept = C.drop_repeats(df, "row_no")
    assert sorted((r.f, r.row_no) for r in kept.collect()) == sorted(
        [(1, 1), (1, 2), (1, 4), (1, 5), (2, 1), (3, 1), (3, 2)]
    )
    ff = {(r.f, r.row_no): r.cat for r in C.forward_fill(df, ["cat"], ["row_no"], ["f"]).collect()}
    assert ff[(1, 2)] == "a" and ff[(1, 6)] == "b" and ff[(3, 1)] is None and ff[(2, 2)] is None
    fb = {(r.f, r.row_no): r.cat for r in C.forward_fill(df, ["cat"], ["row_no"], ["f"], backward=True).collect()}
    assert fb[(3, 1)] == "x" and fb[(2, 1)] is None
    it = {(r.f, r.row_no): r.v for r in C.interpolate(df, "v", "row_no", ["f"]).collect()}
    assert it[(1, 2)] == 10.0 and it[(1, 5)] == 40.0 and it[(1, 6)] == 40.0 and it[(3, 1)] == 5.0 and it[(2, 1)] is None


def test_filters_and_scaling(spark):
    df = spark.createDataFrame([(1, "Hà Nội", 5), (2, "Hà Nội ", 7), (3, None, 9), (4, "Huế", None)], "id long, r string, q long")
    f = [{"column": "r", "operator": "eq", "value": "Hà Nội"}, {"column": "q", "operator": "gte", "value": 5}]
    assert [r.id for r in C.apply_filters(df, f).collect()] == [1]
    assert sorted(r.id for r in C.apply_filters(df, [{"column": "r", "operator": "neq", "value": "Huế"}]).collect()) == [1, 2]
    s = {r.id: r.q for r in C.standard_scale(df, ["q"]).collect()}
    assert s[4] is None and abs(s[1] + 1.224744871391589) < 1e-12
    const = spark.createDataFrame([(1, 3), (2, 3), (3, None)], "id long, q long")
    assert [r.q for r in C.standard_scale(const, ["q"]).orderBy("id").collect()] == [0.0, 0.0, None]
    assert [r.q for r in C.minmax_scale(const, ["q"]).orderBy("id").collect()] == [0.0, 0.0, None]
    t = C.trim_values(spark.createDataFrame([(" a ",), (None,), (" b\t",)], "s string"))
    assert [r.s for r in t.collect()] == ["a", None, "b"]


def test_fills_across_chunks(spark, monkeypatch):
    """Carries between chunks: tiny arithmetic chunks and range-partitioned chunks
    give the same fills as one window per key."""
    import random

    from sheetwise.operators import ordering

    rnd = random.Random(9)
    rows = [(f, i, rnd.choice([None, None, "a", "b"]), rnd.choice([None, None, float(i)])) for f in (1, 2) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "f long, row_no long, cat string, v double")

    def plain(df):
        pdf = df.toPandas().sort_values(["f", "row_no"])
        pdf["ff"] = pdf.groupby("f").cat.ffill()
        pdf["fb"] = pdf.groupby("f").ff.bfill()
        iv = []
        for _, g in pdf.groupby("f", sort=True):
            v = g.v.tolist()
            known = [i for i, x in enumerate(v) if x == x and x is not None]
            for i, x in enumerate(v):
                if i in known:
                    iv.append(x)
                    continue
                before = [k for k in known if k < i]
                after = [k for k in known if k > i]
                if not before and not after:
                    iv.append(None)
                elif not before:
                    iv.append(v[after[0]])
                elif not after:
                    iv.append(v[before[-1]])
                else:
                    p0, p1 = before[-1], after[0]
                    iv.append(v[p0] + (v[p1] - v[p0]) * (i - p0) / (p1 - p0))
        pdf["iv"] = iv
        return pdf

    want = plain(df).set_index(["f", "row_no"])
    monkeypatch.setattr(ordering, "LINE_CHUNK", 7)
    for frame in (df, df.withColumn("row_no", F.col("row_no").cast("string")).withColumn("row_no", F.lpad("row_no", 3, "0"))):
        ff = C.forward_fill(frame, ["cat"], ["row_no"], ["f"]).toPandas()
        fb = C.forward_fill(frame, ["cat"], ["row_no"], ["f"], backward=True).toPandas()
        iv = C.interpolate(frame, "v", "row_no", ["f"]).toPandas()
        for got, col, ref in ((ff, "cat", "ff"), (fb, "cat", "fb"), (iv, "v", "iv")):
            got = got.assign(row_no=got.row_no.astype(int)).set_index(["f", "row_no"]).sort_index()
            a = [None if x != x else x for x in got[col].tolist()]
            b = [None if x != x else x for x in want[ref].reindex(got.index).tolist()]
            assert all(x == y or (x is not None and y is not None and abs(x - y) < 1e-9) for x, y in zip(a, b))


def test_repeats_are_grouped_only_after_lines_are_dealt_to_tasks(spark):
    lines = spark.createDataFrame([(1, 1, "a"), (1, 2, "a"), (1, 3, None), (1, 4, None), (2, 5, "a")], "upload_id long, row_no long, v string")
    once = C.drop_repeats(lines)
    assert sorted(r.row_no for r in once.collect()) == [1, 3, 5]
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange") :]
