"""The stages from documents to token files on made-up tables."""

import corpus_pipeline


def test_stages(spark, odd_docs, tmp_path):
    long = lambda i: " ".join(f"w{i}x{j}" for j in range(60))
    own = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = [(i, long(i), "en", f"s{i % 2}", 0) for i in range(100, 130)]
    docs += [(200, long(100) + " more", "en", "s0", 0), (201, f"{long(7)} {long(9000)} {long(8)}", "en", "s1", 0)]
    table = odd_docs.select(own).union(spark.createDataFrame(docs, odd_docs.select(own).schema))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, long(9000))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(100, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = table
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == own, name
    ids = sorted(r.doc_id or 0 for r in kept.collect())
    assert ids == [0, 1, 2, 3, 4, 5, 6, 6, 7, *range(100, 130)]
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "start", "n_tokens", "ids_crc32"} <= set(out.columns) and out.count() > 20


def test_no_documents(spark, no_docs, tmp_path):
    own = ["doc_id", "text", "lang", "source", "n_chars"]
    no_docs.select(own).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
