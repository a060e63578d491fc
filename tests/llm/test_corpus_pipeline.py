"""All stages over the smallest documents table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_stages_keep_the_documents_columns(spark, small_dir, small_docs):
    out = run(spark, small_dir)
    assert [name for name, _ in STAGES] == [
        "language", "near_duplicates", "decontamination", "personal_data", "mixture"]
    assert out.columns == [*small_docs.columns, "rate", "copies"]
    rows = out.collect()
    assert 0.5 * len(small_docs) < len(rows) <= len(small_docs) and len({r.doc_id for r in rows}) == len(rows)
    assert all(r.copies > 0 and len(r.text) == r.n_chars for r in rows)
    assert any("<EMAIL>" in r.text for r in rows) and not any("@mail" in r.text for r in rows)


def test_odd_documents_and_clashing_columns(spark, small_dir, scratch):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    names = "domain rate copies kept component_id lang_pred score tokens item_id".split()
    odd = docs.limit(2).withColumns({"doc_id": -F.col("doc_id") - 1, "text": F.when(F.col("doc_id") % 2 == 0, "")})
    docs = docs.union(odd).withColumns({name: F.lit("x") for name in names})
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    docs.limit(0).write.parquet(os.path.join(scratch, "none", "documents.parquet"))
    for folder in (scratch, os.path.join(scratch, "none")):
        for name in ("benchmark", "labels"):
            spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    out = run(spark, scratch)
    assert sorted(out.columns) == sorted(docs.columns) and out.where("doc_id >= 0").count() > 100
    assert out.where("doc_id < 0").count() == 0 and out.where("domain != 'x'").count() == 0
    assert dict(out.dtypes)["rate"] == "double"
    assert run(spark, os.path.join(scratch, "none")).count() == 0
