"""Reviews by target against SQL, and the numeric form of exports against plain Python."""

from __future__ import annotations

import re

from comparing import duck, folders, table
from pyspark.sql import functions as F

from reviewlens.plans.reference_sql import _PARAM
from reviewlens.plans.targets import REVIEWS_BY_TARGET_SQL, ingest_reviews_by_target, numeric_export_reviews
from reviewlens.plans.ingest import raw_export_records, union_review_sources


def test_reviews_by_target_match_sql(spark, data_root):
    sql = REVIEWS_BY_TARGET_SQL.format(**{key: _PARAM.format(key=key) for key in ("id", "hl", "gl")})
    for folder in folders(data_root):
        want = table(duck(folder).sql(sql).fetchall())
        assert table(ingest_reviews_by_target(spark, folder).collect()) == want
    rated = ingest_reviews_by_target(spark, folder, score=5).collect()
    assert {r[:4] for r in table(rated)} == {r[:4] for r in want if r[6] == 5}
    places = {}
    for r in rated:
        places.setdefault(r[:3], []).append(r.position)
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in places.values())


def test_numeric_exports_match_python(spark, data_root):
    def number(text):
        text = (text or "").strip(" ")
        return float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text, re.A) else None

    for folder in folders(data_root):
        want = []
        for r in raw_export_records(spark, folder).collect():
            row = (r.first_line_id, r.at, number(r.score), number(r.thumbs_up_count), r.content)
            if r.row_index is not None and None not in row:
                want.append(row)
        assert want and table(numeric_export_reviews(spark, folder).collect()) == table(want)


def test_numbers_in_texts(spark):
    from reviewlens.functions.common import strict_double

    texts = ["4", " 4", "5.0", "-.5", "+3.", "", " ", ".", "1e3", "NaN", "x", "4 5", "1.2.3", "4\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strict_double("t")).collect()] == [4, 4, 5, -0.5, 3] + [None] * 10


def test_union_holds_every_source_whole(spark, small_dir):
    from reviewlens.plans.ingest import ingest_store_reviews, reviews_from_pages, typed_export_reviews

    got = union_review_sources(spark, small_dir)
    text = "app_id", "score", "content"
    for source, rows in (("store", ingest_store_reviews(spark, small_dir)), ("page", reviews_from_pages(spark, small_dir)),
                         ("export", typed_export_reviews(spark, small_dir))):
        assert table(got.where(F.col("source") == source).select(*text).collect()) == table(rows.select(*text).collect())
