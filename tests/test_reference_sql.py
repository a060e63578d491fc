"""Every job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from comparing import duck, folders, table
from reviewlens.plans import audit, history, inference, ingest, reports, streams, training
from reviewlens.plans.reference_sql import QUERIES

MODULES = (history, ingest, reports, training, audit, streams, inference)
RENAMED = {"nouns_from_tags": reports.nouns_from_tags_job}


def job_of(name):
    if name in RENAMED:
        return RENAMED[name]
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, data_root, name):
    for folder in folders(data_root):
        got = job_of(name)(spark, folder)
        expected = duck(folder).execute(QUERIES[name])
        assert got.columns == [d[0] for d in expected.description]
        assert table(got.collect()) == table(expected.fetchall()), f"{name} on {folder}"
