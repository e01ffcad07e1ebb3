"""Every query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same
from tiffin.plans import dashboard, log_queries, mart_jobs
from tiffin.plans import sql as reference

QUERIES = {
    **{n: getattr(dashboard, n) for n in dir(dashboard) if not n.startswith("_")},
    **{n: getattr(log_queries, n) for n in dir(log_queries) if not n.startswith("_")},
    **{n: getattr(mart_jobs, n) for n in dir(mart_jobs) if not n.startswith("_")},
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference.names())
def test_matches_reference_sql(spark, data_dir, name, scale):
    tables_dir = os.path.join(data_dir, scale)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    assert_same(QUERIES[name](spark, tables_dir), tables_dir, reference.load(name))
