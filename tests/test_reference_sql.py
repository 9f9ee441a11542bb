"""Every query with a DuckDB statement returns exactly the statement's rows, on the odd tables
(nulls, repeated rows and repeated keys) and, with TIDEMARK_FULL_TESTS set, at sf0.01."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duckdb_on
from tidemark.plans import jobs
from tidemark.reference_sql import all_sql

FOLDERS = ["odd"] + (["sf0.01"] if os.environ.get("TIDEMARK_FULL_TESTS") else [])
CASES = [(f, n) for f in FOLDERS for n in sorted(all_sql())]


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    df = getattr(jobs, name)(spark, path)
    assert_same(df, duckdb_on(path), all_sql()[name])
