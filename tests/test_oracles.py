"""Every query with DuckDB SQL beside it returns the same rows as that SQL."""

import glob
import os

import duckdb
import pytest

from helpers import as_multiset, rows_of
from visalens.plans import employer_queries, model_queries, oracles, petition_queries, posting_queries, salary_queries, study_queries
from visalens.streaming import pages_stream, profiles_stream

MODULES = (employer_queries, petition_queries, posting_queries, salary_queries, study_queries, model_queries, pages_stream, profiles_stream)
ORACLES = oracles.oracle_queries()


def query_function(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def duck_over(folder):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    # "odd" is a small copy of the tables with nulls, repeated rows and repeated keys.
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duck_over(tables_dir)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_oracle(spark, tables_dir, duck, name):
    rel = duck.sql(ORACLES[name])
    expected_cols, expected = rel.columns, rel.fetchall()
    df = query_function(name)(spark, tables_dir)
    assert df.columns == expected_cols
    got = rows_of(df)
    assert len(got) > 0
    assert as_multiset(got) == as_multiset(expected)
