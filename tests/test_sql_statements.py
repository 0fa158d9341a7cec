"""Each job with a SQL statement returns the same rows as DuckDB running that statement."""

import os

import pytest

from bytefam.plans import incremental, queries
from bytefam.plans.oracles import oracle_queries
from bytefam.streaming import histograms
from oracle import canonical, diff, duck, spark_rows, sql_rows

JOBS = {
    **{name: getattr(queries, name) for name in oracle_queries() if hasattr(queries, name)},
    "resume_extract_features": incremental.resume_extract_features_query,
    "upsert_feature_table": incremental.upsert_feature_table_query,
    "stream_extract_features": histograms.stream_extract_features_query,
    "stream_byte_totals": histograms.stream_byte_totals_query,
}


def test_every_statement_has_a_job():
    assert set(oracle_queries()) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_equals_statement(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    got = canonical(spark_rows(JOBS[name](spark, tables)))
    want = canonical(sql_rows(duck(tables), oracle_queries()[name]))
    assert got == want, diff(got, want)
