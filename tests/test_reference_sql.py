"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

import pytest
from compare import compare_frames, duckdb_result
from folders import data_dir
from jobs import job

from marquee.plans.reference import reference_sql, reference_sql_names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    got = job(name)(spark, root).toPandas()
    want = duckdb_result(reference_sql(name), root)
    assert compare_frames(got, want) == []
