"""Test that each job matches its equivalent SQL statement, run in DuckDB on the sample tables."""

import duckdb
import pytest

from roofatlas.jobs import JOBS
from roofatlas.plans.sql import load_statement
from roofatlas.sources.schemas import SCHEMAS
from tests.helpers import collect_rows

QUERIES_WITH_SQL = [
    "classifier_defect_lookup",
    "compact_zone_files",
    "defect_area_points",
    "defect_cooccurrence",
    "footprint_score_bands",
    "footprint_zone_pairs",
    "score_point_tiles",
    "stacked_positions",
    "survey_score_percentiles",
    "worst_zones_per_region",
    "zone_file_audit",
    "zone_run_progress",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_job_matches_sql_statement(spark, larger_tables, name):
    result_df = JOBS[name](spark, larger_tables.folder)
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{larger_tables.folder}/{table}.parquet'"
            )
        expected = conn.sql(load_statement(name))
        assert result_df.columns == list(expected.columns)
        assert sorted(collect_rows(result_df), key=repr) == sorted(
            expected.fetchall(), key=repr
        )
