"""Constraint checks and table reports, compared with reference SQL run in DuckDB."""

import pytest

import sql_oracle
from museflow.plans import checks, checks_sql, reports, reports_sql

CASES = [
    (checks.check_columns, checks_sql.CHECK_COLUMNS_SQL),
    (checks.check_time_bounds, checks_sql.CHECK_TIME_BOUNDS_SQL),
    (checks.check_foreign_keys, checks_sql.CHECK_FOREIGN_KEYS_SQL),
    (checks.check_unique, checks_sql.CHECK_UNIQUE_SQL),
    (checks.resolve_dimension_keys, checks_sql.RESOLVE_DIMENSION_KEYS_SQL),
    (checks.scan_table, checks_sql.SCAN_TABLE_SQL),
    (reports.top_kiosks_by_day, reports_sql.TOP_KIOSKS_BY_DAY_SQL),
    (reports.redelivery_report, reports_sql.REDELIVERY_REPORT_SQL),
]


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, data_root, which, job, sql):
    folder = f"{data_root}/{which}"
    got = sql_oracle.norm(job(spark, folder).collect())
    want = sql_oracle.norm(sql_oracle.run(folder, sql))
    assert got == want


def test_odd_tables_have_violations(spark, odd_dir):
    assert checks.check_columns(spark, odd_dir).count() > 0
    assert checks.check_unique(spark, odd_dir).count() > 0
    assert checks.check_foreign_keys(spark, odd_dir).count() > 0
