"""Each table view equals its DuckDB statement, at two scales."""

import pytest

from candela.plans import file_views, table_jobs, table_views
from candela.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows

JOBS = {
    **{n: getattr(table_views, n) for n in REFERENCE_SQL if hasattr(table_views, n)},
    **{n: getattr(file_views, n) for n in REFERENCE_SQL if hasattr(file_views, n)},
    "copy_trade_table": table_jobs.copy_trade_table,
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_view_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    df = JOBS[name](spark, tables_dir)
    assert_same_rows(df, REFERENCE_SQL[name], tables_dir)
