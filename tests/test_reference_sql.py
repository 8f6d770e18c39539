"""Each report with reference SQL returns what DuckDB returns over the same tables."""

from __future__ import annotations

import pytest

from order_lake import jobs
from order_lake.reference_sql import reference_sql

from .compare import assert_same_rows, duck, duck_rows, rows_of
from .conftest import tables_dir

SQL = reference_sql()

# Rounded money compares within a cent: Spark rounds the decimal form of a
# double and DuckDB its binary value, so a half-cent can fall either way.
TOLERANCE = {"state_sales_share": 0.00011, "pareto_customers": 0.011}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    root = tables_dir(scale)
    got = rows_of(getattr(jobs, name)(spark, root))
    want = duck_rows(duck(root), SQL[name])
    assert_same_rows(got, want, TOLERANCE.get(name, 0.011))
