"""Reports on small facts whose results are worked out by hand."""

from __future__ import annotations

import datetime as _dt

import pytest

from order_lake.operators import approx, orders, quality, sales
from order_lake.schema import FACT_COLUMNS, FACT_SCHEMA

from .compare import assert_same_rows, rows_of

DAY = _dt.date(2018, 3, 1)


def lines(spark, *rows: dict):
    """A fact with the given values; columns not named are NULL and ``dt`` is ``DAY``."""
    return spark.createDataFrame([tuple({"dt": DAY, **r}.get(c) for c in FACT_COLUMNS) for r in rows], FACT_SCHEMA)


def test_product_pairs_need_three_orders(spark):
    baskets = {"1": "ABB", "2": "BA", "3": "ABC", "4": "AC", "5": "C"}
    fact = lines(
        spark,
        *[dict(order_id=o, product_id=p) for o, ps in baskets.items() for p in ps],
        *[dict(order_id=None, product_id=p) for p in "AC"],
        dict(order_id="5", product_id=None),
    )
    assert rows_of(orders.product_pairs(fact)) == [("A", "B", 3)]


def test_a_day_is_reloaded_only_if_every_row_repeats(spark):
    other = DAY + _dt.timedelta(days=1)
    fact = lines(
        spark,
        *[dict(order_id="1", sales=None)] * 2,
        *[dict(order_id="1", sales=2.0)] * 3,
        *[dict(order_id="2", dt=other)] * 2,
        dict(order_id="3", dt=other),
    )
    assert rows_of(quality.reloaded_days(fact)) == [(DAY, 5, 2)]


def test_quality_profile_counts_each_fault(spark):
    fact = lines(
        spark,
        *[dict(order_id="1", customer_id="A", sales=-1.0, order_date_key=20180301, ship_date_key=20180228)] * 2,
        dict(order_id=None, customer_id="A", sales=1.0, order_date_key=20180302, ship_date_key=20180303),
        dict(order_id="2", customer_id=None, sales=None, order_date_key=None, ship_date_key=None),
    )
    # rows, NULL order, customer, sales and ship date, negative, wrong order day, shipped early, repeated
    assert rows_of(quality.fact_quality_profile(fact)) == [(DAY, 4, 1, 1, 1, 1, 2, 1, 2, 1)]


def test_anomalies_need_fourteen_earlier_days_within_four_weeks(spark):
    def day(i, s):
        return dict(dt=DAY + _dt.timedelta(days=i), sales=s)

    base = [day(i, 10.0 if i % 2 else 12.0) for i in range(14)]
    # Mean 11; seven days each at -1 and +1 give a sample deviation of sqrt(14 / 13).
    sd = (14 / 13) ** 0.5
    far = DAY + _dt.timedelta(days=14)
    got = rows_of(sales.sales_anomaly_days(lines(spark, *base, day(14, 21.0))))
    assert_same_rows(got, [(far, 21.0, 11.0, sd, 10.0 / sd)], tol=1e-9)
    assert rows_of(sales.sales_anomaly_days(lines(spark, *base[1:], day(14, 21.0)))) == []
    assert rows_of(sales.sales_anomaly_days(lines(spark, *base, day(29, 21.0)))) == []


def test_rolling_week_counts_calendar_days(spark):
    fact = lines(spark, dict(sales=5.0), dict(dt=DAY + _dt.timedelta(days=7), sales=1.0))
    got = rows_of(sales.rolling_7day_sales(fact))
    want = [(5.0, 5.0)] + [(None, 5.0)] * 6 + [(1.0, 1.0)]
    assert got == [(DAY + _dt.timedelta(days=i), *w) for i, w in enumerate(want)]


def test_growth_pairs_months_by_calendar(spark):
    months = [(2017, 1, 100.0), (2017, 3, 50.0), (2018, 1, 150.0), (2018, 2, 30.0), (2018, 3, None)]
    fact = lines(spark, *[dict(dt=_dt.date(y, m, 7), sales=s) for y, m, s in months])
    assert rows_of(sales.yoy_monthly_growth(fact)) == [
        ("2017-01", 100.0, None, None),
        ("2017-03", 50.0, None, None),
        ("2018-01", 150.0, 100.0, 50.0),
        ("2018-02", 30.0, None, None),
        ("2018-03", None, 50.0, None),
    ]
    assert [r[2:] for r in rows_of(sales.mom_monthly_growth(fact))] == [
        (None, None), (None, None), (None, None), (150.0, -80.0), (30.0, None),
    ]


def test_forecast_uses_seasons_older_than_the_last_weeks(spark):
    first = _dt.date(2016, 1, 1)
    history = [first + _dt.timedelta(days=i) for i in range((_dt.date(2017, 11, 30) - first).days + 1)]
    fact = lines(spark, *[dict(dt=d, sales=300.0 if d.month == 12 else 100.0) for d in history])
    december = rows_of(sales.forecast_daily_sales(fact))
    assert [r[0] for r in december] == [_dt.date(2017, 12, 1) + _dt.timedelta(days=i) for i in range(28)]
    assert all(r[2] == pytest.approx(300.0, rel=0.05) for r in december)


def test_sketches_are_exact_on_few_values(spark):
    fact = lines(
        spark, *[dict(customer_id=c, product_id=p, state="Ohio", sales=1.0) for c, p in ["AX", "AX", "BX", "CY"]]
    )
    distinct = approx.approx_distinct_customers_monthly(fact).first().asDict()
    assert "2018-03" in distinct.values() and 3 in distinct.values()
    top = [tuple(r)[:3] for r in approx.approx_top_products(fact).collect()]
    assert any("X" in r and 3 in r for r in top) and any("Y" in r and 1 in r for r in top)
    quantiles = approx.approx_sales_quantiles_by_state(fact).first().asDict()
    assert quantiles["state"] == "Ohio" and {v for k, v in quantiles.items() if isinstance(v, float)} == {1.0}
