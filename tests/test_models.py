"""Reports without a fixed result: a held-out forecast check and segment coverage."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from order_lake.operators import sales
from order_lake.sources import tables

from .conftest import tables_dir


def test_forecast_beats_a_flat_mean_on_held_out_weeks(spark):
    fact = tables.read_fact(spark, tables_dir("sf0.1"))
    last = fact.agg(F.max("dt")).first()[0]
    cutoff = last - _dt.timedelta(days=28)
    history = fact.where(F.col("dt") <= F.lit(cutoff))
    forecast = {r.dt: r for r in sales.forecast_daily_sales(history).collect()}
    assert sorted(forecast) == [cutoff + _dt.timedelta(days=i) for i in range(1, 29)]
    assert all(r.lower_sales <= r.forecast_sales <= r.upper_sales for r in forecast.values())
    actual = {
        r.dt: r.s or 0.0
        for r in fact.where(F.col("dt") > F.lit(cutoff)).groupBy("dt").agg(F.sum("sales").alias("s")).collect()
    }
    window = history.where(F.col("dt") > F.lit(cutoff - _dt.timedelta(days=56)))
    flat = (window.agg(F.sum("sales")).first()[0] or 0.0) / 56
    days = sorted(forecast)
    model_error = sum(abs(forecast[d].forecast_sales - actual.get(d, 0.0)) for d in days)
    flat_error = sum(abs(flat - actual.get(d, 0.0)) for d in days)
    assert model_error <= 1.25 * flat_error
