"""Sales trend reports over the order-line fact.

Every total sums non-NULL sales (a group whose sales are all NULL totals
NULL) and rounds half away from zero to cents only after summing. Periods come
from the load date ``dt``. Aggregates run as partial (map-side) plus final
hash aggregates, so a hot customer or state never gathers raw rows in one task.
Steps that follow the first aggregate work on one row per day or month: that
is bounded by the calendar, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from order_lake.functions.amounts import round2, sales_total
from order_lake.functions.dates import year_month


def daily_sales(fact: DataFrame) -> DataFrame:
    """Total sales per load date, in date order."""
    return fact.groupBy("dt").agg(sales_total(F.col("sales")).alias("total_sales")).orderBy("dt")


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Total sales per calendar month of the load date ('yyyy-MM'), in month order."""
    return (
        fact.groupBy(year_month(F.col("dt")).alias("ym"))
        .agg(sales_total(F.col("sales")).alias("total_sales"))
        .orderBy("ym")
    )


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(F.next_day(d, "Mon"), 7)


def weekly_sales(fact: DataFrame) -> DataFrame:
    """Lines and total sales per week starting Monday."""
    return (
        fact.groupBy(week_start(F.col("dt")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("lines"), sales_total(F.col("sales")).alias("total_sales"))
        .orderBy("week_start")
    )


def sales_rollup_calendar(fact: DataFrame) -> DataFrame:
    """Totals per month, quarter, year and overall in one result (a ROLLUP)."""
    periods = fact.select(
        F.year("dt").cast("int").alias("year"),
        F.quarter("dt").cast("int").alias("quarter"),
        year_month(F.col("dt")).alias("ym"),
        "sales",
    )
    rolled = periods.rollup("year", "quarter", "ym").agg(
        sales_total(F.col("sales")).alias("total_sales"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "month")
        .when(F.col("gid") == 1, "quarter")
        .when(F.col("gid") == 3, "year")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "year", "quarter", "ym", "total_sales").orderBy(
        F.asc_nulls_last("year"), F.asc_nulls_last("quarter"), F.asc_nulls_last("ym")
    )


def sales_by_state_month(fact: DataFrame) -> DataFrame:
    """Lines and sales per state (as stored) and month."""
    return fact.groupBy("state", year_month(F.col("dt")).alias("ym")).agg(
        F.count(F.lit(1)).alias("lines"), sales_total(F.col("sales")).alias("total_sales")
    )


def state_sales_share(fact: DataFrame) -> DataFrame:
    """Each state's share of all sales, in percent to four decimals.

    The overall sum is a window over the per-state totals, one row per state.
    """
    per_state = fact.groupBy("state").agg(F.sum("sales").alias("s"))
    overall = F.sum("s").over(Window.partitionBy())
    share = F.when(overall != 0, F.round(F.lit(100.0) * F.col("s") / overall, 4))
    return per_state.select("state", round2(F.col("s")).alias("total_sales"), share.alias("share_pct"))


def _monthly_sums(fact: DataFrame) -> DataFrame:
    """Unrounded monthly sums keyed by a month index (year * 12 + month)."""
    return fact.groupBy(
        year_month(F.col("dt")).alias("ym"),
        (F.year("dt") * 12 + F.month("dt") - 1).alias("m"),
    ).agg(F.sum("sales").alias("s"))


def _growth(fact: DataFrame, months_back: int, prior_name: str) -> DataFrame:
    """Monthly sums beside those of exactly ``months_back`` months earlier; a
    gap in the calendar leaves the prior value NULL."""
    earlier = Window.orderBy("m").rangeBetween(-months_back, -months_back)
    joined = _monthly_sums(fact).withColumn("ps", F.when(F.col("m").isNotNull(), F.sum("s").over(earlier)))
    growth = F.when(
        (F.col("ps") != 0) & F.col("s").isNotNull(),
        F.round(F.lit(100.0) * (F.col("s") - F.col("ps")) / F.col("ps"), 2),
    )
    return joined.select(
        "ym",
        round2(F.col("s")).alias("total_sales"),
        round2(F.col("ps")).alias(prior_name),
        growth.alias("growth_pct"),
    ).orderBy("ym")


def yoy_monthly_growth(fact: DataFrame) -> DataFrame:
    """Each month against the same calendar month one year earlier."""
    return _growth(fact, 12, "prior_year_sales")


def mom_monthly_growth(fact: DataFrame) -> DataFrame:
    """Each month against the calendar month just before it."""
    return _growth(fact, 1, "prior_month_sales")


def _day_sums(fact: DataFrame) -> DataFrame:
    return fact.groupBy("dt").agg(F.sum("sales").alias("s"))


def _every_date(days: DataFrame, days_after: int = 0) -> DataFrame:
    """Day sums with a row for every calendar date from the first day to
    ``days_after`` days past the last: dt, s (NULL where added) and ``past``
    (the date is not after the last day)."""
    following = F.lead("dt").over(Window.orderBy("dt"))
    until = F.coalesce(F.date_sub(following, 1), F.date_add("dt", days_after))
    return (
        days.where(F.col("dt").isNotNull())
        .select("s", F.col("dt").alias("day"), following.isNotNull().alias("inner"), until.alias("until"))
        .select("s", "day", "inner", F.explode(F.sequence("day", "until")).alias("dt"))
        .select(
            "dt",
            F.when(F.col("dt") == F.col("day"), F.col("s")).alias("s"),
            (F.col("inner") | (F.col("dt") == F.col("day"))).alias("past"),
        )
    )


def _days_back(first: int, last: int):
    """Window over the calendar days from ``first`` to ``last`` days before a row's own."""
    return Window.orderBy(F.unix_date("dt")).rangeBetween(-first, -last)


def rolling_7day_sales(fact: DataFrame) -> DataFrame:
    """Per calendar date from the first to the last load date: that day's sales
    and the sales of the seven days ending on it."""
    week = F.sum("s").over(_days_back(6, 0))
    return (
        _every_date(_day_sums(fact))
        .select(
            "dt",
            round2(F.col("s")).alias("day_sales"),
            F.coalesce(round2(week), F.lit(0.0)).alias("sales_7d"),
        )
        .orderBy("dt")
    )


def ytd_running_sales(fact: DataFrame) -> DataFrame:
    """Year-to-date running total for every load date (a window per year)."""
    days = _day_sums(fact)
    w = Window.partitionBy(F.year("dt")).orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "dt", F.coalesce(round2(F.sum("s").over(w)), F.lit(0.0)).alias("ytd_sales")
    ).orderBy("dt")


def sales_anomaly_days(
    fact: DataFrame, lookback_days: int = 28, min_days: int = 14, threshold: float = 3.0
) -> DataFrame:
    """Load dates whose sales stray more than ``threshold`` sample standard
    deviations from the previous ``lookback_days`` days that have sales."""
    before = _days_back(lookback_days, 1)
    baseline = (
        _day_sums(fact)
        .where(F.col("s").isNotNull() & F.col("dt").isNotNull())
        .withColumn("n", F.count("s").over(before))
        .withColumn("baseline_mean", F.avg("s").over(before))
        .withColumn("baseline_sd", F.stddev_samp("s").over(before))
    )
    distance = F.col("s") - F.col("baseline_mean")
    return (
        baseline.where(
            (F.col("n") >= min_days)
            & (F.col("baseline_sd") > 0)
            & (F.abs(distance) > threshold * F.col("baseline_sd"))
        )
        .select(
            "dt",
            F.col("s").alias("total_sales"),
            "baseline_mean",
            "baseline_sd",
            (distance / F.col("baseline_sd")).alias("z"),
        )
        .orderBy("dt")
    )


def forecast_daily_sales(fact: DataFrame, horizon_days: int = 28, level_days: int = 364) -> DataFrame:
    """Forecast daily sales for ``horizon_days`` after the last load date.

    All days since the first load date count, those without rows as zero sales.
    A forecast is the level of the last ``level_days`` days times the share that its
    month and its weekday have of an average day over the whole history (1 for a
    month not seen yet). The 95% band comes from how far past days of the same
    weekday lie from that profile. Columns: dt, weekday, forecast_sales,
    lower_sales, upper_sales, basis_days (past days with that weekday).
    """
    calendar = _every_date(_day_sums(fact), horizon_days).select(
        "dt",
        "past",
        F.when(F.col("past"), F.coalesce("s", F.lit(0.0))).alias("s"),
        F.month("dt").alias("month"),
        F.dayofweek("dt").alias("weekday"),
    )
    everything, weekday = Window.partitionBy(), Window.partitionBy("weekday")

    def share(of: Column) -> Column:
        return F.when(F.col("overall") > 0, F.coalesce(of / F.col("overall"), F.lit(1.0))).otherwise(1.0)

    shaped = (
        calendar.withColumn("overall", F.avg("s").over(everything))
        .withColumn("last", F.max(F.when(F.col("past"), F.col("dt"))).over(everything))
        .withColumn("season", share(F.avg("s").over(Window.partitionBy("month"))))
        .withColumn("shape", F.col("season") * share(F.avg("s").over(weekday)))
    )
    recent = F.col("past") & (F.col("dt") > F.date_sub("last", level_days))
    recent_sales = F.sum(F.when(recent, F.col("s"))).over(everything)
    recent_season = F.sum(F.when(recent, F.col("season"))).over(everything)
    fitted = (
        shaped.withColumn("level", F.when(recent_season > 0, recent_sales / recent_season).otherwise(0.0))
        .withColumn("sd", F.stddev_samp(F.col("s") - F.col("overall") * F.col("shape")).over(weekday))
        .withColumn("basis_days", F.count("s").over(weekday))
    )
    point = F.greatest(F.col("level") * F.col("shape"), F.lit(0.0))
    band = 1.96 * F.coalesce("sd", F.lit(0.0))
    return (
        fitted.where(~F.col("past"))
        .select(
            "dt",
            "weekday",
            round2(point).alias("forecast_sales"),
            round2(F.greatest(point - band, F.lit(0.0))).alias("lower_sales"),
            round2(point + band).alias("upper_sales"),
            F.col("basis_days").cast("int").alias("basis_days"),
        )
        .orderBy("dt")
    )
