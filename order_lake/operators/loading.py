"""Loading curated days into the fact.

- Replace (the default): a loaded day's rows are replaced as a whole, so a
  rerun or a backfill leaves the same table. Days not loaded stay untouched.
- Append (opt in): rows are added even if the day was loaded before. Columns
  match the fact by name ignoring case; a value that cannot take the fact's
  type aborts the whole load before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_lake.schema import FACT_COLUMNS, FACT_SCHEMA


class LoadError(RuntimeError):
    """A load was aborted and nothing was written."""


def replace_days(fact: DataFrame, curated: DataFrame) -> DataFrame:
    """The fact after replacing every day the curated rows hold.

    The set of loaded days has one row per day, so the anti-join side is
    bounded by the calendar.
    """
    days = curated.select("dt").distinct()
    kept = fact.join(days, "dt", "left_anti").select(*FACT_COLUMNS)
    return kept.unionByName(curated.select(*FACT_COLUMNS))


def align_by_name(rows: DataFrame) -> DataFrame:
    """Columns of ``rows`` matched to the fact by name ignoring case, in fact
    order and types; a fact column the rows lack is NULL, extra columns drop.

    Raises :class:`LoadError` when any non-NULL value cannot take its type.
    """
    by_lower = {c.lower(): c for c in rows.columns}
    casts, failures = [], []
    for field in FACT_SCHEMA.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            casts.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(f"`{src}`")
        casts.append(col.try_cast(field.dataType).alias(field.name))
        failures.append(F.count(F.when(col.isNotNull() & col.try_cast(field.dataType).isNull(), 1)))
    if failures:
        bad = rows.agg(sum(failures, F.lit(0)).alias("bad")).first()["bad"]
        if bad:
            raise LoadError(f"{bad} value(s) cannot take the fact's column types; nothing was loaded")
    return rows.select(*casts)


def load_report(curated: DataFrame) -> DataFrame:
    """One 'OK: loaded <date>' line per loaded day."""
    return (
        curated.select("dt")
        .distinct()
        .select("dt", F.format_string("OK: loaded %s", F.date_format("dt", "yyyy-MM-dd")).alias("result"))
    )
