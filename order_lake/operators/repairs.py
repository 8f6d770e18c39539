"""Repairs of a loaded fact: days loaded several times, places written in several ways, damaged postal codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_lake.operators.curation import BROADCAST_KEY_ROWS, bounded_broadcast
from order_lake.operators.dimensions import attach
from order_lake.schema import FACT_COLUMNS

CONFORMED = ("state", "city", "ship_mode")
#: A postal code as text or as a number column writes it, and how many digits it has.
NUMBER_CODE = r"^([0-9]{1,5})(\.0)?\z"
CODE_LENGTH = 5


def times_loaded(fact: DataFrame) -> DataFrame:
    """(dt, times) of the days loaded more than once.

    Each load adds every row of the day again, so the greatest common divisor of the
    numbers of copies says how often that happened. A day has few different numbers.
    """
    copies = fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    days = copies.groupBy("dt").agg(F.collect_set("copies").alias("counts"), F.min("copies").alias("least"))
    divisors = F.filter(F.sequence(F.lit(1), "least"), lambda d: F.forall("counts", lambda c: c % d == 0))
    return days.where("least > 1").select("dt", F.array_max(divisors).alias("times")).where("times > 1")


def single_loads(fact: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of ``days`` (from :func:`times_loaded`) as one load leaves them; no other day's."""
    dates = [r["dt"] for r in days.collect()]
    copies = fact.where(F.col("dt").isin(dates)).groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    left = (F.col("copies") / F.col("times")).cast("int")
    once = copies.join(F.broadcast(days), "dt").withColumn("copy", F.explode(F.sequence(F.lit(1), left)))
    return once.select(*FACT_COLUMNS)


def trimmed(text: Column) -> Column:
    """``text`` without white space at its ends, no-break spaces and line breaks included."""
    return F.regexp_replace(text, r"(?U)^\s++|\s++\z", "")


def conform_fact_text(fact: DataFrame) -> DataFrame:
    """The fact with one spelling per state, city and shipping mode.

    Values that differ only in case or outer white space are one value and take the trimmed
    form that most rows have, of equally frequent ones the smallest. NULL stays NULL.
    """
    # One pass over the fact; what is left has a row per combination of values.
    forms = fact.groupBy(*CONFORMED).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    for name in CONFORMED:
        form = trimmed(F.col(name))
        spelled = forms.where(F.col(name).isNotNull()).groupBy(form.alias("_form")).agg(F.sum("n").alias("n"))
        best = F.min_by("_form", F.struct((-F.col("n")).alias("n"), "_form"))
        chosen = spelled.groupBy(F.lower("_form").alias("_value")).agg(best.alias("_best"))
        fact = (
            fact.join(bounded_broadcast(chosen, BROADCAST_KEY_ROWS), F.lower(form) == F.col("_value"), "left")
            .withColumn(name, F.col("_best")).drop("_value", "_best")
        )
    return fact.select(*FACT_COLUMNS)


def repair_postal_codes(fact: DataFrame) -> DataFrame:
    """The fact with leading zeros of postal codes restored and missing codes filled in.

    A code of up to five digits, with or without a final '.0', gets zeros in front. A NULL
    or empty code becomes that of its place if all rows of the place with a five-digit code
    have the same one. A place is a city in a state, whatever its case and outer white
    space. Other codes stay as they are, and a second run changes nothing.
    """
    code = F.col("postal_code")
    digits = F.regexp_extract(code, NUMBER_CODE, 1)
    padded = fact.withColumn("postal_code", F.when(digits != "", F.lpad(digits, CODE_LENGTH, "0")).otherwise(code))
    place = F.when(
        F.col("state").isNotNull() & F.col("city").isNotNull(),
        F.struct(*(F.lower(trimmed(F.col(c))).alias(c) for c in ("state", "city"))),
    )
    known = (
        padded.where(code.rlike(r"^[0-9]{5}\z") & place.isNotNull())
        .groupBy(place.alias("place"))
        .agg(F.min("postal_code").alias("place_code"), F.max("postal_code").alias("_other"))
        .where(F.col("place_code") == F.col("_other"))
        .drop("_other")
    )
    # Only rows without a code look for their place's.
    missing = code.isNull() | (code == "")
    found = attach(padded.withColumn("place", F.when(missing, place)), known, "place")
    return found.withColumn("postal_code", F.coalesce("place_code", "postal_code")).select(*FACT_COLUMNS)
