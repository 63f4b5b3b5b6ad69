"""Forecast each district's offenses for the months of a coming year.

The model is fitted from monthly counts alone. A year's forecast is the city's yearly level
times the calendar month's share times the district's share. Both shares are means over
earlier years in which each older year weighs ``memory`` times the next. The level follows
the line through the logarithms of the last years' totals; of that line's slope,
``momentum`` is carried on. The two settings are those that would have forecast the last
known year best from the years before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import padded_date

MEMORY = (0.5, 0.7, 0.85, 1.0)
MOMENTUM = (0.0, 0.5, 1.0)
#: Years that the level's line is drawn through.
LEVEL_YEARS = 5


def monthly_district_counts(reports: DataFrame, districts: DataFrame) -> DataFrame:
    """Reports per active district, year and month, by real zero-padded dates only.

    Counts are summed up before the join, so only a row per label, year and month is
    joined to the list of districts.
    """
    day = padded_date("date")
    counts = (
        reports.select(F.col("pd_district").alias("district"), F.year(day).alias("year"),
                       F.month(day).alias("month"))
        .where("year is not null and district is not null")
        .groupBy("district", "year", "month")
        .agg(F.count("*").alias("n"))
    )
    return counts.join(districts.where("active").select("district_id", "district"), "district")


def project_year(history: DataFrame, year: int) -> DataFrame:
    """Forecast of ``year`` from earlier years of ``history`` for every pair of settings.

    Returns ``memory``, ``momentum``, ``district_id``, ``month`` and ``forecast``.
    """
    past = history.where(F.col("year") < year)
    weighed = past.select(
        "*", F.explode(F.array(*map(F.lit, MEMORY))).alias("memory")
    ).withColumn("w", F.col("n") * F.pow("memory", F.lit(year - 1) - F.col("year")))
    every = weighed.groupBy("memory").agg(F.sum("w").alias("all"))
    months = weighed.groupBy("memory", "month").agg(F.sum("w").alias("in_month"))
    districts = weighed.groupBy("memory", "district_id").agg(F.sum("w").alias("in_district"))

    totals = past.where(F.col("year") >= year - LEVEL_YEARS).groupBy("year").agg(F.sum("n").alias("n"))
    line = totals.agg(
        F.coalesce(F.regr_slope(F.log("n"), F.col("year")), F.lit(0.0)).alias("slope"),
        F.avg(F.log("n")).alias("middle_level"),
        F.avg("year").alias("middle_year"),
    )
    last_level = F.col("middle_level") + F.col("slope") * (year - 1 - F.col("middle_year"))
    levels = line.select(
        F.explode(F.array(*map(F.lit, MOMENTUM))).alias("momentum"), last_level.alias("last"), "slope"
    ).select("momentum", F.exp(F.col("last") + F.col("momentum") * F.col("slope")).alias("level"))
    share = F.col("in_month") * F.col("in_district") / F.col("all") / F.col("all")
    return (
        months.join(districts, "memory")
        .join(every, "memory")
        .join(F.broadcast(levels))
        .select("memory", "momentum", "district_id", "month", (share * F.col("level")).alias("forecast"))
    )


def _missed(actual: Column, forecast: Column) -> Column:
    return F.abs(F.coalesce(actual, F.lit(0)) - F.coalesce(forecast, F.lit(0.0)))


def district_monthly_forecast(reports: DataFrame, districts: DataFrame, year: int = 2017) -> DataFrame:
    """Forecast and count of every month of ``year`` in every active district.

    The forecast draws on earlier years only. A district without any has forecast 0.
    """
    counts = monthly_district_counts(reports, districts).checkpoint()
    trial = project_year(counts, year - 1).join(
        counts.where(F.col("year") == year - 1).select("district_id", "month", "n"),
        ["district_id", "month"],
        "left",
    )
    best = (
        trial.groupBy("memory", "momentum")
        .agg(F.sum(_missed(F.col("n"), F.col("forecast"))).alias("missed"))
        .orderBy("missed", "memory", "momentum")
        .limit(1)
        .first()
    )
    memory, momentum = (best["memory"], best["momentum"]) if best else (MEMORY[0], MOMENTUM[0])
    forecasts = project_year(counts, year).where(
        (F.col("memory") == memory) & (F.col("momentum") == momentum)
    )
    months = districts.where("active").select(
        "district_id", "district", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    )
    found = counts.where(F.col("year") == year).select("district_id", "month", "n")
    return (
        months.join(found, ["district_id", "month"], "left")
        .join(forecasts, ["district_id", "month"], "left")
        .select(
            *("district_id", "district"),
            F.make_date(F.lit(year), F.col("month"), F.lit(1)).alias("the_month"),
            F.coalesce("n", F.lit(0)).alias("num_of_crime"),
            F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
        )
    )
