"""Find the months in which a category's share of the city's offenses shifted.

All months are cut into steady periods so that the shares within them explain the counts
best, with a fixed price for every period: a break has to improve the (doubled) binomial
log-likelihood by more than ``penalty``. The best cut is found exactly by dynamic
programming over months. Spark counts reports per category and month; each category's
series, at most one number per calendar month, is then cut on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import loose_date
from blotter.operators.grouping import latest_per_key
from blotter.session import ship_package

PENALTY = 20.0
#: Costs closer than this are equal; sums of logarithms carry rounding errors.
TIE = 1e-7


def steady_periods(counts: np.ndarray, totals: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the periods of the best cut begin, the first at 0.

    ``counts`` are a category's reports in each month, ``totals`` all reports. Ties go to
    fewer periods, then to earlier breaks.
    """
    months = len(counts)
    k, n = (np.concatenate([[0], np.cumsum(v)]).astype(float) for v in (counts, totals))
    cost, periods = np.zeros(months + 1), np.zeros(months + 1, int)
    after = np.full(months + 1, months)
    for start in range(months - 1, -1, -1):
        inside, all_ = k[start + 1 :] - k[start], n[start + 1 :] - n[start]
        rest = all_ - inside
        likelihood = inside * np.log(np.maximum(inside, 1) / all_)
        likelihood += rest * np.log(np.maximum(rest, 1) / all_)
        price = penalty - 2 * likelihood + cost[start + 1 :]
        best = np.flatnonzero(price <= price.min() + TIE)
        fewest = best[periods[start + 1 :][best] == periods[start + 1 :][best].min()][0]
        cost[start], after[start] = price[fewest], start + 1 + fewest
        periods[start] = periods[after[start]] + 1
    starts = [0]
    while after[starts[-1]] < months:
        starts.append(int(after[starts[-1]]))
    return starts


def _cut(penalty: float):
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for category, series, months in frame.itertuples(index=False):
                place = {month["the_month"]: k for k, month in enumerate(months)}
                totals = np.array([month["total"] for month in months])
                counts = np.zeros(len(totals), np.int64)
                for entry in series:
                    counts[place[entry["the_month"]]] = entry["n"]
                starts = steady_periods(counts, totals, penalty)
                for start, stop in zip(starts, [*starts[1:], len(totals)], strict=True):
                    own, total = int(counts[start:stop].sum()), int(totals[start:stop].sum())
                    first, last = months[start]["the_month"], months[stop - 1]["the_month"]
                    rows.append((category, first, last, own, own / total))
            yield pd.DataFrame(
                rows, columns=["category", "from_month", "to_month", "num_of_crime", "share"]
            )

    return cut


def category_trend_breaks(reports: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Steady periods of every category, over all months that have any report.

    Reports count as their latest copy says; those without a real date are left out.
    Returns ``category``, ``from_month`` and ``to_month`` (first days), ``num_of_crime``
    and the category's ``share`` of all reports in the period.
    """
    ship_package(reports.sparkSession)
    month = F.trunc(loose_date("date"), "month")
    latest = latest_per_key(
        reports.select("pd_id", "category", "date", "ingested_at"), "pd_id", "ingested_at"
    )
    counts = (
        latest.select("category", month.alias("the_month"))
        .where("the_month is not null")
        .groupBy("category", "the_month")
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    months = (
        counts.groupBy("the_month")
        .agg(F.sum("n").alias("total"))
        .agg(F.array_sort(F.collect_list(F.struct("the_month", "total"))).alias("months"))
    )
    series = counts.groupBy("category").agg(F.collect_list(F.struct("the_month", "n")).alias("series"))
    return series.join(F.broadcast(months)).mapInPandas(
        _cut(penalty),
        "category string, from_month date, to_month date, num_of_crime long, share double",
    )
