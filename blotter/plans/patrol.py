"""Share out a day's patrol hours over districts and hours of day.

The first patrol hour in a slot meets all of its offenses, the second is worth half as much,
the third a third, and so on. Giving out the hours by falling worth gives the greatest total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.dates import hour_of
from blotter.operators.grouping import count_by

BUDGET = 1000


def patrol_hours_plan(reports: DataFrame, districts: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Offenses and patrol hours of every active district at each hour of day.

    Reports count by their exact district label and real 24-hour time. Between patrol
    hours of equal worth, the lower district id and then the earlier hour comes first. What
    competes is a list of at most ``budget`` hours per slot, whatever the number of reports.
    """
    slots = districts.where("active").select(
        "district_id", "district", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("the_hour")
    )
    counts = count_by(
        reports.select(F.col("pd_district").alias("district"), hour_of("time").alias("the_hour")),
        ["district", "the_hour"],
    )
    counted = (
        slots.join(counts, ["district", "the_hour"], "left")
        .withColumn("num_of_crime", F.coalesce("num_of_crime", F.lit(0)))
        .checkpoint()
    )
    hour = F.explode(F.sequence(F.lit(1), F.lit(budget)))
    given = (
        counted.where("num_of_crime > 0")
        .select("district_id", "the_hour", "num_of_crime", hour.alias("nth"))
        .orderBy(F.desc(F.col("num_of_crime") / F.col("nth")), "district_id", "the_hour")
        .limit(budget)
        .groupBy("district_id", "the_hour")
        .agg(F.count("*").alias("patrol_hours"))
    )
    return counted.join(given, ["district_id", "the_hour"], "left").select(
        *("district_id", "district", "the_hour", "num_of_crime"),
        F.coalesce("patrol_hours", F.lit(0)).alias("patrol_hours"),
    )


#: The same plan over views called ``incident_reports`` and ``police_districts``.
PATROL_HOURS_SQL = """
WITH slots AS (
    SELECT d.district_id, d.district, CAST(h.hour AS INT) AS the_hour,
        (SELECT count(*) FROM incident_reports r WHERE r.pd_district = d.district
            AND regexp_full_match(r.time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
            AND CAST(split_part(r.time, ':', 1) AS INT) = h.hour) AS num_of_crime
    FROM police_districts d, range(24) h(hour) WHERE d.active
), given AS (
    SELECT district_id, the_hour FROM slots, range(1, 1001) n(nth) WHERE num_of_crime > 0
    ORDER BY num_of_crime / nth DESC, district_id, the_hour LIMIT 1000
)
SELECT district_id, district, the_hour, num_of_crime,
    (SELECT count(*) FROM given g WHERE g.district_id = s.district_id AND g.the_hour = s.the_hour)
    AS patrol_hours
FROM slots s
"""
