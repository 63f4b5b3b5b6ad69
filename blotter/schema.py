"""Column names and schemas of the incident tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the staged report feed, in stored order.
INCIDENT_COLUMNS = [
    "pd_id",
    "incident_num",
    "category",
    "descript",
    "day_of_week",
    "date",
    "time",
    "pd_district",
    "resolution",
    "address",
    "x",
    "y",
    "zone_a",
    "zone_b",
    "occurred_on",
    "ingested_at",
]

INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("pd_id", T.LongType(), False),
        T.StructField("incident_num", T.LongType(), False),
    ]
    + [
        T.StructField(name, T.StringType(), True)
        for name in INCIDENT_COLUMNS[2:-1]
    ]
    + [T.StructField("ingested_at", T.TimestampType(), False)]
)

POLICE_DISTRICT_SCHEMA = T.StructType(
    [
        T.StructField("district_id", T.LongType(), False),
        T.StructField("district", T.StringType(), False),
        T.StructField("station_name", T.StringType(), True),
        T.StructField("sector_count", T.IntegerType(), True),
        T.StructField("active", T.BooleanType(), False),
    ]
)

CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Canonical names of the columns read from a CSV export, in output order.
CSV_CANONICAL_COLUMNS = [
    "incident_num",
    "category",
    "descript",
    "day_of_week",
    "date",
    "time",
    "district",
    "resolution",
    "address",
    "x",
    "y",
    "pd_id",
    "zone_a",
    "zone_b",
]

# Header names of the city's CSV export, matched case-insensitively, mapped to
# the canonical column each one fills.
CSV_HEADER_TO_COLUMN = {
    "IncidntNum": "incident_num",
    "Category": "category",
    "Descript": "descript",
    "DayOfWeek": "day_of_week",
    "Date": "date",
    "Time": "time",
    "PdDistrict": "district",
    "Resolution": "resolution",
    "Address": "address",
    "X": "x",
    "Y": "y",
    "PdId": "pd_id",
    "Central Market/Tenderloin Boundary 2 2": "zone_a",
    "Central Market/Tenderloin Boundary Polygon - Updated 2 2": "zone_b",
}

# Name of the year partition column of staged tables.
YEAR_PARTITION = "the_year"
