"""Small hand-built report tables for edge-case tests."""

from __future__ import annotations

import datetime as dt

from blotter.schema import INCIDENT_SCHEMA

# Made up for the tests: twelve reports covering NULL and unknown labels,
# ties, half-way means, malformed flags and unpadded dates.
EDGE_ROWS = [
    # category, date, time, district, resolution, zone_a, zone_b
    ("LARCENY/THEFT", "12/15/2015", "12:00", "SOUTHERN", "NONE", "1", None),
    ("LARCENY/THEFT", "12/15/2015", "12:30", "SOUTHERN", "NONE", "1", "1"),
    ("LARCENY/THEFT", "12/15/2016", "18:05", "MISSION", "NONE", None, "1"),
    ("LARCENY/THEFT", "12/15/2016", "18:10", "MISSION", "OTHER_A", "0", None),
    ("LARCENY/THEFT", "12/15/2016", "00:01", "NORTHERN", "OTHER_A", None, None),
    ("LARCENY/THEFT", "01/31/2018", "23:59", "NA", "OTHER_B", None, None),
    ("LARCENY/THEFT", "01/31/2018", "23:59", None, "OTHER_B", None, None),
    ("LARCENY/THEFT", "06/01/2014", "09:00", "PARK", "ARREST, BOOKED", None, None),
    ("ASSAULT", "02/29/2016", "12:00", "SOUTHERN", "ARREST, BOOKED", "1", None),
    ("ASSAULT", "02/01/2015", "12:00", "SOUTHERN", "ARREST, CITED", None, None),
    (None, "03/13/2016", "02:30", "MISSION", "NONE", None, None),
    ("ASSAULT", "1/2/2016", "9:05", "PARK", None, "1.0", "x"),
]


def edge_reports(spark):
    base = dt.datetime(2019, 1, 1)
    rows = []
    for i, (cat, date, time, district, res, za, zb) in enumerate(EDGE_ROWS, start=1):
        rows.append(
            (
                i * 100 + 1,
                i,
                cat,
                "made-up description",
                None,
                date,
                time,
                district,
                res,
                "100 Block of TEST ST",
                "-122.41",
                "37.77",
                za,
                zb,
                None,
                base + dt.timedelta(hours=i),
            )
        )
    return spark.createDataFrame(rows, INCIDENT_SCHEMA)


def report(pd_id, ingested_at, **values):
    """One report row with the given values; other text columns NULL."""
    row = {name: None for name in INCIDENT_SCHEMA.fieldNames()}
    row.update(pd_id=pd_id, incident_num=pd_id // 100, ingested_at=ingested_at)
    row.update(values)
    return tuple(row[name] for name in INCIDENT_SCHEMA.fieldNames())
