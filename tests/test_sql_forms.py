"""SQL over the registered views answers questions of its own and joins the stored tables."""

import datetime as dt

from blotter.schema import INCIDENT_SCHEMA, POLICE_DISTRICT_SCHEMA
from blotter.sources.tables import register_views
from rows import report

NOON = dt.datetime(2019, 1, 1, 12)


def test_sql_joins_reports_to_the_sectors_of_their_stations(spark, tmp_path):
    # Made up for the test: two reports in a district of four sectors, one elsewhere.
    reports = [
        report(101, NOON, pd_district="PARK", address="1 A ST"),
        report(201, NOON, pd_district="PARK", address="2 A ST"),
        report(301, NOON, pd_district="MOON", address="3 A ST"),
    ]
    tables = {
        "incident_reports": spark.createDataFrame(reports, INCIDENT_SCHEMA),
        "police_districts": spark.createDataFrame(
            [(7, "PARK", "Park Station", 4, True)], POLICE_DISTRICT_SCHEMA
        ),
        "incident_csv_lines": spark.createDataFrame(
            [("a.csv", 1, "IncidntNum")], "file_name string, line_no long, line string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    register_views(spark, str(tmp_path))
    found = spark.sql(
        """
        SELECT station_name, count(DISTINCT address) / any_value(sector_count) AS places_per_sector
        FROM incident_reports JOIN police_districts ON pd_district = district
        GROUP BY station_name
        """
    )
    assert [tuple(row) for row in found.collect()] == [("Park Station", 0.5)]
