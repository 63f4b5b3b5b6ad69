"""CSV export lines: header mapping, quoting rules, quarantine, staging by year."""

import pytest

from blotter.schema import CSV_LINE_SCHEMA
from blotter.sources.csv_lines import parse_csv_lines
from blotter.sources.staging import read_staged_csv, stage_incident_csv
from blotter.sources.tables import read_incident_csv

HEADER = (
    "IncidntNum,Category,Descript,DayOfWeek,Date,Time,PdDistrict,Resolution,Address,X,Y,PdId,"
    "Central Market/Tenderloin Boundary 2 2,"
    "Central Market/Tenderloin Boundary Polygon - Updated 2 2"
)
# Lower-case names, a byte-order mark, columns in another order, an extra
# trailing column.
ODD_HEADER = (
    "\ufeffcategory,incidntnum,date,time,pddistrict,resolution,descript,dayofweek,address,x,y,"
    "pdid,central market/tenderloin boundary 2 2,"
    "central market/tenderloin boundary polygon - updated 2 2,Supervisor District"
)

# Made-up export lines for the test, including broken ones.
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, '1,ASSAULT,"HIT, WITH ""STICK""",Monday,01/02/2016,09:05,SOUTHERN,"ARREST, BOOKED",1 ST,-122.4,37.7,101,1,'),
    ("a.csv", 3, ""),
    ("a.csv", 4, "2,FRAUD,X,Tuesday,01/03/2016,10:00,MISSION,NONE"),
    ("a.csv", 5, '3,FRAUD,"say \\"hi\\", ok",Tuesday,01/03/2016,10:00,MISSION,NONE,A,1,2,301,,'),
    ("a.csv", 6, '4,"",,Wed,1/4/2016,11:00,NA,NONE,B,1,2,401,"",0'),
    ("b.csv", 1, ODD_HEADER),
    ("b.csv", 2, 'ARSON,5,02/05/2017,12:00,NORTHERN,NONE,FIRE,Friday,2 ST,-122.5,37.8,501,1,0,7'),
    ("b.csv", 3, "   "),
    ("b.csv", 4, 'ARSON,6,"02/06/2017"x,12:00,NORTHERN,NONE,FIRE,Friday,2 ST,-122.5,37.8,601,1,0,7'),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = spark.createDataFrame(LINES, CSV_LINE_SCHEMA)
    valid, quarantine = parse_csv_lines(lines)
    return {(r["file_name"], r["line_no"]): r for r in valid.collect()}, {
        (r["file_name"], r["line_no"]): r["reason"] for r in quarantine.collect()
    }


def test_valid_lines_map_by_header_name(parsed):
    valid, _ = parsed
    assert set(valid) == {("a.csv", 2), ("a.csv", 6), ("b.csv", 2)}
    first = valid[("a.csv", 2)]
    assert first["descript"] == 'HIT, WITH "STICK"'
    assert first["resolution"] == "ARREST, BOOKED"
    assert first["zone_a"] == "1" and first["zone_b"] is None
    assert first["the_year"] == "2016" and first["pd_id"] == "101"
    reordered = valid[("b.csv", 2)]
    assert (reordered["incident_num"], reordered["category"], reordered["district"]) == (
        "5",
        "ARSON",
        "NORTHERN",
    )
    assert reordered["descript"] == "FIRE" and reordered["zone_b"] == "0"


def test_empty_fields_quoted_or_not_are_null(parsed):
    valid, _ = parsed
    row = valid[("a.csv", 6)]
    assert row["category"] is None and row["descript"] is None and row["zone_a"] is None
    assert row["the_year"] == "2016" and row["date"] == "1/4/2016"


def test_bad_lines_are_quarantined_and_blank_lines_skipped(parsed):
    _, quarantine = parsed
    assert quarantine == {
        ("a.csv", 4): "field_count",
        ("a.csv", 5): "quoting",
        ("b.csv", 4): "quoting",
    }


def test_staging_replaces_output_on_rerun(spark, tmp_path):
    lines = spark.createDataFrame(LINES, CSV_LINE_SCHEMA)
    staged, quarantine = str(tmp_path / "staged"), str(tmp_path / "quarantine")
    stage_incident_csv(lines, staged, quarantine)
    again = stage_incident_csv(lines, staged, quarantine)
    assert again.count() == 3
    assert sorted(r["the_year"] for r in read_staged_csv(spark, staged, ["2017"]).collect()) == [
        "2017"
    ]
    assert spark.read.parquet(quarantine).count() == 3


def test_csv_file_reader_keeps_doubled_quotes(spark, tmp_path):
    path = tmp_path / "export.csv"
    # Made-up export: a quoted field with doubled quotes and a comma must not
    # shift the columns after it.
    second = '7,FRAUD,"say ""hi"", ok",Monday,01/02/2016,09:05,PARK,NONE,2 ST,-122.5,37.8,701,,1'
    path.write_text(HEADER + "\n" + LINES[1][2] + "\n" + second + "\n", encoding="utf-8")
    rows = {r["pd_id"]: r for r in read_incident_csv(spark, str(path)).collect()}
    assert rows["101"]["descript"] == 'HIT, WITH "STICK"'
    assert rows["101"]["resolution"] == "ARREST, BOOKED" and rows["101"]["x"] == "-122.4"
    assert rows["701"]["descript"] == 'say "hi", ok'
    assert rows["701"]["district"] == "PARK" and rows["701"]["zone_b"] == "1"
