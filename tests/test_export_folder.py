"""Folders of CSV exports: every file by its own header, lines numbered across blocks."""

from blotter.plans.exports import report_export_folder
from blotter.sources.tables import read_export_lines, read_incident_csv
from test_csv_lines import HEADER, LINES, ODD_HEADER


def write_exports(folder):
    """The made-up lines as files, and two files that swap category and district."""
    files = {}
    for name, _, line in LINES:
        files.setdefault(name, []).append(line)
    files["c.csv"] = ["PdDistrict,Category,PdId", "PARK,ASSAULT,901"]
    files["d.csv"] = ["Category,PdDistrict,PdId", "FRAUD,MISSION,902"]
    for name, lines in files.items():
        end = "\r\n" if name == "c.csv" else "\n"
        (folder / name).write_bytes((end.join(lines) + end).encode())
    return files


def test_columns_follow_each_files_own_header(spark, tmp_path):
    write_exports(tmp_path)
    rows = {r["pd_id"]: r for r in read_incident_csv(spark, str(tmp_path)).collect()}
    assert set(rows) == {"101", "401", "501", "901", "902"}
    labels = {key: (r["category"], r["district"]) for key, r in rows.items()}
    assert labels["901"] == ("ASSAULT", "PARK") and labels["902"] == ("FRAUD", "MISSION")
    assert labels["501"] == ("ARSON", "NORTHERN") and rows["901"]["zone_a"] is None


def test_lines_are_numbered_over_all_blocks_of_a_file(spark, tmp_path):
    files = write_exports(tmp_path)
    files["long.csv"] = [HEADER, *(f"line {k}" for k in range(2, 4000))]
    (tmp_path / "long.csv").write_text("\n".join(files["long.csv"]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines = read_export_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    # The reader leaves out a byte-order mark.
    expected = {
        (name, k): line.removeprefix("\ufeff")
        for name, lines in files.items()
        for k, line in enumerate(lines, 1)
    }
    assert {(r["file_name"], r["line_no"]): r["line"] for r in lines} == expected
    assert len(lines) == len(expected)


def test_reports_count_valid_records_and_bad_lines_are_set_aside(spark, tmp_path):
    exports, out = tmp_path / "exports", str(tmp_path)
    exports.mkdir()
    write_exports(exports)
    for _ in range(2):
        found = report_export_folder(spark, str(exports), f"{out}/staged", f"{out}/bad")
        counts = {(r["report"], r["label"]): r["num_of_crime"] for r in found.collect()}
        for report in ("category", "district", "resolution", "month", "hour"):
            assert sum(n for (name, _), n in counts.items() if name == report) == 5
        assert counts["category", None] == 1 and counts["category", "ARSON"] == 1
        assert counts["month", "2016-01"] == 1 and counts["month", "2016-1/"] == 1
        assert counts["month", None] == 2 and counts["hour", "09"] == 1
        zone = {label: n for (name, label), n in counts.items() if name == "zone_year"}
        assert zone == {"2016": 1, "2017": 1}
        bad = {(r["file_name"], r["line_no"]): r["line"] for r in spark.read.parquet(f"{out}/bad").collect()}
        assert set(bad) == {("a.csv", 4), ("a.csv", 5), ("b.csv", 4)}
        assert bad["a.csv", 4] == LINES[3][2] and ODD_HEADER not in bad.values()
