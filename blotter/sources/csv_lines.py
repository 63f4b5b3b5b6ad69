"""Parse raw CSV export lines into the canonical all-string incident table.

Input is one row per physical line (``file_name``, ``line_no``, ``line``),
line 1 of each file being its header. Parsing runs entirely in Spark
expressions, so it scales with the lines table and stays in generated code:

- The header of each file is split into names, a leading byte-order mark is
  dropped, and each name is matched case-insensitively to a canonical column;
  unknown columns are dropped. Columns may come in any order per file.
- A data line is valid when the whole line is a sequence of comma-separated
  fields, each either plain text without quotes or commas, or text in double
  quotes where a doubled quote stands for one quote and the closing quote
  ends the field. Backslash is an ordinary character, so a backslash-escaped
  quote is a quoting error. A valid line must have as many fields as its
  header.
- Empty fields, quoted or not, are NULL; other values are kept exactly.
- Blank lines are skipped; invalid lines go to a quarantine with the reason.

Headers are joined to their lines by file name. The header table has one row
per file; it is broadcast after a size check, so a file holding a large share
of all lines is not shuffled onto one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.keys import year_text
from blotter.operators.joins import join_small
from blotter.schema import CSV_CANONICAL_COLUMNS, CSV_HEADER_TO_COLUMN

# One CSV field: quoted (doubled quotes inside) or plain. Possessive
# quantifiers keep matching linear on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
# A field together with the comma before it. Matched against the line with a
# comma put in front, every match is at least one character long, so the
# fields are found in one left-to-right pass.
LEADING_COMMA_FIELD = rf",({_FIELD})"
BYTE_ORDER_MARK = "\ufeff"


def split_fields(line: Column) -> Column:
    """Raw (still quoted) fields of a valid CSV line, in order."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(LEADING_COMMA_FIELD), 1)


def tiles_line(fields: Column, line: Column) -> Column:
    """True when the extracted fields, joined by commas, give back the line.

    Each extracted field starts right after a comma, so the fields cover the
    whole line exactly when the line is a valid sequence of fields; any
    quoting error leaves a gap and the joined text differs.
    """
    return F.array_join(fields, ",") == line


def unquote(field: Column) -> Column:
    """Field value: quotes removed, doubled quotes undone, empty as NULL."""
    quoted = field.startswith('"')
    inner = F.substring(field, 2, F.length(field) - 2)
    value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(value != F.lit(""), value)


def _header_names(lines: DataFrame) -> DataFrame:
    """One row per file: the canonical column filled by each position."""
    mapping = F.create_map(
        *[
            x
            for header, column in CSV_HEADER_TO_COLUMN.items()
            for x in (F.lit(header.lower()), F.lit(column))
        ]
    )
    header = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.regexp_replace("line", f"^{BYTE_ORDER_MARK}", "").alias("__header"),
    )
    return header.select(
        F.col("file_name").alias("__file"),
        F.transform(
            split_fields(F.col("__header")),
            lambda name: F.element_at(mapping, F.lower(F.coalesce(unquote(name), F.lit("")))),
        ).alias("__columns"),
        tiles_line(split_fields(F.col("__header")), F.col("__header")).alias("__header_ok"),
    )


def check_csv_lines(lines: DataFrame) -> DataFrame:
    """Every data line, its fields by header name and what is wrong with it, if anything.

    Columns: ``file_name``, ``line_no``, ``line``, ``reason`` (``quoting``,
    ``field_count``, ``no_header``, or NULL for a valid line), ``columns`` (the canonical
    column that each field fills) and ``fields``, the values of a valid line.
    """
    headers = _header_names(lines)
    data = lines.where(
        (F.col("line_no") > 1) & (F.trim(F.col("line")) != F.lit(""))
    )
    joined = join_small(
        data, headers, data["file_name"] == headers["__file"], "left"
    )
    with_raw = joined.select(
        "*", F.inline(F.array(F.struct(split_fields(F.col("line")).alias("__raw"))))
    )
    reason = (
        F.when(F.col("__columns").isNull() | ~F.col("__header_ok"), F.lit("no_header"))
        .when(~tiles_line(F.col("__raw"), F.col("line")), F.lit("quoting"))
        .when(F.size("__raw") != F.size("__columns"), F.lit("field_count"))
    )
    # The raw fields, then the reason and the unquoted values, come out of
    # generators: expressions above a generator cannot be pushed into it, so
    # the optimizer does not copy the regular expression into every place
    # that uses its result; each line is split once.
    values = F.when(reason.isNull(), F.transform(F.col("__raw"), unquote))
    return with_raw.select(
        "file_name",
        "line_no",
        "line",
        F.col("__columns").alias("columns"),
        F.inline(F.array(F.struct(reason.alias("reason"), values.alias("fields")))),
    )


def split_checked_lines(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked lines into (valid rows, quarantined lines).

    Valid rows: ``file_name``, ``line_no``, the canonical columns (strings)
    and ``the_year`` (last four characters of ``date``). Quarantined lines:
    ``file_name``, ``line_no``, ``line`` and ``reason``.
    """

    def pick(column: str) -> Column:
        pos = F.array_position(F.col("columns"), F.lit(column)).cast("int")
        return F.when(pos > 0, F.element_at(F.col("fields"), pos)).alias(column)

    valid = checked.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *map(pick, CSV_CANONICAL_COLUMNS)
    )
    bad = checked.where(F.col("reason").isNotNull())
    return (
        valid.withColumn("the_year", year_text("date")),
        bad.select("file_name", "line_no", "line", "reason"),
    )


def parse_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check raw lines and split them into (valid rows, quarantined lines)."""
    return split_checked_lines(check_csv_lines(lines))


def as_incident_reports(staged_csv: DataFrame) -> DataFrame:
    """Canonical CSV rows in the report feed's shape, for analyses over both.

    Ids become numbers where they read as integers (NULL otherwise); CSV
    exports carry no occurrence stamp or arrival time, so those are NULL.
    """
    return staged_csv.select(
        F.col("pd_id").try_cast("bigint").alias("pd_id"),
        F.col("incident_num").try_cast("bigint").alias("incident_num"),
        "category",
        "descript",
        "day_of_week",
        "date",
        "time",
        F.col("district").alias("pd_district"),
        "resolution",
        "address",
        "x",
        "y",
        "zone_a",
        "zone_b",
        F.lit(None).cast("string").alias("occurred_on"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
    )
