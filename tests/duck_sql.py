"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd

# DuckDB type names and the Spark simple-string types they stand for.
DUCK_TO_SPARK = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR[]": "array<string>",
}


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.10g}")
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, decimal.Decimal):
        return _norm(float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df) -> tuple[list[str], list[str], list[tuple]]:
    names = df.columns
    types = [f.dataType.simpleString() for f in df.schema.fields]
    return names, types, _rows(df.toPandas())


def duck_rows(con, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    types = [DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]
    return names, types, [tuple(_norm(v) for v in rec) for rec in rel.fetchall()]


def compare(df, con, sql: str) -> list[str]:
    """Differences between the Spark result and the DuckDB one (empty when equal)."""
    s_names, s_types, s_rows = spark_rows(df)
    d_names, d_types, d_rows = duck_rows(con, sql)
    problems = []
    if s_names != d_names:
        problems.append(f"columns differ: spark {s_names} duckdb {d_names}")
    if s_types != d_types:
        problems.append(f"types differ: spark {s_types} duckdb {d_types}")
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} duckdb {len(d_rows)}")
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    if s_count != d_count:
        extra = sorted((s_count - d_count).elements(), key=_sort_key)[:3]
        missing = sorted((d_count - s_count).elements(), key=_sort_key)[:3]
        problems.append(f"rows differ: only in spark {extra}; only in duckdb {missing}")
    return problems
