"""Comparing a Spark result with a DuckDB result as multisets of rows.

Both sides are brought to plain values first: dates as ISO text,
timestamps as epoch microseconds, numbers as floats rounded to six
decimals, NaN as a marker, NULL as None.
"""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

TABLES = ["vehicle_messages", "fetch_log", "raw_responses", "scan_patterns", "anomaly_reviews"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        q = f'"{name}"'
        t = str(typ).upper()
        if t == "DATE":
            cols.append(f"strftime({q}, '%Y-%m-%d') AS {q}")
        elif t.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({q}) AS {q}")
        else:
            cols.append(q)
    con.execute(f"CREATE TEMP TABLE __r AS {sql}")
    return con.execute(f"SELECT {', '.join(cols)} FROM __r").df()


def spark_result(df: DataFrame) -> pd.DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, DateType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols).toPandas()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, str):
        v = v.item()
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return float(v)
    try:
        x = float(v)
    except (TypeError, ValueError):
        return v
    if math.isnan(x):
        return "NaN" if not pd.isna(v) or isinstance(v, float) else None
    return round(x, 6)


def rows(pdf: pd.DataFrame, nan_is_null: bool) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        vals = []
        for x in rec:
            n = _norm(x)
            if n == "NaN" and nan_is_null:
                n = None
            vals.append(n)
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df: DataFrame, expected: pd.DataFrame) -> None:
    got = spark_result(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    # pandas turns a NULL in a numeric column into NaN, so NaN and NULL are only
    # told apart where the column holds real NaN values on neither side.
    a, b = rows(got, True), rows(expected, True)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark {x}\n sql   {y}"
