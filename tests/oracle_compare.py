"""Run SQL in DuckDB over a data folder and compare rows with a Spark result."""

import collections
import datetime
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_equal(spark_df, data_dir: str, sql: str, limit_report: int = 5):
    """(ok, message): whether the Spark rows equal the DuckDB rows as multisets."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    a = collections.Counter(tuple(_norm(x) for x in r) for r in got)
    b = collections.Counter(tuple(_norm(x) for x in r) for r in expected)
    if a == b:
        return True, f"{len(got)} rows"
    only_spark = list((a - b).elements())[:limit_report]
    only_duck = list((b - a).elements())[:limit_report]
    return False, f"spark {len(got)} vs duckdb {len(expected)} rows; only spark {only_spark}; only duckdb {only_duck}"
