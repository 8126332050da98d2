"""Run DuckDB SQL over the same Parquet tables and compare with a Spark result."""

import datetime as dt
import math

import duckdb

TABLES = ["lift_records", "lift_files", "entry_revisions", "entry_sheet", "sense_sheet", "range_values"]


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def same_rows(spark_df, folder, sql):
    cols, rows = duck(folder, sql)
    got = sorted((tuple(norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
    return got, want
