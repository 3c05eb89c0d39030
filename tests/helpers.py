import datetime as dt
import math

import duckdb

RAW_TABLES = ["activity", "deal_changes", "users", "activity_types", "stages", "fields"]


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if v != int(v) else int(v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d 00:00:00")
    if isinstance(v, bool):
        return v
    return v


def rows_of_records(records):
    return sorted((tuple(_norm_value(v) for v in r) for r in records), key=repr)


def spark_rows(df):
    return rows_of_records([tuple(r) for r in df.collect()])


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rows_of_records(rel.fetchall())
