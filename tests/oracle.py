"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

import datetime
import glob
import math
import os

import duckdb

TABLES = (
    "occurrence",
    "partner_records",
    "export_lines",
    "curation_flags",
    "datasets",
    "taxa",
    "provinces",
)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches(df, folder, sql, ordered=False):
    cols, expected = duckdb_rows(folder, sql)
    got_rows = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got_rows] == [
            tuple(_norm(v) for v in r) for r in expected
        ]
    else:
        got, exp = normalised(got_rows), normalised(expected)
        assert len(got) == len(exp), (len(got), len(exp))
        diffs = [(g, e) for g, e in zip(got, exp) if g != e]
        assert not diffs, diffs[:5]
