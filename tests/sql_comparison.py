"""Comparing Spark results with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("candidatos", "bens_candidato", "votacao_nominal", "prestacao_contas", "receitas",
          "arquivos")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", "")
    return (type(v).__name__, v)


def _key(row):
    return tuple((x[0] == "n", str(x[1])) for x in row)


def rows_equal(spark_rows, duck_rows, rel=1e-9):
    """Same multiset of rows; doubles compared with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs SQL {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x[0] == "f" and y[0] in ("f", "d") and x[1] is not None and y[1] is not None:
                assert math.isclose(x[1], float(y[1]), rel_tol=rel, abs_tol=1e-6), (ra, rb)
            elif x[0] == "d" and y[0] == "d":
                assert decimal.Decimal(x[1]) == decimal.Decimal(y[1]), (ra, rb)
            else:
                assert x[1] == y[1], (ra, rb)


def assert_matches_sql(df, sql: str, folder: str):
    """Compare a Spark result with DuckDB SQL over the same export tables."""
    con = duck_for(folder)
    ref = con.sql(sql)
    assert list(df.columns) == list(ref.columns), (df.columns, ref.columns)
    rows_equal([tuple(r) for r in df.collect()], ref.fetchall())
