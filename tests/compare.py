"""Compare a Spark result with the same question answered by DuckDB SQL over
the raw Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("listings", "calendar", "calendar_scrapes", "reviews", "sentiment_lexicon")


# DuckDB result types and the Spark types they stand for.
SPARK_TYPE_OF = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double",
                 "BOOLEAN": "boolean", "DATE": "date"}


def _connect(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = _connect(root).execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def duckdb_types(root: str, sql: str) -> list[tuple[str, str]]:
    """Column names with the Spark type each DuckDB result type stands for."""
    rel = _connect(root).sql(sql)
    return [(n, SPARK_TYPE_OF.get(str(t), str(t))) for n, t in zip(rel.columns, rel.types)]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def rows_equal(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> str | None:
    """None when the two row multisets agree (floats within ``rel``), else a
    short description of the first difference."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-6):
                    return f"row {i}: {x} != {y}"
            elif u != v:
                return f"row {i}: {x} != {y}"
    return None


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
