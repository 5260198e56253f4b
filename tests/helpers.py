"""Order-insensitive comparison of result rows with a tolerance for doubles."""

from __future__ import annotations

import math

import duckdb

INPUT_TABLES = ["verse_lines", "verse_prompts", "measurements", "measure_csv", "labeled_vectors", "page_texts"]


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def close(a, b, tol: float = 1e-7) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 5)) if isinstance(v, float) else repr(v)) for v in row)


def difference(left_rows, right_rows) -> str | None:
    """None when both row lists hold the same rows in any order."""
    left = sorted((tuple(norm(v) for v in r) for r in left_rows), key=_key)
    right = sorted((tuple(norm(v) for v in r) for r in right_rows), key=_key)
    if len(left) != len(right):
        return f"row count {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        if not close(a, b):
            return f"first difference: {a} vs {b}"
    return None


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


LARGE = 200_000


def difference_in_duckdb(con: duckdb.DuckDBPyConnection, got, sql: str, tol: float = 1e-7) -> str | None:
    """Compare a large Arrow result with a statement inside DuckDB.

    Columns that are not floating point must form a key of both sides; the
    floating columns are then compared per key with a relative tolerance.
    """
    con.register("got_rows", got)
    con.execute(f"CREATE OR REPLACE TEMP TABLE want_rows AS {sql}")
    cols = [f.name for f in got.schema]
    floats = [f.name for f in got.schema if str(f.type) in ("double", "float")]
    keys = [c for c in cols if c not in floats]
    n_got = con.execute("SELECT count(*) FROM got_rows").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want_rows").fetchall()[0][0]
    if n_got != n_want:
        return f"row count {n_got} vs {n_want}"
    key_list = ", ".join(keys)
    for t in ("got_rows", "want_rows"):
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {key_list} FROM {t})").fetchall()[0][0]
        if distinct != n_got:
            return f"{key_list} is not a key of {t}"
    on = " AND ".join(f"g.{k} IS NOT DISTINCT FROM w.{k}" for k in keys)
    bad = " OR ".join(
        f"abs(g.{c} - w.{c}) > {tol} * greatest(1.0, abs(g.{c}), abs(w.{c})) OR (g.{c} IS NULL) <> (w.{c} IS NULL)"
        for c in floats) or "false"
    miss = con.execute(f"SELECT count(*) FROM got_rows g FULL JOIN want_rows w ON {on} "
                       f"WHERE g.{keys[0]} IS NULL OR w.{keys[0]} IS NULL OR {bad}").fetchall()[0][0]
    return None if miss == 0 else f"{miss} rows differ"
