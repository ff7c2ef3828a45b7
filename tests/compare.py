"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd


def tables_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return int(v)
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(r):
    return tuple((x is None, "" if x is None else (str(type(x)), x if not isinstance(x, float) else round(x, 4))) for x in r)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _float_free(spark_df) -> bool:
    return not any(t in ("double", "float") for _, t in spark_df.dtypes)


def assert_same_in_duckdb(spark_df, sql: str, folder: str) -> int:
    """Exact multiset comparison inside DuckDB, for large results without float columns."""
    out = tempfile.mkdtemp(prefix="tidemark-compare-")
    spark_df.write.mode("overwrite").parquet(os.path.join(out, "got"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    con.execute(f"CREATE TEMP TABLE want AS {sql}")
    con.execute(f"CREATE TEMP TABLE got AS SELECT * FROM read_parquet('{out}/got/*.parquet')")
    got_cols = [r[0] for r in con.execute("DESCRIBE got").fetchall()]
    want_cols = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
    assert got_cols == want_cols, (got_cols, want_cols)
    cols = ", ".join(f'"{c}"' for c in got_cols)
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    assert n_got == n_want, f"row count {n_got} != {n_want}"
    extra = con.execute(f"SELECT count(*) FROM (SELECT {cols} FROM got EXCEPT ALL SELECT {cols} FROM want)").fetchone()[0]
    missing = con.execute(f"SELECT count(*) FROM (SELECT {cols} FROM want EXCEPT ALL SELECT {cols} FROM got)").fetchone()[0]
    assert extra == 0 and missing == 0, f"{extra} unexpected and {missing} missing rows"
    return n_got


def assert_same(spark_df, sql: str, folder: str, key: list[str] | None = None, rel: float = 1e-6) -> int:
    """Assert that a Spark DataFrame and a DuckDB statement hold the same rows."""
    if key is None and _float_free(spark_df) and spark_df.count() > 100_000:
        return assert_same_in_duckdb(spark_df, sql, folder)
    got = spark_df.toPandas()
    want = duck(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got), rows(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if key:
        idx = [list(got.columns).index(k) for k in key]
        gd = {tuple(_norm_k(r[i]) for i in idx): r for r in g}
        wd = {tuple(_norm_k(r[i]) for i in idx): r for r in w}
        assert len(gd) == len(g), "duplicate keys in result"
        assert gd.keys() == wd.keys(), f"keys differ: {sorted(set(gd) ^ set(wd))[:5]}"
        pairs = [(gd[k], wd[k]) for k in gd]
    else:
        pairs = list(zip(sorted(g, key=_key), sorted(w, key=_key)))
    bad = []
    for a, b in pairs:
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(g)


def _norm_k(x):
    return ("", None) if x is None else ("v", x)
