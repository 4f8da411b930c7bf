"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["meter_readings", "households", "weather_days", "bank_holidays", "sensor_packets", "observations",
          "scenarios", "forecast_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalise(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(data_dir)
    return [tuple(r) for r in con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q").fetchall()]


def assert_same(df, data_dir: str, sql: str, rel: float = 1e-6):
    cols = df.columns
    quoted = [f'"{c}"' for c in cols]
    a = normalise(spark_rows(df))
    b = normalise(duck_rows(data_dir, sql, quoted))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-5), (ra, rb)
            else:
                assert x == y, (ra, rb)
