"""Compare a Spark result with a DuckDB statement over the same raw tables."""

import datetime as dt
import math

import duckdb
import pandas as pd

RAW_TABLES = ("movies_raw", "rating_log", "tag_log", "rating_answers", "sensor_messages", "sensor_readings")


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def normalized_rows(df: pd.DataFrame):
    rows = [tuple(_norm(v) for v in row) for row in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, root: str, sql: str, ordered: bool = False):
    got = spark_df.toPandas()
    expected = duckdb_rows(root, sql)
    assert list(got.columns) == list(expected.columns)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got.itertuples(index=False)] == [
            tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)
        ]
    assert normalized_rows(got) == normalized_rows(expected)
    return len(got)
