"""Helpers to compare a Spark result with the same result computed by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

TABLES = ("train_image_data_0", "train_image_data_1", "train_image_data_2", "train_image_data_3", "test_image_data",
          "train_labels", "head_scores", "epoch_history", "run_logs", "result_lines", "search_options")


def data_dir(scale: str) -> str:
    """The folder of one scale below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return norm(tuple(v), digits)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def as_multiset(names: list[str], rows: list[tuple], columns: list[str], digits: int = 9) -> list[tuple]:
    index = [names.index(c) for c in columns]
    out = [tuple(norm(r[i], digits) for i in index) for r in rows]
    return sorted(out, key=repr)


def differences(spark_df, root: str, sql: str, digits: int = 9) -> list[str]:
    """Empty when the Spark result and the SQL result hold the same rows (any order)."""
    s_names, s_rows = spark_rows(spark_df)
    d_names, d_rows = duckdb_rows(root, sql)
    if sorted(s_names) != sorted(d_names):
        return [f"columns differ: {s_names} vs {d_names}"]
    a = as_multiset(s_names, s_rows, s_names, digits)
    b = as_multiset(d_names, d_rows, s_names, digits)
    if a == b:
        return []
    only_a = [r for r in a if r not in b][:5]
    only_b = [r for r in b if r not in a][:5]
    return [f"rows {len(a)} vs {len(b)}", f"only spark: {only_a}", f"only sql: {only_b}"]
