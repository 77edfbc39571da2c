"""Result comparison between Spark and DuckDB, tolerant to row order and to
the last bits of doubles."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["brand_taxonomy", "sentiment_lexicon", "forum_posts", "news_articles", "post_payloads",
          "news_responses", "order_lines", "sales_feed", "sku_daily_sales"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "as_tuple"):  # Decimal
        return round(float(v), 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9):
    cols, duck = duck_rows(data_dir, sql)
    got = spark_df.select(*cols).collect()
    a = sorted([tuple(_norm(v) for v in r) for r in got], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck], key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for name, x, y in zip(cols, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"{name}: {x} != {y} in {ra} / {rb}"
            else:
                assert x == y, f"{name}: {x!r} != {y!r} in {ra} / {rb}"
