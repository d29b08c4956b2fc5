"""Order-insensitive comparison of query results from Spark and from a SQL engine."""

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (2, f"{round(f, 6):.6f}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, repr([_norm(x) for x in v]))
    return (5, str(v))


def normalize(rows, columns):
    return sorted(tuple(_norm(r[c]) for c in columns) for r in rows)


def spark_rows(df):
    cols = df.columns
    return cols, [r.asDict(recursive=True) for r in df.collect()]


def duckdb_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def diff(spark_result, sql_result, limit=5):
    s_cols, s_rows = spark_result
    q_cols, q_rows = sql_result
    if s_cols != q_cols:
        return f"columns differ: {s_cols} vs {q_cols}"
    a, b = normalize(s_rows, s_cols), normalize(q_rows, q_cols)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = sorted(sa - sb)[:limit]
    only_b = sorted(sb - sa)[:limit]
    return f"rows {len(a)} vs {len(b)}; only in spark: {only_a}; only in sql: {only_b}"


def duckdb_over(root):
    import duckdb
    from pathlib import Path

    con = duckdb.connect()
    for p in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con
