"""Compare a Spark DataFrame with reference SQL run in DuckDB over the same Parquet tables.

The Spark result is written to Parquet and both sides are compared inside
DuckDB as multisets (``EXCEPT ALL`` both ways), with doubles rounded to 6
decimals, so large results never pass through Python.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = connect(folder).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _normalizer(name: str, dtype: str, alias: str, shift: float = 0.0) -> str:
    q = f'"{name}"'
    a = f'"{alias}"'
    t = dtype.upper()
    if t in ("DOUBLE", "FLOAT", "REAL") or t.startswith("DECIMAL"):
        return f"CASE WHEN isnan({q}::DOUBLE) THEN NULL ELSE round({q}::DOUBLE + {shift}, 6) + 0.0 END AS {a}"
    if t in ("DOUBLE[]", "FLOAT[]"):
        return f"list_transform({q}, lambda v: round(v::DOUBLE + {shift}, least(6, 11 - ceil(log10(abs(v::DOUBLE) + 1.0))::INTEGER)) + 0.0) AS {a}"
    if t.startswith("TIMESTAMP"):
        return f"{q}::TIMESTAMP AS {a}"
    if t in ("INTEGER", "BIGINT", "SMALLINT", "TINYINT", "HUGEINT"):
        return f"{q}::BIGINT AS {a}"
    return f"{q} AS {a}"


def differences(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Empty when the Spark rows equal the SQL rows (as multisets, doubles to 1e-6)."""
    out = tempfile.mkdtemp(prefix="cmp-", dir="/tmp")
    path = os.path.join(out, "got")
    spark_df.write.mode("overwrite").parquet(path)
    con = connect(folder)
    con.execute(f"CREATE TEMP TABLE want AS {sql}")
    con.execute(f"CREATE TEMP TABLE got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    want_cols = con.execute("DESCRIBE want").fetchall()
    got_cols = con.execute("DESCRIBE got").fetchall()
    if [c[0].lower() for c in got_cols] != [c[0].lower() for c in want_cols]:
        return [f"columns differ: spark {[c[0] for c in got_cols]} sql {[c[0] for c in want_cols]}"]
    problems = []
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    if n_got != n_want:
        problems.append(f"row counts differ: spark {n_got} sql {n_want}")
    # Doubles are compared on a 1e-6 grid.  Rows left over on both sides are
    # then paired on their other columns and accepted when every double is
    # within 2e-6, since sums in another order can straddle a grid boundary.
    got_sel = ", ".join(_normalizer(g[0], g[1], g[0]) for g in got_cols)
    want_sel = ", ".join(_normalizer(w[0], g[1], g[0]) for g, w in zip(got_cols, want_cols))
    con.execute(f"CREATE TEMP TABLE only_got AS SELECT {got_sel} FROM got EXCEPT ALL SELECT {want_sel} FROM want")
    con.execute(f"CREATE TEMP TABLE only_want AS SELECT {want_sel} FROM want EXCEPT ALL SELECT {got_sel} FROM got")
    doubles = [g[0] for g in got_cols if g[1].upper() in ("DOUBLE", "FLOAT", "REAL") or g[1].upper().startswith("DECIMAL")]
    vectors = [g[0] for g in got_cols if g[1].upper() in ("DOUBLE[]", "FLOAT[]")]
    others = [g[0] for g in got_cols if g[0] not in doubles and g[0] not in vectors]
    close = " AND ".join(
        [f'a."{c}" IS NOT DISTINCT FROM b."{c}"' for c in others]
        + [
            f'(a."{c}" IS NULL AND b."{c}" IS NULL OR len(a."{c}") = len(b."{c}") AND coalesce(list_max('
            f'list_transform(range(1, len(a."{c}") + 1), lambda i: abs(a."{c}"[i] - b."{c}"[i]) '
            f'/ greatest(1.0, abs(b."{c}"[i])))), 0) <= 2e-6)'
            for c in vectors
        ]
        + [f'(a."{c}" IS NULL AND b."{c}" IS NULL OR abs(a."{c}" - b."{c}") <= 2e-6)' for c in doubles]
    ) or "TRUE"
    n_only = con.execute("SELECT (SELECT count(*) FROM only_got), (SELECT count(*) FROM only_want)").fetchone()
    unmatched_got = con.execute(
        f"SELECT * FROM only_got a WHERE NOT EXISTS (SELECT 1 FROM only_want b WHERE {close}) LIMIT {limit}"
    ).fetchall()
    unmatched_want = con.execute(
        f"SELECT * FROM only_want b WHERE NOT EXISTS (SELECT 1 FROM only_got a WHERE {close}) LIMIT {limit}"
    ).fetchall()
    only_got, only_want = unmatched_got, unmatched_want
    if n_only[0] != n_only[1] and not only_got and not only_want:
        problems.append(f"near-equal rows differ in number: spark {n_only[0]} sql {n_only[1]}")
    problems += [f"only in spark: {r}" for r in only_got]
    problems += [f"only in sql: {r}" for r in only_want]
    return problems
