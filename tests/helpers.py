"""Small helpers shared by the tests."""

import math

import duckdb


def norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, places) + 0.0
    return v


def rows_of(df, places=6):
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=repr)


def duck_rows(data_dir, sql, places=6, tables=("cuotas", "creditos", "cargas", "escenarios", "segmentos")):
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return sorted((tuple(norm(x, places) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def approx_equal_rows(a, b, rel=1e-9, abs_=1e-9):
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                    return False
            elif x != y:
                return False
    return True
