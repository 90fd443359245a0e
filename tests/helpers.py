import math
from collections import Counter

import duckdb

TABLES = ("landed_pages", "bronze_snapshots", "dim_empresas", "dim_calendario", "dim_stocks",
          "warehouse_facts", "export_objects")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
