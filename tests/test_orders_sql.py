"""JSON order-map jobs compared with their reference SQL (DuckDB)."""

import math
import os

import duckdb
import pytest

from scoreflow.plans import orders, orders_sql

PAIRS = [
    ("order_map", orders.order_map, orders_sql.ORDER_MAP_SQL),
    ("order_totals", orders.order_totals, orders_sql.ORDER_TOTALS_SQL),
    ("daily_order_value", orders.daily_order_value, orders_sql.DAILY_ORDER_VALUE_SQL),
]


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
    return a == b


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, scale):
    data_dir = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW order_payloads AS SELECT * FROM read_parquet('{data_dir}/order_payloads.parquet')")
    want = {r[0]: r[1:] for r in con.execute(sql).fetchall()}
    got = {r[0]: tuple(r)[1:] for r in job(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert all(same(a, b) for a, b in zip(got[key], row)), key
