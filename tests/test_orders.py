from pyspark.sql import functions as F

from scoreflow.functions.orders import map_total, order_map, total_message, total_summary

# Made-up order maps.
PAYLOADS = [
    ('{"A-7": 19.5, "B-2": 0.25, "C-11": 80}', 99.75),
    ("{}", 0.0),
    ('{"a": 1, "a": 3}', 3.0),
    ('{"a": 1.5e3}', 1500.0),
    ('{"a":\n 2}', 2.0),
    ('{"a": "12.5"}', None),
    ('{"a": null}', None),
    ('{"a": {"x": 1}}', None),
    ("[1, 2]", None),
    ('{"a": 1', None),
    (None, None),
    ('{"a": NaN}', None),
    ('{"a": 1} xyz', None),
    ('{"a": 1}{"b": 2}', None),
    ('{"a": 1}, {"b": 2}', None),
    ('{"a": 1}]', None),
    ('{"a": 1}, {"b": 2}]', None),
    ('{"a": 1}, {"end": 0}] x', None),
    ('{"a": 1}, null] x', None),
    ('{"end": 1}', 1.0),
    ("{'a': 1}", None),
    ("", None),
    (" ", None),
    ("null", None),
]


def test_order_totals(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(PAYLOADS)], "id int, payload string")
    out = df.select("id", map_total(order_map(F.col("payload"))).alias("t"), order_map(F.col("payload")).alias("m"))
    got = {r.id: r.t for r in out.collect()}
    for i, (_, want) in enumerate(PAYLOADS):
        if want is None:
            assert got[i] is None
        else:
            assert abs(got[i] - want) < 1e-9
    maps = {r.id: r.m for r in out.collect()}
    assert maps[2] == {"a": 3.0}


def test_message_rounding(spark):
    df = spark.createDataFrame([(2.675,), (48.3,), (1234567.0,)], "t double")
    got = [(r.m, r.s) for r in df.select(total_message(F.col("t")).alias("m"), total_summary(F.col("t")).alias("s")).collect()]
    assert got[0][0] == "Total order value is: 2.68"
    assert got[1] == ("Total order value is: 48.30", '{"total_order_value":48.3}')
    assert got[2][0] == "Total order value is: 1234567.00"
