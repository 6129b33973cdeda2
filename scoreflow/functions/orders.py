"""JSON order maps: ``{"<order id>": amount, ...}`` payloads handed from one task to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def order_map(payload: Column) -> Column:
    """MAP<STRING, DOUBLE> of a JSON object whose values are all numbers, each key once (a repeated key
    keeps its last value); NULL when the payload is missing, malformed, not an object, or has a value
    that is a string, null, object, array or boolean."""
    return _dedupe_valid(_only_object(_in_array(payload), payload))


def _end_key(payload: Column) -> Column:
    """A key that the payload itself cannot hold, short of a text with its own hash in it."""
    return F.concat(F.lit("end "), F.xxhash64(payload).cast("string"))


def _in_array(payload: Column) -> Column:
    """The payload parsed as the first of two elements: the parser stops after a complete value and would not notice
    anything behind it, but within an array it has to go on to the end."""
    text = F.concat(F.lit("["), payload, F.lit(', {"'), _end_key(payload), F.lit('": 0}]'))
    return F.from_json(text, "array<map<string,double>>", _JSON_OPTIONS)


def _only_object(elements: Column, payload: Column) -> Column:
    """The first element, if the second one is the end that was added."""
    return F.when((F.size(elements) == 2) & F.map_contains_key(F.get(elements, 1), _end_key(payload)), F.get(elements, 0))


def _dedupe_valid(parsed: Column) -> Column:
    entries = F.map_entries(parsed)
    keys = F.map_keys(parsed)
    last_of_key = F.filter(
        entries, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.greatest(F.size(keys), F.lit(1))), e["key"])
    )
    has_null = F.exists(F.map_values(parsed), lambda v: v.isNull())
    return F.when(parsed.isNotNull() & ~has_null, F.map_from_entries(last_of_key))


def map_total(orders: Column) -> Column:
    """Sum of the values; 0.0 for an empty map."""
    return F.aggregate(F.map_values(orders), F.lit(0.0), lambda acc, v: acc + v)


def total_summary(total: Column) -> Column:
    """JSON object {"total_order_value": total}."""
    return F.when(total.isNotNull(), F.to_json(F.struct(total.alias("total_order_value"))))


def total_message(total: Column) -> Column:
    """'Total order value is: ' and the total with two decimals, rounded half up from its shortest
    decimal form (2.675 gives 2.68); no thousands separators."""
    return F.when(total.isNotNull(), F.concat(F.lit("Total order value is: "), F.format_string("%.2f", total)))


def with_order_totals(payloads: DataFrame, col: str = "payload") -> DataFrame:
    """Adds ``orders`` (the map, NULL when invalid) and ``total`` as separate steps, so the JSON is
    parsed once per row however often the later expressions refer to it."""
    return (
        payloads.withColumn("_parsed", _in_array(F.col(col)))
        .withColumn("orders", _dedupe_valid(_only_object(F.col("_parsed"), F.col(col))))
        .withColumn("total", map_total(F.col("orders")))
        .drop("_parsed")
    )
