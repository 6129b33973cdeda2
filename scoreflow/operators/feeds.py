"""Feed ingest: unpack objects, check date header and row-count trailer, parse rows, infer types.

Each object is unpacked by one Python task (gzip cannot be split); everything after that – checks,
CSV parsing, routing, type inference and counting – is built-in Spark SQL. The per-file summaries are
one row per object and are joined back to the row lines; adaptive execution broadcasts them once it
sees their size, so the row lines are never shuffled for the join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.common import first_fields
from ..functions.feeds import UNPACKED_SCHEMA, summarise_batches, unpack_batches
from ..session import stage

_FEED = r"landing/feeds/([^/]+)/"
_FILE_DATE = r"_([0-9]{4})([0-9]{2})([0-9]{2})_[^/_]*$"
_INTEGER_ONLY = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def feed_objects(files: DataFrame, decrypt: Callable[[Column], Column] | None = None) -> DataFrame:
    """(path, content) of landed objects. ``decrypt`` is applied to the bytes before unpacking
    (identity by default; e.g. ``lambda c: F.aes_decrypt(c, key)``)."""
    content = F.col("content")
    return files.select("path", (decrypt(content) if decrypt else content).alias("content"))


def unpack(objects: DataFrame, rows: bool = True) -> DataFrame:
    """Classified lines of every object: 'row' records (unless ``rows`` is off) and one 'file' summary per object."""
    return objects.select("path", "content").mapInArrow(unpack_batches if rows else summarise_batches, UNPACKED_SCHEMA)


def feed_name(path: Column) -> Column:
    return F.regexp_extract(path, _FEED, 1)


def expected_date(path: Column) -> Column:
    """The file name's yyyymmdd written yyyy-MM-dd; NULL when the name carries none."""
    y, m, d = (F.regexp_extract(path, _FILE_DATE, i) for i in (1, 2, 3))
    return F.when(y != "", F.concat_ws("-", y, m, d))


def file_checks(unpacked: DataFrame) -> DataFrame:
    """One row per object: path, feed, unpacked, status, text_bytes, date_line, header_line, names,
    expected_date, header_ok, declared_rows, actual_rows, trailer_ok, valid."""
    files = unpacked.where(F.col("kind") == "file")
    exp = expected_date(F.col("path"))
    trailer = F.when(F.col("trailer").rlike(_INTEGER_ONLY), F.col("trailer").try_cast("bigint"))
    header_ok = F.coalesce(F.col("date_line") == exp, F.lit(False))
    trailer_ok = F.coalesce(trailer == F.col("rows"), F.lit(False))
    return files.select(
        "path",
        feed_name(F.col("path")).alias("feed"),
        (F.col("status") == "ok").alias("unpacked"),
        "status",
        "text_bytes",
        "date_line",
        "header_line",
        F.when(F.col("header_line").isNotNull(), F.split("header_line", ",")).alias("names"),
        exp.alias("expected_date"),
        header_ok.alias("header_ok"),
        trailer.alias("declared_rows"),
        F.col("rows").alias("actual_rows"),
        trailer_ok.alias("trailer_ok"),
        (header_ok & trailer_ok).alias("valid"),
    )


def row_lines(unpacked: DataFrame) -> DataFrame:
    """path, row_number, line of every data row."""
    return unpacked.where(F.col("kind") == "row").select("path", "row_number", "line")


def csv_width(checks: DataFrame) -> int:
    """Most column names in any header (one small aggregate); sizes the CSV parser."""
    got = checks.agg(F.max(F.size("names"))).first()[0]
    return max(int(got or 0), 1)


def fields_map(line: Column, names: Column, width: int) -> Column:
    """MAP name -> value of one CSV row (double-quote quoting): field i goes under name i; missing or
    empty fields are NULL, extra fields dropped; a repeated name keeps its last field; 'row_number'
    is dropped."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    rec = F.from_csv(first_fields(line, width), schema, {"escape": '"', "mode": "PERMISSIVE"})
    values = F.array(*[rec[f"c{i}"] for i in range(width)])
    entries = F.arrays_zip(names.alias("k"), F.slice(values, 1, F.size(names)).alias("v"))
    kept = F.filter(
        entries,
        lambda e, i: (e["k"] != F.lit("row_number"))
        & ~F.array_contains(F.slice(names, i + 2, F.greatest(F.size(names), F.lit(1))), e["k"]),
    )
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["k"].alias("key"), e["v"].alias("value"))))


def routed_rows(unpacked: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """path, row_number, valid (the file's verdict), fields, plus feed for routing."""
    checks = checks if checks is not None else file_checks(unpacked)
    width = csv_width(checks)
    ctx = checks.select("path", "feed", "valid", "names")
    rows = row_lines(unpacked).join(ctx, "path")
    return rows.select(
        "path", "row_number", "valid", fields_map(F.col("line"), F.col("names"), width).alias("fields"), "feed"
    )


def column_names(checks: DataFrame) -> DataFrame:
    """feed and column_name of every column in a header."""
    names = checks.where(F.col("names").isNotNull()).select("feed", F.explode("names").alias("column_name"))
    return names.where(F.col("column_name") != "row_number").distinct()


def column_values(rows: DataFrame) -> DataFrame:
    """feed, column_name and v of every field that is not null."""
    return rows.select("feed", F.explode("fields").alias("column_name", "v")).where(F.col("v").isNotNull())


def column_types(names: DataFrame, values: DataFrame) -> DataFrame:
    """feed, column_name, type (BIGINT, DOUBLE, TIMESTAMP or STRING): the narrowest type that every value fits.

    One aggregation pass: per (feed, name) count the values and how many parse as each candidate type.
    """
    is_long = F.col("v").rlike(_INTEGER_ONLY) & F.col("v").try_cast("bigint").isNotNull()
    stats = values.groupBy("feed", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_long).alias("n_long"),
        F.count_if(F.col("v").rlike(_DECIMAL)).alias("n_dec"),
        F.count_if(F.col("v").rlike(_ISO_INSTANT)).alias("n_ts"),
    )
    n = F.col("n")
    kind = (
        F.when(n.isNull() | (n == 0), "STRING")
        .when(F.col("n_long") == n, "BIGINT")
        .when(F.col("n_dec") == n, "DOUBLE")
        .when(F.col("n_ts") == n, "TIMESTAMP")
        .otherwise("STRING")
    )
    return names.join(stats, ["feed", "column_name"], "left").select("feed", "column_name", kind.alias("type"))


def infer_column_types(rows: DataFrame, checks: DataFrame) -> DataFrame:
    """feed, column_name, type of every column, from its values that are not null."""
    return column_types(column_names(checks), column_values(rows))


def column_profile(rows: DataFrame, checks: DataFrame) -> DataFrame:
    """feed, column_name, type, null_share, distinct_values, min_value and max_value over the valid files.

    Values are distinct, and extreme, by what they mean in the column's type; extremes are shown as they were written, of
    equal ones the least text. A column that a file lacks is null in all its rows. The rows are read once; types and
    extremes come from the distinct texts.
    """
    valid, keys = checks.where("valid"), ["feed", "column_name"]
    texts = stage(column_values(rows.where("valid")).groupBy(*keys, "v").agg(F.count("*").alias("n")), "column-texts")
    types = column_types(column_names(valid), texts)
    v, kind = F.col("v"), F.col("type")
    typed = {name: F.when(kind == name, typed_value(v, name)) for name in ("BIGINT", "DOUBLE", "TIMESTAMP")}
    text = F.when(F.coalesce(*(value.cast("string") for value in typed.values())).isNull(), v)
    meant = F.struct(*(value.alias(name.lower()) for name, value in typed.items()), text.alias("text"))
    values = texts.join(types, keys).groupBy(*keys, meant.alias("meant")).agg(F.min("v").alias("v"), F.sum("n").alias("n"))
    found = values.groupBy(*keys).agg(
        F.sum("n").alias("present"), F.count("*").alias("distinct_values"), F.min_by("v", "meant").alias("min_value"), F.max_by("v", "meant").alias("max_value"))
    totals = valid.groupBy("feed").agg(F.sum("actual_rows").alias("rows"))
    nulls = F.try_divide(F.col("rows") - F.coalesce("present", F.lit(0)), "rows")
    return types.join(totals, "feed").join(found, keys, "left").select(
        *keys, "type", nulls.alias("null_share"), F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "min_value", "max_value")


def is_decimal(value: Column) -> Column:
    """Whether text is a plain decimal number, outer white space ignored."""
    return F.trim(value).rlike(_DECIMAL)


def typed_value(value: Column, kind: str) -> Column:
    if kind == "BIGINT":
        return value.try_cast("bigint")
    if kind == "DOUBLE":
        return value.try_cast("double")
    if kind == "TIMESTAMP":
        return F.try_to_timestamp(value, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))
    return value


def daily_report(checks: DataFrame) -> DataFrame:
    """Per feed and business date: files, valid files, rows of valid and of invalid files."""
    rows = F.col("actual_rows")
    return (
        checks.withColumn("business_date", F.to_date("expected_date"))
        .groupBy("feed", "business_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if("valid").alias("valid_files"),
            F.sum(F.when(F.col("valid"), rows).otherwise(0)).cast("bigint").alias("valid_rows"),
            F.sum(F.when(~F.col("valid"), rows).otherwise(0)).cast("bigint").alias("invalid_rows"),
        )
    )
