"""File readers: text lines, CSV (headerless or with header, optionally partitioned) and whole objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file, folder or glob: ``value STRING``. Lines end at LF alone; a CR belongs to its line."""
    return spark.read.option("lineSep", "\n").text(path)


def scan_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """CSV read as strings (``_c0``, ``_c1``... without a header).

    Partition folders such as ``version=2/`` become columns, so a SQL filter on them prunes files.
    """
    return spark.read.option("escape", '"').csv(path, header=header)


def scan_csv_typed(spark: SparkSession, paths, schema: StructType | str, header: bool = False) -> DataFrame:
    """CSV with declared, nullable columns."""
    return spark.read.schema(schema).option("escape", '"').csv(paths, header=header)


def scan_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines, one object each, with declared, nullable columns."""
    return spark.read.schema(schema).json(path)


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whole objects in a folder and those below it, as raw bytes: ``path, modificationTime, length, content``."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
