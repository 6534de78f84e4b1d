"""Reading tables with their declared schemas.

A table named ``name`` under a folder ``root`` lives at ``root/name.parquet``
(one file or a folder of files).  Reads check the declared schema against the
file footers first, so a missing column or a changed type fails fast instead
of turning into NULLs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litcrawl.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: declared column {field.name!r} is missing")
        if have[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name!r} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Full scan of a table, declared columns only, in declared order."""
    declared = schema or TABLES[name]
    path = table_path(root, name)
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, name)
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_where(spark: SparkSession, root: str, name: str, column: str, value) -> DataFrame:
    """All declared columns of the rows whose ``column`` equals ``value``.

    The equality is pushed into the Parquet scan; a NULL never matches.  Where a
    :class:`~litcrawl.sources.store.Store` wrote the table and ``column`` is its key,
    row groups without the value are skipped by their Bloom filters.
    """
    return read_table(spark, root, name).where(F.col(column) == F.lit(value))
