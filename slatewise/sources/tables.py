"""Readers for the input tables.

Each table is one Parquet dataset (or a header CSV / TSV export of it) under a
data folder. Readers always apply the declared schema and select the declared
columns, so Catalyst prunes everything a query does not use at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatewise import schemas
from slatewise.functions import columns as C


def table_path(data_dir: str, name: str) -> str:
    base = os.path.join(data_dir, name)
    return base + ".parquet" if os.path.exists(base + ".parquet") or not os.path.exists(base) else base


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the known input tables, with its explicit schema."""
    schema = schemas.TABLES[name]
    return _typed(spark.read.schema(schema).parquet(table_path(data_dir, name)), schema)


# Every field may be quoted, a quote inside one is doubled, and nothing is trimmed, so any text survives.
LOSSLESS = {
    "quote": '"', "escape": '"', "multiLine": True, "encoding": "UTF-8", "mode": "FAILFAST", "nullValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t", header: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Delimited text files with a declared schema, optionally only some columns; no value is inferred or changed.

    Empty fields are null, for texts as well. Fields can hold separators, quotes and line breaks if they are quoted.
    Because of the latter a file is read by one task, so large tables should come in many files.
    """
    rows = spark.read.schema(schema).options(sep=sep, header=header, **LOSSLESS).csv(path)
    text = {f.name for f in schema if isinstance(f.dataType, T.StringType)}
    return rows.select(*(F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in columns or schema.names))


def read_sessions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A session log with its declared schema, from Parquet or from CSV files with a header and a leading row number."""
    if fmt == "csv":
        numbered = T.StructType([T.StructField("index", T.LongType()), *schemas.SESSION_LOG.fields])
        return read_delimited(spark, path, numbered, ",", header=True, columns=schemas.SESSION_LOG.names)
    return _typed(spark.read.schema(schemas.SESSION_LOG).parquet(path), schemas.SESSION_LOG)


def load_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog with properties as a trimmed list (order and repeats kept)."""
    props = C.property_list("properties")
    return catalog.select(
        "item_id",
        props.alias("properties"),
        F.size(F.array_distinct(props)).alias("n_properties"),
    )
