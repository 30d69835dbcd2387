"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.session import new_work_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def extended(schema: StructType, more: str) -> StructType:
    """A new schema with the fields of the DDL string ``more`` added."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps then restart from files when an executor is lost, and
    expensive columns are computed once.
    """
    path = new_work_folder(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark a stored table for broadcast when a count proves that it is small."""
    return F.broadcast(df) if df.count() <= max_rows else df


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; an empty array for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.filter(F.split(trimmed, r"[ \t-\r]+"), lambda w: w != "")


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        start = total = 0
        for i, n in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            total += n or 0
            if total >= size:
                yield batch.slice(start, i + 1 - start)
                start, total = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)
