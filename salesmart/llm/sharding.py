"""Random sharding of a corpus in two passes, each within memory.

The first pass scatters the rows: a seeded hash of the key picks the shard and
another one a bucket inside it, with as many buckets as keep each one small
enough for a task.  The second pass shuffles every bucket (Fisher-Yates, seeded
by the bucket) and writes it.  Reading the buckets of a shard one after another
gives a uniformly shuffled shard.

Each shard draws a hash for the key and the highest draw wins.  The key and the
number of shards therefore decide alone, and one more shard takes rows only
into itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.llm.common import extended


_OWN_COLUMNS = ("shard", "_bucket", "_place", "_row_hash")


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, with the highest seeded hash of ``key``."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(F.lit(seed), s, key).alias("draw"), s.alias("shard")))
    return F.array_max(draws)["shard"]


def _fisher_yates(seed: int):
    def shuffled(key: tuple, rows: pa.Table) -> pa.Table:
        shard, bucket = (k.as_py() for k in key)
        rows = rows.sort_by("_row_hash")  # the arrival order differs from run to run
        order = np.random.default_rng([seed, shard, bucket]).permutation(rows.num_rows)
        return rows.take(order).drop_columns(["_row_hash"]).append_column("_place", pa.array(np.arange(rows.num_rows), pa.int64()))

    return shuffled


def write_shards(
    docs: DataFrame, folder: str, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0, bucket_bytes: int = 32 << 20
) -> None:
    """Write ``docs`` to ``folder`` as shuffled shards.

    Rows with a null key share a shard; null and empty texts and repeated rows
    are kept as they are.  All columns are written except ``shard``, which
    names the shard's folder.  The result depends only on the rows and the
    seed.
    """
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 16)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    docs = docs.drop(*_OWN_COLUMNS)
    scattered = (
        docs.withColumn("_row_hash", F.xxhash64(*docs.columns))
        .withColumn("shard", shard_of(F.col(key), shards, seed))
        .withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed + 1), "_row_hash"), F.lit(buckets)))
    )
    schema = extended(scattered.drop("_row_hash").schema, "_place long")
    (
        scattered.groupBy("shard", "_bucket")
        .applyInArrow(_fisher_yates(seed), schema)
        .sortWithinPartitions("shard", "_bucket", "_place")
        .write.partitionBy("shard")
        .parquet(folder)
    )


def read_shards(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows of ``write_shards`` with ``shard`` and ``slot``, their place in the shard from 0.

    ``schema`` is that of the documents written.  An empty table leaves a
    folder without files, which gives no rows.
    """
    written = StructType([f for f in schema if f.name not in _OWN_COLUMNS])
    rows = spark.read.schema(extended(written, "_bucket long, _place long, shard int")).parquet(folder)
    sizes = rows.groupBy("shard", "_bucket").count()
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    # A bucket holds about 32 MB, so there are few of them beside the rows.
    return rows.join(F.broadcast(starts), ["shard", "_bucket"]).withColumn("slot", F.col("_start") + F.col("_place")).drop("_start", "_bucket", "_place")
