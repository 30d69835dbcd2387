"""Items that share orders, for recommendations.

Every pair of items in an order counts, so an order costs the square of its
items.  Pairs are never rows of their own: each item of an order travels with
the list of items beside it, and the lists of an item are counted where they
meet.  Large orders are cut into blocks, each pair of which makes lists of its
own of bounded length, and the lists of an item on very many orders are dealt
to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.tables import SalesTables

BLOCK_ITEMS = 100
SHARE_ORDERS = 100_000  # lists of an item that go to one task
CHUNK_PARTNERS = 4_000_000  # listed items counted at a time

COUNTED = "item_id long, orders long, partner_id long, partner_orders long, together long"


def _count_chunk(lists: pa.Table, best: int | None, share_orders: int) -> pa.RecordBatch:
    """Count the partners of each item in ``lists``, which are sorted by item.

    With ``best``, an item whose lists are all here keeps only partners that
    can be among its ``best`` most alike; ties stay.
    """
    items, orders = (lists.column(c).to_numpy() for c in ("item_id", "orders"))
    firsts = np.flatnonzero(np.diff(items, prepend=items[0] - 1))
    place = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(items)))
    listed = lists.column("partners").combine_chunks()
    coded = listed.flatten().dictionary_encode()
    partners, code = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    sizes = np.zeros(len(partners), np.int64)
    sizes[code] = lists.column("partner_orders").combine_chunks().flatten().to_numpy()
    pairs = np.sort(np.repeat(place, listed.value_lengths().to_numpy()) * len(partners) + code)
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    together = np.diff(starts, append=len(pairs))
    item, partner = np.divmod(pairs[starts], len(partners))
    real = items[firsts][item] != partners[partner]
    item, partner, together = item[real], partner[real], together[real]
    if best is not None and len(item):
        # The first and the last item may have more lists in other chunks, and items on many orders in other tasks.
        whole = orders[firsts] <= share_orders
        whole[[0, -1]] = False
        unlike = 1 - together / (orders[firsts][item] + sizes[partner] - together)
        rank = (item << 40) + (unlike * (1 << 39)).astype(np.int64)  # rounding keeps the order, so it only adds ties
        by_rank = np.sort(rank)
        ends = np.searchsorted(by_rank, np.arange(1, len(firsts) + 1) << 40)
        begins = np.append(0, ends[:-1])
        limit = by_rank[np.clip(np.minimum(begins + best, ends) - 1, 0, None)]
        kept = ~whole[item] | (rank <= limit[item])
        item, partner, together = item[kept], partner[kept], together[kept]
    columns = [items[firsts][item], orders[firsts][item], partners[partner], sizes[partner], together]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "orders", "partner_id", "partner_orders", "together"])


def partner_counts(
    held: DataFrame, block_items: int = BLOCK_ITEMS, best: int | None = None, share_orders: int = SHARE_ORDERS, chunk_partners: int = CHUNK_PARTNERS
) -> DataFrame:
    """For each item and each other item on its orders, how many ``orders`` each is on and on how many they are ``together``.

    ``held`` has one row per order and item.  An order with more than
    ``block_items`` items deals them into blocks by hash.  ``best`` leaves out
    partners that cannot be among so many most alike ones.  The other numbers
    change memory and spread only.
    """
    orders = held.groupBy("item_id").agg(F.count(F.lit(1)).alias("orders"))
    large = held.groupBy("order_id").count().where(F.col("count") > block_items)
    blocks = large.select("order_id", F.ceil(F.col("count") / block_items).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("item_id"), "blocks").cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # Items of block "mine" get lists of the items in block "theirs".
    meetings = F.array_union(
        F.transform(every, lambda i: F.struct(F.col("block").alias("mine"), i.alias("theirs"))),
        F.transform(every, lambda i: F.struct(i.alias("mine"), F.col("block").alias("theirs"))),
    )
    alone = F.array(F.struct(F.lit(0).alias("mine"), F.lit(0).alias("theirs")))
    dealt = (
        held.join(orders, "item_id").join(blocks, "order_id", "left")
        .withColumn("block", F.coalesce(block, F.lit(0)))
        .select("order_id", "item_id", "orders", "block", F.inline(F.when(F.col("blocks").isNull(), alone).otherwise(meetings)))
    )
    listed = F.col("block") == F.col("theirs")
    # Dealing rows by the whole key parts the groups of one order; without it they would stay in one task.
    groups = dealt.repartition("order_id", "mine", "theirs").groupBy("order_id", "mine", "theirs").agg(
        F.collect_list(F.when(F.col("block") == F.col("mine"), F.struct("item_id", "orders"))).alias("items"),
        F.collect_list(F.when(listed, F.col("item_id"))).alias("partners"),
        F.collect_list(F.when(listed, F.col("orders"))).alias("partner_orders"),
    )
    met = groups.where((F.size("partners") > 1) | (F.col("mine") != F.col("theirs"))).select("order_id", F.inline("items"), "partners", "partner_orders")
    share = F.when(F.col("orders") > share_orders, F.pmod(F.xxhash64("order_id"), F.ceil(F.col("orders") / share_orders))).otherwise(0)
    lists = met.withColumn("share", share).drop("order_id").repartition("item_id", "share").drop("share").sortWithinPartitions("item_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("partners").flatten())
            if size >= chunk_partners:
                yield _count_chunk(pa.Table.from_batches(waiting), best, share_orders)
                waiting, size = [], 0
        if size:
            yield _count_chunk(pa.Table.from_batches(waiting), best, share_orders)

    parts = lists.mapInArrow(count, COUNTED)
    return parts.groupBy("item_id", "partner_id").agg(F.first("orders").alias("orders"), F.first("partner_orders").alias("partner_orders"), F.sum("together").alias("together"))


def item_pairs(held: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For each two items (``item_id`` < ``partner_id``) that share an order, in how many they do."""
    return partner_counts(held, block_items).where("item_id < partner_id").select("item_id", "partner_id", "together")


def items_bought_together(t: SalesTables, partners: int = 10) -> DataFrame:
    """For each item, the ``partners`` items whose orders overlap most with its own.

    ``likeness`` is the number of orders with both items, divided by the
    number with at least one.  Repeated lines, quantities and prices play no
    part; lines without order or item are left out.  Ties go to the pair with
    more shared orders, then to the smaller partner id.
    """
    held = t.order_details.where("order_id IS NOT NULL AND item_id IS NOT NULL").select("order_id", "item_id").distinct()
    either = F.col("orders") + F.col("partner_orders") - F.col("together")
    # 25 decimals tell any two fractions of up to 10^12 orders apart, and equal fractions stay equal.
    exact = F.col("together").cast("decimal(38,25)") / either.cast("decimal(13,0)")
    likened = partner_counts(held, best=partners).select("item_id", "partner_id", "together", exact.alias("exact"), (F.col("together") / either).alias("likeness"))
    order = Window.partitionBy("item_id").orderBy(F.desc("exact"), F.desc("together"), "partner_id")
    return likened.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= partners).select("item_id", "rank", "partner_id", "together", "likeness")


# DuckDB SQL stating the result, over views named after the tables; tests compare with it.
ITEMS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, item_id FROM order_details WHERE order_id IS NOT NULL AND item_id IS NOT NULL),
orders AS (SELECT item_id, COUNT(*) AS n FROM held GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS partner_id, COUNT(*) AS together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.item_id <> b.item_id GROUP BY ALL
), ranked AS (
  SELECT p.item_id, p.partner_id, p.together, p.together / (a.n + b.n - p.together) AS likeness,
         ROW_NUMBER() OVER (PARTITION BY p.item_id
           ORDER BY (p.together::HUGEINT * 1000000000000000000) // (a.n + b.n - p.together) DESC, p.together DESC, p.partner_id) AS rank
  FROM pairs p JOIN orders a ON a.item_id = p.item_id JOIN orders b ON b.item_id = p.partner_id
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, partner_id, together, likeness FROM ranked WHERE rank <= 10
"""
