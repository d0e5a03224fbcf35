"""Exact frequent itemset mining without enumerating the pairs or subsets of any basket.

Work is partitioned as in Li et al., "PFP: Parallel FP-Growth for Query Recommendation" (RecSys
2008). Each item is assigned to a shard, which mines the itemsets in which that item is the rarest,
and so needs only the more frequent items of each basket. An item that occurs in too many baskets
for one shard is heavy. It becomes a prefix, and its projected baskets are counted, pruned and
resharded by the next item, repeating until no heavy items remain.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    ceil,
    col,
    collect_set,
    concat,
    count,
    crc32,
    explode,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substr,
    transform,
    try_divide,
)

from tillhouse.operators import itemset_tasks
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

cloudpickle.register_pickle_by_value(itemset_tasks)

# Each shard is mined in memory, so the shard count scales with the input size.
_ITEMS_PER_SHARD = 200_000

# Items that occur in more baskets than this are treated as heavy.
_BASKETS_PER_ITEM = 20_000

# Width of the zero-padded row count prepended to each item so that rare items sort first.
_COUNT_DIGITS = 14


def find_frequent_itemsets(
    line_items: DataFrame, basket_cols: Sequence[str], item_col: str, least: int
) -> DataFrame:
    """Return all itemsets of two or more items with a minimum support count of `least`.

    `basket_cols` identify each row's basket, and `item_col` must be a string column. Each result
    has sorted `items`, a `basket_count`, and `support`, that count as a fraction of all baskets.
    """
    if least < 1:
        raise ValueError("a frequent set must be in at least one basket")
    line_items = line_items.select(
        array().cast("array<string>").alias("prefix"),
        struct(*basket_cols).alias("basket"),
        lit(1).cast("long").alias("copies"),
        col(item_col).alias("item"),
    )
    heavy_from = str(_BASKETS_PER_ITEM + 1).zfill(_COUNT_DIGITS)
    results, levels = [], []
    while True:
        counts = materialize(_find_frequent_items(line_items, least))
        levels.append(materialize(_build_baskets(line_items, counts)))
        results.append(
            _search(_shard_baskets(levels[-1], counts, heavy_from), heavy_from, least)
        )
        prefixed = counts.where(F.size("prefix") > 0)
        results.append(prefixed.select(array_append("prefix", col("item")), "baskets"))
        if counts.where(col("ranked") >= heavy_from).isEmpty():
            break
        line_items = _project_on_heavy_items(levels[-1], heavy_from)
    return reduce(DataFrame.union, results).select(
        sort_array("items").alias("items"),
        col("count").alias("basket_count"),
        try_divide("count", lit(levels[0].count())).alias("support"),
    )


def _item_name(ranked: Column) -> Column:
    return substr(ranked, lit(_COUNT_DIGITS + 1))


def _find_frequent_items(line_items: DataFrame, least: int) -> DataFrame:
    """Return the candidate frequent items for each prefix, with their `ranked` sort keys."""
    return (
        line_items.groupBy("prefix", "item")
        .agg(count("*").alias("rows"), F.sum("copies").alias("baskets"))
        .where(col("baskets") >= least)
        .withColumn(
            "ranked",
            concat(lpad(col("rows").cast("string"), _COUNT_DIGITS, "0"), "item"),
        )
    )


def _build_baskets(line_items: DataFrame, counts: DataFrame) -> DataFrame:
    """Return one row per basket with its candidate `items` in ascending frequency order."""
    return (
        skew_join(line_items, counts, ["prefix", "item"], "left")
        .groupBy("prefix", "basket", "copies")
        .agg(sort_array(collect_set("ranked")).alias("items"))
        .drop("basket")
    )


def _shard_baskets(baskets: DataFrame, counts: DataFrame, heavy_from: str) -> DataFrame:
    """Emit the basket suffix starting at each shard's first item, skipping single-item suffixes."""
    parallelism = baskets.sparkSession.sparkContext.defaultParallelism
    num_shards = greatest(
        ceil(F.sum("rows") / _ITEMS_PER_SHARD),
        F.least(count("*"), lit(4 * parallelism)),
    )
    shard_counts = counts.groupBy("prefix").agg(num_shards.alias("shard_count"))
    size = F.size("items")
    light_items = F.filter(
        F.slice("items", 1, size - 1), lambda item: item < heavy_from
    )
    suffix_start = array_position("shards", col("shard")).cast("int")
    return (
        skew_join(baskets.where(size > 1), shard_counts, ["prefix"], "inner")
        .withColumn(
            "shards",
            transform(light_items, lambda item: crc32(item) % col("shard_count")),
        )
        .withColumn("shard", explode(array_distinct("shards")))
        .groupBy(
            "prefix",
            "shard_count",
            "shard",
            F.slice("items", suffix_start, size).alias("items"),
        )
        .agg(F.sum("copies").alias("count"))
    )


def _search(sharded: DataFrame, heavy_from: str, least: int) -> DataFrame:
    def mine_shard(pdf: pd.DataFrame) -> pd.DataFrame:
        return itemset_tasks.search_shard(pdf, heavy_from, least)

    schema = "prefix array<string>, items array<string>, count bigint"
    itemsets = sharded.groupBy("prefix", "shard").applyInPandas(mine_shard, schema)
    return itemsets.select(
        concat("prefix", transform("items", _item_name)).alias("items"), "count"
    )


def _project_on_heavy_items(baskets: DataFrame, heavy_from: str) -> DataFrame:
    """Build the next level's line items: append each heavy item to the prefix, emit its suffix."""
    heavy_baskets = baskets.withColumn(
        "items", F.filter("items", lambda item: item >= heavy_from)
    )
    suffixes = (
        heavy_baskets.select("*", posexplode("items"))
        .where(col("pos") + 1 < F.size("items"))
        .groupBy(
            array_append("prefix", _item_name(col("col"))).alias("prefix"),
            F.slice("items", col("pos") + 2, F.size("items")).alias("items"),
        )
        .agg(F.sum("copies").alias("copies"))
    )
    projected = materialize(
        suffixes.withColumn("basket", monotonically_increasing_id())
    )
    return projected.withColumn("item", explode(transform("items", _item_name))).drop(
        "items"
    )
