from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, explode, lit

from tests.support import collect_sorted_tuples
from tillhouse.operators import itemsets
from tillhouse.operators.itemsets import find_frequent_itemsets


def create_basket_lines(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket bigint, item string")


@pytest.mark.parametrize("least, baskets_per_item", [(1, 1000), (4, 1000), (2, 40)])
def test_frequent_itemsets_match_brute_force_counts(
    spark, monkeypatch, least, baskets_per_item
):
    monkeypatch.setattr(itemsets, "_BASKETS_PER_ITEM", baskets_per_item)
    rng = random.Random(2)
    items = ["bag"] * 30 + ["", "é", "🍵", "0"] * 4 + [f"P{i}" for i in range(50)]
    baskets = [rng.choices(items, k=rng.randint(1, 9)) for _ in range(400)]
    baskets += [[f"P{i}" for i in range(11)]] * 4
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for subset in combinations(sorted(set(basket)), size)
    )
    expected = [
        (list(subset), n, n / len(baskets))
        for subset, n in counts.items()
        if n >= least
    ]
    itemsets_df = find_frequent_itemsets(
        create_basket_lines(spark, baskets), ["basket"], "item", least
    )
    assert collect_sorted_tuples(itemsets_df) == sorted(expected)


def test_full_catalogue_baskets_are_counted_without_enumerating_pairs(spark):
    item = col("id").cast("string").alias("item")
    # Each item is in baskets -1 and -2 and its own single-item basket, giving 10^10 pairs in total.
    basket_ids = explode(array(lit(-1), lit(-2), col("id") + 10)).alias("basket")
    lines_df = (
        spark.range(100_000)
        .select(basket_ids, item)
        .union(create_basket_lines(spark, [["7", "8"]]))
    )
    itemsets_df = find_frequent_itemsets(lines_df, ["basket"], "item", least=3)
    assert collect_sorted_tuples(itemsets_df, "items", "basket_count") == [
        (["7", "8"], 3)
    ]


def test_hot_item_baskets_are_split_across_shards(spark, monkeypatch):
    rng = random.Random(3)
    shard_sizes = []
    original_search = itemsets._search

    def search_spy(sharded_df, *args):
        shard_sizes.extend(
            row["count"]
            for row in sharded_df.groupBy("prefix", "shard").count().collect()
        )
        return original_search(sharded_df, *args)

    monkeypatch.setattr(itemsets, "_search", search_spy)
    monkeypatch.setattr(itemsets, "_BASKETS_PER_ITEM", 100)
    monkeypatch.setattr(itemsets, "_ITEMS_PER_SHARD", 1)
    # Each item appears in about 300 baskets, nearly all of them distinct.
    baskets = [sorted(map(str, rng.sample(range(40), 4))) for _ in range(3000)]
    counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(basket, size)
    )
    itemsets_df = find_frequent_itemsets(
        create_basket_lines(spark, baskets), ["basket"], "item", least=3
    )
    expected = sorted((list(subset), n) for subset, n in counts.items() if n >= 3)
    assert collect_sorted_tuples(itemsets_df, "items", "basket_count") == expected
    assert max(shard_sizes) <= 100
