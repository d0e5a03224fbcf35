"""Executor-side frequent itemset mining for one shard of baskets; see `itemsets`.

This module is pickled by value with its tasks, so it imports nothing from the rest of the package.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd

# A basket's items and the number of baskets with exactly those items.
Basket = tuple[frozenset[str], int]


def search_shard(rows: pd.DataFrame, heavy_threshold: str, least: int) -> pd.DataFrame:
    """Return the frequent itemsets whose rarest item belongs to this shard.

    Each itemset has two or more items and a minimum support count of `least`.
    """
    prefix, shard_count, shard = rows[["prefix", "shard_count", "shard"]].iloc[0]
    baskets = list(zip(map(frozenset, rows["items"]), rows["count"]))
    light_items = (
        item
        for item in set().union(*(items for items, _ in baskets))
        if item < heavy_threshold
    )
    shard_items = {
        item for item in light_items if zlib.crc32(item.encode()) % shard_count == shard
    }
    itemsets = _extend_itemset([], shard_items, baskets, least)
    records = [(prefix, items, count) for items, count in itemsets if len(items) > 1]
    return pd.DataFrame(records, columns=["prefix", "items", "count"])


def _extend_itemset(
    itemset: list[str], candidates: set[str], baskets: list[Basket], least: int
) -> Iterator[tuple[list[str], int]]:
    """Yield frequent extensions of `itemset`, which must occur in all `baskets`.

    Each extension adds one candidate, then recursively adds items in increasing frequency order.
    """
    baskets_by_item = defaultdict(list)
    counts = Counter()
    for basket in baskets:
        items, weight = basket
        for item in candidates & items:
            baskets_by_item[item].append(basket)
            counts[item] += weight
    for item, count in counts.items():
        if count >= least:
            extended = [*itemset, item]
            yield extended, count
            next_candidates = {
                other
                for other in _find_candidate_items(baskets_by_item[item], least)
                if other > item
            }
            yield from _extend_itemset(
                extended, next_candidates, baskets_by_item[item], least
            )


def _find_candidate_items(baskets: list[Basket], least: int) -> set[str]:
    """Return a superset of the items with a minimum support count of `least`.

    The largest baskets are skipped while their total weight is below `least`, because any frequent
    item must also occur in one of the remaining baskets.
    """
    sorted_baskets = sorted(baskets, key=lambda basket: len(basket[0]))
    cumulative_weight = 0
    while (cumulative_weight := cumulative_weight + sorted_baskets[-1][1]) < least:
        sorted_baskets.pop()
    return set().union(*(items for items, _ in sorted_baskets))
