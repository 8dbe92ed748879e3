import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.operators.baskets import find_frequent_pairs
from tests.comparison import assert_rows


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets):
    rng = random.Random(8)
    basket_sizes = [150, 120, 90, 60, 30, 9, 8] + [rng.randint(1, 4) for _ in range(80)]
    rows = [
        (basket, rng.randrange(-5, 70))
        for basket, size in enumerate(basket_sizes)
        for _ in range(size)
    ]
    rows += [(500, 1)] * 40 + [(0, 900), (1, 900), (1, 900)]

    baskets = defaultdict(set)
    for basket, item in rows:
        baskets[basket].add(item)
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )

    pairs_df = find_frequent_pairs(
        spark.createDataFrame(rows, "basket long, item long"), min_baskets, block_size=8
    )
    assert_rows(
        pairs_df,
        [
            (a, b, n, item_counts[a], item_counts[b])
            for (a, b), n in pair_counts.items()
            if n >= min_baskets
        ],
    )


def test_large_basket_is_counted_without_materialising_all_pairs(spark):
    large_basket_df = spark.range(600_000).select(
        lit(0).cast("long").alias("basket"), (col("id") % 200_000).alias("item")
    )
    small_baskets_df = spark.createDataFrame(
        [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)], large_basket_df.schema
    )
    assert_rows(
        find_frequent_pairs(large_basket_df.union(small_baskets_df), min_baskets=3),
        [(5, 6, 3, 3, 3)],
    )
