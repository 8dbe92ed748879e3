"""Exact item co-occurrence counts for baskets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import skewed_join, repartition_for_fan_out
from tallyhouse.storage.scratch import materialize

ITEMS_PER_BLOCK = 256


def find_frequent_pairs(
    lines: DataFrame, min_baskets: int, block_size: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least `min_baskets` baskets.

    `lines` has `basket` and `item` columns and may contain duplicates. It is scanned several times,
    so materialize it if it is expensive. The result includes the counts `baskets_both`, `baskets_a`
    and `baskets_b`. Three optimizations bound the work without changing the result:

    - Items with fewer than `min_baskets` lines can't be in a frequent pair and are pruned.
    - A frequent pair must occur outside any `min_baskets - 1` baskets, so up to that many of the
      largest skip pair generation and only add to the counts of pairs found elsewhere.
    - Other large baskets are split into blocks, and the block pairs are distributed across tasks.
    """
    frequent_items = lines.groupBy("item").count().where(col("count") >= min_baskets)
    large_baskets = materialize(_find_large_baskets(lines, block_size))
    blocks = materialize(
        skewed_join(lines, frequent_items, "item", "left_semi")
        .join(large_baskets, "basket", "left")
        .fillna({"blocks": 1})
        .groupBy(
            "basket", "blocks", pmod(xxhash64("item"), col("blocks")).alias("block")
        )
        .agg(sort_array(collect_set("item")).alias("items"))
    )
    largest_baskets = large_baskets.orderBy(desc("blocks"), "basket").head(
        min_baskets - 1
    )
    is_deferred = col("basket").isin([row.basket for row in largest_baskets])

    item_stats = (
        blocks.select("basket", explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*"), collect_list(when(is_deferred, col("basket"))))
    )
    baskets_both = col("count") + size(array_intersect("aside_a", "aside_b"))
    return (
        _pairs(blocks.where(~is_deferred))
        .groupBy("item_a", "item_b")
        .count()
        .transform(
            skewed_join, item_stats.toDF("item_a", "baskets_a", "aside_a"), "item_a"
        )
        .transform(
            skewed_join, item_stats.toDF("item_b", "baskets_b", "aside_b"), "item_b"
        )
        .select(
            "item_a",
            "item_b",
            baskets_both.alias("baskets_both"),
            "baskets_a",
            "baskets_b",
        )
        .where(col("baskets_both") >= min_baskets)
    )


def _find_large_baskets(lines: DataFrame, block_size: int) -> DataFrame:
    """Return the baskets with more than `block_size` lines and the number of `blocks` each needs."""
    return (
        lines.groupBy("basket")
        .agg(ceil(count("*") / block_size).alias("blocks"))
        .where(col("blocks") > 1)
    )


def _pairs(blocks: DataFrame) -> DataFrame:
    """Generate each basket's item pairs exactly once, both within and across its blocks."""
    later_items = F.slice("items", col("position") + 2, size("items"))
    intra_block_pairs = blocks.select(
        "items", posexplode("items").alias("position", "item_a")
    ).select("item_a", explode(later_items).alias("item_b"))
    split_blocks = blocks.where(col("blocks") > 1)
    replicated_blocks = split_blocks.where(col("block") > 0).select(
        "basket",
        col("items").alias("guests"),
        explode(sequence(lit(0), col("block") - 1)).alias("block"),
    )
    cross_block_pairs = (
        repartition_for_fan_out(
            replicated_blocks.join(split_blocks, ["basket", "block"]),
            "basket",
            "block",
            "guests",
        )
        .withColumn("guest", explode("guests"))
        .select("guest", explode("items").alias("item"))
        .select(
            least("guest", "item").alias("item_a"),
            greatest("guest", "item").alias("item_b"),
        )
    )
    return intra_block_pairs.unionByName(cross_block_pairs)
