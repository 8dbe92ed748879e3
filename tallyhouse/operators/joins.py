"""Skew-tolerant joins and row expansions that distribute hot keys across tasks."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.sizing import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize

ROWS_PER_SALT = 10_000
MATCHES_PER_BLOCK = 32
FAN_OUT_ROWS_PER_BLOCK = 250
REPEATS_PER_BLOCK = 10_000

# Salt columns. A hot key is split into a grid, with left-side blocks as rows and right-side blocks as columns.
_AXES = ("_row", "_column")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name. With `fill_missing`, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def skewed_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a `lookup` that was just grouped or joined on the join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle, and Spark skips the lookup's shuffle when it is already partitioned by key. Applying
    `greatest(key, key)` leaves the values unchanged but hides that partitioning from the planner.
    A small lookup is still broadcast, based on its runtime size.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(
        lookup.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def flag_matches(
    rows: DataFrame, other: DataFrame, on: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column named `flag` that is true when the row's key exists in `other`."""
    keys = other.select(*on).distinct().withColumn(flag, lit(True))
    return skewed_join(rows, keys, on, "left").withColumn(flag, isnotnull(flag))


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def repartition_for_fan_out(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition rows across all cores before an operation that multiplies them.

    AQE sizes tasks by their input, so it would coalesce a small input with a large output into
    one task. An explicit partition count prevents that.
    """
    return rows.repartition(_get_parallelism(rows), *columns)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: str, row_id: str, block: int = ROWS_PER_SALT
) -> DataFrame:
    """Inner join two large tables, salting every key that occurs at least `block` times in `rows`.

    This requires an extra count per key. It pays off when the join makes rows much wider, because
    AQE only considers input size and would leave such a key in one long-running task.
    """
    num_salts = _block_count(rows, F.count("*"), block)
    hot_keys = materialize(
        rows.groupBy(on)
        .agg(num_salts.alias("_row"), lit(1).alias("_column"))
        .where(col("_row") > 1)
    )
    salted = _assign_grid_blocks(rows, hot_keys, on, row_id, "_row", "_column").hint(
        "merge"
    )
    return salted.join(
        _assign_grid_blocks(lookup, hot_keys, on, on, "_column", "_row"), [on, *_AXES]
    ).drop(*_AXES)


def split_join(
    rows: DataFrame,
    matches: DataFrame,
    on: str,
    match_id: str,
    block: int = MATCHES_PER_BLOCK,
) -> DataFrame:
    """Inner join `rows` to `matches`, where most keys have few matches but some may have very many.

    Only `matches` is counted. When a key has more than `block` matches, they are split into blocks and
    its rows are replicated to each. This limits a task's output to roughly `block` times its input, so
    AQE, which sizes tasks by their input, can handle the remaining skew.
    """
    block_counts = [lit(1).alias("_row"), ceil(F.count("*") / block).alias("_column")]
    hot_keys = matches.groupBy(on).agg(*block_counts).where(col("_column") > 1)
    if hot_keys.isEmpty():
        return rows.join(matches, on)
    return _grid_join(rows, matches, materialize(hot_keys), on, on, match_id)


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_id: str,
    right_id: str,
    block: int = FAN_OUT_ROWS_PER_BLOCK,
) -> DataFrame:
    """Perform a many-to-many inner join that returns all matches.

    A hot key's rows are hashed by id into blocks on each side, and each pair of blocks is joined
    separately. This distributes the output evenly and replicates only the rows of hot keys.
    """
    tagged_keys = union_all(
        side.select(on, lit(axis).alias("_axis"))
        for side, axis in zip((left, right), _AXES)
    )
    block_counts = [
        _block_count(left, count_if(col("_axis") == axis), block).alias(axis)
        for axis in _AXES
    ]
    hot_keys = materialize(
        tagged_keys.groupBy(on)
        .agg(*block_counts)
        .where(col("_row") * col("_column") > 1)
    )
    return _grid_join(left, right, hot_keys, on, left_id, right_id)


def repeat_rows(
    rows: DataFrame, times: str, index: str, block: int = REPEATS_PER_BLOCK
) -> DataFrame:
    """Repeat each row by the count in its `times` column, adding a 1-based `index` column."""
    count = col(times)
    blocks = rows.where(count > 0).withColumn(
        "_first", explode(sequence(lit(1), count, lit(block)))
    )
    indices = sequence("_first", least(col("_first") + (block - 1), count))
    return (
        repartition_for_fan_out(blocks, *blocks.columns)
        .withColumn(index, explode(indices))
        .drop("_first", times)
    )


def _get_parallelism(rows: DataFrame) -> int:
    spark = rows.sparkSession
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))


def _block_count(rows: DataFrame, row_count: Column, block: int) -> Column:
    """Return the number of blocks for a key, capped because more than a few per task only adds replication."""
    return least(floor(row_count / block) + 1, lit(8 * _get_parallelism(rows)))


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    grid_sizes: DataFrame,
    on: str,
    left_id: str,
    right_id: str,
) -> DataFrame:
    # The merge hint keeps the join in the repartitioned tasks even if the left side is small enough to broadcast.
    left_blocks = repartition_for_fan_out(
        _assign_grid_blocks(left, grid_sizes, on, left_id, "_row", "_column"),
        on,
        *_AXES,
    ).hint("merge")
    return left_blocks.join(
        _assign_grid_blocks(right, grid_sizes, on, right_id, "_column", "_row"),
        [on, *_AXES],
    ).drop(*_AXES)


def _assign_grid_blocks(
    rows: DataFrame,
    grid_sizes: DataFrame,
    on: str,
    row_id: str,
    hash_axis: str,
    replica_axis: str,
) -> DataFrame:
    """Hash each row to one block on `hash_axis` of its key's grid, and replicate it to all blocks on `replica_axis`."""
    hash_block = pmod(xxhash64(row_id), coalesce(hash_axis, lit(1)))
    replica_blocks = sequence(lit(0), coalesce(replica_axis, lit(1)) - 1)
    joined = rows.join(grid_sizes, on, "left")
    return joined.select(
        *rows.columns,
        hash_block.alias(hash_axis),
        explode(replica_blocks).alias(replica_axis),
    )
