"""Batch validation of data types, column widths, primary keys and foreign keys.

*Candidates* are the rows of a load that have not been validated yet. Identical candidates may be
deduplicated into one row with a `copies` column; all counts in this module include those copies.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    inline,
    isnull,
    lit,
    nullif,
    octet_length,
    raise_error,
    split,
    struct,
    when,
)
from pyspark.sql.types import DataType

from tallyhouse.functions.text import normalize_text, trimmed_length
from tallyhouse.operators.joins import skewed_join
from tallyhouse.sizing import hint_shuffle_if_large
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.spec import COPIES_COLUMN, REASONS_COLUMN, ForeignKey, TableSpec

# Rejection reasons. The last two are prefixes, followed by a column or table name.
NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"
KEY_ALREADY_STORED = "key_already_stored"
TOO_LONG = "too_long:"
NO_PARENT = "no_parent:"

# Column holding a row's key violations as comma-separated reasons, or null if there are none.
KEY_VIOLATIONS = "key_faults"

Parents = Mapping[ForeignKey, DataFrame]


def conform_to_schema(candidates: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns in their declared order and types, then `copies` and `key_faults` if present.

    Missing columns are filled with null. A value that can't be cast to its column's type fails the
    job, whether or not the session is in ANSI mode.
    """
    source_types = {column.name: column.dataType for column in candidates.schema}

    def cast_column(name: str, data_type: DataType) -> Column | str:
        if source_types.get(name) == data_type:
            return name
        if name not in source_types:
            return lit(None).cast(data_type).alias(name)
        value = col(name)
        message = concat(
            lit(f"{spec.name}.{name} is {data_type.simpleString()} and can't hold "),
            value.cast("string"),
        )
        return when(
            value.isNotNull(), coalesce(value.try_cast(data_type), raise_error(message))
        ).alias(name)

    columns = [cast_column(column.name, column.dataType) for column in spec.schema]
    return candidates.select(
        *columns,
        _copy_count(candidates).alias(COPIES_COLUMN),
        *source_types.keys() & {KEY_VIOLATIONS},
    )


def deduplicate_with_counts(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per distinct combination of `columns`, with its row count in `copies`."""
    return df.groupBy(*columns).agg(count("*").alias(COPIES_COLUMN))


def flag_duplicate_keys(df: DataFrame, candidates_per_key: Column) -> DataFrame:
    """Flag duplicate primary keys ahead of `validate_constraints`, given the candidate count for each row's key.

    Computing the count while the data is still small or narrow avoids shuffling the final rows.
    """
    return df.withColumn(KEY_VIOLATIONS, when(candidates_per_key > 1, REPEATED_KEY))


def flag_key_violations(
    df: DataFrame, spec: TableSpec, violations: DataFrame
) -> DataFrame:
    """Flag conformed rows ahead of `validate_constraints`, using the output of `find_key_violations`."""
    key_cols = _normalize_key(df, spec.key)
    return skewed_join(
        df.drop(KEY_VIOLATIONS).withColumns(key_cols),
        violations,
        list(key_cols),
        "left",
    )


def validate_constraints(
    candidates: DataFrame,
    spec: TableSpec,
    parents: Parents | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Conform the candidates to the schema and add their rejection `reasons`, which are null for valid rows.

    All rows with a duplicate key are rejected. `parents` maps each foreign key to its referenced rows.
    When appending, `stored` holds the existing rows, whose keys can't be reused.
    """
    df = conform_to_schema(candidates, spec)
    key_cols = _normalize_key(df, spec.key)
    if parents or KEY_VIOLATIONS not in df.columns:
        df = flag_key_violations(df, spec, find_key_violations(df, spec, parents or {}))
    key_exists = lit(False)
    if stored is not None:
        existing_keys = stored.select(*key_cols.values(), lit(True)).toDF(
            *key_cols, "_taken"
        )
        df = df.withColumns(key_cols).join(existing_keys, list(key_cols), "left")
        key_exists = col("_taken")
    reasons = concat_ws(
        ",",
        when(_any_null(spec.key), NULL_KEY),
        KEY_VIOLATIONS,
        when(key_exists, KEY_ALREADY_STORED),
        *(
            when(is_too_long(column, width), TOO_LONG + column)
            for column, width in spec.widths.items()
        ),
    )
    return df.select(
        *spec.columns,
        COPIES_COLUMN,
        split(nullif(reasons, lit("")), ",").alias(REASONS_COLUMN),
    )


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the validated rows that have no constraint violations."""
    return validated_df.where(isnull(REASONS_COLUMN)).drop(
        COPIES_COLUMN, REASONS_COLUMN
    )


def is_too_long(text: Column | str, width: int) -> Column:
    # Check the byte length first: it needs no scan of the string and rules out nearly every value.
    return (octet_length(text) > width) & (trimmed_length(text) > width)


def fits_column_widths(df: DataFrame, spec: TableSpec) -> Column:
    """Return a condition that is true when all the table's text columns present in `df` fit their widths."""
    too_long = (
        is_too_long(column, width)
        for column, width in spec.widths.items()
        if column in df.columns
    )
    return ~coalesce(reduce(or_, too_long), lit(False))


def find_overlong_values(candidates: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per column and distinct value that exceeds the column's width."""
    value_structs = [
        struct(
            lit(column).alias("column_name"),
            col(column).alias("text_value"),
            trimmed_length(column).alias("text_length"),
            lit(width).alias("max_length"),
        )
        for column, width in spec.widths.items()
    ]
    return (
        candidates.where(
            reduce(
                or_,
                (is_too_long(column, width) for column, width in spec.widths.items()),
            )
        )
        .select(
            inline(array(*value_structs)), _copy_count(candidates).alias(COPIES_COLUMN)
        )
        .where(col("text_length") > col("max_length"))
        .groupBy("column_name", "text_value", "text_length", "max_length")
        .agg(F.sum(COPIES_COLUMN).alias("candidate_rows"))
    )


def find_primary_key_violations(candidates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key value that is duplicated or contains a null. String columns are returned normalized."""
    return (
        candidates.groupBy(*_normalize_key(candidates, key).values())
        .agg(F.sum(_copy_count(candidates)))
        .toDF(*key, "candidate_rows")
        .withColumn("has_null", _any_null(key))
        .where((col("candidate_rows") > 1) | col("has_null"))
    )


def find_foreign_key_violations(
    child: DataFrame, columns: Sequence[str], parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one row per value of the child's `columns` with no matching parent `key`, with its `child_rows` count.

    A foreign key that contains a null references nothing and is not a violation.
    """
    child_keys = (
        child.where(~_any_null(columns))
        .groupBy(*columns)
        .agg(count("*").alias("child_rows"))
    )
    return child_keys.join(
        hint_shuffle_if_large(parent).select(*key).toDF(*columns),
        list(columns),
        "left_anti",
    )


def find_key_violations(df: DataFrame, spec: TableSpec, parents: Parents) -> DataFrame:
    """Return the keys of conformed rows that are duplicated or orphaned. Only key columns are shuffled."""
    key_cols = _normalize_key(df, spec.key)
    df, orphan_conditions = _join_parent_keys(df, parents)
    orphan_reasons = [
        when(bool_or(is_orphan), NO_PARENT + name)
        for name, is_orphan in orphan_conditions.items()
    ]
    reasons = concat_ws(
        ",", when(F.sum(COPIES_COLUMN) > 1, REPEATED_KEY), *orphan_reasons
    )
    violations = (
        df.withColumns(key_cols)
        .groupBy(*key_cols)
        .agg(reasons.alias(KEY_VIOLATIONS))
        .where(col(KEY_VIOLATIONS) != "")
    )
    # Rows derived from their parents have few violations. Materializing lets the planner see that and avoid a shuffle.
    return materialize(violations) if parents else violations


def find_orphan_rows(df: DataFrame, parents: Parents) -> DataFrame:
    """Return each row that is missing at least one parent, exactly once."""
    joined, orphan_conditions = _join_parent_keys(df, parents)
    return joined.where(reduce(or_, orphan_conditions.values())).select(*df.columns)


def _join_parent_keys(
    df: DataFrame, parents: Parents
) -> tuple[DataFrame, dict[str, Column]]:
    """Left join `df` to each parent's keys, and return the result with an orphan condition per parent name."""
    orphan_conditions = {}
    for foreign_key, parent_df in parents.items():
        match_col = f"_in_{foreign_key.parent.name}"
        parent_keys = hint_shuffle_if_large(parent_df).select(
            *foreign_key.parent_columns, lit(True)
        )
        df = df.join(
            parent_keys.toDF(*foreign_key.columns, match_col),
            list(foreign_key.columns),
            "left",
        )
        orphan_conditions[foreign_key.parent.name] = isnull(match_col) & ~_any_null(
            foreign_key.columns
        )
    return df, orphan_conditions


def _normalize_key(df: DataFrame, key: Sequence[str]) -> dict[str, Column]:
    """Return the key columns normalized for comparison, ignoring case and trailing spaces in strings."""
    types = dict(df.dtypes)
    return {
        f"_key_{name}": normalize_text(name) if types[name] == "string" else col(name)
        for name in key
    }


def _copy_count(candidates: DataFrame) -> Column:
    return (
        col(COPIES_COLUMN)
        if COPIES_COLUMN in candidates.columns
        else lit(1).cast("long")
    )


def _any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, map(isnull, columns))
