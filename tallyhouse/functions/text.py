"""Column expressions for normalizing, measuring and formatting strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    rtrim,
    upper,
)

# Job title values used by business rules, in normalized form.
BUYER_TITLE = "buyer"
MANAGER_KEYWORD = "manager"


def normalize_text(text: Column | str) -> Column:
    """Normalize a title or name for matching by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def normalize_code(text: Column | str) -> Column:
    """Uppercase a code, such as gender or marital status, and trim trailing spaces."""
    return upper(rtrim(text))


def trimmed_length(text: Column | str) -> Column:
    """Return the column width a value requires: its length in code points, excluding trailing spaces."""
    return length(rtrim(text))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last name with a space, which is kept even if either name is null."""
    return concat_ws("", first_name, lit(" "), last_name)


def numbered_label(prefix: str, number_col: str) -> Column:
    """Build a label such as 'Training 12', or null if the number is null."""
    return concat(lit(f"{prefix} "), col(number_col).cast("string"))


def is_buyer(job_title: Column | str) -> Column:
    """Return whether the normalized title equals 'buyer', or null for a null title."""
    return normalize_text(job_title) == BUYER_TITLE


def is_manager(job_title: Column | str) -> Column:
    """Return whether the normalized title contains 'manager', or null for a null title."""
    return normalize_text(job_title).contains(MANAGER_KEYWORD)


def format_composite_key(*key_cols: str) -> Column:
    """Format a composite key as a readable string, such as '12|2013-04-01' or '12|NULL'."""
    return concat_ws(
        "|",
        *(coalesce(col(key_col).cast("string"), lit("NULL")) for key_col in key_cols),
    )
