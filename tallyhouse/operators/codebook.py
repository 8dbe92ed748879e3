"""Dictionary encoding that keeps wide, low-cardinality columns out of a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sizing import broadcast_limit, estimate_size_bytes
from tallyhouse.storage.scratch import materialize

_CODE_COLUMN = "_code"
# Dictionary entries are several times larger in memory than on disk.
_EXPANSION = 10


class DictionaryEncoder:
    """Assigns an integer code to each distinct combination of values in `columns`, including nulls.

    Codes never collide. Encoding only pays off when `df` is large and the dictionary is small
    enough to broadcast; otherwise `encode` and `decode` are no-ops.

    If all the values in `df` come from a smaller table, pass it as `origin` to scan it instead.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], origin: DataFrame | None = None
    ):
        self._columns, self._entries = columns, None
        threshold = broadcast_limit(df.sparkSession)
        if columns and 0 < threshold < estimate_size_bytes(df):
            cast_cols = [
                col(name).try_cast(df.schema[name].dataType).alias(name)
                for name in columns
            ]
            values = (
                df.select(*columns) if origin is None else origin.select(*cast_cols)
            )
            entries = materialize(
                values.distinct().withColumn(
                    _CODE_COLUMN, monotonically_increasing_id()
                )
            )
            if _EXPANSION * estimate_size_bytes(entries) <= threshold:
                self._entries = broadcast(entries)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their code. `df` must only contain values the dictionary was built from."""
        if self._entries is None:
            return df
        return null_safe_join(df, self._entries, self._columns).drop(*self._columns)

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original columns from their code."""
        if self._entries is None:
            return df
        return df.join(self._entries, _CODE_COLUMN).drop(_CODE_COLUMN)
