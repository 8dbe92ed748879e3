"""Match the order line stream to the order stream and report lines with no matching order.

Spark's stream-stream join processes each key in a single task and can't flush its buffered rows
when the streams end. Instead, the two streams are unioned, and pending rows are kept in a state
table that each micro-batch processes with a regular batch join.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, IntegerType, LongType, TimestampNTZType

from tallyhouse.incremental.batches import is_applied
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import temporary_materialization, generate_scratch_path
from tallyhouse.storage.spec import TableSpec
from tallyhouse.storage.table import StoredTable
from tallyhouse.streaming.feeds import batch_writer, replay

MATCH_WINDOW = "INTERVAL 168 HOURS"

UNMATCHED_LINES = TableSpec(
    "unmatched_lines",
    {
        "sales_order_id": LongType(),
        "product_id": LongType(),
        "order_qty": IntegerType(),
        "modified_date": TimestampNTZType(),
    },
)
PENDING_RECORDS = TableSpec(
    "unmatched_lines_waiting", {**UNMATCHED_LINES.columns, "is_line": BooleanType()}
)


class LineMatcher:
    """Appends to `unmatched_lines` each line whose order isn't recorded within a week before or after it.

    Each stream must arrive in `modified_date` order, but either may run ahead. A row is buffered until
    the other stream's watermark passes its match window, so the state holds about a week of rows.
    """

    def __init__(self, spark: SparkSession, target_dir: str):
        self._spark = spark
        self._waiting = StoredTable(spark, target_dir, PENDING_RECORDS).create()
        self.unmatched = StoredTable(spark, target_dir, UNMATCHED_LINES).create()

    def writer(self, lines_df: DataFrame, orders_df: DataFrame) -> DataStreamWriter:
        if self.unmatched.notes().get("closed"):
            raise ValueError(f"the streams of {self.unmatched.path} have been closed")
        events_df = lines_df.select(
            *UNMATCHED_LINES.columns, lit(True).alias("is_line")
        ).unionByName(
            orders_df.select(
                "sales_order_id", "modified_date", lit(False).alias("is_line")
            ),
            allowMissingColumns=True,
        )
        return batch_writer(
            events_df, self.unmatched, self._apply, self._progress_after
        )

    def close(self) -> None:
        """Flush the pending lines to the unmatched table. Call this after both streams have ended."""
        if not self.unmatched.notes().get("closed"):
            self.unmatched.append(self._waiting.read().where("is_line"), closed=True)

    def _apply(
        self, batch_df: DataFrame, batch_no: int, watermarks: dict[str, str | None]
    ) -> None:
        # The state table is committed last, so a retried batch starts from the same state.
        if is_applied(self._waiting, batch_no):
            return
        is_line = col("is_line")
        event_time = col("modified_date")
        events_df = self._waiting.read().unionByName(batch_df)
        orders_df = events_df.where(~is_line).select(
            col("sales_order_id").alias("order_id"), event_time.alias("ordered")
        )
        window = expr(MATCH_WINDOW)
        same_order = col("sales_order_id") == col("order_id")
        within_window = event_time.between(
            col("ordered") - window, col("ordered") + window
        )
        # Spark would run an anti join twice over all orders: once for the pending lines and once for the new ones.
        joined_df = events_df.where(is_line).join(
            orders_df, same_order & within_window, "left"
        )
        unmatched_df = joined_df.where(isnull("order_id")).select(*events_df.columns)

        other_watermark = when(
            is_line, _timestamp_literal(watermarks["orders"])
        ).otherwise(_timestamp_literal(watermarks["lines"]))
        is_expired = coalesce(event_time + window < other_watermark, lit(False))
        with temporary_materialization(self._spark, unmatched_df) as lines_df:
            if not is_applied(self.unmatched, batch_no):
                self.unmatched.append(lines_df.where(is_expired), batch_no=batch_no)
            pending_df = lines_df.unionByName(events_df.where(~is_line)).where(
                ~is_expired
            )
            self._waiting.replace(pending_df, batch_no=batch_no, reached=watermarks)

    def _progress_after(self) -> list[Column]:
        """Return aggregates for each stream's watermark after the next batch: its max `modified_date`, as a string."""
        previous_watermarks = self._waiting.notes().get("reached", {})
        stream_filters = {"lines": col("is_line"), "orders": ~col("is_line")}
        watermarks = [
            greatest(
                F.max(when(condition, col("modified_date"))),
                _timestamp_literal(previous_watermarks.get(name)),
            ).cast("string")
            for name, condition in stream_filters.items()
        ]
        return [
            watermark.alias(name) for name, watermark in zip(stream_filters, watermarks)
        ]


def _timestamp_literal(value: str | None) -> Column:
    return lit(value).cast("timestamp_ntz")


def run_stream_order_line_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all orders and lines as streams, with restarts, and return lines with no order in the match window."""
    matcher = LineMatcher(spark, generate_scratch_path(spark))
    replay(
        Extracts(spark, source_dir),
        ["sales_order_detail", "sales_order_header"],
        matcher.writer,
    )
    matcher.close()
    return matcher.unmatched.read()
