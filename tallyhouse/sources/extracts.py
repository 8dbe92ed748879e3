"""Source extracts from the operational database: one Parquet file or directory `<name>.parquet` per table.

The jobs assume little beyond the primary keys of `KEYED_EXTRACTS`. Other extracts may contain
duplicates, any foreign key may be orphaned, and string lengths are unbounded.
"""

from collections.abc import Callable, Iterable
from datetime import date
from functools import cache
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.dates import start_of_day
from tallyhouse.session import force_skew_join_optimization, run_concurrently
from tallyhouse.sizing import ensure_min_parallelism
from tallyhouse.storage.files import exists

SCHEMAS = {
    "department": "department_id bigint, department_name string, group_name string",
    "employee": """
        business_entity_id bigint, job_title string, hire_date date, gender string, marital_status string,
        birth_date date, reports_to_id bigint, salaried_flag boolean, vacation_hours int,
        sick_leave_hours int, current_flag boolean""",
    "employee_department_history": """
        business_entity_id bigint, department_id bigint, start_date date, end_date date,
        modified_date timestamp_ntz""",
    "person": """
        business_entity_id bigint, first_name string, last_name string, email_addresses array<string>,
        phone_numbers array<string>""",
    "business_entity_address": "business_entity_id bigint, address_id bigint",
    "sales_person": """
        business_entity_id bigint, commission_pct decimal(19,4), sales_last_year decimal(19,4),
        territory_id bigint""",
    "sales_person_quota_history": """
        business_entity_id bigint, quota_date timestamp_ntz, sales_quota decimal(19,4),
        modified_date timestamp_ntz""",
    "sales_customer": "customer_id bigint, territory_id bigint, account_number string",
    "sales_order_header": """
        sales_order_id bigint, customer_id bigint, sales_person_id bigint, online_order_flag boolean,
        total_due decimal(19,4), order_date timestamp_ntz, tax_amt decimal(19,4), freight decimal(19,4),
        order_note string, modified_date timestamp_ntz""",
    "sales_order_detail": """
        sales_order_id bigint, product_id bigint, order_qty int, unit_price decimal(19,4),
        modified_date timestamp_ntz""",
    "product": """
        product_id bigint, product_name string, standard_cost decimal(19,4), list_price decimal(19,4),
        product_subcategory_id bigint""",
    "product_subcategory": """
        product_subcategory_id bigint, subcategory_name string, product_category_id bigint,
        category_name string""",
}

# Staff records are used only by analyses. No warehouse table depends on them, so a build doesn't need them.
STAFF_RECORD_SCHEMAS = {
    "performance_review": """
        review_id bigint, employee_id bigint, review_date date, manager_id bigint, rating int,
        modified_date timestamp_ntz""",
    "training_attendance": """
        employee_id bigint, course string, start_date date, end_date date, result string,
        modified_date timestamp_ntz""",
}

# Extracts whose first column is a unique, non-null primary key.
KEYED_EXTRACTS = (
    "department",
    "employee",
    "person",
    "sales_person",
    "sales_customer",
    "sales_order_header",
    "product",
    "product_subcategory",
)

# Extracts that have a `modified_date` column and can therefore be loaded incrementally.
DATED_EXTRACTS = tuple(
    name for name, schema in SCHEMAS.items() if "modified_date" in schema
)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an extract or has a different type."""


class Extracts:
    """Reader for the extracts in a directory. `extracts["employee"]` reads one with its declared schema.

    If `read` is given, it loads the extracts instead, and `source_dir` only identifies their origin.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        read: Callable[[str], DataFrame] | None = None,
    ):
        force_skew_join_optimization(spark)
        self.spark = spark
        self.source_dir = source_dir
        self._read = cache(read or self._read_files)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def recorded(
        self, *, since: date | None = None, before: date | None = None
    ) -> "Extracts":
        """Filter the dated extracts to `since <= modified_date < before`, leaving the others unfiltered."""

        def read_filtered(name: str) -> DataFrame:
            df = self[name]
            if name in DATED_EXTRACTS and since:
                df = df.where(col("modified_date") >= start_of_day(since))
            if name in DATED_EXTRACTS and before:
                df = df.where(col("modified_date") < start_of_day(before))
            return df

        return Extracts(self.spark, self.source_dir, read_filtered)

    def increments(self, *cutoffs: date) -> list["Extracts"]:
        """Split into increments: before the first cutoff, between consecutive cutoffs, and from the last onward."""
        return [
            self.recorded(since=since, before=before)
            for since, before in pairwise([None, *cutoffs, None])
        ]

    def replacing(self, **overrides: DataFrame) -> "Extracts":
        """Return a copy with the named extracts overridden by the given DataFrames."""
        return Extracts(
            self.spark,
            self.source_dir,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def present(self) -> list[str]:
        """List the extracts that exist in the source directory, since an increment may omit some."""
        return [name for name in SCHEMAS if exists(self.spark, self._path(name))]

    def verify(self, names: Iterable[str] = SCHEMAS) -> None:
        """Raise `SchemaMismatch` unless the files contain every declared column with its declared type.

        Without this check a missing column would be read as nulls. Extra columns are allowed.
        """
        errors = [
            error
            for mismatches in run_concurrently(self.spark, self._mismatches, names)
            for error in mismatches
        ]
        if errors:
            raise SchemaMismatch("; ".join(errors))

    def _mismatches(self, name: str) -> list[str]:
        actual_types = dict(self.spark.read.parquet(self._path(name)).dtypes)
        return [
            f"{name}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in self[name].dtypes
            if actual_types.get(column) != expected_type
        ]

    def _read_files(self, name: str) -> DataFrame:
        return ensure_min_parallelism(
            self.spark.read.schema((SCHEMAS | STAFF_RECORD_SCHEMAS)[name]).parquet(
                self._path(name)
            )
        )

    def _path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"
