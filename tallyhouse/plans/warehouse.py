"""Load, validate and read the warehouse tables in a target location."""

from collections.abc import Collection, Iterable, Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from tallyhouse.functions.dates import DateRange
from tallyhouse.operators.constraints import (
    KEY_VIOLATIONS,
    Parents,
    filter_valid_rows,
    find_key_violations,
    flag_key_violations,
    validate_constraints,
)
from tallyhouse.plans import dimensions, facts, schema
from tallyhouse.plans.contacts import (
    CONFLICTING_CONTACTS_TABLE,
    find_conflicting_contacts,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.extracts import Extracts
from tallyhouse.storage.scratch import (
    materialize,
    temporary_materialization,
    generate_scratch_path,
)
from tallyhouse.storage.spec import REASONS_COLUMN, TableSpec
from tallyhouse.storage.table import Draft, StoredTable, save

_EXTRACT_BASED_BUILDERS = {
    schema.DIM_EMPLOYEE: dimensions.dim_employee,
    schema.DIM_TRAINING: dimensions.dim_training,
    schema.DIM_MANAGER: dimensions.dim_manager,
    schema.DIM_DEPARTMENT: dimensions.dim_department,
    schema.DIM_JOB_ROLE: dimensions.dim_job_role,
    schema.DIM_SALES: dimensions.dim_sales,
    schema.DIM_PRODUCT_SALES: dimensions.dim_product_sales,
    schema.DIM_CUSTOMER: dimensions.dim_customer,
    schema.FACT_INTERNET_SALES: facts.build_internet_sales_from_extracts,
}
_PARENT_BASED_BUILDERS = {
    schema.FACT_MAN_POWER: facts.fact_man_power,
    schema.FACT_EMPLOYEE_PERFORMANCE: facts.fact_employee_performance,
    schema.FACT_MANAGER_SALES: facts.fact_manager_sales,
    schema.FACT_EMPLOYEE_TRAINING: facts.fact_employee_training,
    schema.FACT_INTERNET_SALES: facts.fact_internet_sales,
}
# These facts have their keys validated after staging, so their joins run once. Row numbering materializes the others.
_TABLES_VALIDATED_AFTER_STAGING = (
    schema.FACT_MANAGER_SALES,
    schema.FACT_EMPLOYEE_TRAINING,
    schema.FACT_INTERNET_SALES,
)
# Maps each shared step to the tables whose builders accept its result as `shared`.
_SHARED_STEPS = {
    dimensions.build_assignments_base: {
        schema.DIM_TRAINING,
        schema.DIM_DEPARTMENT,
        schema.DIM_JOB_ROLE,
    },
    dimensions.build_staff_base: {schema.DIM_EMPLOYEE, schema.DIM_MANAGER},
    dimensions.build_product_catalog: {
        schema.DIM_PRODUCT_SALES,
        schema.FACT_INTERNET_SALES,
    },
}


class ConstraintViolation(ValueError):
    """Raised when a row to be inserted violates a table constraint."""


class Warehouse:
    """The tables under `target_dir`, with the extracts and the calendar that they are loaded from."""

    def __init__(
        self,
        extracts: Extracts,
        target_dir: str,
        calendar: DateRange = schema.DEFAULT_CALENDAR,
    ):
        self.spark = extracts.spark
        self.extracts = extracts
        self.target_dir = target_dir
        self.calendar = calendar
        self._tables = {
            spec: StoredTable(self.spark, target_dir, spec) for spec in schema.TABLES
        }
        self._shared: dict[TableSpec, DataFrame] = {}

    def table(self, spec: TableSpec) -> StoredTable:
        return self._tables[spec]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def snapshot(self) -> dict[TableSpec, DataFrame]:
        """Return a consistent snapshot of all tables, even if a refresh is published while they are being opened."""
        previous_versions, versions = None, {}
        while versions != previous_versions:
            previous_versions, versions = versions, {
                spec: table.unchanged() for spec, table in self._tables.items()
            }
        return {spec: version.read() for spec, version in versions.items()}

    def candidates(self, spec: TableSpec) -> DataFrame:
        """Build a table's candidate rows, before validation. A fact's dimensions must already be loaded."""
        if spec is schema.DIM_DATE:
            return dimensions.dim_date(self.spark, self.calendar)
        shared_kwargs = {"shared": self._shared[spec]} if spec in self._shared else {}
        if spec in _PARENT_BASED_BUILDERS:
            return _PARENT_BASED_BUILDERS[spec](
                **{parent.name: self.read(parent) for parent in spec.parents},
                **shared_kwargs,
            )
        return _EXTRACT_BASED_BUILDERS[spec](self.extracts, **shared_kwargs)

    def screened(self, spec: TableSpec) -> DataFrame:
        """Cast candidates to their declared types and flag constraint violations, except checks deferred to `draft`."""
        if spec in _TABLES_VALIDATED_AFTER_STAGING:
            return validate_constraints(
                self.candidates(spec).withColumn(
                    KEY_VIOLATIONS, lit(None).cast("string")
                ),
                spec,
            )
        return validate_constraints(self.candidates(spec), spec, self._parents(spec))

    def draft(self, spec: TableSpec) -> Draft:
        """Stage the next version of a table, with all constraints validated, for the caller to publish."""
        table = self.table(spec).create()
        initial_draft = table.draft(self.screened(spec))
        if spec not in _TABLES_VALIDATED_AFTER_STAGING:
            return initial_draft
        violations_df = find_key_violations(
            initial_draft.screened(), spec, self._parents(spec)
        )
        if violations_df.isEmpty():
            return initial_draft
        validated_draft = table.draft(
            validate_constraints(
                flag_key_violations(initial_draft.screened(), spec, violations_df), spec
            )
        )
        table.discard(initial_draft)
        return validated_draft

    def load(self, spec: TableSpec, strict: bool = False, **metadata) -> None:
        """Overwrite a table with its valid candidate rows and write the invalid ones to its rejects table.

        With `strict`, the table is left empty if any row is rejected.
        """
        steps = [partial(self.draft, spec)]
        if spec is schema.DIM_CUSTOMER:
            steps.append(
                lambda: save(
                    find_conflicting_contacts(self.extracts),
                    self.target_dir,
                    CONFLICTING_CONTACTS_TABLE,
                )
            )
        draft = run_concurrently(self.spark, call, steps)[0].noting(**metadata)
        (draft.all_or_nothing() if strict else draft).publish()

    def load_together(
        self, specs: Collection[TableSpec], strict: bool = False, **metadata
    ) -> None:
        """Load the given tables concurrently, dimensions first and then facts. Shared steps run only once."""
        load = partial(self.load, strict=strict, **metadata)
        steps = [
            step
            for step, tables in _SHARED_STEPS.items()
            if len(tables.intersection(specs)) > 1
        ]
        results = run_concurrently(
            self.spark, lambda step: materialize(step(self.extracts)), steps
        )
        self._shared = {
            spec: df for step, df in zip(steps, results) for spec in _SHARED_STEPS[step]
        }
        try:
            for stage in (schema.DIMENSIONS, schema.FACTS):
                run_concurrently(
                    self.spark, load, [spec for spec in stage if spec in specs]
                )
        finally:
            # Clear the shared results, as the sources or stored dimensions may change before the next load.
            self._shared = {}

    def load_with_parents(self, specs: Iterable[TableSpec]) -> "Warehouse":
        """Load the given tables and the parent tables they reference, dimensions first and then facts."""
        self.load_together({table for spec in specs for table in (spec, *spec.parents)})
        return self

    def insert(
        self, spec: TableSpec, df: DataFrame, columns: Sequence[str] | None = None
    ) -> None:
        """Append rows to a stored table. If any row is invalid, insert nothing and raise `ConstraintViolation`.

        If given, `columns` names the columns of `df` by position. Omitted table columns are set to null.
        """
        table = self.table(spec)
        candidates_df = df.toDF(*columns) if columns else df
        if unknown_columns := set(candidates_df.columns) - set(spec.columns):
            raise ValueError(
                f"{spec.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        with temporary_materialization(
            self.spark,
            validate_constraints(
                candidates_df, spec, self._parents(spec), table.read()
            ),
        ) as validated_df:
            if (
                violation := validated_df.where(isnotnull(REASONS_COLUMN))
                .select(*spec.key, REASONS_COLUMN)
                .first()
            ):
                raise ConstraintViolation(f"{spec.name} refuses {violation.asDict()}")
            table.append(validated_df)

    def _parents(self, spec: TableSpec) -> Parents:
        return {
            foreign_key: self.read(foreign_key.parent)
            for foreign_key in spec.foreign_keys
        }


def preview_table(extracts: Extracts, spec: TableSpec) -> DataFrame:
    """Return the valid rows that a load would write, without writing the table, for analyses that read them once.

    Supports the internet sales fact and every dimension except dim_date.
    """
    if spec is schema.DIM_CUSTOMER:
        return filter_valid_rows(
            validate_constraints(dimensions.dim_customer(extracts, repeats=False), spec)
        )
    if spec is schema.DIM_PRODUCT_SALES:
        return filter_valid_rows(
            validate_constraints(
                dimensions.dim_product_sales(extracts, fold_all=False), spec
            )
        )
    return filter_valid_rows(
        validate_constraints(_EXTRACT_BASED_BUILDERS[spec](extracts), spec)
    )


def create_warehouse(
    spark: SparkSession, source_dir: str, *specs: TableSpec
) -> Warehouse:
    """Create a warehouse in a new scratch location and load the given tables, for a standalone job."""
    return Warehouse(
        Extracts(spark, source_dir), generate_scratch_path(spark)
    ).load_with_parents(specs)


def load_table(spark: SparkSession, source_dir: str, spec: TableSpec) -> DataFrame:
    """Load one table into a new warehouse and read it back."""
    return create_warehouse(spark, source_dir, spec).read(spec)


def load_fact_table(
    spark: SparkSession, source_dir: str, fact_spec: TableSpec
) -> DataFrame:
    """Load a fact table for a report and read it back. Its dimensions are loaded only if required."""
    if fact_spec not in _EXTRACT_BASED_BUILDERS:
        return load_table(spark, source_dir, fact_spec)
    table = StoredTable(spark, generate_scratch_path(spark), fact_spec)
    table.replace(preview_table(Extracts(spark, source_dir), fact_spec))
    return table.read()
