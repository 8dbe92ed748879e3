"""What a table holds and which rules its rows obey."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import DataType, StringType, StructField, StructType, VarcharType

# Columns that travel with a table's own. `copies` says how many identical candidates a row stands
# for. `reasons` lists the rules that it breaks, and is null for a row that may be stored.
COPIES_COLUMN = "copies"
REASONS_COLUMN = "reasons"


@dataclass(frozen=True)
class ForeignKey:
    """Columns that hold the whole primary key of `parent`: under the same names, or else in its order."""

    columns: tuple[str, ...]
    parent: "TableSpec"

    @property
    def parent_columns(self) -> tuple[str, ...]:
        return (
            self.columns
            if set(self.columns) == set(self.parent.key)
            else self.parent.key
        )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's columns, keys and layout. A `VarcharType` column is a string with a checked width."""

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @classmethod
    def from_schema(cls, name: str, schema: StructType) -> "TableSpec":
        """A table without rules."""
        return cls(name, {field.name: field.dataType for field in schema})

    @property
    def schema(self) -> StructType:
        widths = self.widths
        return StructType(
            [
                StructField(name, StringType() if name in widths else kind)
                for name, kind in self.columns.items()
            ]
        )

    @property
    def widths(self) -> dict[str, int]:
        return {
            name: kind.length
            for name, kind in self.columns.items()
            if isinstance(kind, VarcharType)
        }

    @property
    def parents(self) -> list["TableSpec"]:
        return [foreign_key.parent for foreign_key in self.foreign_keys]

    def adding(self, **columns: DataType) -> "TableSpec":
        return replace(self, columns={**self.columns, **columns})
