"""The vocabulary in which tables and their rules are declared."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql.types import ArrayType, DataType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A column and the rules that its values must keep.

    ``width`` limits the code points of a text or the digits of a whole number. ``low`` and
    ``high`` bound a range, ends included. ``parent`` is the table whose key the value must be.
    A null breaks none of these three. ``default`` fills the column when a writer omits it.
    """

    name: str
    type: DataType
    width: int | None = None
    required: bool = True
    low: int | None = None
    high: int | None = None
    parent: Table | None = None
    default: int | None = None

    @property
    def ddl(self) -> str:
        default = "" if self.default is None else f" DEFAULT {self.default}"
        return f"{self.name} {self.type.simpleString()}{default}"


@dataclass(frozen=True)
class Table:
    """A named table. Where it has a key, that is its first column."""

    name: str
    comment: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_fields(self) -> list[Field]:
        return [field for field in self.fields if field.required]

    @property
    def sized_fields(self) -> list[Field]:
        return [field for field in self.fields if field.width]

    @property
    def ranged_fields(self) -> list[Field]:
        return [
            field for field in self.fields if (field.low, field.high) != (None, None)
        ]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def generation(self) -> int:
        """The length of the longest chain of parents above this table."""
        return max(
            (field.parent.generation + 1 for field in self.foreign_keys), default=0
        )

    @property
    def schema(self) -> StructType:
        """The column types. All are nullable, because raw extracts break the rules."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


def prune_nested_type(data_type: DataType, names: Collection[str]) -> DataType | None:
    """Narrow a nested type to the named fields and the structs and arrays that lead to them."""
    if isinstance(data_type, ArrayType):
        element = prune_nested_type(data_type.elementType, names)
        return None if element is None else ArrayType(element)
    if not isinstance(data_type, StructType):
        return None
    kept = StructType()
    for field in data_type:
        narrowed = (
            field.dataType
            if field.name in names
            else prune_nested_type(field.dataType, names)
        )
        if narrowed is not None:
            kept.add(field.name, narrowed)
    return kept if kept.fields else None
