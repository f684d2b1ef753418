"""Declared schemas: JSON lists of ``{name, type, mode}``, with ``fields`` inside a RECORD."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from millrace.errors import SchemaError
from millrace.functions import sql

RECORD = "RECORD"
NULLABLE, REQUIRED, REPEATED = MODES = ("NULLABLE", "REQUIRED", "REPEATED")

# Maps each declared scalar type to its Spark storage type.
SCALAR_TYPES: dict[str, DataType] = {
    "BOOLEAN": BooleanType(),
    "BYTES": BinaryType(),
    "DATE": DateType(),
    "DATETIME": TimestampNTZType(),
    "FLOAT": DoubleType(),
    "INTEGER": LongType(),
    "NUMERIC": DecimalType(38, 9),
    "STRING": StringType(),
    "TIME": StringType(),
    "TIMESTAMP": TimestampType(),
}


@dataclass(frozen=True)
class Field:
    """A column or nested record field. ``stored_as`` overrides the default Spark type of a numeric field."""

    name: str
    type: str = "STRING"
    mode: str = NULLABLE
    fields: Schema | None = None
    stored_as: NumericType | None = None

    @property
    def required(self) -> bool:
        return self.mode == REQUIRED

    @property
    def repeated(self) -> bool:
        return self.mode == REPEATED

    @property
    def item_type(self) -> DataType:
        """The Spark type of the value, or the element type if the field is repeated."""
        return (
            self.fields.spark_type
            if self.fields
            else self.stored_as or SCALAR_TYPES[self.type]
        )

    @property
    def spark_type(self) -> DataType:
        return ArrayType(self.item_type) if self.repeated else self.item_type

    @property
    def ddl(self) -> str:
        """The column DDL. Its comment preserves TIME and REQUIRED, which would be lost in Parquet."""
        item_ddl = (
            f"struct<{self.fields.ddl}>"
            if self.fields
            else self.item_type.simpleString()
        )
        type_ddl = f"array<{item_ddl}>" if self.repeated else item_ddl
        return f"{sql.name(self.name)} {type_ddl} COMMENT '{self.type} {self.mode}'"


@dataclass(frozen=True)
class Schema:
    """An ordered, non-empty list of fields with distinct names."""

    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        if not self.fields:
            raise SchemaError("a schema or record needs at least one field")
        if len(set(self.names)) < len(self.fields):
            raise SchemaError(f"a field name is repeated: {self.names}")

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    @classmethod
    def of(cls, *fields: Field) -> Schema:
        return cls(fields)

    @classmethod
    def from_json(cls, text: str) -> Schema:
        """Parse a schema from JSON. Unknown types fall back to STRING, and the mode defaults to NULLABLE."""
        try:
            return _parse_schema(json.loads(text))
        except (TypeError, json.JSONDecodeError) as error:
            raise SchemaError(f"the schema is not readable JSON: {error}") from error

    @classmethod
    def from_spark(cls, spark_schema: StructType) -> Schema:
        """Convert a Spark schema, widening its types losslessly to declared types."""
        return cls(tuple(_field_from_column(column) for column in spark_schema))

    @classmethod
    def of_table(cls, spark_schema: StructType) -> Schema:
        """Build a schema that accepts exactly what a table's columns can store, preserving their types."""
        return cls(tuple(_field_from_table_column(column) for column in spark_schema))

    @classmethod
    def from_ddl(cls, ddl: str) -> Schema:
        """Build a schema from a Spark DDL string such as ``id bigint, name string``."""
        return cls.from_spark(StructType.fromDDL(ddl))

    def to_json(self) -> str:
        return json.dumps(self._entries(), indent=2, ensure_ascii=False)

    @property
    def names(self) -> list[str]:
        return [field.name for field in self]

    @property
    def quoted_names(self) -> list[str]:
        return [sql.name(field.name) for field in self]

    @property
    def spark_type(self) -> StructType:
        return StructType([StructField(field.name, field.spark_type) for field in self])

    @property
    def ddl(self) -> str:
        return ", ".join(field.ddl for field in self)

    @property
    def depth(self) -> int:
        """The maximum nesting depth, including the top level."""
        return 1 + max(
            (field.fields.depth for field in self if field.fields), default=0
        )

    def get(self, name: str) -> Field | None:
        return next((field for field in self if field.name == name), None)

    def without(self, *names: str) -> Schema:
        return Schema(tuple(field for field in self if field.name not in names))

    def paths(self, prefix: str = "") -> Iterator[tuple[str, Field]]:
        """Recursively yield every field with its dotted path."""
        for field in self:
            yield prefix + field.name, field
            if field.fields:
                yield from field.fields.paths(f"{prefix}{field.name}.")

    def breaking_changes(self, new_schema: Schema, prefix: str = "") -> Iterator[str]:
        """Yield a description of each change in ``new_schema`` that may be incompatible with existing rows."""
        for old_field in self:
            new_field = new_schema.get(old_field.name)
            path = prefix + old_field.name
            if new_field is None:
                yield f"{path} is dropped"
            elif (new_field.type, new_field.repeated) != (
                old_field.type,
                old_field.repeated,
            ):
                yield f"{path} changes type"
            elif new_field.required and not old_field.required:
                yield f"{path} becomes REQUIRED"
            elif old_field.fields:
                yield from old_field.fields.breaking_changes(
                    new_field.fields, f"{path}."
                )
        for new_field in new_schema:
            if new_field.required and self.get(new_field.name) is None:
                yield f"{prefix}{new_field.name} is new and REQUIRED"

    def _entries(self) -> list[dict]:
        return [
            {"name": field.name, "type": field.type, "mode": field.mode}
            | ({"fields": field.fields._entries()} if field.fields else {})
            for field in self
        ]


def _parse_schema(entries: object) -> Schema:
    if not isinstance(entries, list):
        raise SchemaError(f"expected a list of fields, got {entries!r}")
    return Schema(tuple(_parse_field(entry) for entry in entries))


def _parse_field(entry: object) -> Field:
    if not isinstance(entry, dict):
        raise SchemaError(f"expected a field, got {entry!r}")
    name = entry.get("name")
    type_name = entry.get("type")
    mode = entry.get("mode") or NULLABLE
    if not (name and isinstance(name, str) and isinstance(type_name, str)):
        raise SchemaError(f"a field needs a name and a type: {entry!r}")
    if mode not in MODES:
        raise SchemaError(f"{name} has the mode {mode!r}; expected one of {MODES}")
    if type_name == RECORD:
        return Field(name, RECORD, mode, _parse_schema(entry.get("fields")))
    return Field(name, type_name if type_name in SCALAR_TYPES else "STRING", mode)


def _field_from_column(column: StructField) -> Field:
    declared_type, _, declared_mode = column.metadata.get("comment", "").partition(" ")
    if isinstance(column.dataType, ArrayType):
        item_type = column.dataType.elementType
        mode = REPEATED
    else:
        item_type = column.dataType
        mode = REQUIRED if declared_mode == REQUIRED else NULLABLE
    if isinstance(item_type, StructType):
        return Field(column.name, RECORD, mode, Schema.from_spark(item_type))
    for type_name in (declared_type, *SCALAR_TYPES):
        if SCALAR_TYPES.get(type_name) == _widen_type(item_type):
            return Field(column.name, type_name, mode)
    raise SchemaError(
        f"no declared type can hold {column.name} ({column.dataType.simpleString()})"
    )


def _field_from_table_column(column: StructField) -> Field:
    repeated = isinstance(column.dataType, ArrayType)
    item_type = column.dataType.elementType if repeated else column.dataType
    required = (
        not column.nullable
        or column.metadata.get("comment", "").partition(" ")[2] == REQUIRED
    )
    mode = REPEATED if repeated else REQUIRED if required else NULLABLE
    if isinstance(item_type, StructType):
        return Field(column.name, RECORD, mode, Schema.of_table(item_type))
    field = (
        Field(column.name, "NUMERIC")
        if isinstance(item_type, DecimalType)
        else _field_from_column(column)
    )
    return replace(
        field, mode=mode, stored_as=None if item_type == field.item_type else item_type
    )


def _widen_type(data_type: DataType) -> DataType:
    if isinstance(data_type, IntegralType):
        return SCALAR_TYPES["INTEGER"]
    if isinstance(data_type, FloatType):
        return SCALAR_TYPES["FLOAT"]
    if (
        isinstance(data_type, DecimalType)
        and data_type.scale <= 9
        and data_type.precision - data_type.scale <= 29
    ):
        return SCALAR_TYPES["NUMERIC"]
    return data_type
