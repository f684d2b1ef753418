"""Resolve each row's destination table by substituting its field values into templates."""

import re
from dataclasses import dataclass

from millrace.errors import OptionError
from millrace.functions import sql
from millrace.schema import Schema
from millrace.tables.address import TableAddress

_PLACEHOLDER_PATTERN = r"\{([^{}]*)\}"
_SAFE_VALUE_PATTERN = "[a-z0-9_]{1,40}"


@dataclass(frozen=True)
class Route:
    """A routing rule that targets ``table`` or, if both templates are set, templated tables in the same project."""

    table: str
    dataset_template: str | None = None
    table_template: str | None = None

    def destination(self, record: str, schema: Schema) -> str:
        """Build SQL for a typed record's table address; null if a value is missing or invalid in a table name."""
        address = TableAddress.parse(self.table)
        if self.dataset_template is not None and self.table_template is not None:
            address = address._replace(
                dataset=self.dataset_template, table=self.table_template
            )
        TableAddress.parse(re.sub(_PLACEHOLDER_PATTERN, "key", str(address)))
        # Splitting on a capture group puts the placeholder keys at odd indices.
        tokens = re.split(_PLACEHOLDER_PATTERN, str(address))
        parts = (
            _value(record, schema, token) if index % 2 else sql.text(token)
            for index, token in enumerate(tokens)
        )
        return f"concat({', '.join(parts)})"


def _value(record: str, schema: Schema, key: str) -> str:
    field = schema.get(key)
    if field is None or field.fields or field.repeated:
        raise OptionError(
            f"the template key {key!r} is not a single-valued field of the schema"
        )
    value = f"string({record}.{sql.name(key)})"
    return f"if({sql.matches(value, _SAFE_VALUE_PATTERN)}, {value}, NULL)"
