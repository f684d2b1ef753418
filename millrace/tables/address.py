"""Table addresses of the form ``project:dataset.table``."""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

from millrace.errors import OptionError

COMPONENT_PATTERN = "[A-Za-z0-9_-]+"
ADDRESS_PATTERN = rf"({COMPONENT_PATTERN}):({COMPONENT_PATTERN})\.({COMPONENT_PATTERN})"
DEAD_LETTER_SUFFIX = "_error_records"


class TableAddress(NamedTuple):
    project: str
    dataset: str
    table: str

    @classmethod
    def parse(cls, address: str | None) -> TableAddress:
        match = re.fullmatch(ADDRESS_PATTERN, address or "")
        if not match:
            raise OptionError(
                f"{address!r} is not a table address of the form project:dataset.table"
            )
        return cls(*match.groups())

    def __str__(self) -> str:
        return f"{self.project}:{self.dataset}.{self.table}"


def dead_letter_address(table: str | None, override: str | None = None) -> str | None:
    """Return ``override`` if given, even if empty; otherwise derive the dead-letter address from ``table``."""
    if override is not None or table is None:
        return override
    return table + DEAD_LETTER_SUFFIX


def to_catalog_identifier(piece: str) -> str:
    """Convert an address component to a valid catalog identifier.

    The catalog is case-insensitive and does not allow hyphens. A component that needs normalising gets
    a hash suffix, so that ``a-b``, ``a_b`` and ``A_b`` do not collide.
    """
    if re.fullmatch("[a-z0-9]+(_[a-z0-9]+)*", piece):
        return piece
    return "_".join(
        [
            *re.findall("[a-z0-9]+", piece.lower()),
            hashlib.sha256(piece.encode()).hexdigest()[:8],
        ]
    )
