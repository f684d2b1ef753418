"""Exceptions that fail a job. Invalid records are dead-lettered instead of raising."""


class MillraceError(Exception):
    """Base class for all Millrace exceptions."""


class OptionError(MillraceError, ValueError):
    """An option is missing, invalid or conflicts with another option."""


class SchemaError(MillraceError, ValueError):
    """A declared schema is missing or unreadable, or rows or a schema change are incompatible with it."""


class MissingTableError(MillraceError):
    """The table does not exist and may not be created."""


class TableNotEmptyError(MillraceError):
    """The destination of an initial load or a new table already contains data."""


class MalformedInputError(MillraceError):
    """A strict load encountered a line that is not a JSON object."""


class IdConflictError(MillraceError):
    """An incoming row has the same id as an existing row but different content."""
