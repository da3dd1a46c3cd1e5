"""Data validation errors raised by the jobs."""


class DataError(Exception):
    """The data violates a constraint that the caller asked to enforce."""


class InvalidRowsError(DataError):
    """A batch contains rows that violate the warehouse's not-null or numeric type constraints."""


class DuplicateKeyError(DataError):
    """A batch would insert a duplicate key into an append-only table."""


class OrphanKeyError(DataError):
    """A foreign key references a row that does not exist."""


class SchemaMismatchError(DataError):
    """A stored table's declared columns or keys do not match the expected schema."""
