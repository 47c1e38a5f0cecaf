"""Errors that abort a job before it modifies a table."""


class SchemaError(ValueError):
    """A table or input does not meet the job's schema requirements."""


class NoDataError(ValueError):
    """The input produced no rows to write, so the existing data is left unchanged."""


class ConflictError(RuntimeError):
    """A concurrent writer modified the table, so this write was not committed and can be retried."""
