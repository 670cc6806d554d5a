"""Exceptions raised when a job's inputs or results fail validation."""


class LedgerError(ValueError):
    """Base class for errors caused by invalid input data."""


class SchemaError(LedgerError):
    """An input is missing required columns or has a column with an unsupported type."""


class ReconciliationError(LedgerError):
    """Allocated plus overhead emissions do not match billed emissions."""


class MissingOutputsError(LedgerError):
    """A directory is missing expected outputs from a previous analysis run."""


class FailedChecksError(LedgerError):
    """One or more data quality checks failed."""
