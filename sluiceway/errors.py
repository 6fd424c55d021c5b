"""Non-retryable data errors. The source data must be fixed before the load can succeed."""


class LoadError(Exception):
    """Base class for errors that reject a load."""


class BadHeaderError(LoadError):
    """A file's header cannot be mapped to the staging table's columns."""


class QualityGateError(LoadError):
    """Too many rows in a load have a blank critical field."""


class ConstraintError(LoadError):
    """Rows violate a table's type, not-null or key constraints."""
