"""Exceptions raised by payloom jobs."""


class PayloomError(Exception):
    """Base class for all payloom exceptions."""


class SchemaError(PayloomError):
    """An input is missing a declared column, or the column has the wrong data type."""


class VerificationError(PayloomError):
    """A job's reconciliation or integrity check failed."""


class StorageError(PayloomError):
    """A table or directory is not in the state that a job requires."""
