"""Exceptions that abort a job."""


class TillwiseError(Exception):
    """Base class for all errors explicitly raised by the library."""


class MissingTableError(TillwiseError, FileNotFoundError):
    """A required table does not exist at the given location."""


class ConcurrentChangeError(TillwiseError):
    """Another job modified the store while this one was writing to it."""


class DataQualityError(TillwiseError, ValueError):
    """A data quality check failed, so nothing was published."""


class ModelError(TillwiseError, ValueError):
    """The requested model cannot be fitted to the data, or a saved model is malformed."""
