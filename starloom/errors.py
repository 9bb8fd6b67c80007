"""Exceptions that abort a job before it publishes anything."""


class StarloomError(Exception):
    """Base class for all errors raised by this library."""


class SettingsError(StarloomError):
    """A required setting is missing or invalid."""


class SchemaError(StarloomError):
    """A table is missing or does not match its declared schema."""


class DataQualityError(StarloomError):
    """Newly written tables failed a data quality check."""


class ConcurrentWriteError(StarloomError):
    """Another job modified one of the same tables after this job started."""
