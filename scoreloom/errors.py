"""Custom exceptions raised by the library."""


class ScoreloomError(Exception):
    """Base class for all scoreloom exceptions."""


class ConfigError(ScoreloomError):
    """A setting is missing, unknown or invalid."""


class SchemaError(ScoreloomError):
    """An input column is missing or has the wrong type."""


class UnknownMetricError(ScoreloomError):
    """The requested metric is not supported."""


class EmptySelectionError(ScoreloomError):
    """A selection required by a job returned no rows."""


class NotReadyError(ScoreloomError):
    """None of the configured models passed the job's preflight checks."""


class ConflictingLabelsError(ScoreloomError):
    """A backfill source contains conflicting labels for the same logged prediction."""


class ConcurrentChangeError(ScoreloomError):
    """A concurrent writer modified the same part of a table first. Rerun the job to resolve the conflict."""


class TooLargeError(ScoreloomError):
    """Data that must fit in a single process, such as a settings table, exceeds its size limit."""


class ModelError(ScoreloomError):
    """A model cannot be found, loaded or used for the requested operation."""


class SingleClassError(ScoreloomError):
    """The training data does not contain both classes."""


class DrillError(ScoreloomError):
    """A recovery drill did not reach its failure injection point."""
