"""Exceptions that abort a job. All of them leave the published tables unchanged."""


class StarloomError(Exception):
    """Base class for errors raised explicitly by this library."""


class SourceSchemaError(StarloomError):
    """A source cannot supply the columns required by the common order schema."""


class ConstraintError(StarloomError):
    """Rows to be written have a null in a required column, or cannot be assigned unique ids."""


class ConcurrentWriteError(StarloomError):
    """Another job committed to the same location first."""


class WarehouseStateError(StarloomError):
    """The warehouse is missing, partially loaded or otherwise in an invalid state for the job."""


class SettingError(StarloomError):
    """The Spark session is missing a setting that the job requires."""
