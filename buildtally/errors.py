"""Exception types raised by buildtally."""


class BuildtallyError(Exception):
    """Base class for all errors raised by this library."""


class MissingTableError(BuildtallyError):
    """Raised when a required input or output table does not exist."""


class UnknownResultError(BuildtallyError):
    """Raised in strict mode when a build result is not SUCCESS, FAILURE or ABORTED."""


class DamagedHistoryError(BuildtallyError):
    """Raised in strict mode when a history file contains a line that is not a valid build record."""


class FolderBusyError(BuildtallyError):
    """Raised when another run is writing to the same output directory."""
