"""Exception types that let a scheduler distinguish between failures."""


class EtlError(Exception):
    """Base class for all errors that this library raises explicitly."""


class ExtractError(EtlError):
    """The feed returned no usable data, or a fetch failed repeatedly."""


class ValidationError(EtlError):
    """A batch failed data quality validation; ``check`` names the first failed check."""

    def __init__(self, check: str, message: str):
        super().__init__(message)
        self.check = check


class LoadError(EtlError):
    """The history could not be read or appended to."""


class StorageError(EtlError):
    """A directory is missing, is incomplete, or has unexpected contents."""
