"""Library exceptions. Spark errors either propagate unchanged or are chained as the cause."""


class SchemaError(ValueError):
    """Raised when a declared input column is missing, has the wrong type or is duplicated."""


class TableNotLoadedError(LookupError):
    """Raised when a warehouse table is not part of the current load."""


class JobError(RuntimeError):
    """Raised when a named part of a job fails. The original exception is available as ``__cause__``."""

    def __init__(self, part: str, cause: BaseException):
        super().__init__(f"{part} failed: {cause}")
        self.part = part
