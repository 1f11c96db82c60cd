"""Custom exceptions raised by Raincheck."""


class RaincheckError(Exception):
    """Base class for errors with a user-facing message."""


class MissingInput(RaincheckError):
    """An input path does not exist."""


class MalformedInput(RaincheckError):
    """An input file cannot be parsed in the expected format."""


class MissingTable(RaincheckError):
    """A stored table was never written, was dropped, or its first write did not finish."""


class LoadRejected(RaincheckError):
    """A load was aborted before writing any data."""


class EmptyLoad(LoadRejected):
    """A load was aborted because one of its stages has no rows."""
