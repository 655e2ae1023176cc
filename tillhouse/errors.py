"""Custom exceptions raised by the jobs."""


class SourceError(ValueError):
    """The input cannot be loaded as is. Nothing has been written."""


class TableError(RuntimeError):
    """A stored table is missing, was modified by a concurrent writer, or is incompatible with the request."""
