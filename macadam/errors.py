"""Errors raised by the library."""


class NotConvergedError(RuntimeError):
    """Raised when an iterative job reaches its iteration limit. Partial results are never returned."""
