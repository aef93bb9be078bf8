"""Exceptions raised by readers for invalid input."""


class InputError(ValueError):
    """Raised when an input table is missing or lacks a column of the declared type."""
