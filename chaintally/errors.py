"""Exceptions caused by invalid user input rather than by bugs."""


class InputError(ValueError):
    """Raised when an input file, table or setting is invalid."""
