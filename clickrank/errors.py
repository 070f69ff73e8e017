"""Custom exceptions raised by jobs."""


class BadInputError(ValueError):
    """Raised for invalid input, such as records that would be skipped outside strict mode."""
