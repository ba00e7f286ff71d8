"""Errors raised for requests that cannot be carried out."""


class RequestError(ValueError):
    """The request is not valid for the given algorithm or table."""


class MissingColumnError(RequestError):
    """A feature or label column is not in the table."""


class NoUsableRowsError(RequestError):
    """No valid rows remain for training."""
