"""Exception types that callers can handle separately."""


class NotConvergedError(ArithmeticError):
    """Raised when an iterative fit reaches its iteration limit without converging."""


class NoRowsError(ValueError):
    """Raised when fitting a model on an empty DataFrame."""

    def __init__(self, message: str = "There are no rows to learn from"):
        super().__init__(message)
