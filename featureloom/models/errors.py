"""Exceptions shared by the iterative solvers."""


class NotConvergedError(RuntimeError):
    """Raised when an iterative fit does not converge within the iteration limit."""
