"""Exceptions raised for invalid or unsupported input."""


class LowRankError(ValueError):
    """Base class that lets callers distinguish invalid input from Spark failures."""


class BadInputError(LowRankError):
    """A line or row is not a vector of finite numbers of the expected width."""


class TooFewRowsError(LowRankError):
    """There are not enough rows to estimate variance."""


class DimensionError(LowRankError):
    """The requested number of dimensions is incompatible with the matrix width."""


class RankError(LowRankError):
    """The rank of the centred matrix is too low for the computation."""


class ConvergenceError(LowRankError):
    """A method hit its iteration limit before converging to the required tolerance."""


class StateMismatchError(LowRankError):
    """The saved state was created with different parameters or data."""
