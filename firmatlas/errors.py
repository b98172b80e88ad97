"""Exceptions that callers may want to handle separately."""


class CheckFailed(RuntimeError):
    """The data failed a quality check that must pass before publishing."""


class WarehouseUnfinished(RuntimeError):
    """The last warehouse build did not finish, so its tables must not be used for reporting."""
