"""SQL expressions for ratios and rounding."""

# A few ULPs of a double: an upper bound on the rounding error of a short calculation.
FLOAT_TOLERANCE = 2.0**-50


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is null or zero."""
    return f"try_divide(cast({numerator} AS double), cast({denominator} AS double))"


def round_half_up(value: str, decimals: int) -> str:
    """Round a double, with ties rounded away from zero.

    Floating-point error can put a tie such as 1 / 1.6 slightly too low, so the value is first scaled up by
    the tolerance. Unlike ``round``, this allocates no decimal per row. Adding zero turns -0.0 into 0.0.
    """
    scale = 10**decimals
    return f"(rint(({value}) * {scale * (1 + FLOAT_TOLERANCE)!r}D) / {scale}D + 0D)"


def density(active_count: str, population: str) -> str:
    """Compute active establishments per 10,000 people, rounded to two decimals."""
    return round_half_up(ratio(f"{active_count} * 10000", population), 2)


def sum_of_tenths(value: str) -> str:
    """Sum values with one decimal place as whole tenths, so that the total does not depend on row order."""
    return f"(sum(rint({value} * 10)) / 10)"


def weighted_mean(value: str, weight: str) -> str:
    """Compute the weighted mean, ignoring rows with a null value."""
    return ratio(
        f"sum({value} * {weight})", f"sum({weight}) FILTER (WHERE {value} IS NOT NULL)"
    )
