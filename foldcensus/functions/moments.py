"""Mean and standard deviation of confidence scores, computed from exact sums.

Floating-point sums are order-dependent and leave rounding error when a term is retracted. Instead,
each score is converted to a fixed-point integer and split into high and low halves. The halves and
their products are summed as decimals, so results are identical for any row order and any sequence
of additions and retractions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright, when

_FIXED_POINT_UNIT = 2.0**-52
_HALF_BITS = 31
_HALF_BASE = 2**_HALF_BITS
# Equals 1024, about ten times the maximum confidence score.
_FIXED_POINT_LIMIT = _FIXED_POINT_UNIT * _HALF_BASE**2


def moment_terms(value: Column, sign: Column | int = 1) -> dict[str, Column]:
    """Return a value's contribution to each moment sum, by name. A ``sign`` of -1 retracts it."""
    fixed_point = when(
        F.abs(value) < _FIXED_POINT_LIMIT, (value / _FIXED_POINT_UNIT).cast("long")
    )
    high = shiftright(fixed_point, _HALF_BITS)
    low = fixed_point.bitwiseAND(_HALF_BASE - 1)
    terms = {
        "n_fixed": fixed_point.isNotNull().cast("long"),
        "n_beyond": (value.isNotNull() & fixed_point.isNull()).cast("long"),
        "high": high,
        "low": low,
        "high_high": high * high,
        "high_low": high * low,
        "low_low": low * low,
    }
    return {name: (sign * term).cast("decimal(38, 0)") for name, term in terms.items()}


def with_exact_statistics(sums_df: DataFrame) -> DataFrame:
    """Add ``exact_mean`` and ``exact_deviation`` (population) to summed :func:`moment_terms`.

    Both are null if there are no values or any value is outside the fixed-point range. The sums are
    centred on integers near the mean of each half, which keeps the subtractions exact.
    """
    return (
        sums_df.selectExpr(
            "*", "if(n_beyond = 0 AND n_fixed > 0, bigint(n_fixed), NULL) AS n"
        )
        .selectExpr("*", "high div n AS mid_high", "low div n AS mid_low")
        .selectExpr("*", "high % n AS rest_high", "low % n AS rest_low")
        .selectExpr(
            "*",
            f"double(rest_high * {_HALF_BASE} + rest_low) / n AS rest",
            f"""double(high_high - mid_high * (high + rest_high)) * {_HALF_BASE**2}D
                + double(high_low - mid_high * low - mid_low * rest_high) * {2 * _HALF_BASE}D
                + double(low_low - mid_low * (low + rest_low)) AS squares""",
        )
        .selectExpr(
            "*",
            f"(mid_high * {_HALF_BASE} + mid_low + rest) * {_FIXED_POINT_UNIT} AS exact_mean",
            f"sqrt(abs(squares / n - rest * rest)) * {_FIXED_POINT_UNIT} AS exact_deviation",
        )
    )
