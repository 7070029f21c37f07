"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

A number is an array of digits. Each digit has a ``value`` in the range ``[low, low + size)``. The
permutation is an alternating Feistel network (Black and Rogaway, "Ciphers with Arbitrary Finite
Domains", 2002): rounds alternate between the even and odd positions, shifting one half within its
ranges by a keyed hash of the other. Every round is invertible, so there are no collisions.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from foldcensus.llm.columns import let

N_ROUNDS = 10


def bounded_position(value: Column, bounds: Sequence[int]) -> Column:
    """Build a digit whose range is the interval of adjacent ``bounds`` containing ``value``."""

    def build_digit(number: Column) -> Column:
        return coalesce(
            *(
                when(
                    number < high,
                    struct(
                        number.alias("value"),
                        lit(low).alias("low"),
                        lit(high - low).alias("size"),
                    ),
                )
                for low, high in pairwise(bounds)
            )
        )

    return let(value.cast("int"), build_digit)


def permuted(digits: Column, key: Column, inverse: bool = False) -> Column:
    """Return the permuted digit values. Set ``inverse`` with the same ``key`` to restore them."""
    rounds = list(range(N_ROUNDS))[:: -1 if inverse else 1]

    def apply_round(values: Column, round_idx: Column) -> Column:
        fixed_half = F.filter(values, lambda _, i: i % 2 != round_idx % 2)
        upper_bounds = zip_with(
            digits["low"], digits["size"], lambda low, size: low + size
        )
        message = concat_ws(
            "|", key, round_idx, upper_bounds.cast("string"), fixed_half.cast("string")
        )

        def shift_digits(round_hash: Column) -> Column:
            def shift_digit(value: Column, i: Column) -> Column:
                digit_hash = sha2(concat_ws("|", round_hash, i), 256)
                offset = conv(substring(digit_hash, 1, 14), 16, 10).cast("long")
                low, size = digits[i]["low"], digits[i]["size"]
                shifted = low + pmod(
                    value - low + (-offset if inverse else offset), size
                )
                return when(i % 2 == round_idx % 2, shifted.cast("int")).otherwise(
                    value
                )

            return transform(values, shift_digit)

        return let(sha2(message, 256), shift_digits)

    return aggregate(lit(rounds), digits["value"], apply_round)
