"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

PASSES = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark has no subexpression elimination in array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def permute(places: Column, radices: Column, key: str, tweak: str) -> Column:
    """Bijectively map ``places``, an array of two or more digits each below its radix, to another such array.

    Uses an alternating Feistel network: rounds alternate between the even and odd positions, shifting each
    digit modulo its radix by a keyed SHA-256 of the other half. Every round is invertible, so the network is a
    permutation of exactly the valid values. Different tweaks give unrelated permutations.
    """
    derived_key = F.lit(sha256(f"{tweak}:{key}".encode()).hexdigest())

    def apply_network(radices: Column) -> Column:
        def apply_round(state: Column, round_num: Column) -> Column:
            fixed_half = F.filter(state, lambda _, index: (index + round_num) % 2 == 1)
            message = F.concat_ws(
                ":",
                derived_key,
                round_num,
                radices.cast("array<string>"),
                fixed_half.cast("array<string>"),
            )

            def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
                shift = F.conv(
                    F.substring(F.sha2(F.concat_ws(":", seed, index), 256), 1, 15),
                    16,
                    10,
                ).cast("long")
                return F.when(
                    (index + round_num) % 2 == 0, (digit + shift) % radices[index]
                ).otherwise(digit)

            return let(
                F.sha2(message, 256),
                lambda seed: F.transform(state, lambda v, i: shift_digit(seed, v, i)),
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(PASSES)),
            places.cast("array<bigint>"),
            apply_round,
        )

    return let(radices, apply_network)
