"""A keyed permutation of mixed-radix digit strings, implemented as a Spark SQL expression.

Uses an alternating Feistel network with digit-wise addition, as in FFX (Bellare, Rogaway and
Spies, 2010). Each round shifts every other digit by a keyed SHA-384 of the remaining digits.
Those stay unchanged in that round, so running the rounds in reverse inverts the permutation.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    concat_ws,
    lit,
    pmod,
    sha2,
    transform,
    when,
    xxhash64,
)

ROUNDS = 12


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def permute(
    digits: Column, radices: Column, tweak: Column, key: str, inverse: bool = False
) -> Column:
    """Apply a format-preserving permutation to an array of digits, each less than its radix.

    Each combination of ``key`` and ``tweak`` selects a different permutation.
    """
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())
    rounds, sign = (range(ROUNDS - 1, -1, -1), -1) if inverse else (range(ROUNDS), 1)

    def apply_round(state: Column, round_idx: Column) -> Column:
        fixed_digits = F.filter(state, lambda _, i: (i + round_idx) % 2 == 1)
        hash_inputs = (
            part.cast("string") for part in (tweak, radices, round_idx, fixed_digits)
        )

        def shift_digit(digest: Column, digit: Column, i: Column) -> Column:
            shift = pmod(xxhash64(digest, i), radices[i]).cast("int")
            shifted = pmod(digit + sign * shift, radices[i])
            return when((i + round_idx) % 2 == 0, shifted).otherwise(digit)

        return let(
            sha2(concat_ws("|", key_digest, *hash_inputs), 384),
            lambda digest: transform(
                state, lambda digit, i: shift_digit(digest, digit, i)
            ),
        )

    return aggregate(lit(list(rounds)), digits, apply_round)


def permute_prefix_preserving(
    digits: Column,
    radices: Column,
    tweak: Column,
    prefix_len: Column,
    key: str,
    inverse: bool = False,
) -> Column:
    """Permute the first ``prefix_len`` digits as a block, then each later digit on its own.

    Each later digit is tweaked by all preceding digits, so appending digits does not change the
    output for the earlier ones.
    """

    def append_block(acc: Column, size: Column) -> Column:
        start = F.size(acc) + 1
        plaintext_prefix = acc if inverse else F.slice(digits, 1, start - 1)
        block_tweak = concat_ws(":", tweak, plaintext_prefix.cast("array<string>"))
        block_args = (
            F.slice(digits, start, size),
            F.slice(radices, start, size),
            block_tweak,
        )
        return concat(acc, permute(*block_args, key, inverse))

    block_sizes = concat(
        array(prefix_len), array_repeat(lit(1), F.size(digits) - prefix_len)
    )
    return aggregate(block_sizes, array().cast("array<int>"), append_block)
