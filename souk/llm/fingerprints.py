"""Polynomial fingerprints that combine like the sequences they stand for.

The symbols a0, a1, a2, ... have the value a0 + a1*B + a2*B^2 + ... modulo a prime,
and n of them have the shift B^n. Two sequences joined end to end then have the
fingerprint (value1 + shift1 * value2, shift1 * shift2): parts can be hashed anywhere
and put together later, without their symbols. Three primes below 2^30 give 90 bits,
and a product of two residues fits into a 64-bit integer.

The bases come from a seed. Whoever finds two different sequences with the same
fingerprint starts again with the next seed.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

PRIMES = (1073741789, 1073741783, 1073741741)
BLOCK = 1 << 16
DIGIT_BITS = 8


def bases(seed: int) -> tuple[int, ...]:
    """One random base for each prime."""
    source = random.Random(seed)
    return tuple(source.randrange(1 << 20, prime) for prime in PRIMES)


class ByteHasher:
    """Fingerprints of byte strings: the three values, then the three shifts."""

    def __init__(self, seed: int):
        self.bases = bases(seed)
        self.powers = np.ones((len(PRIMES), BLOCK), dtype=np.uint64)
        for row, base, prime in zip(self.powers, self.bases, PRIMES):
            for i in range(1, BLOCK):
                row[i] = int(row[i - 1]) * base % prime

    def __call__(self, data: bytes) -> list[int]:
        values, shifts = [0] * len(PRIMES), [1] * len(PRIMES)
        symbols = np.frombuffer(data, dtype=np.uint8)
        for start in range(0, len(data), BLOCK):
            # At most 2^16 products below 2^38: the sums stay below 2^54.
            block = symbols[start:start + BLOCK].astype(np.uint64)
            for i, prime in enumerate(PRIMES):
                own = int(np.dot(block, self.powers[i, :len(block)]))
                values[i] = (values[i] + shifts[i] * own) % prime
                shifts[i] = shifts[i] * pow(self.bases[i], len(block), prime) % prime
        return values + shifts


def joined(parts: Column) -> Column:
    """The fingerprint of the sequence whose parts have the fingerprints in an array."""
    n = len(PRIMES)

    def add(left: Column, right: Column) -> Column:
        values = [(left[i] + left[n + i] * right[i]) % PRIMES[i] for i in range(n)]
        return F.array(*values, *(left[n + i] * right[n + i] % PRIMES[i] for i in range(n)))

    return F.aggregate(parts, F.lit([0] * n + [1] * n).cast("array<bigint>"), add)


def power(base: int, prime: int, exponent: Column) -> Column:
    """``base`` to the exponents in a column (0 to 2^32 - 1), modulo ``prime``."""
    out = F.lit(1).cast("long")
    for shift in range(0, 32, DIGIT_BITS):
        step = pow(base, 1 << shift, prime)
        table = F.lit([pow(step, i, prime) for i in range(1 << DIGIT_BITS)]).cast("array<bigint>")
        digit = F.shiftright(exponent, shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
        out = out * F.get(table, digit) % prime
    return out
