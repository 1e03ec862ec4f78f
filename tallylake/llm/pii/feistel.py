"""A keyed permutation of ``range(size)`` for any size.

Uses a Feistel network over two unequal moduli with cycle walking, based on Black and Rogaway, "Ciphers with
arbitrary finite domains" (2002). It is intended for pseudonymization and is not a certified cipher mode.
"""

import hashlib
import hmac
from collections.abc import Sequence
from dataclasses import dataclass, field
from math import isqrt, prod

ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """A family of permutations derived from ``key``, one per ``size`` and ``tweak``. Set ``inverse`` to invert them."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(self, value: int, size: int, tweak: str) -> int:
        """Return the successor of ``value`` in a key-derived cyclic order, so that no value maps to itself."""
        domain_key = hmac.digest(self.key, f"{tweak}/{size:x}".encode(), "sha256")
        cycle_index = _cycle_walk(domain_key, value, size, direction=1)
        return _cycle_walk(
            domain_key,
            (cycle_index + (-1 if self.inverse else 1)) % size,
            size,
            direction=-1,
        )

    def digits(
        self, digits: Sequence[int], radices: Sequence[int], tweak: str
    ) -> list[int]:
        """Permute a mixed-radix number as a whole, so that each output digit depends on all input digits."""
        value = 0
        for digit, radix in zip(digits, radices, strict=True):
            value = value * radix + digit
        value = self.number(value, prod(radices), tweak)
        permuted = []
        for radix in reversed(radices):
            value, digit = divmod(value, radix)
            permuted.append(digit)
        return permuted[::-1]


def _cycle_walk(key: bytes, value: int, size: int, direction: int) -> int:
    """Apply the Feistel network, whose domain is slightly larger than ``size``, until the result is below ``size``."""
    right_modulus = isqrt(size) + 1
    moduli = (-(-size // right_modulus), right_modulus)
    digest_size = right_modulus.bit_length() // 8 + 16
    while True:
        halves = list(divmod(value, right_modulus))
        for round_index in range(ROUNDS)[::direction]:
            half_index = round_index % 2
            digest = hashlib.shake_256(
                b"%b/%d/%x" % (key, round_index, halves[1 - half_index])
            ).digest(digest_size)
            halves[half_index] = (
                halves[half_index] + direction * int.from_bytes(digest)
            ) % moduli[half_index]
        value = halves[0] * right_modulus + halves[1]
        if value < size:
            return value
