"""A keyed permutation of an integer range of any size, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with arbitrary finite domains" (2002). The construction follows the
paper; it is not a certified implementation of a standard such as FF1.
"""

from __future__ import annotations

import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation that differs per ``domain`` and size. Set ``inverse`` to invert it."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def of_number(self, number: int, size: int, domain: str) -> int:
        """Permute ``number`` within ``range(size)``."""
        modulus = math.isqrt(size - 1) + 1
        while True:
            number = self._of_square(number, modulus, f"{domain}/{size}")
            if number < size:
                return number

    def of_symbols(
        self, symbols: Sequence[str], alphabets: Sequence[str], domain: str
    ) -> str:
        """Permute a string as a mixed-radix number, keeping each symbol within its own alphabet."""
        number = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(symbol)
        number = self.of_number(number, math.prod(map(len, alphabets)), domain)
        permuted = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            permuted.append(alphabet[index])
        return "".join(reversed(permuted))

    def _of_square(self, number: int, modulus: int, tweak: str) -> int:
        def round_function(round_no: int, half: int) -> int:
            digest = hmac.digest(
                self.key, f"{tweak}/{round_no}/{half}".encode(), "sha256"
            )
            return int.from_bytes(digest, "big")

        left, right = divmod(number, modulus)
        if self.inverse:
            for round_no in reversed(range(_ROUNDS)):
                left, right = (right - round_function(round_no, left)) % modulus, left
        else:
            for round_no in range(_ROUNDS):
                left, right = right, (left + round_function(round_no, right)) % modulus
        return left * modulus + right
