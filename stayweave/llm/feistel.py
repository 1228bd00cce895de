"""Format-preserving encryption of integer ranges and fixed-format strings using keyed permutations.

Implements an unbalanced Feistel network with cycle walking (Black and Rogaway, "Ciphers with arbitrary
finite domains", CT-RSA 2002). Unlike FF1 it is not certified, and no permutation of a small domain offers
much protection against an attacker who sees many plaintext-ciphertext pairs.
"""

import hmac
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import shake_256
from math import isqrt, prod

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Encrypts with ``key``, or decrypts if ``inverse`` is set. Each ``tweak`` gives an independent permutation."""

    key: bytes
    inverse: bool = False

    def __repr__(self) -> str:
        return f"Feistel(key hidden, inverse={self.inverse})"

    def number(self, value: int, size: int, tweak: str) -> int:
        """Map ``value`` through a keyed permutation of ``range(size)``."""
        left_size = isqrt(size - 1) + 1
        half_sizes = (left_size, -(-size // left_size))
        n_bytes = left_size.bit_length() // 8 + 16
        round_key = hmac.digest(self.key, f"{tweak}:{size:x}".encode(), "sha256")
        rounds = range(_ROUNDS)[:: -1 if self.inverse else 1]
        while True:
            halves = list(divmod(value, half_sizes[1]))
            for round_index in rounds:
                side = round_index % 2
                seed = (
                    round_key
                    + bytes([round_index])
                    + halves[1 - side].to_bytes(n_bytes)
                )
                shift = int.from_bytes(shake_256(seed).digest(n_bytes))
                halves[side] = (
                    halves[side] + (-shift if self.inverse else shift)
                ) % half_sizes[side]
            if (value := halves[0] * half_sizes[1] + halves[1]) < size:
                return value

    def digits(
        self, digits: Sequence[int], radixes: Sequence[int], tweak: str
    ) -> list[int]:
        """Encrypt or decrypt a mixed-radix number, given one radix per digit."""
        value = 0
        for digit, radix in zip(digits, radixes):
            value = value * radix + digit
        value = self.number(value, prod(radixes), tweak)
        output_digits = []
        for radix in reversed(radixes):
            value, digit = divmod(value, radix)
            output_digits.append(digit)
        return output_digits[::-1]

    def text(self, text: str, alphabets: Sequence[str], tweak: str) -> str:
        """Encrypt or decrypt ``text``, keeping each character in its alphabet. Other characters are unchanged."""
        slots = [
            (position, alphabet)
            for position, char in enumerate(text)
            for alphabet in alphabets
            if char in alphabet
        ]
        digits = [alphabet.index(text[position]) for position, alphabet in slots]
        output_chars = list(text)
        for (position, alphabet), digit in zip(
            slots, self.digits(digits, [len(a) for _, a in slots], tweak)
        ):
            output_chars[position] = alphabet[digit]
        return "".join(output_chars)
