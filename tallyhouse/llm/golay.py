"""Fuzzy hashing with the perfect binary Golay code (Berkovich and El-Qawasmeh 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, each identified by
a 12-bit index. Decoding a word and its one-bit neighbours gives one index, or six if the word is on
the boundary of its Hamming sphere. Two words within distance 2 share a neighbour, and therefore
share an index.
"""

from __future__ import annotations

from functools import cache, reduce
from itertools import combinations
from operator import add, xor

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, shiftleft, shiftright, transform

from tallyhouse.llm.expressions import collection_literal

WORD_BITS = 23
CHECK_BITS = 11

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def _polynomial_remainder(word: int) -> int:
    while word.bit_length() > CHECK_BITS:
        word ^= GENERATOR << (word.bit_length() - CHECK_BITS - 1)
    return word


# A word's syndrome is the XOR of the syndromes of its set bits. Codewords have a zero syndrome.
_BIT_SYNDROMES = [_polynomial_remainder(1 << bit) for bit in range(WORD_BITS)]


@cache
def _build_correction_table() -> list[list[int]]:
    """Map each syndrome to the index XOR masks of codewords within distance 4, nearest first."""
    table: list[list[int]] = [[] for _ in range(2**CHECK_BITS)]
    for weight in range(5):
        for error_bits in combinations(range(WORD_BITS), weight):
            syndrome = reduce(xor, (_BIT_SYNDROMES[bit] for bit in error_bits), 0)
            table[syndrome].append(sum(1 << bit for bit in error_bits) >> CHECK_BITS)
    return table


def _syndrome(word: Column) -> Column:
    def compute_parity(check_bit: int) -> Column:
        mask = sum(
            (syndrome >> check_bit & 1) << bit
            for bit, syndrome in enumerate(_BIT_SYNDROMES)
        )
        return shiftleft(bit_count(word.bitwiseAND(mask)) % 2, check_bit)

    return reduce(add, map(compute_parity, range(CHECK_BITS)))


def nearby_codewords(word: Column) -> Column:
    """Return a 23-bit word's codeword index, then any others its one-bit neighbours decode to."""
    masks = collection_literal(_build_correction_table(), "array<array<bigint>>")[
        _syndrome(word)
    ]
    return transform(masks, lambda mask: shiftright(word, CHECK_BITS).bitwiseXOR(mask))
