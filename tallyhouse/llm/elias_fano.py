"""An Elias-Fano encoded n-gram trie (Pibiri and Venturini 2017), read zero-copy from a buffer.

Each level stores the children of the previous level's nodes in order. Its pointers (the offset of
each parent's first child) are already monotonic. Its word IDs are made monotonic by adding the
previous parent's last value, so a lookup is a successor search relative to the context's base. Both
sequences take two bits per entry plus the logarithm of their mean gap. All lookups are vectorized.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

Sections = Iterator[np.ndarray]

# Lookup table for the position of the n-th set bit of each byte.
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_NTH_BIT = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable")


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padding by at least one word so reads past the end are safe."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 + -len(packed) % 8)).view("<i8")


def _select(
    words: np.ndarray, prefix_counts: np.ndarray, rank: np.ndarray
) -> np.ndarray:
    """Return the position of each ``rank``-th set bit, given the set-bit count before each word."""
    word_idx = np.searchsorted(prefix_counts, rank, "right") - 1
    bits = words[word_idx]
    rank = (rank - prefix_counts[word_idx]).astype(np.uint8)
    bit_offset = np.zeros(len(word_idx), np.uint8)
    for width in (32, 16, 8):
        lower_count = np.bitwise_count(bits & (2**width - 1))
        in_upper_half = (rank >= lower_count).view(np.uint8)
        rank -= in_upper_half * lower_count
        bits >>= in_upper_half * width
        bit_offset += in_upper_half * width
    return word_idx * 64 + bit_offset + _NTH_BIT[bits.astype(np.uint8), rank]


class PackedIntArray:
    """Fixed-width bit-packed integers, stored as offsets from their minimum."""

    @staticmethod
    def encode(values: np.ndarray) -> Sections:
        min_value = int(values.min()) if len(values) else 0
        offsets = (values - min_value).astype("<i8")
        width = int(offsets.max(initial=0)).bit_length()
        yield np.array([min_value, width])
        yield _pack_bits(
            np.unpackbits(offsets.view(np.uint8).reshape(-1, 8), 1, width, "little")
        )

    def __init__(self, sections: Sections):
        self._least, self._width = next(sections).tolist()
        words = next(sections)
        # Overlapping 64-bit windows, one starting at each byte offset.
        self._windows = np.ndarray(words.nbytes - 7, "<i8", words, strides=(1,))

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        bit_pos = index * self._width
        return (
            self._windows[bit_pos >> 3] >> (bit_pos & 7) & (2**self._width - 1)
        ) + self._least


class EliasFano:
    """A non-decreasing sequence stored as packed low bits and unary-coded high bits."""

    @staticmethod
    def encode(values: np.ndarray) -> Sections:
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        unary = np.zeros((values[-1] >> width) + len(values) + 1, bool)
        unary[(values >> width) + np.arange(len(values))] = True
        yield np.array([width, values[-1]])
        yield _pack_bits(unary)
        yield from PackedIntArray.encode(values & (2**width - 1))

    def __init__(self, sections: Sections):
        self._width, self._last = next(sections).tolist()
        self._unary = next(sections).view("<u8")
        self._low = PackedIntArray(sections)
        popcounts = np.bitwise_count(self._unary).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self._zeros_before = 64 * np.arange(len(popcounts)) - self._ones_before

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        high = _select(self._unary, self._ones_before, index) - index
        return high << self._width | self._low[index]

    def _bucket_end(self, high: np.ndarray) -> np.ndarray:
        """Count the values whose high bits are at most ``high``."""
        return _select(~self._unary, self._zeros_before, high) - high

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        targets = np.minimum(targets, self._last + 1)
        high = targets >> self._width
        low = targets & (2**self._width - 1)
        lower = np.where(high > 0, self._bucket_end(np.maximum(high - 1, 0)), 0)
        bucket_end = self._bucket_end(high)
        upper = bucket_end.copy()
        active = np.flatnonzero(lower < bucket_end)
        while len(active):
            left, right = lower[active], upper[active]
            middle = (left + right) >> 1
            is_below = self._low[middle] < low[active]
            lower[active] = left = np.where(is_below, middle + 1, left)
            upper[active] = right = np.where(is_below, right, middle)
            active = active[left < right]
        return lower, (lower < bucket_end) & (self._low[lower] == low)


class TrieLevel:
    """The trie nodes at one depth. Each has a parent, a word ID and an integer in ``values``."""

    @staticmethod
    def encode(
        num_parents: int, parents: np.ndarray, words: np.ndarray, values: np.ndarray
    ) -> Sections:
        """Encode nodes sorted by parent and word, with parent indices below ``num_parents``."""
        pointers = np.append(0, np.cumsum(np.bincount(parents, minlength=num_parents)))
        is_first_child = np.diff(parents, prepend=-1) > 0
        gaps = np.where(is_first_child, words + 1, np.diff(words, prepend=0))
        yield from EliasFano.encode(pointers)
        yield from EliasFano.encode(np.append(0, np.cumsum(gaps, dtype=np.int64)))
        yield from PackedIntArray.encode(values)

    def __init__(self, sections: Sections):
        self._pointers = EliasFano(sections)
        self._words = EliasFano(sections)
        self.values = PackedIntArray(sections)

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the node index for each (parent, word) pair, or -1 if it is not found."""
        contexts, context_idx = np.unique(parents, return_inverse=True)
        bases = self._words[self._pointers[contexts]]
        ends = self._pointers[contexts + 1]
        positions, is_match = self._words.successor(bases[context_idx] + words + 1)
        return np.where(is_match & (positions <= ends[context_idx]), positions - 1, -1)


class Trie:
    """A trie whose levels are views into a single buffer, such as a memory-mapped file."""

    @staticmethod
    def encode(levels: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> bytes:
        """Serialize a trie from the parents, words and values of each level's nodes."""
        sections = [np.array([len(levels)])]
        num_parents = 1
        for parents, words, values in levels:
            sections += TrieLevel.encode(num_parents, parents, words, values)
            num_parents = len(words)
        sizes = [len(sections), *map(len, sections)]
        return np.concatenate([sizes, *sections], dtype="<i8").tobytes()

    def __init__(self, image):
        words = np.frombuffer(image, "<i8")
        sizes, body = np.split(words[1:], words[:1])
        sections = iter(np.split(body, np.cumsum(sizes)))
        self._levels = [TrieLevel(sections) for _ in range(next(sections)[0])]

    def longest_match(
        self, paths: Sequence[np.ndarray], fallback: np.ndarray
    ) -> np.ndarray:
        """Return the value of each path's longest matching prefix, or its fallback if none matches.

        Word IDs must be below 2^32.
        """
        result = fallback.copy()
        active = np.arange(len(fallback))
        nodes = np.zeros(len(active), np.int64)
        for level, words in zip(self._levels, paths):
            edges, edge_idx = np.unique(
                nodes << 32 | words[active], return_inverse=True
            )
            nodes = level.find(edges >> 32, edges & (2**32 - 1))[edge_idx]
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            result[active] = level.values[nodes]
        return result
