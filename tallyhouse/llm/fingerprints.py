"""Order MinHash: document signatures sensitive to edits and reordering (Marçais et al. 2019).

A text is represented as a sequence of word k-mers, each tagged with its occurrence number. Every
signature component selects the smallest few under its own random ordering, restores their text
order and hashes that tuple. Two texts match on a component only if they share those k-mers with the
same multiplicity and order, so similarity decreases as edit distance grows.

The hash range is split into one bin per component (Li, Owen and Zhang 2012). A component ranks the
k-mers in its own bin first, then all others by a component-specific hash. Each text is therefore
sorted once, and only short texts with underfilled bins are rescanned per component.
The computation is a single column expression, so there is no shuffle and no risk of key skew.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_repeat,
    array_size,
    concat,
    get,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.expressions import bind, count_below, words

# Each k-mer is packed into a non-negative long: a 32-bit hash, then its position in the low bits.
POSITION_BITS = 31


def _pack_entry(hash_value: Column, position: Column) -> Column:
    return shiftleft(shiftrightunsigned(hash_value, 32), POSITION_BITS).bitwiseOR(
        position
    )


def _entry_hash(entry: Column) -> Column:
    return shiftright(entry, POSITION_BITS)


def _entry_position(entry: Column) -> Column:
    return entry.bitwiseAND(2**POSITION_BITS - 1)


def _sorted_kmers(text: Column | str, k: int) -> Column:
    """Pad the text at both ends and return its packed k-mers, sorted by hash and then position."""
    left_pad, right_pad = (
        array_repeat(lit(0).cast("long"), n) for n in (k - 1, max(k - 1, 1))
    )
    padded = concat(
        left_pad, transform(words(text), lambda word: xxhash64(word)), right_pad
    )

    def build_kmers(tokens: Column) -> Column:
        starts = sequence(lit(1), size(tokens) - k + 1)
        return transform(
            starts, lambda pos: _pack_entry(xxhash64(F.slice(tokens, pos, k)), pos)
        )

    return sort_array(bind(padded, build_kmers))


def _hash_kmer_occurrences(kmers: Column, seed: int) -> Column:
    """Hash each k-mer together with its occurrence number, and sort by that hash."""

    def rehash(entry: Column, index: Column) -> Column:
        is_repeat = _entry_hash(get(kmers, index - 1)) == _entry_hash(entry)
        first_index = count_below(kmers, entry - _entry_position(entry))
        occurrence = when(is_repeat, index - first_index).otherwise(0)
        return _pack_entry(
            xxhash64(lit(seed), _entry_hash(entry), occurrence), _entry_position(entry)
        )

    return sort_array(transform(kmers, rehash))


def _select_min_kmers(
    kmers: Column, component: Column, bin_width: int, picks: int
) -> Column:
    """Select the first ``picks`` of the sorted k-mers under one component's ordering."""
    bin_start = component * bin_width
    in_bin = F.filter(
        F.slice(kmers, count_below(kmers, bin_start) + 1, picks),
        lambda e: e - bin_start < bin_width,
    )

    def fill_from_other_bins(selected: Column) -> Column:
        candidates = transform(
            F.filter(kmers, lambda entry: ~array_contains(selected, entry)),
            lambda entry: _pack_entry(
                xxhash64(component, _entry_hash(entry)), _entry_position(entry)
            ),
        )
        filled = F.slice(concat(selected, sort_array(candidates)), 1, picks)
        return when(size(selected) == picks, selected).otherwise(filled)

    return bind(in_bin, fill_from_other_bins)


def _tuple_hash(kmers: Column) -> Column:
    """Hash the given k-mers as a tuple ordered by text position."""
    by_position = transform(
        kmers, lambda e: shiftleft(_entry_position(e), 32) + _entry_hash(e)
    )
    return F.hash(transform(sort_array(by_position), lambda e: e.bitwiseAND(2**32 - 1)))


def order_minhash(
    text: Column | str, k: int = 5, picks: int = 2, components: int = 64, seed: int = 42
) -> Column:
    """Compute a text's Order MinHash signature as an array of ``components`` integers.

    Texts with the same words in the same order get the same signature. Hashing is case-sensitive
    but ignores whitespace differences. Null, empty and blank texts share one signature. Padding
    ensures that texts shorter than ``k`` words still have k-mers. Runs in O(n log n) for n words.

    Args:
        k: Words per k-mer.
        picks: K-mers per tuple. A value of 1 ignores order; higher values are more order-sensitive.
    """
    if min(k, picks, components) < 1:
        raise ValueError("k, picks and components must be at least 1.")
    bin_width = (2**32 - 1) // components << POSITION_BITS

    def build_signature(kmers: Column) -> Column:
        return transform(
            sequence(lit(0), lit(components - 1)),
            lambda component: _tuple_hash(
                _select_min_kmers(kmers, component, bin_width, picks)
            ),
        )

    return bind(
        bind(_sorted_kmers(text, k), lambda kmers: _hash_kmer_occurrences(kmers, seed)),
        build_signature,
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching components (0 to 1), or null if either signature is null."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return array_size(matches) / array_size(left)


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as a lowercase hex string with eight digits per component."""
    digits = transform(
        signature, lambda value: substring(lpad(F.hex(value), 16, "0"), 9, 8)
    )
    return lower(array_join(digits, ""))
