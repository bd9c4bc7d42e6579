"""Task-level helpers for the trigram model: serialise n-grams, build and query shard tries.

Probabilities are smoothed with Dirichlet priors (MacKay and Peto 1995). For a word w after u, v:

    P(w | v)    = (c(v, w) + m(v) P(w)) / (c(v) + m(v))
    P(w | u, v) = (c(u, v, w) + m P(w | v)) / (c(u, v) + m)

The back-off weight of a context, m / (c + m), is multiplied into the score of the context's last
token and divided out of the next token's score (Heafield et al. 2012). This preserves the document
probability and lets each token be scored from data keyed by its last two words. N-grams are sharded
by those two words, and each shard's trie is traversed in reverse word order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from tallyhouse.llm.batches import release_memory, run_ids, run_starts
from tallyhouse.llm.elias_fano import Trie
from tallyhouse.llm.vocabulary import Unigrams

# Log10 scores are stored as multiples of this step, so the error per token is at most half a step.
QUANTISATION_STEP = 2**-7

# Number of decompressed n-grams a task buffers before processing them.
CHUNK = 2**19


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet prior strengths, as pseudo-counts given to the lower-order model.

    A two-word context uses ``trigram``. A one-word context uses ``bigram`` times the square root of
    its count, because frequent words have more distinct successors.
    """

    bigram: float = 50.0
    trigram: float = 10.0


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress 32-bit columns one byte plane at a time, so small integers compress well."""
    table = np.array(columns, "<i4", order="C")
    planes = table.view(np.uint8).reshape(len(table), -1, 4).transpose(0, 2, 1)
    stream = zstandard.ZstdCompressor(1).compressobj(table.nbytes)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column in planes
        for plane in column
    ]
    return b"".join(blocks) + stream.flush()


def unpack(packed: bytes, columns: int) -> np.ndarray:
    """Decompress the columns serialised by ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        columns, 4, -1
    )
    return np.stack([planes[:, byte] for byte in range(4)], axis=-1).view("<i4")[..., 0]


def split_int64(values: np.ndarray) -> np.ndarray:
    """Split 64-bit integers into their high and low 32 bits for packing."""
    return np.array([values >> 32, values]).astype(np.int32)


def combine_int64(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Reassemble the 64-bit integers split by ``split_int64``."""
    return high.astype(np.int64) << 32 | low.view(np.uint32)


def trigrams(tokens: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
    """Return a 3 x N array of tokens and their two predecessors, left-padded with end tokens."""
    previous = np.roll(tokens, 1)
    second_previous = np.roll(previous, 1)
    second_previous[doc_offsets] = previous[doc_offsets]
    return np.array([tokens, previous, second_previous])


def group_by_shard(
    grams: np.ndarray, shards: int, span: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (first shard, ascending n-gram indices) for each non-empty range of ``span`` shards."""
    keys = grams[0].astype(np.uint64) << 32 | grams[1].astype(np.uint64)
    # Fibonacci hashing: the multiplier is 2^64 divided by the golden ratio.
    shard_ids = ((keys * 0x9E3779B97F4A7C15 >> 32) * shards >> 32).astype(
        np.min_scalar_type(shards)
    )
    shard_ids -= shard_ids % span
    order = np.argsort(shard_ids, kind="stable")
    starts = run_starts(shard_ids[order])
    return zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:]))


def tally(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort trigrams and sum the counts of duplicates."""
    keys = grams[0].astype(np.int64) << 32 | grams[1]
    order = np.argsort(keys)
    keys = np.cumsum(np.diff(keys[order], prepend=-1) > 0) << 32 | grams[2][order]
    order = order[np.argsort(keys)]
    grams = grams.take(order, axis=1)
    starts = run_starts(*grams)
    return grams.take(starts, axis=1), np.add.reduceat(
        counts[order], starts, dtype=np.int64
    )


def deal_tally(
    grams: np.ndarray, counts: np.ndarray, shards: int, span: int
) -> list[dict]:
    """Partition trigram counts into one serialised row per shard range."""
    grams_with_counts = np.vstack([grams, *split_int64(counts)])
    return [
        {"shard": shard, "tally": pack(grams_with_counts.take(indices, axis=1))}
        for shard, indices in group_by_shard(grams, shards, span)
    ]


def open_tally(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise a ``deal_tally`` row into trigrams and counts."""
    columns = unpack(row["tally"], 5)
    return columns[:3], combine_int64(*columns[3:])


def deal_questions(
    grams: np.ndarray, owners: np.ndarray, shards: int, span: int
) -> list[dict]:
    """Partition query trigrams into one serialised row per shard range, with per-document counts.

    Trigrams must be in document order. ``owners`` has three rows that identify the documents and a
    fourth with each document's trigram count.
    """
    doc_indices = np.repeat(np.arange(owners.shape[1], dtype=np.int32), owners[3])
    rows = []
    for shard, indices in group_by_shard(grams, shards, span):
        starts = run_starts(shard_docs := doc_indices[indices])
        packed = pack(
            [*owners[:3, shard_docs[starts]], np.diff(starts, append=len(indices))]
        )
        rows.append(
            {
                "shard": shard,
                "grams": pack(grams.take(indices, axis=1)),
                "owners": packed,
            }
        )
    return rows


def open_questions(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise a ``deal_questions`` row into query trigrams and their ``owners`` array."""
    return unpack(row["grams"], 3), unpack(row["owners"], 4)


def _concat_and_clear(buffer: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate buffered array pairs into one pair, then clear the buffer to free memory."""
    concatenated = tuple(map(np.hstack, zip(*buffer)))
    buffer.clear()
    release_memory()
    return concatenated


def iter_chunks(
    decoded_rows: Iterable[tuple],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Concatenate deserialised count or query rows into chunks of about ``CHUNK`` trigrams."""
    buffer, size = [], 0
    for arrays in decoded_rows:
        buffer.append(arrays)
        size += arrays[0].shape[1]
        if size >= CHUNK:
            yield _concat_and_clear(buffer)
            size = 0
    if buffer:
        yield _concat_and_clear(buffer)


def merge_trigram_counts(rows: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts, using memory proportional to the number of distinct trigrams."""
    buffer, num_pending = [], 0
    for grams, counts in iter_chunks(map(open_tally, rows)):
        buffer.append((grams, counts))
        num_pending += len(counts)
        if num_pending > max(4 * CHUNK, len(buffer[0][1])):
            buffer = [tally(*_concat_and_clear(buffer))]
            num_pending = 0
    return tally(*_concat_and_clear(buffer))


def _quantise_log_prob(probability: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probability) / QUANTISATION_STEP).astype(np.int32)


def _unigram_probs_and_backoffs(
    ids: np.ndarray, unigrams: Unigrams, smoothing: Smoothing
) -> tuple:
    """Return each word's unigram probability and its back-off weight as a context."""
    counts = unigrams.count(ids)
    return unigrams.probability(counts), smoothing.bigram / (
        np.sqrt(counts) + smoothing.bigram
    )


def build_trie_levels(
    grams: np.ndarray,
    counts: np.ndarray,
    unigrams: Unigrams,
    end: int,
    smoothing: Smoothing,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Build each trie level's (parent, word, score) arrays from a shard's merged trigram counts."""
    bigram_starts = run_starts(grams[0], grams[1])
    last, previous = grams[:2].take(bigram_starts, axis=1)
    starts = run_starts(last)
    word_idx = run_ids(starts, len(bigram_starts))
    bigram_idx = run_ids(bigram_starts, len(counts))
    unigram_probs, backoffs = _unigram_probs_and_backoffs(
        last[starts], unigrams, smoothing
    )

    def smooth_bigrams(
        bigram_counts: np.ndarray, context_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bigram probabilities, and back-off weights divided by the one already applied."""
        prior = smoothing.bigram * np.sqrt(context_counts)
        weights = backoffs[word_idx] * (context_counts / prior + 1)
        # The only context of a document's first word is the end token, whose weight it shares.
        weights /= 1 + bigram_counts / smoothing.trigram * (last != end)
        return (bigram_counts + prior * unigram_probs[word_idx]) / (
            context_counts + prior
        ), weights

    bigram_probs, weights = smooth_bigrams(
        np.add.reduceat(counts, bigram_starts), unigrams.count(previous)
    )
    has_context = grams[1] != end
    bigram_idx = bigram_idx[has_context]
    trigram_scores = bigram_probs[bigram_idx] + counts[has_context] / smoothing.trigram
    return [
        (
            np.zeros(len(starts), np.int32),
            last[starts],
            _quantise_log_prob(unigram_probs * backoffs),
        ),
        (word_idx, previous, _quantise_log_prob(bigram_probs * weights)),
        (
            bigram_idx,
            grams[2][has_context],
            _quantise_log_prob(trigram_scores * weights[bigram_idx]),
        ),
    ]


def score_tokens(
    trie: Trie | None, grams: np.ndarray, unigrams: Unigrams, smoothing: Smoothing
) -> np.ndarray:
    """Return each token's quantised log score. A shard with no training data has no trie."""
    unigram_scores = _quantise_log_prob(
        np.multiply(*_unigram_probs_and_backoffs(grams[0], unigrams, smoothing))
    )
    return trie.longest_match(grams, unigram_scores) if trie else unigram_scores
