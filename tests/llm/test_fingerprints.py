"""Tests for Order MinHash against a naive reference that re-sorts the k-mers per component."""

import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform

from tallyhouse.llm.fingerprints import (
    signature_to_hex,
    signature_similarity,
    order_minhash,
)
from tallyhouse.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    generate_text,
    uses_python_udf,
    create_documents_with_ids,
)
from tests.support import collect_sorted_rows


def chained_xxhash64(*values: bytes) -> int:
    """Reproduce Spark's multi-column xxhash64, where each value's hash seeds the next."""
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return digest


def reference_fingerprint_tuples(
    text: str | None, k: int, picks: int, components: int
) -> list[list[int]]:
    word_hashes = [
        struct.pack("<Q", chained_xxhash64(word))
        for word in (text or "").encode().split()
    ]
    tokens = [bytes(8)] * (k - 1) + word_hashes + [bytes(8)] * max(k - 1, 1)
    occurrences, kmer_hashes = Counter(), []
    for pos in range(len(tokens) - k + 1):
        kmer = chained_xxhash64(*tokens[pos : pos + k]) >> 32
        hash_inputs = (
            struct.pack("<i", 42),
            struct.pack("<q", kmer),
            struct.pack("<i", occurrences[kmer]),
        )
        kmer_hashes.append((pos + 1, chained_xxhash64(*hash_inputs) >> 32))
        occurrences[kmer] += 1
    bin_width, tuples = (2**32 - 1) // components, []
    for component in range(components):
        ranked = sorted(
            (
                (0, value, pos)
                if value // bin_width == component
                else (
                    1,
                    chained_xxhash64(
                        struct.pack("<i", component), struct.pack("<q", value)
                    )
                    >> 32,
                    pos,
                )
            )
            for pos, value in kmer_hashes
        )
        tuples.append(
            [
                value
                for _, value, _ in sorted(ranked[:picks], key=lambda entry: entry[2])
            ]
        )
    return tuples


@pytest.mark.parametrize("k, picks", [(5, 2), (1, 3)])
def test_signatures_match_reference_implementation(spark, k, picks):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(300, 1),
        generate_text(300, 2, vocabulary=4),
        "x y " * 40,
    ]
    rows = [(text, reference_fingerprint_tuples(text, k, picks, 16)) for text in texts]
    df = create_small_dataframe(spark, rows, "text string, tuples array<array<bigint>>")
    reference_signature = transform("tuples", lambda kmer_hashes: F.hash(kmer_hashes))
    comparison_df = df.select(order_minhash("text", k, picks, 16), reference_signature)
    for signature, expected in comparison_df.collect():
        assert signature == expected


def compute_similarities(
    spark, text: str, other_texts: list[str], **kwargs
) -> list[float]:
    similarity = signature_similarity(
        order_minhash(lit(text), **kwargs), order_minhash("text", **kwargs)
    )
    return [
        value
        for _, value in collect_sorted_rows(
            documents(spark, other_texts).select("doc_id", similarity)
        )
    ]


def test_similarity_decreases_with_more_edits(spark):
    words = generate_text(2_000, 3).split()
    edited_texts = [
        " ".join(
            "changed" if pos % interval == 0 else word
            for pos, word in enumerate(words, 1)
        )
        for interval in (5_000, 100, 20, 2)
    ]
    unedited, few_edits, many_edits, rewritten = compute_similarities(
        spark, " ".join(words), edited_texts, components=256
    )
    assert 1 == unedited > few_edits > 0.7 > many_edits > 0.2 > rewritten == 0


def test_similarity_is_sensitive_to_kmer_order_and_repetition(spark):
    first = generate_text(1_000, 4)
    second = generate_text(1_000, 5)
    text = f"{first} {second}"
    swapped = f"{second} {first}"
    assert compute_similarities(spark, text, [swapped], picks=1)[0] > 0.95
    assert (
        max(
            compute_similarities(
                spark, text, [swapped, f"{text} {text}"], components=256
            )
        )
        < 0.6
    )


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(100_000, 6)
    assert (
        0.1
        < compute_similarities(spark, prefix, [f"{prefix} {generate_text(50_000, 7)}"])[
            0
        ]
        < 0.8
    )


def test_handles_edge_case_inputs(spark, capsys):
    df = with_conflicting_columns(
        create_documents_with_ids(spark, [(1, None), (1, None), (None, ""), (2, " \n")])
    )
    signatures_df = df.select(signature_to_hex(order_minhash("text")))
    (signature,) = {hex_digest for (hex_digest,) in signatures_df.collect()}
    assert len(signature) == 512 and set(signature) <= set("0123456789abcdef")
    assert documents(spark, []).select(order_minhash("text")).collect() == []
    assert not uses_python_udf(signatures_df, capsys)
