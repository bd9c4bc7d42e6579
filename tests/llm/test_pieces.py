"""Test encoding and decoding against sentencepiece. Some inputs are deliberately malformed."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import batches, pieces, queries, recipe
from tallyhouse.llm.piece_model import PieceModel
from tallyhouse.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    generate_text,
    create_documents_with_ids,
)
from tests.support import collect_sorted_rows, run_sql

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    " " * 41,
    "\n",
    "\r\n",
    "▁",
    "\0",
    "�",
    "😀",
    "-" * 9,
    "<s>",
    "語",
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], recipe.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.read(path)


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def encoder(model):
    return pieces.Encoder(model)


def compute_reference_digests(processor, doc_id: int | None, text: str | None) -> tuple:
    token_ids = processor.encode(text or "")
    hash_inputs = (",".join(map(str, token_ids)), processor.decode(token_ids))
    return (
        doc_id,
        len(token_ids),
        *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
    )


def test_concatenated_pieces_match_sentencepiece_across_blocks(
    model, library, encoder, monkeypatch
):
    monkeypatch.setattr(batches, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(pieces, "MEMO_ENTRIES", 1_000)
    rng = random.Random(1)
    fragments = [
        piece.strip("▁") for piece in model.pieces
    ] + EDGE_CASE_FRAGMENTS * 1_500
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(5_000)]
    assert encoder(pa.array(texts).cast(pa.binary())).to_pylist() == library.encode(
        texts
    )


@settings(deadline=None, database=None, derandomize=True)
@given(raw=st.binary(max_size=30) | st.text().map(str.encode))
def test_encoding_arbitrary_bytes_matches_sentencepiece(library, encoder, raw):
    assert encoder(pa.array([raw])).to_pylist() == [library.encode(raw)]


def test_prefix_table_contains_last_token_of_each_prefix(library, encoder):
    word = "internationalisations"
    expected = [
        library.encode(word[:end], out_type=str)[-1] for end in range(1, len(word) + 1)
    ]
    assert encoder.prefix_table(f" {word}")[2:] == [
        token.replace("▁", " ") for token in expected
    ]


def test_decoding_matches_sentencepiece_and_returns_null_for_invalid_ids(
    spark, model, library
):
    rng = random.Random(2)
    special_ids = [0, 1, 2, 35, 259, 28_705, *(3 + b for b in "▁é".encode())]
    id_lists = [
        rng.choices([*special_ids, rng.randrange(32_000)], k=1 + n % 6)
        for n in range(3_000)
    ]
    edge_cases = [[], None, [None], [-1], [32_000]]
    ids_df = create_small_dataframe(
        spark, enumerate(id_lists + edge_cases), "n int, ids array<int>"
    )
    decoded = [
        text
        for _, text in collect_sorted_rows(
            ids_df.select("n", pieces.decode("ids", model))
        )
    ]
    assert decoded == [*library.decode(id_lists), "", None, None, None, None]


def test_encode_decode_round_trip(spark, model):
    round_trip_col = pieces.decode(pieces.encode("text", model), model)
    decoded_df = documents(spark, EDGE_CASE_TEXTS).select("doc_id", round_trip_col)
    assert [text for _, text in collect_sorted_rows(decoded_df)] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_handles_edge_case_inputs(spark, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000, 1), "ab" * 100_000, " " * 50_001]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    result_df = recipe.tokenize_documents(
        with_conflicting_columns(create_documents_with_ids(spark, rows))
    ).drop("ids")
    assert collect_sorted_rows(result_df) == [
        compute_reference_digests(library, *row) for row in rows
    ]
    assert recipe.tokenize_documents(documents(spark, [])).collect() == []


def test_rejects_non_bpe_models(path, tmp_path):
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(Path(path).read_bytes() + bytes([0x12, 2, 0x18, 1]))
    with pytest.raises(ValueError, match="BPE merges"):
        PieceModel.read(str(unigram_path))


def test_round_trip_matches_sentencepiece_on_supplied_documents(
    spark, supplied, library
):
    rows = run_sql(supplied, "SELECT doc_id, text FROM documents ORDER BY 1").fetchall()
    expected = [compute_reference_digests(library, *row) for row in rows]
    assert collect_sorted_rows(queries.piece_round_trip(spark, supplied)) == expected
