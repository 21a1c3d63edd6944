"""Test SentencePiece encoding and decoding against the sentencepiece library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from firmbook.llm import queries
from firmbook.llm.piece_codec import decode, encode
from firmbook.llm.piece_model import DEFAULT_MODEL_FILE, PieceModel
from tests.llm.samples import (
    documents,
    sort_rows,
    generate_text,
    stored,
    with_edge_case_rows,
)
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def expected_rows(processor, rows):
    return sort_rows(
        (doc_id, processor.encode(text or ""), "▁" not in (text or ""))
        for doc_id, text in rows
    )


def test_token_ids_match_library_when_words_exceed_broadcast_limit(
    spark, model_path, library
):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(n).replace("▁", " ") for n in range(259, len(library))
    ]
    texts = [
        "".join(rng.choices(pieces[:limit], k=40)) for limit in [300, 3000, None] * 60
    ]
    texts += [f"a{unit * n}b" for unit in (*" =.l-*", "an") for n in range(1, 50)]
    texts += [
        "a ▁ b",
        "<s> </s> <0x41>",
        "x" * 100_000,
        " " * 1000,
        generate_text(0, 30_000, 500),
    ]
    rows = with_edge_case_rows(texts)
    result = encode(
        documents(spark, rows), PieceModel(model_path), max_broadcast_bytes=40_000
    )
    assert collect_sorted_tuples(result) == expected_rows(library, rows)


def test_unigram_model_selects_most_probable_segmentation(spark, library, tmp_path):
    # The synthetic scores sum exactly in floating point, so rounding cannot affect the result.
    rng = random.Random(0)
    proto = ModelProto.FromString(library.serialized_model_proto())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces[259:]:
        piece.score = -rng.randrange(1000, 9000) / 512
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())
    rows = with_edge_case_rows(
        ["the internationalization of  unbelievable\nthings", generate_text(0, 50)]
    )
    result = encode(documents(spark, rows), PieceModel(str(path)))
    assert collect_sorted_tuples(result) == expected_rows(
        SentencePieceProcessor(model_file=str(path)), rows
    )


def test_decode_matches_library_and_handles_invalid_ids(spark, model_path, library):
    hello_ids = library.encode("  hello 😀\nworld")
    valid_inputs = [
        hello_ids,
        [1, *hello_ids, 2],
        [],
        [library.piece_to_id("<0x20>"), *hello_ids],
        [*hello_ids, 0],
    ]
    edge_cases = [
        (None, ""),
        ([None, -1, 10**6, *hello_ids], "  hello 😀\nworld"),
        ([258], "�"),
    ]
    cases = [(ids, library.decode(ids)) for ids in valid_inputs] + edge_cases
    df = make_df(spark, "token_ids array<int>, expected string", *cases)
    for decoded, expected in collect_sorted_tuples(
        df.select(decode(PieceModel(model_path)), "expected")
    ):
        assert decoded == expected


def test_rejects_model_with_normalization(library, tmp_path):
    proto = ModelProto.FromString(library.serialized_model_proto())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="supported"):
        PieceModel(str(tmp_path / "other.model"))


def test_empty_input_returns_no_rows(spark, model_path):
    assert (
        collect_sorted_tuples(encode(documents(spark, []), PieceModel(model_path)))
        == []
    )


def test_sample_encoding_matches_library(spark, tiny_dir, library):
    result = queries.sentencepiece_ids(spark, tiny_dir).drop("n_tokens")
    assert collect_sorted_tuples(result) == expected_rows(
        library, stored(tiny_dir, "documents", "doc_id", "text")
    )
