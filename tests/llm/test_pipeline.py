"""Test each corpus pipeline stage using the sample dataset and synthetic documents."""

import os

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from firmbook.llm.piece_model import DEFAULT_MODEL_FILE
from firmbook.storage.workspace import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, documents, stored
from tests.support import records

SCHEMA = "doc_id bigint, text string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    texts = dict(stored(small_dir, "documents", "doc_id", "text"))
    good_texts = [
        texts[doc_id]
        for doc_id, quality in stored(small_dir, "labels", "doc_id", "quality")
        if quality
    ]
    # Reversing the word order preserves text statistics but breaks up any benchmark passages.
    base_texts = [
        " ".join(text.split(" ")[::-1])
        for text in sorted(set(good_texts))
        if len(text) > 1500
    ]
    (passage,), *_ = stored(small_dir, "benchmark", "text")
    synthetic_texts = {
        1: base_texts[0],
        2: base_texts[1].replace(" ", "$$$ "),
        3: base_texts[0].replace(". ", ".\n", 1),
        4: f"{base_texts[2]} {passage}",
        # The email address is synthetic.
        5: f"{base_texts[3]} ann@mail.example",
        None: base_texts[4],
    }
    rows = [
        *synthetic_texts.items(),
        (1, base_texts[0]),
        *enumerate(EDGE_CASE_TEXTS, start=100),
    ]
    docs = documents(spark, [(doc_id, text, None) for doc_id, text in rows], SCHEMA)
    schema = docs.schema.simpleString()
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, small_dir), "test")
        assert docs.schema.simpleString() == schema
        ids_by_stage.append(
            [row["doc_id"] for row in records(docs) if row["doc_id"] in synthetic_texts]
        )
    assert [sorted(ids, key=str) for ids in ids_by_stage] == [
        [1, 1, 3, 4, 5, None],
        [1, 4, 5, None],
        [1, 5, None],
        [1, 5, None],
    ]

    cleaned = {row["doc_id"]: row for row in records(docs)}
    assert cleaned[5]["text"].endswith(" [EMAIL]")
    assert cleaned[5]["n_chars"] == len(cleaned[5]["text"])
    processor = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    encoded = records(corpus_pipeline.tokenize(spark, docs, small_dir))
    assert {row["doc_id"]: processor.decode(row["token_ids"]) for row in encoded} == {
        doc_id: row["text"] or "" for doc_id, row in cleaned.items()
    }


def test_empty_input_returns_no_rows(spark, tiny_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        sample = spark.read.parquet(f"{tiny_dir}/{table}.parquet")
        sample.limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "token_ids", "round_trip", "n_tokens"]
    assert result.isEmpty()
