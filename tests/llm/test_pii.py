"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pytest

from firmbook.llm import queries
from firmbook.llm.pii import fit_pii_model, detect_pii_spans, redact_pii
from firmbook.llm.pii_examples import generate_synthetic_examples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    stored,
    with_edge_case_rows,
)
from tests.support import get_final_plan, records, collect_sorted_tuples


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits(value)[::-1])
    )
    return 12 <= len(digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def span_tuples(spans):
    return [(span["kind"], span["start"], span["stop"]) for span in spans]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


def test_spans_marked_certain_match_reference_rules(spark, model):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "4111 1111 1111 1111",
        "1.2.3.4",
        "+1 (555) 555-0100",
        "000255",
        "256",
    ]
    parts += [*"_.@-+ 0😀\n", "9" * 25]
    rows = with_edge_case_rows(["".join(rng.choices(parts, k=12)) for _ in range(400)])
    detected = collect_sorted_tuples(
        documents(spark, rows).select("doc_id", detect_pii_spans(model).alias("found"))
    )
    certain_spans = [
        (doc_id, span_tuples(span for span in spans if span["certain"]))
        for doc_id, spans in detected
    ]
    assert sort_rows(certain_spans) == sort_rows(
        (doc_id, reference_pii_spans(text)) for doc_id, text in rows
    )


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, per_family=30, seed=1)
    rows = records(examples.withColumn("found", detect_pii_spans(model)))
    expected, detected = (
        {(row["text"], span) for row in rows for span in span_tuples(row[column])}
        for column in ("spans", "found")
    )
    assert len(expected & detected) > 0.95 * max(len(expected), len(detected))


def test_redaction_uses_context_and_preserves_non_pii_text(spark, model):
    hex_digest = hashlib.sha1(b"made up").hexdigest()
    cases = {
        "é😀 write to ann@mail.example, or 10.0.0.1": "é😀 write to [EMAIL], or [IP]",
        f'so token = "{hex_digest}" ok': 'so token = "[SECRET]" ok',
        "4111111111111111 5500005555555559 end": "[CARD] [CARD] end",
        f'Natasha: myToken = "{hex_digest}"': 'Natasha: myToken = "[SECRET]"',
        "+1 (202) 555-0143 192.168.100.200": "[PHONE] [IP]",
        "please call 202-555-0143 now": "please call [PHONE] now",
        "+1 (202) 555-0143﻿!": "[PHONE]﻿!",
        "1.2.3.4@mail.example": "[EMAIL]",
        "x@y.example " * 20_000: "[EMAIL] " * 20_000,
    }
    non_pii_texts = [
        f"see commit {hex_digest}",
        "order 202-555-0143",
        "no 4111111111111112 in 2024",
    ]
    non_pii_texts += [
        "a" * 300_000 + " 1",
        "1 " * 100_000,
        "version 3.",
        *EDGE_CASE_TEXTS,
    ]
    cases |= {text: text for text in non_pii_texts}
    docs = documents(spark, enumerate(cases))
    result = sorted(docs.select("doc_id", redact_pii(model).alias("text")).collect())
    assert [row.text for row in result] == list(cases.values())


def test_empty_input_returns_no_rows(spark, model):
    assert (
        collect_sorted_tuples(
            documents(spark, []).select(detect_pii_spans(model).alias("found"))
        )
        == []
    )


def test_sample_summary_matches_reference_without_python_udfs_or_shuffle(
    spark, small_dir
):
    result = queries.personal_data(spark, small_dir)
    rows_by_id = {row["doc_id"]: row for row in records(result)}
    for doc_id, text in stored(small_dir, "documents", "doc_id", "text"):
        spans, row = reference_pii_spans(text), rows_by_id[doc_id]
        span_strings = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in REFERENCE_PII_RULES
        )
        assert set(span_strings) <= set(row["spans"].split(","))
    assert not re.search("Python|Arrow|Exchange", get_final_plan(result))
