"""Check jobs that read exported JSON Lines against plain Python. Malformed lines are synthetic."""

import json
import random

import pytest

from firmbook import Tables
from firmbook.documents.assembly import PARTNER_FIELDS
from firmbook.documents.cleaning import clean_lines
from firmbook.documents.queries import clean_json_lines, partners_from_json
from firmbook.plans.publish import HashState, apply_export_runs
from firmbook.plans.queries import upsert_hash_state
from firmbook.sources.json_lines import read_restored, restore_files
from firmbook.streaming.queries import stream_publish_documents
from tests.support import (
    duckdb_rows,
    get_file_mtimes,
    make_df,
    records,
    collect_sorted_tuples,
)

EXPECTED_CLEANED_LINES = {
    '{"cnpj":"1","a":"b c"}': '{"cnpj":"1","a":"b c"}',
    '{"json_output":{"cnpj":"1","z":1.50,"a":1e400}}': '{"cnpj":"1","z":1.50,"a":1e400}',
    '{"json_output":{"cnpj":"1"},"more":1}': '{"cnpj":"1"}',
    ' { "json_output" :\n{"cnpj":"1", "n": -0.10} }\r': '{"cnpj":"1","n":-0.10}',
    '{"cnpj":"1","a  b":[[" x\\ty "],null,true]}': '{"cnpj":"1","a  b":[["x y"],null,true]}',
    '{"cnpj":"1","a":"x y"}': '{"cnpj":"1","a":"x y"}',
    '{"cnpj":"1","a":"x "}': '{"cnpj":"1","a":"x"}',
    '{"cnpj":"1","a":"\\u00e9\\/\\ud83d\\ude42\\u0001\\""}': '{"cnpj":"1","a":"é/🙂\\u0001\\""}',
    '{"cnpj":"1","half":"\\ud83d"}': '{"cnpj":"1","half":"\\ud83d"}',
}

REJECTED_LINES = {
    "blank": ["", "  \t", "\n"],
    "invalid": [
        "[{}]",
        "1",
        '{"cnpj":"1"',
        "{} x",
        '{"a":NaN}',
        '{"cnpj":"\n"}',
        "[" * 99999,
    ],
    "no_key": ["{}", '{"cnpj":404}', '{"cnpj":""}', '{"cnpj":"1","json_output":null}'],
}


def normalize_whitespace(value):
    if isinstance(value, dict):
        return {name: normalize_whitespace(item) for name, item in value.items()}
    if isinstance(value, list):
        return [normalize_whitespace(item) for item in value]
    return " ".join(value.split()) if isinstance(value, str) else value


@pytest.fixture(scope="module")
def usable(small_dir):
    """Return the sample's valid lines in export order, with cleaned `document` and `json` fields."""
    valid_rows = []
    for row in duckdb_rows(
        small_dir, "FROM export_lines ORDER BY exported_at, line_id"
    ):
        try:
            parsed = json.loads(row["line"])
        except ValueError:
            continue
        document = parsed.get("json_output", parsed) if isinstance(parsed, dict) else {}
        if isinstance(document.get("cnpj"), str) and document["cnpj"]:
            cleaned = normalize_whitespace(document)
            text = json.dumps(cleaned, ensure_ascii=False, separators=(",", ":"))
            valid_rows.append(
                row | {"cnpj": document["cnpj"], "document": cleaned, "json": text}
            )
    return valid_rows


def test_cleans_edge_case_lines_after_file_round_trip(spark):
    expected = {
        line: ("ok", "1", text) for line, text in EXPECTED_CLEANED_LINES.items()
    }
    expected |= {text: ("ok", "1", text) for text in EXPECTED_CLEANED_LINES.values()}
    expected |= {
        line: (status, None, None)
        for status, lines in REJECTED_LINES.items()
        for line in lines
    }
    lines_by_id = {7**n % 1009 - 500: line for n, line in enumerate(expected)}
    log_df = make_df(spark, "line_id bigint, line string", *lines_by_id.items())
    restored_df = read_restored(*restore_files(log_df))
    assert {
        lines_by_id[row[0]]: row[1:] for row in clean_lines(restored_df).collect()
    } == expected


def run_clean_lines(spark, lines):
    indexed_df = make_df(spark, "n int, line string", *enumerate(lines))
    return [row[1:] for row in sorted(clean_lines(indexed_df).collect())]


def test_cleans_deeply_nested_json_regardless_of_whitespace(spark):
    compact_json = '{"cnpj":"1","a":' + '[{"b":' * 5000 + "0" + "}]" * 5000 + "}"
    lines = [compact_json, compact_json.replace(":", " : ")]
    assert run_clean_lines(spark, lines) == [("ok", "1", compact_json)] * 2


def test_only_lines_that_need_rewriting_are_processed_in_python(spark, monkeypatch):
    monkeypatch.setattr(
        "firmbook.documents.cleaning.rewrite", lambda _: ("rewritten", None, None)
    )
    document = '{"cnpj":"1","a":["x, \\"y\\" \\\\ é",-1.50e3,null]}'
    lines = [document, f'{{"json_output":{document}}}', " ", None, '{"cnpj": "1"}']
    assert [row[0] for row in run_clean_lines(spark, lines)] == [
        "ok",
        "ok",
        "blank",
        "blank",
        "rewritten",
    ]


def test_fuzzed_line_results_match_python_json_parser(spark):
    rng = random.Random(0)
    document = '{"cnpj":"1","a":[1.5,{"b":"c d"},[],true]}'
    lines = []
    for line in [document, f'{{"json_output":{document}}}'] * 1500:
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice(["", *'{}[],:"01- '])
                + line[offset + rng.randrange(2) :]
            )
        lines.append(line)

    def get_expected_result(line):
        try:
            parsed = json.loads(line)
        except ValueError:
            return "invalid", None
        payload = parsed.get("json_output", parsed)
        has_key = payload.get("cnpj") and isinstance(payload["cnpj"], str)
        return ("ok", normalize_whitespace(payload)) if has_key else ("no_key", None)

    actual = [
        (status, text and json.loads(text))
        for status, _, text in run_clean_lines(spark, lines)
    ]
    assert actual == list(map(get_expected_result, lines))


def test_cleaned_lines_match_python_reference(spark, small_dir, usable):
    actual = clean_json_lines(spark, small_dir).collect()
    assert len(actual) == len(duckdb_rows(small_dir, "FROM export_lines"))
    expected = sorted(
        (row["line_id"], "ok", row["cnpj"], row["json"]) for row in usable
    )
    assert sorted(row for row in actual if row.status == "ok") == expected


def test_partners_are_flattened_in_document_order(spark, small_dir, usable):
    expected = (
        (row["line_id"], position, row["cnpj"], row["document"].get("razao_social"))
        + tuple(map(partner.get, PARTNER_FIELDS))
        for row in usable
        for position, partner in enumerate(row["document"].get("QSA") or [], 1)
    )
    assert collect_sorted_tuples(partners_from_json(spark, small_dir)) == sorted(
        expected, key=repr
    )


def test_hash_state_upsert_resumes_and_counts_only_content_changes(
    spark, small_dir, usable, tmp_path
):
    expected, json_by_key = {}, {}
    for (exported_at, key), text in {
        (r["exported_at"], r["cnpj"]): r["json"] for r in usable
    }.items():
        if json_by_key.get(key) != text:
            json_by_key[key], expected[key] = text, (
                exported_at,
                expected.get(key, (None, 0))[1] + 1,
            )

    log_df = Tables.from_parquet(spark, small_dir)["export_lines"]
    apply_export_runs(
        log_df.filter("month(exported_at) < 11"), HashState(spark, str(tmp_path))
    )
    state_rows = records(upsert_hash_state(spark, small_dir, str(tmp_path)))
    assert {
        row["cnpj"]: (row["created_at"], row["writes"]) for row in state_rows
    } == expected

    mtimes_before = get_file_mtimes(tmp_path)
    upsert_hash_state(spark, small_dir, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_streaming_publish_keeps_latest_line_per_key(spark, small_dir, usable):
    latest_by_key = {
        r["cnpj"]: (r["cnpj"], r["exported_at"], r["line_id"], r["json"])
        for r in usable
    }
    assert sorted(
        collect_sorted_tuples(stream_publish_documents(spark, small_dir))
    ) == sorted(latest_by_key.values())
