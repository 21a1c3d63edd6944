"""Test reading delimited files, the delivery log and listings. Malformed records are synthetic."""

import random
import re
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urljoin

import pytest

from firmbook.plans.ingest import ingest_drop
from firmbook.schemas import LOG_SCHEMAS
from firmbook.session import configured
from firmbook.sources import delivery_log, listings, queries
from firmbook.sources.delimited import DelimitedFiles, read_lines
from firmbook.sources.json_lines import read_json_lines
from firmbook.streaming.ingest import FileIngestion, read_line_stream
from tests.support import duckdb_table, make_df, collect_sorted_tuples, write_file

ARRIVAL_TIME = datetime(2025, 11, 1, tzinfo=UTC)


def make_drop_log(spark, files):
    rows = (
        (path, record_number, ARRIVAL_TIME, text.encode("cp1252"))
        for path, texts in files.items()
        for record_number, text in enumerate(texts, 1)
    )
    return make_df(spark, LOG_SCHEMAS["drop_records"], *rows)


def random_records(rng, count, quote_probability):
    """Yield random (fields, CSV record) pairs with embedded quotes, delimiters and newlines."""
    fragments = [
        "a",
        "Ç",
        "€",
        " ",
        ";",
        '"',
        "\n",
        "\n",
        "\\",
        "#",
        "\t",
        '";"',
        "long text " * 9,
    ]
    for _ in range(count):
        num_fields = rng.choice([1, 2, 2, 2, 2, 3])
        fields = [
            "".join(rng.choices(fragments, k=rng.randrange(6)))
            for _ in range(num_fields)
        ]
        serialized_fields = (
            (
                '"' + field.replace('"', '""') + '"'
                if re.search('[";\n]', field) or rng.random() < quote_probability
                else field
            )
            for field in fields
        )
        yield fields, ";".join(serialized_fields)


@pytest.mark.parametrize("block_size", ["128m", "700b", "61b"])
def test_records_are_parsed_correctly_across_split_boundaries(
    spark, tmp_path, block_size
):
    rng = random.Random(block_size)
    count = 25 if block_size == "61b" else 250
    quote_probabilities = {"a/1.CNAECSV": 1, "a/b c+%/2.CNAECSV": 0.5, "3.CNAECSV": 0}
    files = {
        path: list(random_records(rng, count, p))
        for path, p in quote_probabilities.items()
    }
    accepted, rejected = [], []
    for path, contents in files.items():
        write_file(tmp_path / path, *(text for _, text in contents))
        for fields, text in contents:
            if len(fields) == 2:
                accepted.append((path, *(field or None for field in fields)))
            elif text:
                rejected.append(
                    (path, "cnae", "too_few" if len(fields) < 2 else "too_many", text)
                )

    with configured(spark, {"spark.sql.files.maxPartitionBytes": block_size}):
        reader = DelimitedFiles(read_lines(spark, str(tmp_path)))
        assert collect_sorted_tuples(reader.accepted("cnae")) == sorted(
            accepted, key=repr
        )
        assert collect_sorted_tuples(reader.rejected()) == sorted(rejected, key=repr)

    log_df = make_drop_log(
        spark, {path: [text for _, text in rows] for path, rows in files.items()}
    )
    accepted_df = delivery_log.get_accepted_rows(log_df, "cnae").drop("mes")
    assert collect_sorted_tuples(accepted_df) == sorted(
        (row[1:] for row in accepted), key=repr
    )
    assert collect_sorted_tuples(delivery_log.get_rejected_records(log_df)) == sorted(
        rejected, key=repr
    )


@pytest.mark.parametrize("broadcast_keys", [0, 1_000_000])
def test_irregular_lines_in_large_table_are_not_duplicated(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("firmbook.operators.joins.MAX_BROADCAST_KEYS", broadcast_keys)
    quoted, unquoted = '"1";"Ç";;;;;', "2;plain;;;;;"
    write_file(
        tmp_path / "1.EMPRECSV",
        quoted,
        unquoted,
        '"3";"two\nlines";;;;;',
        '"4";"short"',
    )
    write_file(tmp_path / "1.SOCIOCSV", quoted)
    reader = DelimitedFiles(read_lines(spark, str(tmp_path)))
    companies_df = reader.accepted("empresa").select("cnpj_basico", "razao_social")
    assert collect_sorted_tuples(companies_df) == [
        ("1", "Ç"),
        ("2", "plain"),
        ("3", "two\nlines"),
    ]
    assert reader.accepted("socio").isEmpty()
    assert collect_sorted_tuples(reader.rejected().select("record_text")) == [
        (quoted,),
        ('"4";"short"',),
    ]


def test_malformed_quoting_does_not_affect_valid_records(spark, tmp_path):
    write_file(
        tmp_path / "1.CNAECSV", '"1";"cut off', '"2";"whole"', '"3";"two\nlines"'
    )
    write_file(tmp_path / "2.CNAECSV", '4;"never closed', "5;plain", "6;plain")
    write_file(tmp_path / "3.CNAECSV", '"7";"ends in CRLF"\r')
    reader = DelimitedFiles(read_lines(spark, str(tmp_path)))
    actual = set(collect_sorted_tuples(reader.accepted("cnae").drop("path")))
    valid_records = {
        "2": "whole",
        "3": "two\nlines",
        "5": "plain",
        "6": "plain",
        "7": "ends in CRLF",
    }
    assert set(valid_records.items()) <= actual


def test_files_are_routed_to_tables_by_file_name_only(spark, tmp_path):
    write_file(
        tmp_path / "CNAECSV" / "notes.txt", '"1";"in a folder named like a mark"'
    )
    write_file(tmp_path / "x.cnaecsv", '"2";"wrong case"')
    write_file(tmp_path / "CNAECSV.PAISCSV", '"3";"both"', '"4";"both\nagain"')
    reader = DelimitedFiles(read_lines(spark, str(tmp_path)))
    for table in ("cnae", "pais"):
        assert collect_sorted_tuples(reader.accepted(table).select("codigo")) == [
            ("3",),
            ("4",),
        ]


def test_large_file_is_restored_in_parts_and_read_as_one_file(spark):
    texts = [f'"{n}";"São €\n{n}"' for n in range(7)] + ["", "short"]
    restored_dir = delivery_log.restore_files(
        make_drop_log(spark, {"2025-10/x/A.CNAECSV": texts}), 4
    )
    part_files = sorted(Path(restored_dir.removeprefix("file:")).glob("2025-10/x/A.*"))
    assert len(part_files) == 3
    assert b"".join(map(Path.read_bytes, part_files)) == "\n".join([*texts, ""]).encode(
        "cp1252"
    )
    assert part_files[0].stat().st_mtime == ARRIVAL_TIME.timestamp()
    rejected_df = DelimitedFiles(read_lines(spark, restored_dir)).rejected()
    assert collect_sorted_tuples(rejected_df) == [
        ("2025-10/x/A.CNAECSV", "cnae", "too_few", "short")
    ]


def test_part_files_with_small_splits_preserve_all_records_in_batch_and_streaming(
    spark, tmp_path
):
    rows = [(str(n), f"line {n}\nand {'more ' * (n % 7)}") for n in range(400)]
    log_df = make_drop_log(
        spark, {"m/A.CNAECSV": [f'"{code}";"{text}"' for code, text in rows]}
    )
    restored_dir = delivery_log.restore_files(log_df, 100)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000b"}):
        batch = DelimitedFiles(read_lines(spark, restored_dir))
        stream = FileIngestion(spark, str(tmp_path))
        stream.catch_up(read_line_stream(spark, restored_dir, batch_bytes=8000))
        for accepted_df in (batch.accepted("cnae"), stream.table("cnae")):
            assert collect_sorted_tuples(
                accepted_df.select("codigo", "descricao")
            ) == sorted(rows, key=repr)
        assert batch.rejected().isEmpty() and stream.rejected().isEmpty()
    assert len(list(tmp_path.glob("cnae/changes/*"))) == 2


def test_logged_files_with_hidden_paths_are_restored_and_read(spark):
    paths = ["m/_late/B.CNAECSV", "m/_C.CNAECSV", "m/.CNAECSV", "_m/CNAECSV._COPYING_"]
    paths.append("m/shown~CNAECSV~")
    restored_dir = delivery_log.restore_files(
        make_drop_log(spark, dict.fromkeys(paths, ["1;a", "2;b"])), 1
    )
    accepted_df = DelimitedFiles(read_lines(spark, restored_dir)).accepted("cnae")
    assert dict(accepted_df.groupBy("path").count().collect()) == dict.fromkeys(
        paths, 2
    )


def test_delivered_file_with_hidden_path_raises(spark, tmp_path):
    write_file(tmp_path / "m" / "A.CNAECSV", "1;a")
    write_file(tmp_path / "m" / "_late" / "B.CNAECSV", "2;b")
    with pytest.raises(ValueError, match="_late/B.CNAECSV"):
        ingest_drop(spark, f"{tmp_path}/m", f"{tmp_path}/store")
    with pytest.raises(ValueError, match="_late/B.CNAECSV"):
        read_line_stream(spark, str(tmp_path))


def test_restore_files_rejects_path_traversal(spark):
    with pytest.raises(ValueError, match="leads out"):
        delivery_log.restore_files(
            make_drop_log(spark, {"2025-10/../../A.CNAECSV": ["1;a"]})
        )


def test_json_lines_are_numbered_across_splits(spark, tmp_path):
    lines = [f'{{"n": {n}}}' if n % 7 else "" for n in range(300)]
    write_file(tmp_path / "a.jsonl", *lines)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500b"}):
        actual = sorted(read_json_lines(spark, str(tmp_path)).collect())
    assert actual == [
        ("a.jsonl", line_number, line) for line_number, line in enumerate(lines, 1)
    ]


def test_resolve_links_matches_urljoin(spark):
    base_url = "https://host.example/a/b/index.html"
    links = "g ./g /g //other.example/g ?y g?y/../x #s . .. ../g ../../../g g/./h/../i ftp://f/g"
    links_df = make_df(
        spark, "address string, link string", *((base_url, x) for x in links.split())
    )
    for row in listings.resolve_links(links_df).collect():
        assert row.url == urljoin(base_url, row.link)


def test_extracts_archive_links_from_sample_listings(spark, tiny_dir):
    pages = duckdb_table(
        tiny_dir, "FROM drop_records WHERE path LIKE '%/index.html'"
    ).to_pylist()
    urls = {
        (
            page["path"].split("/")[0],
            urljoin(listings.DOWNLOAD_SITE + page["path"], link),
        )
        for page in pages
        for link in re.findall(
            r'(?i)href="([^"]+\.zip)"', page["content"].decode("cp1252")
        )
    }
    expected = sorted((month, url, url.rpartition("/")[2]) for month, url in urls)
    assert sorted(queries.archive_links(spark, tiny_dir).collect()) == expected


def test_extracts_only_zip_links_from_index_pages(spark):
    page = '<a href=".zip"> <a HREF="HTTP://x/../A.ZIP"> <a href="a.zip.md5"> <a href="%20b.zip">'
    log_df = make_drop_log(
        spark, {"m/index.html": [page], "m/old_index.html": ['href="c.zip"']}
    )
    assert collect_sorted_tuples(
        listings.extract_archive_links(log_df, "https://s.example/")
    ) == [
        ("m", "HTTP://x/../A.ZIP", "A.ZIP"),
        ("m", "https://s.example/m/%20b.zip", "%20b.zip"),
    ]
