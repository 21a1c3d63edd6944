"""Tests for batch job restarts, failure handling and file layouts, using synthetic companies."""

import base64
import csv
import gzip
import hashlib
import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from firmbook import Settings, Tables
from firmbook.documents import assembly
from firmbook.documents.json_text import serialize_documents
from firmbook.documents.lookup import look_up_keys
from firmbook.duckdb_sql import render_statement
from firmbook.frames import create_local_df
from firmbook.models.catalog import MODELS
from firmbook.plans import analytics, export, ingest, integrity, merge, queries, release
from firmbook.plans.archive import Archive, read_archive
from firmbook.plans.mirror import ArchiveVerificationError, Mirror
from firmbook.plans.publish import HashState, PublicationError, PublishedStore
from firmbook.plans.validate import validate_drops
from firmbook.schemas import LOG_SCHEMAS
from firmbook.session import configured
from firmbook.storage.versions import VersionedFolder
from tests import support
from tests.support import (
    get_file_mtimes,
    make_df,
    make_raw_df,
    records,
    site,
    collect_sorted_tuples,
    write_drop,
    write_file,
)

A = "07000001000101"
B = "07000002000102"
C = "93000003000103"
DOCUMENTS_SCHEMA = "cnpj string, json string"


def fail(*args, **kwargs):
    raise OSError("stopped on purpose")


def test_ingestion_skips_completed_tables_and_rewrites_incomplete_ones(
    spark, tmp_path, caplog
):
    drop_dir = tmp_path / "drop"
    store_dir = tmp_path / "store"
    keys = ["07000001", " 7000001", "a/000001", "7", None]
    write_drop(
        drop_dir, empresa=[{"cnpj_basico": key} for key in keys], cnae=[{"codigo": "1"}]
    )
    write_file(drop_dir / "deep" / "K2.CNAECSV", "2;b", "too few")
    first_result = ingest.ingest_drop(spark, str(drop_dir), str(store_dir))
    assert "no files for table socio" in caplog.text
    assert first_result.tables["socio"].isEmpty()
    assert collect_sorted_tuples(first_result.rejected) == [
        ("deep/K2.CNAECSV", "cnae", "too_few", "too few")
    ]
    prefixes = dict(
        first_result.tables["empresa"].select("cnpj_basico", "cnpj_prefix").collect()
    )
    assert prefixes == {key: key and key[:2] for key in keys}
    assert len(list(store_dir.glob("cnae/*/*.zstd.parquet"))) == 1

    (success_marker,) = store_dir.glob("empresa/*/_SUCCESS")
    success_marker.unlink()
    with pytest.raises(RuntimeError, match="half written"):
        Tables.from_store(spark, str(store_dir))["empresa"]
    mtimes_before = get_file_mtimes(store_dir / "cnae")
    assert (
        ingest.ingest_drop(spark, str(drop_dir), str(store_dir))
        .tables["empresa"]
        .count()
        == 5
    )
    assert get_file_mtimes(store_dir / "cnae") == mtimes_before

    write_file(drop_dir / "late.CNAECSV", "3;c")
    late_file_result = ingest.ingest_drop(spark, str(drop_dir), str(store_dir))
    late_file_result.tables.register_views()
    assert spark.sql("SELECT count(*) FROM cnae").first()[0] == 3
    assert late_file_result.delivery != first_result.delivery


def test_missing_drop_or_store_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.ingest_drop(spark, str(tmp_path), str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError):
        Tables.from_store(spark, str(tmp_path / "store"))


def test_rebuild_prefix_reads_and_overwrites_only_that_partition(spark, tmp_path):
    def store_establishments(name, *keys):
        df = make_raw_df(
            spark, "estabelecimento", *(site(key, nome_fantasia=name) for key in keys)
        )
        ingest.store_table(df, "estabelecimento", str(tmp_path / name))
        return Tables.from_store(spark, str(tmp_path / name))

    def read_trade_names():
        return [
            (key, json.loads(text)["nome_fantasia"])
            for key, _, text in collect_sorted_tuples(json_export.read())
        ]

    json_export = export.JsonExport(spark, str(tmp_path / "export"))
    json_export.write(store_establishments("older", A))
    json_export.write(store_establishments("old", A, B, C))
    new_tables = store_establishments("new", A, C)
    (other_partition_file,) = tmp_path.glob("new/*/*/cnpj_prefix=93/*.parquet")
    other_partition_file.write_bytes(
        b"damaged on purpose: reading this would fail the job"
    )
    assert look_up_keys(new_tables, A).first().found
    json_export.rebuild_prefix(new_tables, "07")
    json_export.rebuild_prefix(new_tables, "07")
    assert read_trade_names() == [(A, "new"), (C, "old")]
    json_export.rebuild_prefix(store_establishments("newer", C), "07")
    assert read_trade_names() == [(C, "old")]
    with pytest.raises(ValueError, match="prefix"):
        json_export.rebuild_prefix(new_tables, "7")


def test_export_writes_gzipped_json_lines_and_limits_lines_per_file(
    spark, tmp_path, monkeypatch
):
    keys = [f"07{n:06}000100" for n in range(250)]
    establishments = [site(key, nome_fantasia="Ação") for key in keys]
    tables = support.make_raw_tables(spark, estabelecimento=establishments)
    monkeypatch.setattr(export, "LINES_PER_FILE", 100, raising=False)
    gzip_export = export.JsonExport(spark, str(tmp_path / "packed"))
    gzip_export.write(tables)
    files = list(tmp_path.glob("packed/*/cnpj_prefix=07/part-*"))
    parts = [gzip.decompress(file.read_bytes()).decode().splitlines() for file in files]
    assert max(map(len, parts)) == 100
    lines = sorted(line for part in parts for line in part)
    assert [json.loads(line)["cnpj"] for line in lines] == keys

    plain_export = export.JsonExport(spark, str(tmp_path / "plain"), compression="none")
    plain_export.write(tables)
    plain_bytes = b"".join(
        file.read_bytes() for file in tmp_path.glob("plain/*/cnpj_prefix=07/part-*")
    )
    assert sorted(plain_bytes.decode().splitlines()) == lines
    assert sum(file.stat().st_size for file in files) < len(plain_bytes) / 5
    assert collect_sorted_tuples(gzip_export.read()) == collect_sorted_tuples(
        plain_export.read()
    )


def test_ranked_prospects_round_trip_through_csv(spark, tmp_path):
    names = [
        None,
        "",
        " ",
        "007",
        'a"b',
        '"',
        "a,b;c",
        "a\nb",
        "a\r\nb",
        "a\r",
        "x\\",
        "#é",
        '""',
    ]
    rows = [
        (f"{n:014}", name, 99 - n, "S", "A", Decimal(n)) for n, name in enumerate(names)
    ]
    schema = (
        "cnpj_completo string, razao_social_clean string, score int, segmento string,"
        " acao_recomendada string, capital_social_valor decimal(18,2)"
    )
    with configured(spark, support.NO_COALESCE_CONF):
        exported_df = export.export_ranked_prospects(
            make_df(spark, schema, *rows[::-1]), str(tmp_path)
        )
    assert sorted(exported_df.collect()) == [
        (rank, *row) for rank, row in enumerate(rows, 1)
    ]
    ranks = []
    for file in sorted(tmp_path.glob("*/part-*.csv")):
        with file.open(encoding="utf-8", newline="") as csv_file:
            ranks += [int(row["posicao"]) for row in csv.DictReader(csv_file)]
    assert ranks == list(range(1, len(rows) + 1))


def test_publish_recovers_from_failure_between_document_write_and_state_upsert(
    spark, tmp_path, monkeypatch
):
    store = PublishedStore(spark, str(tmp_path))
    first_df = make_df(spark, DOCUMENTS_SCHEMA, (A, "a1"), (B, "b1"))
    assert store.publish(first_df, "m1") == {"new": 2, "changed": 0}

    with pytest.raises(Exception, match="on purpose"):
        store.publish(first_df.filter("raise_error('on purpose') IS NULL"), "m2")
    assert store.labels() == ["m1"]

    original_upsert = HashState.upsert
    second_df = make_df(spark, DOCUMENTS_SCHEMA, (A, "a2"), (C, "c1"))

    def fail_upsert_on_m2(state, df, label):
        return fail() if label == "m2" else original_upsert(state, df, label)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HashState, "upsert", fail_upsert_on_m2)
        store.publish(second_df, "m2")
    assert store.state.changes.is_at("m1")

    assert store.publish(second_df, "m2") == {"new": 1, "changed": 1}
    assert store.publish(first_df, "m3") == {"new": 0, "changed": 1}
    assert collect_sorted_tuples(store.copies()) == [(A, "a1"), (B, "b1"), (C, "c1")]


def test_release_is_resumable_and_idempotent_and_enforces_month_order(
    spark, tmp_path, monkeypatch
):
    def run_release(month):
        return release.release_month(
            spark, month, str(tmp_path / "drops"), str(tmp_path / "out")
        )

    write_drop(tmp_path / "drops" / "2025-09", estabelecimento=[site(A)])
    write_drop(tmp_path / "drops" / "2025-10", estabelecimento=[site(A), site(B)])
    write_drop(
        tmp_path / "drops" / "2025-11",
        estabelecimento=[site(A, uf="SP"), site(C), site(C)],
    )
    october_report = run_release("2025-10")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Archive, "_describe", fail)
        run_release("2025-11")
    assert not list(tmp_path.glob("out/months/2025-11/archive/*/info.json"))
    mtimes_before = get_file_mtimes(tmp_path / "out")
    manifest_path = tmp_path / "out" / "info.json"
    assert "2025-10" in json.loads(manifest_path.read_text())["zip_url"]
    november_report = run_release("2025-11")
    assert "2025-11" in json.loads(manifest_path.read_text())["zip_url"]
    mtimes_before = {
        file: mtime
        for file, mtime in mtimes_before.items()
        if file.parent != manifest_path.parent
    }
    assert mtimes_before.items() < get_file_mtimes(tmp_path / "out").items()
    assert list(november_report.values()) == ["2025-11", 3, 0, 2, 1, 1, 0, 1, 2, 2, 2]

    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert (run_release("2025-11"), run_release("2025-10")) == (
        november_report,
        october_report,
    )
    assert get_file_mtimes(tmp_path / "out") == mtimes_before
    with pytest.raises(PublicationError, match="older"):
        run_release("2025-09")

    late_company = {"cnpj_basico": C[:8], "razao_social": "ATRASADA"}
    write_drop(tmp_path / "drops" / "2025-11", empresa=[late_company])
    assert list(run_release("2025-11").values())[4:8] == [0, 1, 1, 1]


def test_removing_bad_source_file_restores_previous_release(spark, tmp_path):
    drop_dir = tmp_path / "m"
    output_dir = f"{tmp_path}/out"

    def release_and_summarize():
        report = release.release_month(spark, "m", str(tmp_path), output_dir)
        manifest = json.loads(Path(output_dir, "info.json").read_text())
        store = PublishedStore(spark, f"{output_dir}/published")
        output_dfs = (store.copies(), read_archive(spark, manifest["zip_url"]))
        names = [json.loads(df.first().json)["razao_social"] for df in output_dfs]
        return report["new_keys"], report["changed_keys"], names

    write_drop(drop_dir, estabelecimento=[site(A)])
    assert release_and_summarize() == (1, 0, ["", ""])
    write_drop(drop_dir, empresa=[{"cnpj_basico": A[:8], "razao_social": "ERRADA"}])
    assert release_and_summarize() == (0, 1, ["ERRADA", "ERRADA"])
    (drop_dir / "K1.EMPRECSV").unlink()
    assert release_and_summarize() == (0, 1, ["", ""])
    assert Tables.from_store(spark, f"{output_dir}/months/m/tables")[
        "empresa"
    ].isEmpty()


def test_mirror_skips_unchanged_manifest_and_rejects_mismatched_archive(
    spark, tmp_path
):
    archive = Archive(spark, f"{tmp_path}/archive")
    mirror = Mirror(spark, f"{tmp_path}/mirror")

    def publish_archive(*establishments, **manifest_overrides):
        documents_df = serialize_documents(
            assembly.documents(
                support.make_raw_tables(spark, estabelecimento=establishments)
            )
        )
        archive.write(documents_df, len(establishments))
        (tmp_path / "info.json").write_text(
            json.dumps(archive.manifest() | manifest_overrides)
        )

    def update_mirror():
        counts = mirror.update(f"{tmp_path}/info.json")
        return [counts[name] for name in ("documents", "added", "changed", "removed")]

    publish_archive(site(A), site(B))
    assert update_mirror() == [2, 2, 0, 0]
    mtimes_before = get_file_mtimes(tmp_path / "mirror")
    assert update_mirror() == [2, 0, 0, 0]
    for invalid_field in ("zip_size", "zip_md5checksum"):
        publish_archive(site(C), **{invalid_field: 1})
        with pytest.raises(ArchiveVerificationError, match=invalid_field):
            update_mirror()
    assert get_file_mtimes(tmp_path / "mirror") == mtimes_before
    publish_archive(site(A, uf="SP"), site(C))
    assert update_mirror() == [2, 1, 1, 1]
    publish_archive()
    assert update_mirror() == [0, 0, 0, 2]


def test_fetch_returns_latest_document_and_reads_only_its_shard(spark, tmp_path):
    store = PublishedStore(spark, str(tmp_path))
    other_rows = [(str(n), "") for n in range(50)]
    store.publish(
        make_df(spark, DOCUMENTS_SCHEMA, (A, "a1"), (B, "b1"), *other_rows), "m1"
    )
    store.publish(make_df(spark, DOCUMENTS_SCHEMA, (A, "a2")), "m2")
    assert collect_sorted_tuples(store.fetch([A, B, "93.000.003/0001-03", A])) == [
        (A, True, "m2", "a2"),
        (B, True, "m1", "b1"),
        (C, False, None, None),
    ]
    support.corrupt_parquet_except(tmp_path, support.get_shard_dir(spark, A))
    assert collect_sorted_tuples(store.fetch(A)) == [(A, True, "m2", "a2")]


def test_validation_distinguishes_failing_empty_and_missing_tables(spark, tmp_path):
    write_drop(
        tmp_path / "drop", pais=[{"codigo": "1"}, {"descricao": "no code"}], motivo=[]
    )
    write_file(tmp_path / "drop" / "K2.PAISCSV", "1;again")
    ingest.ingest_drop(spark, f"{tmp_path}/drop", f"{tmp_path}/stores/m")
    results = collect_sorted_tuples(
        validate_drops(spark, f"{tmp_path}/stores", f"{tmp_path}/failures", "m")
    )
    assert len(results) == 20
    assert [row for row in results if row[4:] != (None, "missing")] == [
        ("m", "motivo", "codigo", "not_null", 0, "pass"),
        ("m", "motivo", "codigo", "unique", 0, "pass"),
        ("m", "pais", "codigo", "not_null", 1, "fail"),
        ("m", "pais", "codigo", "unique", 1, "fail"),
    ]


def test_published_document_mismatch_aborts_release_before_archiving(
    spark, tmp_path, monkeypatch
):
    write_drop(tmp_path / "2025-10", estabelecimento=[site(A)])
    monkeypatch.setattr(
        PublishedStore, "copies", lambda _: make_df(spark, DOCUMENTS_SCHEMA, (A, "{}"))
    )
    with pytest.raises(PublicationError, match=A):
        release.release_month(spark, "2025-10", str(tmp_path), str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/months/*/archive"))


def test_sample_covers_rare_strata_and_is_deterministic_per_seed(spark):
    keys = [f"{company_id:08}000100" for company_id in range(500)]
    tables = support.make_raw_tables(
        spark,
        estabelecimento=map(site, keys),
        simples=[{"cnpj_basico": "00000017"}],
        socio=[{"cnpj_basico": "00000042"}] * 2,
    )
    sample, same_seed_sample, other_seed_sample = (
        {row.cnpj for row in integrity.choose_sample(tables, 10, seed)}
        for seed in (1, 1, 2)
    )
    assert len(sample) == 10
    assert sample == same_seed_sample != other_seed_sample
    assert {keys[17], keys[42]} <= sample & other_seed_sample


def test_sampling_common_strata_avoids_joining_all_keys(spark, tiny_dir, monkeypatch):
    def collect_sample():
        sample = integrity.choose_sample(
            Tables.from_parquet(spark, tiny_dir), 10, seed=3
        )
        return [(row.cnpj, row.has_simples, row.has_socio) for row in sample]

    with monkeypatch.context() as patch:
        patch.setattr(integrity, "_first_drawn", lambda *_: None)
        fallback_sample = collect_sample()
    monkeypatch.setattr(integrity, "_first_of_each_kind", fail)
    assert collect_sample() == fallback_sample


def test_integrity_check_ignores_whitespace_differences(spark, tmp_path):
    tables = support.make_raw_tables(
        spark, estabelecimento=[site(A, nome_fantasia="São João")]
    )
    document = json.loads(look_up_keys(tables, A).first().json) | {
        "nome_fantasia": " São  João"
    }
    store = PublishedStore(spark, str(tmp_path))
    store.publish(make_df(spark, DOCUMENTS_SCHEMA, (A, json.dumps(document))), "m1")
    assert collect_sorted_tuples(integrity.check_sample(tables, store)) == [
        (A, False, False, "ok")
    ]


def test_integrity_check_matches_change_classification(spark, tiny_dir):
    status_by_change = {"new": "missing", "changed": "differs", "same": "ok"}
    changes = support.duckdb_rows(tiny_dir, render_statement("classify_changes"))
    expected = {
        row["cnpj"]: status_by_change[row["change"]]
        for row in changes
        if row["change"] != "gone"
    }
    result_df = queries.integrity_check(spark, tiny_dir, sample_size=len(expected))
    assert dict(result_df.select("cnpj", "status").collect()) == expected


def test_manifest_can_be_verified_without_spark(spark, tiny_dir, tmp_path):
    summary_df = queries.archive_with_manifest(spark, tiny_dir, str(tmp_path))
    contents_df = summary_df.select("total", "archived", "json_bytes")
    support.assert_matches_sql(contents_df, "archive_contents", tiny_dir)

    (manifest,) = records(summary_df)
    files = sorted(Path(manifest["zip_url"].removeprefix("file:")).glob("part-*.gz"))
    checksum_listing = "".join(
        f"{hashlib.md5(f.read_bytes()).hexdigest()}  {f.name}\n" for f in files
    )
    assert (
        base64.b64decode(manifest["zip_md5checksum"])
        == hashlib.md5(checksum_listing.encode()).digest()
    )
    assert manifest["zip_size"] == sum(file.stat().st_size for file in files)
    lines = b"".join(gzip.decompress(file.read_bytes()) for file in files).splitlines()
    documents = support.duckdb_rows(tiny_dir, render_statement("json_documents"))
    assert sorted(lines) == sorted(row["json"].encode() for row in documents)


def test_merge_resumes_from_first_unmerged_month(spark, tiny_dir, tmp_path):
    snapshots_df = Tables.from_parquet(spark, tiny_dir)["estabelecimento_mensal"]
    merge.merge_months(snapshots_df.filter("mes < '2025-09'"), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    merged_df = merge.merge_months(snapshots_df, str(tmp_path))
    support.assert_matches_sql(merged_df, "merge_establishments", tiny_dir)
    merge.merge_months(snapshots_df, str(tmp_path))
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert (
        len(list(tmp_path.iterdir())) == snapshots_df.select("mes").distinct().count()
    )


def test_month_with_only_null_keys_does_not_soft_delete_rows(spark, tmp_path):
    schema = LOG_SCHEMAS["estabelecimento_mensal"]
    snapshots_df = create_local_df(spark, [site(A, mes="m1"), {"mes": "m2"}], schema)
    assert collect_sorted_tuples(
        merge.merge_months(snapshots_df, str(tmp_path)).select("cnpj", "gone")
    ) == [(A, False)]


def test_build_respects_settings_and_model_selection(spark, tiny_dir, tmp_path):
    settings = Settings(as_of=date(2030, 7, 1), significant_capital=10**15)
    tables = Tables.from_parquet(spark, tiny_dir)
    built_models = analytics.build_models(
        tables, str(tmp_path), settings, ["company_dimension"]
    )
    assert "company_overview" in built_models
    assert "kpi_dashboard" not in built_models
    metrics_df = spark.sql(
        "SELECT max(data_analise), max(year(data_inicio_atividade) + anos_funcionamento),"
        " count_if(is_capital_significativo) FROM company_dimension"
    )
    assert metrics_df.first() == (settings.as_of, 2030, 0)
    staging_models = ("stage_companies", "stage_activities")
    assert len({spark.table(name).first().processed_at for name in staging_models}) == 1


def test_model_failure_skips_only_downstream_models(
    spark, tiny_dir, tmp_path, monkeypatch
):
    tables = Tables.from_parquet(spark, tiny_dir)
    marts = ["company_dimension", "kpi_dashboard"]
    analytics.build_models(tables, str(tmp_path), select=marts)
    failing_model = replace(MODELS["ownership_structure"], transform=fail)
    monkeypatch.setitem(MODELS, "ownership_structure", failing_model)
    with pytest.raises(analytics.BuildError) as exc_info:
        analytics.build_models(tables, str(tmp_path), select=marts)
    assert (list(exc_info.value.failed), exc_info.value.skipped) == (
        ["ownership_structure"],
        marts[:1],
    )
    latest_versions = [
        VersionedFolder(spark, f"{tmp_path}/{mart}").latest().number for mart in marts
    ]
    assert latest_versions == [1, 2]
