"""End-to-end CLI tests, starting from the raw files of a synthetic company."""

import json

import pytest

from firmbook.cli import main
from tests.support import site, write_drop

KEY = "11222333000181"


def test_commands_run_end_to_end(spark, tmp_path, capsys):
    def run_cli(command, *args, **dirs):
        options = [f"--{name}={tmp_path / subdir}" for name, subdir in dirs.items()]
        exit_code = main([command, *options, *args])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    company = {"cnpj_basico": KEY[:8], "razao_social": "SÃO JOÃO €"}
    write_drop(
        tmp_path / "drops/2025-12",
        empresa=[company, company],
        estabelecimento=[site(KEY)],
    )

    exit_code, (report,) = run_cli("release", "2025-12", drops="drops", output="out")
    assert (exit_code, report["new_keys"]) == (0, 1)
    tables_dir = "out/months/2025-12/tables"
    assert (
        run_cli("ingest", drop="drops/2025-12", tables=tables_dir)[1][0]["rejected"]
        == 0
    )
    assert (
        sum(
            row["accepted"]
            for row in run_cli("catch-up", drops="drops", output="live")[1]
        )
        == 3
    )
    assert run_cli("check", tables=tables_dir, published="out/published")[0] == 0
    assert run_cli("check", tables=tables_dir, published="nowhere")[0] == 1
    assert run_cli("export", "--prefix=11", tables=tables_dir, output="export")[0] == 0
    assert (
        run_cli("export", "--compression=none", tables=tables_dir, output="export")[0]
        == 0
    )
    exported_files = sorted(tmp_path.glob("export/*/cnpj_prefix=11/part-*"))
    assert [file.suffix for file in exported_files] == [".gz", ".txt"]
    assert run_cli("archive", tables=tables_dir, output="archive")[1][0]["total"] == 1

    exit_code, lookup_results = run_cli(
        "lookup", "11.222.333/0001-81", "0" * 14, tables=tables_dir, output="answers"
    )
    assert exit_code == 1
    assert {result.get("razao_social") for result in lookup_results} == {
        "SÃO JOÃO €",
        None,
    }

    assert (
        run_cli("fetch", KEY, published="out/published")[1][0]["razao_social"]
        == "SÃO JOÃO €"
    )
    assert (
        run_cli("mirror", f"{tmp_path}/out/info.json", output="mirror")[1][0]["added"]
        == 1
    )
    assert (
        run_cli("reports", tables=tables_dir, output="reports")[1][0][
            "market_distribution"
        ]
        == 0
    )
    assert (
        run_cli(
            "validate", "--month=tables", stores="out/months/2025-12", output="invalid"
        )[0]
        == 1
    )

    exit_code, results = run_cli("test", tables=tables_dir, output="failures")
    failed_tables = {result["table_name"] for result in results if not result["passed"]}
    assert (exit_code, failed_tables) == (1, {"empresa", "stage_companies"})

    exit_code, built_models = run_cli(
        "build", "--select", "stage_companies", tables=tables_dir, output="models"
    )
    assert (exit_code, [model["row_count"] for model in built_models]) == (0, [2])
    assert (
        len(
            run_cli(
                "marts", "--as-of=2026-06-30", drop="drops/2025-12", output="marts"
            )[1]
        )
        == 13
    )


def test_query_command_runs_query_by_name(spark, tiny_dir, tmp_path, capsys):
    dir_options = [f"--data={tiny_dir}", f"--output={tmp_path}"]
    assert main(["query", "insights.tax_regime_stock", *dir_options]) == 0
    assert json.loads(capsys.readouterr().out)["rows"] == 38
    with pytest.raises(SystemExit):
        main(["query", "insights.nothing", *dir_options])


def test_missing_drop_prints_single_line_error(spark, tmp_path, capsys):
    assert (
        main(["release", "2031-01", f"--drops={tmp_path}", f"--output={tmp_path}/out"])
        == 2
    )
    assert (
        capsys.readouterr().err
        == f"firmbook: error: no registry files in {tmp_path}/2031-01\n"
    )
