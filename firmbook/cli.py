"""Command-line entry points of the batch jobs, for `python -m firmbook` and spark-submit."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from firmbook.documents import assembly
from firmbook.documents.json_text import serialize_documents
from firmbook.documents.lookup import look_up_keys
from firmbook.models.catalog import MODELS
from firmbook.plans import analytics, integrity
from firmbook.plans.archive import Archive
from firmbook.plans.export import (
    JsonExport,
    export_lookup_results,
    export_market_reports,
)
from firmbook.plans.ingest import ingest_drop
from firmbook.plans.mirror import Mirror
from firmbook.plans.publish import PublishedStore
from firmbook.plans.release import release_month
from firmbook.plans.validate import validate_drops
from firmbook.quality.constraints import DROP_TESTS, run_tests
from firmbook.session import build_session
from firmbook.settings import DEFAULT_SETTINGS, Settings
from firmbook.sources.tables import Tables
from firmbook.storage.versions import VersionedFolder
from firmbook.streaming.ingest import FileIngestion, read_line_stream

# A command returns True on success; `main` converts the result to an exit code.
Command = Callable[[SparkSession, argparse.Namespace], bool]


def _print_report(report: DataFrame) -> list[dict]:
    rows = [row.asDict() for row in report.collect()]
    for row in rows:
        print(json.dumps(row, ensure_ascii=False))
    return rows


def _print_lookup_results(results_df: DataFrame) -> bool:
    rows = results_df.collect()
    for row in rows:
        print(row.json if row.found else json.dumps({"not_found": row.cnpj}))
    return all(row.found for row in rows)


def _release(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest a month's files, publish what changed, check a sample and write the archive."""
    print(json.dumps(release_month(spark, args.month, args.drops, args.output)))
    return True


def _ingest(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest one drop's files into Parquet tables."""
    drop = ingest_drop(spark, args.drop, args.tables)
    print(json.dumps({"delivery": drop.delivery, "rejected": drop.rejected.count()}))
    return True


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Incrementally append newly arrived files, from any month, to the monthly tables."""
    _print_report(
        FileIngestion(spark, args.output).catch_up(read_line_stream(spark, args.drops))
    )
    return True


def _export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Export documents as JSON Lines partitioned by key prefix, or rebuild one prefix."""
    export = JsonExport(spark, args.output, args.compression)
    tables = Tables.from_store(spark, args.tables)
    if args.prefix is None:
        export.write(tables)
    else:
        export.rebuild_prefix(tables, args.prefix)
    print(json.dumps({"written": export.versions.latest().path}))
    return True


def _lookup(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Print and save the documents for the given keys; fail if any key is not found."""
    results_df = look_up_keys(Tables.from_store(spark, args.tables), args.keys)
    return _print_lookup_results(export_lookup_results(results_df, args.output))


def _fetch(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Print the published documents for the given keys; fail if any was never published."""
    return _print_lookup_results(PublishedStore(spark, args.published).fetch(args.keys))


def _mirror(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Sync a mirror of all documents with the archive referenced by a manifest."""
    print(json.dumps(Mirror(spark, args.output).update(args.manifest)))
    return True


def _reports(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Write the market distribution, opportunity and dashboard reports as sorted CSV files."""
    reports = export_market_reports(Tables.from_store(spark, args.tables), args.output)
    print(json.dumps({name: df.count() for name, df in reports.items()}))
    return True


def _validate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run data quality tests on ingested months; fail on any test failure or missing table."""
    results_df = validate_drops(spark, args.stores, args.output, args.month)
    return all(row["status"] == "pass" for row in _print_report(results_df))


def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compare a sample of published documents with the source tables; fail on any mismatch."""
    tables = Tables.from_store(spark, args.tables)
    store = PublishedStore(spark, args.published)
    results_df = integrity.check_sample(tables, store, args.size, args.seed)
    return all(row["status"] == "ok" for row in _print_report(results_df))


def _archive(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Write the compressed archive of all documents, and its manifest."""
    tables = Tables.from_store(spark, args.tables)
    archive = Archive(spark, args.output)
    archive.write(
        serialize_documents(assembly.documents(tables)),
        tables["estabelecimento"].count(),
    )
    print(json.dumps(archive.manifest()))
    return True


def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build the analytic models from stored tables."""
    tables = Tables.from_store(spark, args.tables)
    models = analytics.build_models(
        tables, args.output, _build_settings(args), args.select
    )
    _print_report(analytics.build_summary(models))
    return True


def _marts(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest a drop's files and build all analytic models from them."""
    models = analytics.build_from_drop(
        spark, args.drop, args.output, _build_settings(args)
    )
    _print_report(analytics.build_summary(models))
    return True


def _test(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the not-null and uniqueness tests and save their failures; fail if any test fails."""
    results_df = run_tests(
        Tables.from_store(spark, args.tables), args.output, DROP_TESTS
    )
    return all(row["passed"] for row in _print_report(results_df))


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run one of the library's queries and store its result as Parquet."""
    output = VersionedFolder(spark, args.output)
    row_count = output.write(args.query(spark, args.data)).count()
    print(json.dumps({"written": output.latest().path, "rows": row_count}))
    return True


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, function = name.partition(".")
    try:
        return getattr(import_module(f"firmbook.{package}.queries"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(as_of=args.as_of, significant_capital=args.significant_capital)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    folder_help = {
        "drops": "the folder with one subfolder of raw files per month",
        "drop": "the folder with one month's raw files",
        "tables": "the folder of an ingested drop",
        "stores": "the folder with one ingested drop per month",
        "data": "the folder that holds each input table as <name>.parquet",
        "published": "the folder of the published store",
        "output": "the folder to write to",
    }

    def add_command(
        name: str, handler: Command, *required_folders: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for folder in required_folders:
            command.add_argument(f"--{folder}", required=True, help=folder_help[folder])
        return command

    add_command("release", _release, "drops", "output").add_argument(
        "month", help="such as 2025-12"
    )
    add_command("ingest", _ingest, "drop", "tables")
    add_command("catch-up", _catch_up, "drops", "output")
    export = add_command("export", _export, "tables", "output")
    export.add_argument("--prefix", help="such as 07")
    export.add_argument("--compression", choices=("gzip", "none"), default="gzip")
    add_command("lookup", _lookup, "tables", "output").add_argument("keys", nargs="+")
    add_command("fetch", _fetch, "published").add_argument("keys", nargs="+")
    add_command("mirror", _mirror, "output").add_argument(
        "manifest", help="the address of info.json"
    )
    add_command("reports", _reports, "tables", "output")
    add_command("validate", _validate, "stores", "output").add_argument(
        "--month", help="only this one"
    )
    check = add_command("check", _check, "tables", "published")
    check.add_argument("--size", type=int, default=integrity.SAMPLE_SIZE)
    check.add_argument("--seed", type=int, default=0)
    add_command("archive", _archive, "tables", "output")
    add_command("test", _test, "tables", "output")
    query = add_command("query", _query, "data", "output")
    query.add_argument(
        "query", type=_resolve_query, help="such as ownership.ultimate_owners"
    )
    build = add_command("build", _build, "tables", "output")
    build.add_argument("--select", nargs="+", choices=MODELS, metavar="MODEL")
    for command in (build, add_command("marts", _marts, "drop", "output")):
        command.add_argument(
            "--as-of", type=date.fromisoformat, default=DEFAULT_SETTINGS.as_of
        )
        command.add_argument(
            "--significant-capital",
            type=int,
            default=DEFAULT_SETTINGS.significant_capital,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure, 2 on invalid input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("firmbook").setLevel(logging.INFO)
    try:
        return 0 if args.run(build_session(), args) else 1
    except (ValueError, FileNotFoundError) as error:
        print(f"firmbook: error: {error}", file=sys.stderr)
        return 2
