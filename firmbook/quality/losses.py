"""Report data lost in staging: rejected rows and unparsable values."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from firmbook.frames import exprs, run_concurrently, union_all
from firmbook.functions.cases import case_when, literals
from firmbook.functions.dates import NULL_DATE_VALUES, parse_date
from firmbook.functions.numbers import amount, integer_code
from firmbook.models import staging
from firmbook.schemas import COLUMNS
from firmbook.sources.tables import Tables
from firmbook.storage.versions import VersionedFolder

# The parser that staging applies to each converted raw column, by table.
CONVERSIONS = {
    "empresa": {
        "natureza_juridica": integer_code,
        "qualificacao_responsavel": integer_code,
        "capital_social": amount,
        "ente_federativo": integer_code,
    },
    "estabelecimento": {
        "data_situacao_cadastral": parse_date,
        "motivo_situacao_cadastral": integer_code,
        "data_inicio_atividade": parse_date,
        "codigo_municipio": integer_code,
    },
    "socio": {
        "qualificacao_socio": integer_code,
        "data_entrada_sociedade": parse_date,
        "codigo_pais": integer_code,
        "qualificacao_representante": integer_code,
    },
    "simples": {
        "data_opcao_simples": parse_date,
        "data_exclusao_simples": parse_date,
        "data_opcao_mei": parse_date,
        "data_exclusao_mei": parse_date,
    },
}


def rejected(raw_df: DataFrame, table: str) -> DataFrame:
    """Return the raw rows that staging rejects, with the first failed validation rule as `reason`."""
    rejection_cases = {
        f"({rule}) IS NOT TRUE": name
        for name, rule in staging.VALIDATION_RULES[table].items()
    }
    flagged_df = raw_df.selectExpr(
        *COLUMNS[table], f"{case_when(rejection_cases)} AS reason"
    )
    return flagged_df.filter("reason IS NOT NULL")


def quarantine_rejected(tables: Tables, output_dir: str) -> DataFrame:
    """Write each table's full rejected rows to `output_dir` and return their table, key and reason."""

    def quarantine_table(table: str) -> DataFrame:
        folder = VersionedFolder(tables.spark, f"{output_dir}/{table}")
        return folder.write(rejected(tables[table], table)).selectExpr(
            f"'{table}' AS table_name", f"{COLUMNS[table][0]} AS key_text", "reason"
        )

    return union_all(
        run_concurrently(tables.spark, quarantine_table, staging.VALIDATION_RULES)
    )


def unparsable_values(tables: Tables) -> DataFrame:
    """Count missing, parsed and unparsable values per converted column, in one scan per table."""

    def build_counts_expr(column: str) -> str:
        is_unparsable = f"{column}.given AND NOT {column}.parsed"
        return f"""struct(
            '{column}' AS column_name,
            count_if(NOT {column}.given) AS absent,
            count_if({column}.given AND {column}.parsed) AS parsed,
            count_if({is_unparsable}) AS unparsable,
            min(if({is_unparsable}, {column}.raw, NULL)) AS example
        )"""

    def build_parse_status_expr(column: str, parser: Callable[[str], str]) -> str:
        null_values = NULL_DATE_VALUES if parser is parse_date else ("",)
        return f"""struct(
            {column} AS raw,
            coalesce({column}, '') NOT IN ({literals(null_values)}) AS given,
            {parser(column)} IS NOT NULL AS parsed
        ) AS {column}"""

    def summarize_table(table: str) -> DataFrame:
        return (
            staging.accepted(tables[table], table)
            .selectExpr(
                *(
                    build_parse_status_expr(*conversion)
                    for conversion in CONVERSIONS[table].items()
                )
            )
            .agg(
                *exprs(
                    f"array({', '.join(map(build_counts_expr, CONVERSIONS[table]))}) AS tallies"
                )
            )
            .selectExpr(f"'{table}' AS table_name", "inline(tallies)")
        )

    return union_all(map(summarize_table, CONVERSIONS))
