"""Reference DuckDB SQL that the tests use to verify query results.

Each statement is stored as `sql/<query>.sql` in its query's package and reads from views named
after the input tables. It may contain these placeholders:

- `{{rows other}}`: another statement, as a subquery.
- `{{delivered table}}`: a table's accepted rows in the delivery log, with their `mes`.
- `{{per_drop other}}`: another statement, run on each month's delivered tables.
- `{{squeeze x}}` and similar: one of the `SNIPPETS`, applied to `x`.
"""

import re
from pathlib import Path

from firmbook.schemas import COLUMNS

SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}

SNIPPETS = {
    "squeeze": r"trim(regexp_replace(@, '[\t-\r\x85\pZ]+', ' ', 'g'), ' ')",
    "shown": "{{squeeze coalesce(@, '')}}",
    "amount": (
        "if(@ SIMILAR TO ' *[+-]?[0-9]*[.,]?[0-9]* *' AND regexp_matches(@, '[0-9]'),"
        " try_cast(replace(@, ',', '.') AS DECIMAL(18, 2)), NULL)"
    ),
    "clean": "upper(trim(@, ' '))",
    "integer": "CASE WHEN trim(@, ' ') SIMILAR TO '[0-9]+' THEN try_cast(@ AS INTEGER) END",
    "date": "if(@ SIMILAR TO '[0-9]{8}' AND @ >= '0001', try_strptime(@, '%Y%m%d')::DATE, NULL)",
    "iso_date": r"regexp_replace(@, '^([0-9]{4})([0-9]{2})([0-9]{2})$', '\1-\2-\3')",
    "digits": "regexp_replace(coalesce(@, ''), '[^0-9]', '', 'g')",
    "status": (
        "CASE lpad(@, 2, '0') WHEN '01' THEN 'NULA' WHEN '02' THEN 'ATIVA'"
        " WHEN '03' THEN 'SUSPENSA' WHEN '04' THEN 'INAPTA' WHEN '08' THEN 'BAIXADA'"
        " ELSE 'OUTROS' END"
    ),
    "round1": "round((@)::DECIMAL(38, 9), 1)::DOUBLE",
    "round2": "round((@)::DECIMAL(38, 9), 2)::DOUBLE",
}

_INNERMOST_PLACEHOLDER = re.compile(r"\{\{(\w+) ((?:(?!\{\{).)+?)\}\}", re.DOTALL)


def _render_subquery(name: str) -> str:
    return f"({render_statement(name)})"


def _render_source_table(table: str, source: str = "{{rows split_records}}") -> str:
    fields = ", ".join(
        f"f[{n}] AS {column}" for n, column in enumerate(COLUMNS[table], 1)
    )
    return f"(SELECT mes, {fields} FROM {source} WHERE table_name = '{table}' AND len(f) = width)"


def _render_monthly_query(name: str) -> str:
    table_ctes = ", ".join(
        f"{table} AS (SELECT * EXCLUDE (mes) FROM {_render_source_table(table, 'log')} WHERE mes = drop.mes)"
        for table in COLUMNS
    )
    return (
        f"(WITH log AS MATERIALIZED {_render_subquery('split_records')}"
        f" FROM {_render_subquery('drop_months')} drop, LATERAL (WITH {table_ctes} FROM {_render_subquery(name)}))"
    )


def _expand_placeholder(placeholder: re.Match) -> str:
    kind, argument = placeholder.groups()
    if kind in SNIPPETS:
        return SNIPPETS[kind].replace("@", argument)
    return {
        "rows": _render_subquery,
        "delivered": _render_source_table,
        "per_drop": _render_monthly_query,
    }[kind](argument)


def render_statement(name: str) -> str:
    """Load the named SQL statement and expand all of its placeholders."""
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    substitution_count = True
    while substitution_count:
        sql, substitution_count = _INNERMOST_PLACEHOLDER.subn(_expand_placeholder, sql)
    return sql
