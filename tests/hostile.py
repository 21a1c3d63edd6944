"""Inject dirty data into the sample tables. All injected values are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MISSING_VALUES = [None, None, "", " ", " ", "0", "00000000"]
DATES = [
    "20240229",
    "20230229",
    "99991231",
    "00010101",
    "15821010",
    "20251231",
    "20260101",
]
NUMBERS = [
    "-5",
    "+7",
    " 12 ",
    "1,5",
    "-0,005",
    "9999999999999999,99",
    "2147483648",
    "1\n",
    "１２",
]
CODES = [
    "s",
    "N",
    "1",
    "2",
    "3",
    "02",
    "021",
    "3550308",
    "03550308",
    "sp",
    "EX",
    "11111111",
]
TEXTS = ['a"b\\', "🙂 　x", "ÿ", " ", ",", " , ,", "\x7f"]
EDGE_CASE_VALUES = MISSING_VALUES + DATES + NUMBERS + CODES + TEXTS

LARGE_TABLES = (
    "empresa",
    "estabelecimento",
    "socio",
    "simples",
    "estabelecimento_mensal",
)
CODE_TABLES = ("cnae", "municipio", "natureza", "qualificacao")


def write_dirty_copy(source_dir, target_dir):
    """Copy the registry tables, injecting edge-case values, duplicate rows and duplicate keys."""
    rng = random.Random(5)

    def corrupt_row(row, columns, rate):
        return row | {
            column: rng.choice(EDGE_CASE_VALUES)
            for column in columns
            if rng.random() < rate
        }

    for name in LARGE_TABLES + CODE_TABLES:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        columns = [
            c for c in table.column_names if c not in ("codigo", "mes", "recebido_em")
        ]
        rows = [corrupt_row(row, columns, 0.03) for row in table.to_pylist()]
        if name in LARGE_TABLES:
            rows += [
                corrupt_row(row, columns[3:], 0.1)
                for row in rng.choices(rows, k=len(rows) // 6)
            ]
        rng.shuffle(rows)
        dirty_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(dirty_table, Path(target_dir, f"{name}.parquet"))
