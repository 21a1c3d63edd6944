"""Tests for documents, summary cards and lookups. All companies and people are synthetic."""

import json

import pytest

from firmbook.documents import assembly, cards, lookup
from firmbook.documents.json_text import serialize_documents
from firmbook.history.queries import document_fingerprints
from firmbook.operators import joins
from firmbook.session import configured
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    make_df,
    make_raw_df,
    records,
    site,
    make_raw_tables,
    collect_sorted_tuples,
)

KEY = "11222333000181"
BARE_KEY = "99888777000100"
PADDED_KEY = "55666777000155"
COMPANY_KEY = KEY[:8]

ROWS = {
    "estabelecimento": [
        site(KEY, nome_fantasia=None, bairro="Only in the lesser repeat"),
        site(
            KEY,
            nome_fantasia=' Café  "Sol"\\/ ',
            situacao_cadastral="2",
            data_inicio_atividade="20201301",
            cnaes_secundarios="1, 2,,",
            logradouro="Rua\nUm",
            uf="SP",
            codigo_municipio="3550308",
            ddd1="11",
            fax=" 5 5",
            correio_eletronico="A@B.example",
        ),
        site(BARE_KEY, situacao_cadastral=None, identificador_matriz_filial="9"),
        site(PADDED_KEY, cnpj_basico=" 55666777"),
        site(KEY, cnpj_dv=None),
    ],
    "empresa": [
        {"cnpj_basico": COMPANY_KEY, "razao_social": None, "porte_empresa": "05"},
        {
            "cnpj_basico": COMPANY_KEY,
            "razao_social": "SOL LTDA",
            "natureza_juridica": "2062",
        },
        {"cnpj_basico": " 55666777", "razao_social": "PADDED"},
    ],
    "simples": [
        {"cnpj_basico": COMPANY_KEY, "opcao_simples": "S", "data_opcao_simples": "0"}
    ],
    "socio": [
        {
            "cnpj_basico": COMPANY_KEY,
            "nome_socio": "Zé",
            "qualificacao_socio": "49",
            "faixa_etaria": "9",
        },
        {"cnpj_basico": COMPANY_KEY, "identificador_socio": "7"},
    ],
    "natureza": [
        {"codigo": "2062", "descricao": "A"},
        {"codigo": "2062", "descricao": "Ltda "},
    ],
    "municipio": [{"codigo": "3550308", "descricao": "SÃO  PAULO"}],
    "qualificacao": [{"codigo": "49", "descricao": "Gestor"}],
}


@pytest.fixture
def tables(spark):
    return make_raw_tables(spark, **ROWS)


def test_document_serializes_to_expected_json(tables):
    empty_partner = dict.fromkeys(assembly.PARTNER_FIELDS, "")
    manager = empty_partner | {"qualificacao_socio": "Gestor"}
    expected = dict.fromkeys(assembly.DOCUMENT_FIELDS[:-1], "") | {
        "cnpj": KEY,
        "razao_social": "SOL LTDA",
        "nome_fantasia": 'Café "Sol"\\/',
        "situacao_cadastral": "Ativa",
        "matriz_filial": "Matriz",
        "data_inicio_atividade": "2020-13-01",
        "cnaes_secundarios": ["1", "2", "", ""],
        "natureza_juridica": "Ltda",
        "logradouro": "Rua Um",
        "uf": "SP",
        "municipio": "SÃO PAULO",
        "email": "A@B.example",
        "telefones": [
            {"ddd": "11", "numero": "", "is_fax": False},
            {"ddd": "", "numero": "5 5", "is_fax": True},
        ],
        "opcao_simples": "S",
        "data_opcao_simples": "0",
        "QSA": [
            empty_partner | {"identificador_socio": "7"},
            manager | {"nome_socio": "Zé", "faixa_etaria": "Mais de 80 anos"},
        ],
    }
    json_by_key = dict(serialize_documents(assembly.documents(tables)).collect())
    assert json_by_key.keys() == {KEY, BARE_KEY, PADDED_KEY}
    assert json_by_key[KEY] == json.dumps(
        expected, ensure_ascii=False, separators=(",", ":")
    )
    minimal_doc = json.loads(json_by_key[BARE_KEY])
    assert (
        minimal_doc["situacao_cadastral"],
        minimal_doc["matriz_filial"],
        minimal_doc["QSA"],
    ) == (None, "9", [])


def test_json_is_independent_of_input_row_order(spark, tables):
    reversed_rows = {name: rows[::-1] for name, rows in ROWS.items()}
    reordered_df = assembly.documents(make_raw_tables(spark, **reversed_rows))
    assert collect_sorted_tuples(
        serialize_documents(reordered_df)
    ) == collect_sorted_tuples(serialize_documents(assembly.documents(tables)))


def test_summary_card_counts_all_partners_and_lists_first_eight(spark, tables):
    names = [None, " b", "a", *"jihgfedc"]
    partners_df = make_raw_df(
        spark,
        "socio",
        *({"cnpj_basico": COMPANY_KEY, "nome_socio": name} for name in names),
    )
    cards_df = cards.build_summary_cards(tables.replacing(socio=partners_df))
    (card,) = records(cards_df.filter(f"cnpj = '{KEY}'"))
    assert (card["total_socios"], card["socios"]) == (11, "Sócio, a, b, c, d, e, f, g")
    assert (card["endereco"], card["telefones"]) == (
        "Rua Um · SÃO PAULO / SP",
        "11 · 5 5",
    )


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_KEYS, 0])
def test_lookup_matches_exported_json(spark, tables, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    json_by_key = dict(serialize_documents(assembly.documents(tables)).collect())
    lookup_keys = [KEY, "11222333000299", PADDED_KEY]
    expected = [(key, key in json_by_key, json_by_key.get(key)) for key in lookup_keys]
    assert (
        collect_sorted_tuples(
            lookup.look_up(tables, make_df(spark, "cnpj string", *zip(lookup_keys)))
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            lookup.look_up_keys(tables, [*lookup_keys, "11.222.333/0001-81"])
        )
        == expected
    )


@pytest.mark.parametrize("fit_in_lists", [True, False])
def test_bulk_lookup_filters_table_scans(spark, monkeypatch, fit_in_lists):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    if not fit_in_lists:
        monkeypatch.setattr(lookup, "MAX_LISTED_COMPANIES", 0)
    tables = make_raw_tables(
        spark, **{name: [*rows, *rows, {}] for name, rows in ROWS.items()}
    )
    json_by_key = dict(serialize_documents(assembly.documents(tables)).collect())
    request_rows = [
        ("x", KEY),
        ("y", KEY),
        (None, BARE_KEY),
        ("", PADDED_KEY),
        ("z", None),
    ]
    request_rows.append(("z", "11222333000299"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = lookup.look_up(
            tables, make_df(spark, "uf string, cnpj string", *request_rows)
        )
        plan = get_final_plan(result_df)
        actual = collect_sorted_tuples(result_df)
    assert actual == sorted(
        (
            (*row, row[1] in json_by_key, json_by_key.get(row[1]))
            for row in request_rows
        ),
        key=repr,
    )
    assert plan.count("LeftSemi, BuildRight") == (4 if fit_in_lists else 0)


def test_lookup_handles_no_keys_and_empty_registry(spark, tables):
    assert (
        collect_sorted_tuples(lookup.look_up(tables, make_df(spark, "cnpj string")))
        == []
    )
    single_key_df = make_df(spark, "cnpj string", (KEY,))
    assert collect_sorted_tuples(
        lookup.look_up(make_raw_tables(spark), single_key_df)
    ) == [(KEY, False, None)]


def test_lookup_rejects_key_without_14_digits(tables):
    with pytest.raises(ValueError, match="11.222"):
        lookup.look_up_keys(tables, "11.222")


def test_partner_digest_changes_iff_partner_list_changes(spark):
    def compute_digest(*names):
        partners = [{"cnpj_basico": COMPANY_KEY, "nome_socio": name} for name in names]
        tables = make_raw_tables(spark, estabelecimento=[site(KEY)], socio=partners)
        establishments_df = assembly.deduplicate_establishments(
            tables["estabelecimento"]
        )
        return tuple(
            assembly.assemble_documents(
                establishments_df, tables, partners=assembly.PARTNER_DIGEST_EXPR
            )
            .first()
            .qsa
        )

    assert compute_digest("a", "b") == compute_digest(" b", "a")
    assert (
        len(
            {
                compute_digest(),
                compute_digest(None),
                compute_digest("a"),
                compute_digest("a", "a"),
                compute_digest("a", "b"),
            }
        )
        == 5
    )


def test_fingerprints_match_iff_documents_are_equal(spark, small_dir):
    fingerprints_df = document_fingerprints(spark, small_dir)
    assert_matches_sql(
        fingerprints_df.drop("fingerprint"), "first_equal_documents", small_dir
    )
    assert fingerprints_df.filter("NOT fingerprint RLIKE '^[0-9a-f]{16}$'").isEmpty()
