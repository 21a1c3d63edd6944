"""Test partner entity resolution and shell company scoring. All personal data is synthetic."""

import random
from collections import defaultdict
from itertools import combinations

from firmbook import Models, Tables
from firmbook.insights.shells import compute_shell_scores
from firmbook.ownership.identities import resolve_identities
from firmbook.storage.workspace import Scratch
from tests.support import get_final_plan, make_raw_df, records, site, make_raw_tables


def person(company_id, name, document, age="4"):
    return {
        "cnpj_basico": f"{company_id:08}",
        "identificador_socio": "2",
        "nome_socio": name,
        "cnpj_cpf_socio": document,
        "faixa_etaria": age,
    }


def test_mentions_resolve_to_expected_identities(spark):
    expected_groups = [
        [
            person(1, "João Paulo Teste", "***111111**"),
            person(2, " JOAO  P. TESTE", "***111111** "),
            person(3, "Teste, João Paulo", "000.111.111-00"),
            person(4, 'JOÃO PAULO TESTE "SEDE"', "***111111"),
            person(5, "João Paulo Teste; anexo", None),
        ],
        [person(6, "Outra Pessoa", "***111111**"), person(32, "Outra Pessoa", None)],
        [person(7, "Ana Exemplo", "***222222**"), person(7, "ANA EXEMPLO", "")],
        [person(18, "Ana Exemplo", "***333333**"), person(19, "ana exemplo", None)],
        [person(20, "Ana Exemplo", None), person(21, "Ana  Exemplo", None)],
        [person(30, "Ana Exemplo", None)],
        [person(31, "Outra Pessoa", None, age="9")],
    ]
    unresolvable_rows = [
        person(1, " ", "***111111**"),
        person(1, "UMA EMPRESA", "11222333000181"),
    ]
    # Companies 1 to 9 are in one city, 10 to 19 in the next, and so on.
    establishments = (
        site(f"{n:08}000100", codigo_municipio=str(n // 10)) for n in range(40)
    )
    models = Models(
        Tables.from_frames(
            spark,
            socio=make_raw_df(
                spark,
                "socio",
                *(row for rows in expected_groups for row in rows * 2),
                *unresolvable_rows,
            ),
            estabelecimento=make_raw_df(spark, "estabelecimento", *establishments),
        )
    )
    rows_by_person = defaultdict(list)
    for row in records(
        resolve_identities(models["stage_partners"], models["stage_establishments"])
    ):
        rows_by_person[row["person_id"]].append(row)

    assert [row["matched_by"] for row in rows_by_person.pop(None)] == ["unnamed"]

    def get_mention_keys(rows):
        return sorted((row["cnpj_basico"], row["nome_socio"]) for row in rows)

    assert sorted(map(get_mention_keys, rows_by_person.values())) == sorted(
        map(get_mention_keys, expected_groups)
    )
    largest_group = max(rows_by_person.values(), key=len)
    assert {row["person_companies"] for row in largest_group} == {5}
    assert {row["matched_by"] for row in largest_group} == {"document", "same_city"}


def resolve_mention_groups(spark, mentions):
    """Resolve (name, document, age) mentions and return their indices grouped by person."""
    rows = [person(n, *mention) for n, mention in enumerate(mentions)]
    models = Models(make_raw_tables(spark, socio=rows))
    groups = defaultdict(list)
    for row in records(
        resolve_identities(models["stage_partners"], models["stage_establishments"])
    ):
        groups[row["person_id"]].append(int(row["cnpj_basico"]))
    return sorted(map(sorted, groups.values()))


def test_abbreviated_names_match_only_when_unambiguous(spark):
    names = [
        ("Joao Paulo Silva", "4"),
        ("Joao Pedro Silva", "8"),
        ("Joao P Silva", "8"),
    ]
    names += [
        ("Joao Silva", "0"),
        ("Maria Clara Souza", "5"),
        ("Maria Clara Sousa", "5"),
    ]
    names += [("Maria Souza", "5"), ("Maria Clara Sonza", "9"), ("Maria C Souza", "2")]
    groups = resolve_mention_groups(
        spark, [(name, "***123456**", age) for name, age in names]
    )
    assert groups == [[0], [1, 2], [3], [4, 5, 6], [7], [8]]


def test_synthetic_name_variants_are_resolved_with_high_precision_and_recall(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices("ABCDEILMNORSTU", k=6)) for _ in range(30)]
    mentions, true_groups = [], []
    for _ in range(600):
        first, middle, last = rng.sample(words, 3)
        full_name, typo_pos = f"{first} {middle} {last}", rng.randrange(6)
        variants = [
            full_name.lower(),
            f"{last}, {first} {middle}",
            f"{first} {middle[0]}. {last}",
        ]
        variants += [
            f"{first} {last}",
            f"{first} {middle} {last[:typo_pos]}Z{last[typo_pos + 1 :]}",
        ]
        document, age = f"***{rng.randrange(150):06}**", str(rng.randint(3, 8))
        true_groups.append(range(len(mentions), len(mentions) + 3))
        mentions += [
            (name, document, age) for name in (full_name, *rng.sample(variants, 2))
        ]
    true_pairs, predicted_pairs = (
        {pair for group in groups for pair in combinations(group, 2)}
        for groups in (true_groups, resolve_mention_groups(spark, mentions))
    )
    true_positives = len(true_pairs & predicted_pairs)
    assert true_positives / len(predicted_pairs) > 0.95
    assert true_positives / len(true_pairs) > 0.95


def test_mentions_and_name_variants_are_never_broadcast(spark, monkeypatch):
    plans = []

    class PlanRecorder(Scratch):
        def save(self, df):
            plans.append(get_final_plan(df))
            return super().save(df)

    monkeypatch.setattr("firmbook.ownership.identities.Scratch", PlanRecorder)
    partners = [
        person(1, "Ana Maria Exemplo", "***111111**"),
        person(2, "Ana Maria Exemplo", None),
        person(3, "Outra Pessoa", "***111111**"),
    ]
    establishments = [site(f"{n:08}000100", codigo_municipio="1") for n in range(4)]
    models = Models(
        make_raw_tables(spark, socio=partners, estabelecimento=establishments)
    )
    identities_df = resolve_identities(
        models["stage_partners"], models["stage_establishments"]
    )
    assert sorted(row["person_companies"] for row in records(identities_df)) == [
        1,
        2,
        2,
    ]
    assert plans
    assert not any(
        "Broadcast" in plan for plan in [*plans, get_final_plan(identities_df)]
    )


def test_shell_companies_score_above_regular_companies_and_accounting_clients(spark):
    shell_ids, client_ids = range(60), range(60, 120)
    companies, establishments, partners = [], [], []
    for n in range(900):
        email_user = (
            "shell" if n in shell_ids else "client" if n in client_ids else str(n)
        )
        capital = 10**9 if n in shell_ids else 1000 * (1 + n % 20)
        companies.append({"cnpj_basico": f"{n:08}", "capital_social": str(capital)})
        address = {
            "cep": "0",
            "logradouro": "RUA",
            "numero": "0" if n in shell_ids else str(n),
        }
        establishments.append(
            site(
                f"{n:08}000100", correio_eletronico=f"{email_user}@x.example", **address
            )
        )
        partners.append(
            person(n, "LARANJA" if n in shell_ids else f"PESSOA {n}", "***000000**")
        )
    tables = Tables.from_frames(
        spark,
        empresa=make_raw_df(
            spark, "empresa", *companies, {"cnpj_basico": "99999999"}, {}
        ),
        estabelecimento=make_raw_df(
            spark, "estabelecimento", *establishments, site("88888888000100")
        ),
        socio=make_raw_df(spark, "socio", *partners),
    )
    scores = {
        int(row["cnpj_basico"]): row
        for row in records(compute_shell_scores(Models(tables)))
    }
    assert len(scores) == 901
    assert {n for n, row in scores.items() if row["risk_level"] != "BAIXO"} == set(
        shell_ids
    )
    expected_reasons = {
        "nominee_partner",
        "shared_address",
        "shared_email",
        "unusual_capital",
    }
    assert set(scores[0]["reasons"]) == expected_reasons
    assert (scores[60]["reasons"], scores[500]["shell_score"]) == (["shared_email"], 0)
    assert scores[99999999]["reasons"] == ["unreachable"]
