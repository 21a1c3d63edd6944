"""Entity resolution for individual (non-company) partners.

A row identifies a person by a name with inconsistent spelling and, optionally, the six visible
digits of a masked ID number. Neither is unique: many people share a name or the same six digits.

1. Rows with the same digits match if their names are equal, ignoring case, accents, punctuation,
   trailing remarks and word order. If the age bands are equal, a one-letter typo is also allowed.
2. A name with abbreviated or omitted middle names matches a full name with the same digits,
   provided there is exactly one such person with a compatible age band.
3. A row without digits matches the only person with that name in its company, falling back to
   the company's city and then to its age band nationwide.
4. The remaining rows are grouped by name and city, or by name and company if the city is unknown.

Names are matched on shared keys, never pairwise, so frequent digits add no extra cost.
A row without digits never links two people, so common names cannot cause false transitive matches.
Mentions, spellings and people scale with the registry, so they are joined without broadcasts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, monotonically_increasing_id

from firmbook.frames import exprs, union_all
from firmbook.functions.keys import typed_key
from firmbook.functions.text import fold
from firmbook.models.intermediate import get_headquarters_cities
from firmbook.operators.components import connected_components, build_star_edges
from firmbook.operators.dedupe import keep_min_per_key
from firmbook.operators.joins import shuffle_join_aggregates
from firmbook.storage.workspace import Scratch

# The middle six digits of an eleven-digit personal ID number, masked or unmasked.
_VISIBLE_DIGITS_PATTERN = r"\A(?:\*+([0-9]{6})\**|[0-9]{3}([0-9]{6})[0-9]{2})\z"

# A remark that follows a name after a semicolon, a backslash, a spaced dash, a quote or a bracket.
_TRAILING_REMARK_PATTERN = (
    r'(?s)(?<=\S)(?:\s*[;\\]|\s+\p{Pd}\s|\s+["(][^")]*[")]\s*\z).*'
)

# Scopes in which to look for a unique documented person with the same name, in priority order.
_MATCH_SCOPES = {
    "same_company": "cnpj_basico",
    "same_city": "string(city)",
    "same_age_band": "nullif(faixa_etaria_codigo, '0')",
}


def _extract_mentions(partners: DataFrame, establishments: DataFrame) -> DataFrame:
    """Return the distinct non-company partner rows, each with a unique `mention` ID."""
    name = fold(f"regexp_replace(nome_socio_raw, r'{_TRAILING_REMARK_PATTERN}', '')")
    number = "regexp_replace(documento_socio, '[^0-9*]+', '')"
    personal_number = f"regexp_substr({number}, r'{_VISIBLE_DIGITS_PATTERN}')"
    digits = f"regexp_replace({personal_number}, r'{_VISIBLE_DIGITS_PATTERN}', '$1$2')"
    is_company = (
        f"tipo_socio = 'PESSOA_JURIDICA' OR {typed_key('documento_socio')} IS NOT NULL"
    )
    individuals = partners.filter(f"NOT ({is_company})").select(
        "cnpj_basico", "nome_socio_raw", "documento_socio", "faixa_etaria_codigo"
    )
    return (
        shuffle_join_aggregates(
            individuals.distinct(),
            get_headquarters_cities(establishments),
            "cnpj_basico",
        )
        .selectExpr("*", f"nullif({name}, '') AS name", f"{digits} AS digits")
        .withColumn("mention", monotonically_increasing_id())
    )


def _fuzzy_name_edges(spellings: DataFrame, scratch: Scratch) -> DataFrame:
    """Build edges between spellings that match up to word order or one deletion from each.

    Deletions are limited to words of five or more letters, since distinct short names often differ
    by a single letter.
    """
    sorted_name = "array_join(sort_array(split(name, ' ')), ' ')"
    in_long_word = r"substr('    ' || name, at, 9) RLIKE r'\S{5}'"
    deletion_variants = (
        f"transform(filter(sequence(1, length(name)), at -> {in_long_word}),"
        " at -> overlay(name, '', at, 1))"
    )
    variants_with_age = f"transform(array_union(array(name), {deletion_variants}), form -> concat_ws('|', form, age))"
    variants = spellings.selectExpr(
        "*", f"explode(array_append({variants_with_age}, {sorted_name})) AS form"
    )
    match_keys = variants.selectExpr("person AS node", "xxhash64(digits, form) AS tie")
    # Most keys have one spelling and yield no edge. Spellings are distinct, so no key is skewed.
    shared_keys = match_keys.selectExpr(
        "*", "count(*) OVER (PARTITION BY tie) > 1 AS shared"
    ).filter("shared")
    return build_star_edges(scratch.save(shared_keys.drop("shared")))


def _shortened_name_edges(spellings: DataFrame) -> DataFrame:
    """Build edges from each abbreviated name's `person` to its unique full-name match."""
    words = "split(name, ' ')"
    middle_word_pattern = r"r'(?<= )(\S)\S* '"

    def replace_each_middle_word(replacement: str) -> str:
        replaced = (
            f"transform({words}, (word, n) -> if(n = middle, {replacement}, word))"
        )
        return f"transform(sequence(1, size({words}) - 2), middle -> array_join({replaced}, ' '))"

    fully_shortened = (
        f"regexp_replace(name, {middle_word_pattern}, '{repl}')" for repl in ("$1 ", "")
    )
    short_forms = (
        f"concat(array({', '.join(fully_shortened)}),"
        f" {replace_each_middle_word('left(word, 1)')}, {replace_each_middle_word('NULL')})"
    )
    candidates = (
        spellings.filter(f"size({words}) > 2 AND name NOT RLIKE ' . '")
        .selectExpr(
            "digits", f"explode({short_forms}) AS name", "age AS their_age", "person"
        )
        .groupBy("digits", "name", "their_age")
        .agg(*exprs("min(person) AS one", "max(person) AS other"))
    )
    return (
        spellings.join(candidates.hint("merge"), ["digits", "name"])
        .filter("(age != their_age) IS NOT TRUE")
        .groupBy(expr("person AS src"))
        .agg(*exprs("min(one) AS dst", "max(other) AS other"))
        .filter("dst = other")
        .drop("other")
    )


def _merge_linked_spellings(
    spellings: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign the same `person` ID to all spellings in a connected component."""
    components = connected_components(edges).selectExpr("node AS person", "component")
    merged = shuffle_join_aggregates(spellings, components, "person").withColumn(
        "person", coalesce("component", "person")
    )
    return scratch.save(merged.drop("component"))


def _resolve_documented_mentions(documented: DataFrame, scratch: Scratch) -> DataFrame:
    """Add a numeric `person` ID to the mentions that have digits."""
    age = "mode(nullif(faixa_etaria_codigo, '0'), true) AS age"
    spellings = scratch.save(
        documented.groupBy("digits", "name").agg(*exprs("min(mention) AS person", age))
    )
    spellings = _merge_linked_spellings(
        spellings, _fuzzy_name_edges(spellings, scratch), scratch
    )
    spellings = _merge_linked_spellings(
        spellings, _shortened_name_edges(spellings), scratch
    )
    return scratch.save(
        documented.join(spellings.drop("age").hint("merge"), ["digits", "name"])
    )


def _explode_match_scopes(mentions: DataFrame, id_column: str) -> DataFrame:
    scopes = ", ".join(
        f"{priority}, '{rule}', '{priority} ' || {scope} || ' ' || name"
        for priority, (rule, scope) in enumerate(_MATCH_SCOPES.items())
    )
    stack_expr = (
        f"stack({len(_MATCH_SCOPES)}, {scopes}) AS (nearness, matched_by, namesakes)"
    )
    return mentions.selectExpr(id_column, stack_expr).filter("namesakes IS NOT NULL")


def _match_undocumented_by_name(
    undocumented: DataFrame, documented: DataFrame
) -> DataFrame:
    """Add `person` and `matched_by` from the first scope with a unique documented name match."""
    undocumented_names = undocumented.select("name").distinct()
    candidates = shuffle_join_aggregates(
        documented, undocumented_names, "name", "left_semi"
    )
    unique_candidates = (
        _explode_match_scopes(candidates, "person")
        .groupBy("namesakes")
        .agg(*exprs("min(person) AS person", "max(person) AS other"))
        .filter("person = other")
    )
    match_keys = _explode_match_scopes(undocumented, "mention")
    matches = shuffle_join_aggregates(
        match_keys, unique_candidates, "namesakes", "inner"
    )
    best_matches = keep_min_per_key(
        matches.drop("namesakes", "other"), ["mention"], by=["nearness"]
    )
    resolved = undocumented.join(best_matches.hint("merge"), "mention", "left")
    return resolved.fillna("name_only", "matched_by")


def resolve_identities(partners: DataFrame, establishments: DataFrame) -> DataFrame:
    """Return one row per distinct mention of an individual, with its resolved person.

    `person_id` hashes the person's lexicographically smallest spelling, so it does not depend on
    row order. `matched_by` is `document`, the scope in which the name matched, or `name_only`.
    Rows without a name are kept as `unnamed`, with a null `person_id`.
    """
    scratch = Scratch(partners.sparkSession, "identities")
    mentions = scratch.save(_extract_mentions(partners, establishments))
    named_mentions = mentions.filter("name IS NOT NULL")
    documented = _resolve_documented_mentions(
        named_mentions.filter("digits IS NOT NULL"), scratch
    )
    match_results = union_all(
        [
            documented.withColumn("matched_by", lit("document")),
            _match_undocumented_by_name(
                named_mentions.filter("digits IS NULL"), documented
            ),
            mentions.filter("name IS NULL").withColumn("matched_by", lit("unnamed")),
        ]
    )
    canonical_keys = documented.groupBy("person").agg(
        expr("min(digits || ' ' || name) AS anchor")
    )
    fallback_key = "coalesce('city ' || city, 'company ' || cnpj_basico) || ' ' || name"
    resolved = scratch.save(
        shuffle_join_aggregates(match_results, canonical_keys, "person").selectExpr(
            "cnpj_basico",
            "nome_socio_raw AS nome_socio",
            "documento_socio",
            "faixa_etaria_codigo",
            "name",
            f"md5(coalesce(anchor, {fallback_key})) AS person_id",
            "matched_by",
        )
    )
    scratch.keep_only(resolved)
    return _with_person_attributes(resolved)


def _with_person_attributes(resolved: DataFrame) -> DataFrame:
    """Replace each mention's `name` with the person's longest name and add their company count."""
    attributes = resolved.groupBy("person_id").agg(
        *exprs(
            "max(struct(length(name), name)).name AS person_name",
            "count(DISTINCT cnpj_basico) AS person_companies",
        )
    )
    mention_columns = [column for column in resolved.columns if column != "name"]
    return shuffle_join_aggregates(resolved, attributes, "person_id").select(
        *mention_columns, *attributes.columns[1:]
    )
