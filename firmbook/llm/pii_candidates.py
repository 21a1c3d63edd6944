"""Spark SQL expressions that generate candidate PII spans and the features used to score them.

Every pattern runs in time linear in the text length: quantifiers are possessive or bounded, and
matching never restarts inside a run of characters that has already failed.
"""

from typing import NamedTuple

from firmbook.functions.cases import literal
from firmbook.llm.expressions import fixed_width_substring, let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "identity", "account", "secret")

CONTEXT_CHARS = 32


def _extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _luhn_check_sql(value: str) -> str:
    """Build SQL that checks that a value has 12 to 19 digits and a valid Luhn checksum."""
    terms = (
        f"transform(regexp_extract_all(reverse({_extract_digits(value)}), '.', 0),"
        " (d, place) -> int(if(place % 2 = 0, d, translate(d, '0123456789', '0246813579'))))"
    )
    checksum = f"aggregate({terms}, 0, (total, term) -> total + term)"
    return f"if(length({_extract_digits(value)}) BETWEEN 12 AND 19, {checksum} % 10 = 0, false)"


def _iban_check_sql(value: str) -> str:
    """Build SQL for the IBAN checksum: move the first four characters to the end and check mod 97 = 1."""
    characters = (
        f"regexp_extract_all(substr({value}, 5, 40) || left({value}, 4), '[0-9A-Z]', 0)"
    )
    step = "(rest, c) -> (rest * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97"
    return f"aggregate({characters}, 0, {step}) = 1"


def _octet_check_sql(value: str) -> str:
    return f"forall(split({value}, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"


class CandidateGenerator(NamedTuple):
    """A regex that generates candidates. A `value` satisfying the `certain` predicate skips scoring."""

    kind: str
    pattern: str
    certain: str = "false"


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _octet_check_sql("value")
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _luhn_check_sql("value")),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_extract_digits('value')}) BETWEEN 9 AND 15",
    ),
    # An obfuscated email address with "at" spelled out.
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
    ),
    # IPv6.
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])"
    ),
    # A card number in a standard format, even if more digit groups follow it.
    CandidateGenerator(
        "card", r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}(?:[ .-][0-9]{4}){3})(?![0-9])"
    ),
    # A phone number in a standard format, with an optional country code.
    CandidateGenerator(
        "phone",
        r"(?<![\w+(])(?:\+\d{1,3} )?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,5}[ .-]\d{4}(?!\d)",
    ),
    # A US social security number or a Brazilian taxpayer number (CPF).
    CandidateGenerator(
        "identity", r"(?<!\d)\d{3}(?:-\d{2}-\d{4}|\.\d{3}\.\d{3}-\d{2})(?!\d)"
    ),
    # An IBAN.
    CandidateGenerator(
        "account",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    # A long token containing a digit, or the value in a key-value pair.
    CandidateGenerator("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+"),
    CandidateGenerator("secret", r"""(?<=[=:] ?["']?)[^\s"',;=:]{6,}+"""),
)

# Every generator requires one of these characters, so text without any is scanned only once.
_PREFILTER_PATTERN = r"[0-9@=:(\[]"

# Keyword prefixes that indicate the kind of the following span, matched at word or camelCase boundaries.
_WORD_START = "(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
CONTEXT_KEYWORDS = {
    "payment": "card|visa|mastercard|amex|iban|account|pay",
    "telephone": "phone|tel\\b|call|mobile|fax|contact",
    "identity": "ssn|social security|cpf|taxpayer",
    "network": "ip|host|server|client|address",
    "credential": "token|secret|passw|pwd|key|apikey|bearer|auth|credential",
    "impersonal": "order|invoice|version|isbn|serial|part|ticket|commit|sha|checksum|total|track",
}

_FORMAT_FEATURES = (
    "length(value)",
    f"length({_extract_digits('value')})",
    "regexp_count(value, '[0-9]') / length(value)",
    "regexp_count(value, '[A-Z]') / length(value)",
    "regexp_count(value, '[a-z]') / length(value)",
    "regexp_count(value, '[ .-]')",
    "regexp_count(value, ':')",
    "regexp_count(value, '/')",
    "contains(value, '(')",
    "contains(value, '::')",
    "value RLIKE '^[0-9a-fA-F-]++$'",
    "value RLIKE '^(AKIA|gh[pos]_|sk-|xox[bp]-)'",
    _luhn_check_sql("value"),
    _iban_check_sql("value"),
    _octet_check_sql("value"),
)

_CONTEXT_FEATURES = (
    *(
        f"before RLIKE {literal(f'{_WORD_START}(?i:{keywords})')}"
        for keywords in CONTEXT_KEYWORDS.values()
    ),
    f"""before RLIKE {literal('''[=:] ?["']?$''')}""",
    "before RLIKE '[0-9][ .-]?$'",
    "before RLIKE '[A-Za-z_/-]$'",
    "after RLIKE '^[ .-]?[0-9]'",
    "after RLIKE '^[A-Za-z_/-]'",
)

FEATURES = (
    *(
        f"span.generator = {generator_id}"
        for generator_id in range(len(CANDIDATE_GENERATORS))
    ),
    *_FORMAT_FEATURES,
    *_CONTEXT_FEATURES,
)


def _generator_matches_sql(
    text_col: str, generator_id: int, generator: CandidateGenerator
) -> str:
    pattern = literal(generator.pattern)
    return let(
        "matched",
        f"regexp_extract_all({text_col}, {pattern}, 0)",
        f"struct({generator_id} AS generator, {PII_KINDS.index(generator.kind)} AS kind, matched AS matches,"
        f" transform(matched, value -> {generator.certain}) AS certain,"
        f" if(size(matched) > 0, split({text_col}, {pattern}), array()) AS gaps)",
    )


def candidate_spans_sql(text_col: str) -> str:
    """Build SQL for an array of candidate spans with `start`, `stop`, `kind`, `generator` and `certain`.

    Spans may overlap. Spark does not return match offsets, so they are computed as a cumulative sum
    of the lengths of the matches and the gaps between them.
    """
    generator_matches = ", ".join(
        _generator_matches_sql(text_col, *entry)
        for entry in enumerate(CANDIDATE_GENERATORS)
    )
    stops = prefix_scan(
        "transform(g.matches, (m, i) -> length(g.gaps[i]) + length(m))", "{} + {}"
    )
    span = (
        "struct(stop - length(g.matches[i]) AS start, stop AS stop, g.kind AS kind,"
        " g.generator AS generator, g.certain[i] AS certain)"
    )
    non_empty_matches = f"filter(array({generator_matches}), g -> size(g.matches) > 0)"
    spans = f"flatten(transform({non_empty_matches}, g -> transform({stops}, (stop, i) -> {span})))"
    return f"if({text_col} RLIKE {literal(_PREFILTER_PATTERN)}, {spans}, array())"


def features(fixed_width_text: str) -> str:
    """Build SQL for the `FEATURES` array of the candidate `span` in text encoded by `to_fixed_width`."""
    bindings = {
        "value": fixed_width_substring(fixed_width_text, "span.start", "span.stop"),
        "before": fixed_width_substring(
            fixed_width_text, f"greatest(span.start - {CONTEXT_CHARS}, 0)", "span.start"
        ),
        "after": fixed_width_substring(
            fixed_width_text, "span.stop", f"span.stop + {CONTEXT_CHARS}"
        ),
    }
    expression = f"array({', '.join(f'double({feature})' for feature in FEATURES)})"
    for name, substring_sql in bindings.items():
        expression = let(name, substring_sql, expression)
    return expression
