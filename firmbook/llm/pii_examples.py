"""Synthetic sentences with and without PII, for use when no annotated data is available.

All values are randomly generated from format patterns. None is real PII or a working credential.
"""

import json
import random
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, stop: int>>"
)

# Each placeholder in a format pattern is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}


def _with_luhn_digit(value: str) -> str:
    digits = [int(character) for character in value[:-1] if character.isdigit()][::-1]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return value[:-1] + str(-total % 10)


def _with_wrong_luhn_digit(value: str) -> str:
    return value[:-1] + str((int(_with_luhn_digit(value)[-1]) + 3) % 10)


def _with_iban_digits(value: str) -> str:
    rearranged = (value[4:] + value[:2]).replace(" ", "") + "00"
    number = int("".join(str(int(character, 36)) for character in rearranged))
    return f"{value[:2]}{98 - number % 97:02}{value[4:]}"


class _ExampleTemplate(NamedTuple):
    """Value formats (`shapes`) and their contexts (`settings`). Hard negatives have no `kind`."""

    kind: str | None
    shapes: tuple[str, ...]
    settings: tuple[str, ...]
    finish: Callable[[str], str] = str


_BARE_CONTEXTS = ("{}", "{},", "{}.", "({})")
_NON_PII_CONTEXTS = (
    "order {}",
    "invoice no. {}",
    "serial {}",
    "part {}",
    "tracking: {}",
    "ticket {}",
)
_SECRET_CONTEXTS = (
    'token = "{}"',
    "API_KEY={}",
    "password: {}",
    "secret = '{}'",
    '"auth": "{}"',
)
_CARD_FORMATS = (
    "#" * 16,
    "#" * 15,
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
)
_PHONE_FORMATS = ("(###) ###-####", "###-###-####", "###.###.####", "(##) #####-####")
_IBAN_FORMATS = (
    "DE## #### #### #### #### ##",
    "GB##^^^^##############",
    "FR#########################",
)
_TOKEN_FORMATS = ("%" * 32, "%" * 40, "%" * 64, "^" * 40, "*" * 24, "*" * 43)

_EXAMPLE_TEMPLATES = (
    _ExampleTemplate(
        "email",
        ("~~~~.##@~~~.test", "~~~~~ [at] ~~~~ [dot] test", "~~~(at)~~~~.test"),
        _BARE_CONTEXTS,
    ),
    _ExampleTemplate(
        "ip",
        ("1##.##.#.1##", "2001:db8::%%%%", ":".join(["%%%%"] * 8)),
        (*_BARE_CONTEXTS, "host {}"),
    ),
    _ExampleTemplate(
        "card",
        _CARD_FORMATS,
        (*_BARE_CONTEXTS, "card {}", "Visa: {}"),
        _with_luhn_digit,
    ),
    _ExampleTemplate(
        "card",
        _CARD_FORMATS[:2],
        ("{} ################", "#### {}", "{} ###"),
        _with_luhn_digit,
    ),
    _ExampleTemplate(
        "card",
        _CARD_FORMATS,
        ("card number {}", "my Mastercard is {}"),
        _with_wrong_luhn_digit,
    ),
    _ExampleTemplate(
        "phone",
        (*_PHONE_FORMATS, "+# (###) ###-####"),
        (*_BARE_CONTEXTS, "call {}", "Tel: {}", "{} ###"),
    ),
    _ExampleTemplate(
        "phone", ("0## #### ####", "### ### ####"), ("phone {}", "mobile: {}", "fax {}")
    ),
    _ExampleTemplate(
        "identity",
        ("###-##-####", "###.###.###-##"),
        (*_BARE_CONTEXTS, "SSN {}", "CPF: {}"),
    ),
    _ExampleTemplate(
        "account",
        _IBAN_FORMATS,
        (*_BARE_CONTEXTS, "IBAN {}", "pay to {}"),
        _with_iban_digits,
    ),
    _ExampleTemplate(
        "secret", _TOKEN_FORMATS, (*_SECRET_CONTEXTS, "Authorization: Bearer {}")
    ),
    _ExampleTemplate(
        "secret", _TOKEN_FORMATS[:3], tuple(map(str.upper, _SECRET_CONTEXTS)), str.upper
    ),
    _ExampleTemplate(
        "secret", ("~~~~~~##", "*********#!", "~~~~_~~~~#"), _SECRET_CONTEXTS
    ),
    _ExampleTemplate(
        "secret",
        ("AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31),
        _BARE_CONTEXTS,
    ),
    _ExampleTemplate(
        None,
        _CARD_FORMATS,
        (*_BARE_CONTEXTS, *_NON_PII_CONTEXTS),
        _with_wrong_luhn_digit,
    ),
    _ExampleTemplate(
        None, _CARD_FORMATS[:2], ("{}", "{} #####", "##### {}"), _with_wrong_luhn_digit
    ),
    _ExampleTemplate(
        None,
        (*_PHONE_FORMATS[1:3], "###-##-####", "978-#-###-#####-#"),
        (*_NON_PII_CONTEXTS, "ISBN {}"),
    ),
    _ExampleTemplate(
        None,
        ("19## 19## 20##", "## ### ####", "20##-0#-1#", "##", "####", "+##.#"),
        _BARE_CONTEXTS,
    ),
    _ExampleTemplate(
        None,
        ("#.#.9##.####", "##.4##.7##.###"),
        (*_BARE_CONTEXTS, "version {}", "total {}"),
    ),
    _ExampleTemplate(
        None,
        ("1#:3#:0#", "##:##:##:##", "XY## ^^^^ ^^^^", "AB##^^^^^^^^"),
        (*_BARE_CONTEXTS, "at {}"),
    ),
    _ExampleTemplate(
        None,
        _TOKEN_FORMATS,
        (*_BARE_CONTEXTS, "commit {}", "sha256: {}", 'checksum = "{}"', "id={}"),
    ),
    _ExampleTemplate(
        None,
        ("~~~~/~~~~~~/20##/~~~~~-~~~~", "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
        _BARE_CONTEXTS,
    ),
    _ExampleTemplate(
        None,
        ("~~~~~~~", "~~~~~~##", "######"),
        ("note: {}", 'colour = "{}"', "size={}"),
    ),
    _ExampleTemplate(
        None,
        ("~~~~~~~", "~~~~~~~~~~"),
        ("the key point: {}", "author: {}", "secretary: {}"),
    ),
)


def _generate_example(template: _ExampleTemplate, rng: random.Random) -> dict:
    def fill_pattern(pattern: str) -> str:
        return "".join(
            rng.choice(_ALPHABETS.get(character, character)) for character in pattern
        )

    def random_words() -> str:
        return " ".join(
            fill_pattern("~" * rng.randint(2, 8)) for _ in range(rng.randint(0, 5))
        )

    value = template.finish(fill_pattern(rng.choice(template.shapes)))
    prefix, suffix = map(fill_pattern, rng.choice(template.settings).split("{}"))
    prefix = f"{random_words()} {prefix}".lstrip()
    span = {
        "kind": template.kind,
        "start": len(prefix),
        "stop": len(prefix) + len(value),
    }
    return {
        "text": f"{prefix}{value}{suffix} {random_words()}",
        "spans": [span] if template.kind else [],
    }


def generate_synthetic_examples(
    spark: SparkSession, per_family: int = 90, seed: int = 0
) -> DataFrame:
    """Generate rows matching `ANNOTATED_SCHEMA`, deterministically for a given seed."""
    rng = random.Random(seed)
    rows = [
        _generate_example(template, rng)
        for template in _EXAMPLE_TEMPLATES
        for _ in range(per_family)
    ]
    examples_array = from_json(
        lit(json.dumps(rows)), f"array<struct<{ANNOTATED_SCHEMA}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(examples_array))
