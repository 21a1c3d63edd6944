"""SQL expressions for CNPJ keys: 8 company digits, 4 establishment digits and 2 check digits."""

from firmbook.functions.cases import case_when, literals
from firmbook.functions.text import has_content, full_match, squeeze

KEY_LENGTH = 14

# Modulo-11 weights for the first and second check digits.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

# (leading separator, start position, length) for each group in the dd.ddd.ddd/dddd-dd mask.
MASK_GROUPS = (("", 1, 2), (".", 3, 3), (".", 6, 3), ("/", 9, 4), ("-", 13, 2))

# The raw establishment key and the normalized form used as the document key.
FULL_KEY = "concat(cnpj_basico, cnpj_ordem, cnpj_dv)"
DOCUMENT_KEY = squeeze(FULL_KEY)
HAS_DOCUMENT_KEY = has_content(FULL_KEY)


def is_company_key(text: str) -> str:
    """Check whether the text is exactly eight ASCII digits."""
    return full_match(text, "[0-9]{8}")


def extract_company_key(key: str) -> str:
    """Extract the company key from an establishment key."""
    return f"substr({key}, 1, 8)"


def extract_key_prefix(key: str) -> str:
    """Extract the two-character key prefix used to partition tables and exports."""
    return f"substr({key}, 1, 2)"


def only_digits(text: str) -> str:
    """Strip everything except ASCII digits; null becomes an empty string."""
    return f"coalesce(regexp_replace({text}, '[^0-9]+', ''), '')"


def typed_key(text: str) -> str:
    """Normalize a user-entered key to digits; return null unless it has exactly 14."""
    digits = only_digits(text)
    return f"if(length({digits}) = {KEY_LENGTH}, {digits}, NULL)"


def mask_key(digits: str) -> str:
    """Format a full or partial key with the standard CNPJ mask."""
    groups = (
        f"if(length({digits}) < {start}, '', '{separator}' || substr({digits}, {start}, {length}))"
        for separator, start, length in MASK_GROUPS
    )
    return f"concat({', '.join(groups)})"


def expected_check_digits(digits: str) -> str:
    """Compute the two check digits for a 14-digit key; return null for other lengths.

    Each is 11 minus the modulo-11 weighted sum of the preceding digits, with 10 and 11 mapped to 0.
    """
    terms = "transform(weights, (weight, i) -> weight * (ascii(substr(body, i + 1, 1)) - 48))"
    check_digit = f"pmod(aggregate({terms}, 0, (total, term) -> total - term), 11) % 10"
    weights = f"array({literals(FIRST_CHECK_WEIGHTS)}), array({literals(SECOND_CHECK_WEIGHTS)})"
    key = f"aggregate(array({weights}), left({digits}, 12), (body, weights) -> body || {check_digit})"
    return f"if(length({digits}) = {KEY_LENGTH}, substr({key}, 13), NULL)"


def key_validation_status(digits: str) -> str:
    """Classify a key as `bad_length`, `repeated` (all digits equal), `valid` or `wrong_check`."""
    rules = {
        f"length({digits}) != {KEY_LENGTH}": "bad_length",
        full_match(digits, r"(.)\1*"): "repeated",
        f"endswith({digits}, {expected_check_digits(digits)})": "valid",
    }
    return case_when(rules, "wrong_check")
