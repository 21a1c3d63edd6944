"""SQL expressions for text cleaning."""

import unicodedata

from firmbook.functions.cases import literal

# Bytes that are printable characters in CP1252 but control codes in ISO-8859-1.
_CP1252_BYTES = bytes(
    b for b in range(0x80, 0xA0) if bytes([b]).decode("cp1252", "ignore")
)

# Accented uppercase Latin-1 letters and their unaccented equivalents.
_ACCENTED = "".join(
    chr(code) for code in range(0xC0, 0xDE) if unicodedata.decomposition(chr(code))
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches. Unlike `$`, this allows no trailing newline."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def has_content(text: str) -> str:
    """Check whether the text contains a non-whitespace character."""
    return rf"({text} RLIKE r'\P{{IsWhite_Space}}')"


def squeeze(text: str) -> str:
    """Trim Unicode whitespace and collapse each internal run into a single space.

    Nearly all values are printable Latin-1 with single spaces. A fast path detects these in less
    than half the time of the regex replacement.
    """
    is_clean = f"{full_match(text, '[ -~¡-ÿ]*+')} AND NOT contains({text}, '  ')"
    return rf"trim(if({is_clean}, {text}, regexp_replace({text}, r'\p{{IsWhite_Space}}+', ' ')))"


def normalize_whitespace_or_empty(text: str) -> str:
    """Normalize whitespace with `squeeze`, replacing null with an empty string."""
    return f"coalesce({squeeze(text)}, '')"


def upper_clean(text: str) -> str:
    """Trim spaces and convert to uppercase."""
    return f"upper(trim({text}))"


def lower_trim(text: str) -> str:
    """Trim spaces and convert to lowercase."""
    return f"lower(trim({text}))"


def fold(text: str) -> str:
    """Normalize text for matching: uppercase, strip accents and replace punctuation with spaces."""
    unaccented = f"translate(upper({text}), '{_ACCENTED}', '{_UNACCENTED}')"
    return rf"trim(regexp_replace({unaccented}, r'[^\p{{L}}\p{{N}}]+', ' '))"


def concat_non_empty(separator: str, *parts: str) -> str:
    """Concatenate parts with `separator`, skipping nulls and empty strings."""
    args = ", ".join(f"nullif({part}, '')" for part in parts)
    return f"concat_ws({literal(separator)}, {args})"


def split_codes(codes: str) -> str:
    """Split on commas and normalize whitespace; return an empty array for null or empty input."""
    return f"if({codes} != '', split({squeeze(codes)}, ' ?, ?'), array())"


def decode_latin1(content: str) -> str:
    """Decode bytes as ISO-8859-1, which maps every possible byte to one character."""
    return f"decode(CAST({content} AS binary), 'ISO-8859-1')"


def latin1_to_cp1252(text: str) -> str:
    """Repair CP1252 text that was decoded as ISO-8859-1, since Spark does not support CP1252."""
    latin1_chars = _CP1252_BYTES.decode("latin-1")
    cp1252_chars = _CP1252_BYTES.decode("cp1252")
    return rf"if({text} RLIKE r'[\x80-\x9f]', translate({text}, '{latin1_chars}', '{cp1252_chars}'), {text})"
