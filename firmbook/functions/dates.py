"""SQL expressions for registry dates, which arrive as yyyymmdd strings."""

from firmbook.functions.text import full_match, normalize_whitespace_or_empty

# Sentinel values that represent a missing date.
NULL_DATE_VALUES = ("", "0", "00000000")


def _hyphenate_date(text: str) -> str:
    return f"concat_ws('-', substr({text}, 1, 4), substr({text}, 5, 2), substr({text}, 7, 2))"


def parse_date(text: str) -> str:
    """Parse exactly eight digits as a date; return null for other formats or invalid dates."""
    is_well_formed = full_match(text, "(?!0000)[0-9]{8}")
    return f"if({is_well_formed}, try_cast({_hyphenate_date(text)} AS date), NULL)"


def iso_date_text(text: str) -> str:
    """Format eight digits as yyyy-mm-dd without validating the date.

    Other values are whitespace-normalized, and null becomes an empty string.
    """
    return f"if({full_match(text, '[0-9]{8}')}, {_hyphenate_date(text)}, {normalize_whitespace_or_empty(text)})"


def time_bucket(timestamp: str, seconds: int) -> str:
    """Return a timestamp's fixed-width bucket index, independent of the session time zone."""
    micros = f"unix_micros({timestamp})"
    bucket_micros = seconds * 1_000_000
    return f"(({micros} - pmod({micros}, {bucket_micros})) DIV {bucket_micros})"
