"""SQL expressions for numeric parsing, safe division, rounding and aggregation."""

from firmbook.functions.text import full_match


def integer_code(text: str) -> str:
    """Parse digits as an int, ignoring surrounding spaces; return null if invalid or too large."""
    return f"if({full_match(text, ' *[0-9]+ *')}, try_cast({text} AS int), NULL)"


def amount(text: str) -> str:
    """Parse an amount with a decimal comma or point; return 0 if missing and null if invalid."""
    is_well_formed = full_match(text, " *[+-]?(?:[0-9]+[.,]?[0-9]*|[.,][0-9]+) *")
    number = f"CASE WHEN coalesce({text}, '') = '' THEN '0' WHEN {is_well_formed} THEN {text} END"
    return f"try_cast(replace({number}, ',', '.') AS decimal(18,2))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient as a double, or null if `denominator` is 0."""
    return f"try_divide(CAST({numerator} AS double), {denominator})"


def percent(part: str, total: str) -> str:
    """Return `part` as a percentage of `total` to two decimal places, or null if `total` is 0."""
    return f"round({safe_divide(f'100 * {part}', total)}, 2)"


def round_half_up(number: str, places: int = 2) -> str:
    """Round half up in the input type so that decimals round exactly, then cast to double."""
    return f"CAST(round({number}, {places}) AS double)"


def exact_mean(amounts: str) -> str:
    """Average decimals at scale 12. `avg` uses scale 6, which risks double-rounding errors."""
    return f"try_divide(sum({amounts}), count({amounts}))"


def hll_sketch(values: str) -> str:
    """Aggregate into a HyperLogLog sketch with 2 ** 14 registers (standard error under 1%)."""
    return f"hll_sketch_agg({values}, 14)"
