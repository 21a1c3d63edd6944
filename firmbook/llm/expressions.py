"""Shared expression builders for the Spark SQL operators."""


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so Spark evaluates the value only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Build an inclusive prefix scan of an array using an associative `combine`, e.g. `"{} + {}"`.

    Each pass combines every element with an earlier one, doubling the stride each time. This is
    O(n log n), whereas appending to an array in a fold would be O(n^2).
    """
    strides = "transform(sequence(0, int(log2(size(items) + 1))), power -> shiftleft(1, power))"
    combined = combine.format("total", "totals[place - distance]")
    scan_step = (
        f"transform(totals, (total, place) -> if(place < distance, total, {combined}))"
    )
    return let(
        "items",
        values,
        f"aggregate({strides}, items, (totals, distance) -> {scan_step})",
    )


def to_fixed_width(text: str) -> str:
    """Encode text as UTF-32 so `fixed_width_substring` can slice it without scanning."""
    return f"encode(concat(' ', make_valid_utf8({text})), 'UTF-32')"


def fixed_width_substring(encoded_text: str, start: str, stop: str) -> str:
    """Extract the zero-based character range [`start`, `stop`) from `to_fixed_width` output."""
    byte_slice = (
        f"substring({encoded_text}, 4 * ({start}) + 5, 4 * (({stop}) - ({start})))"
    )
    # Prepend a space so a leading U+FEFF is not interpreted as a byte order mark.
    return f"substring(decode(concat(X'00000020', {byte_slice}), 'UTF-32'), 2)"
