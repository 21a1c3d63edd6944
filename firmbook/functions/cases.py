"""Builders for SQL literals and mapping-based CASE expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

Value = str | int | float | date | None


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def literals(values: Iterable[Value]) -> str:
    """Format values as comma-separated SQL literals for `IN (...)` and `array(...)`."""
    return ", ".join(literal(value) for value in values)


def decode(code: str, labels: Mapping[str, Value], default: Value = None) -> str:
    """Map a code to its label, falling back to `default` for unknown or null codes."""
    map_expr = f"map({literals(item for entry in labels.items() for item in entry)})"
    return f"coalesce({map_expr}[{code}], {literal(default)})"


def case_when(rules: Mapping[str, Value], default: Value = None) -> str:
    """Build a CASE expression from ordered rules. Null conditions are treated as false."""
    branches = " ".join(
        f"WHEN {rule} THEN {literal(value)}" for rule, value in rules.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def tier(measure: str, thresholds: Mapping[int | float, Value], default: Value) -> str:
    """Return the value for the highest threshold `measure` meets; `default` if none or null."""
    descending = sorted(thresholds.items(), reverse=True)
    return case_when(
        {f"{measure} >= {threshold}": value for threshold, value in descending}, default
    )


def matching_condition_names(conditions: Mapping[str, str]) -> str:
    """Build a sorted array of the names whose conditions are true."""
    names = (
        f"if({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    )
    return f"array_compact(array({', '.join(names)}))"
