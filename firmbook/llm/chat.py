"""Render conversations with a chat template and verify the round trip, using only Spark SQL.

A template's grammar is

    conversation := turn*
    turn         := turn_start field role_end field turn_end

where a field contains no control string. Each turn is rendered, parsed and compared with its
source. The escape level increases until the two match, so text without conflicts is unchanged.

Escaping inserts a backslash after the first character of a control string: `</s>` becomes `<\\/s>`.
Text that already looks escaped gets an extra backslash, and the parser removes one.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.functions.cases import literal
from firmbook.llm.expressions import (
    fixed_width_substring,
    to_fixed_width,
    let,
    prefix_scan,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters built from `controls`, the strings that must be escaped in content.

    Its methods take and return SQL expressions.
    """

    turn_start: str
    role_end: str
    turn_end: str
    controls: tuple[str, ...]

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for delimiter in (self.role_end, self.turn_end):
            if not delimiter.startswith(self.controls):
                raise ValueError(f"{delimiter!r} must begin with a control string")

    def _controls_with(self, backslashes: str, suffix: str = "") -> str:
        """Build a regex capturing a control string's first character when `backslashes` follow it."""
        alternatives = (
            f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
            for control in self.controls
        )
        return literal(f"({'|'.join(alternatives)}){suffix}")

    def escape(self, field: str, level: str) -> str:
        """Level 0 changes nothing, 1 escapes control strings, and 2 their escaped forms too."""
        escape_controls, escape_all = (
            f"regexp_replace({field}, {self._controls_with(backslashes)}, {literal(r'$1\\')})"
            for backslashes in ("", r"\\*+")
        )
        return f"CASE {level} WHEN 0 THEN {field} WHEN 1 THEN {escape_controls} ELSE {escape_all} END"

    def unescape(self, field: str) -> str:
        """Restore the original content of a rendered field."""
        return f"regexp_replace({field}, {self._controls_with(r'\\++', r'\\')}, '$1')"

    def render(self, role: str, text: str) -> str:
        """Render one turn from already escaped fields."""
        turn_start, role_end, turn_end = map(
            literal, (self.turn_start, self.role_end, self.turn_end)
        )
        return f"concat({turn_start}, {role}, {role_end}, {text}, {turn_end})"

    def parse(self, rendered: str) -> str:
        """Parse rendered text into an array of (`role`, `text`) structs, or null if malformed."""
        chunks = f"split({rendered}, {literal(re.escape(self.turn_end))})"
        fields = (
            f"split(substring(chunk, {len(self.turn_start) + 1}),"
            f" {literal(re.escape(self.role_end))})"
        )
        is_well_formed = (
            f"startswith(chunk, {literal(self.turn_start)}) AND size(fields) = 2"
            f" AND NOT exists(fields, field -> field RLIKE {self._controls_with('')})"
        )
        role = self.unescape("fields[0]")
        text = self.unescape("fields[1]")
        content = f"struct({role} AS role, {text} AS text)"
        turn = let("fields", fields, f"if({is_well_formed}, {content}, NULL)")
        turns = f"transform(slice(chunks, 1, size(chunks) - 1), chunk -> {turn})"
        is_complete = (
            "element_at(chunks, -1) = '' AND forall(parsed, one -> one IS NOT NULL)"
        )
        return let(
            "chunks", chunks, let("parsed", turns, f"if({is_complete}, parsed, NULL)")
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    turn_start="<s>[INST]",
    role_end="[/INST]",
    turn_end="</s>",
    controls=("<s>", "</s>", "[INST]", "[/INST]"),
)

HEADER_TEMPLATE = ChatTemplate(
    turn_start="<|start_header_id|>",
    role_end="<|end_header_id|>\n\n",
    turn_end="<|eot_id|>",
    controls=(
        "<|begin_of_text|>",
        "<|start_header_id|>",
        "<|end_header_id|>",
        "<|eot_id|>",
    ),
)


def _escape_for_round_trip(template: ChatTemplate, source: str) -> str:
    """Build SQL that escapes a turn at the lowest level that round-trips to `source`."""
    role, text = (
        template.escape(f"{source}.{field}", "level") for field in ("role", "text")
    )
    round_tripped = template.parse(template.render("tried.role", "tried.text"))
    attempt = let(
        "tried",
        f"struct({role} AS role, {text} AS text)",
        f"if({round_tripped} = array({source}), tried, NULL)",
    )
    return (
        "aggregate(array(0, 1, 2), CAST(NULL AS struct<role: string, text: string>),"
        f" (accepted, level) -> coalesce(accepted, {attempt}),"
        " accepted -> coalesce(accepted, raise_error('the chat template is ambiguous')))"
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate one-row-per-turn input into `conv_id`, `part`, `formatted` text and `loss_mask`.

    The mask holds the `start` and `stop` code point offsets of each text from `loss_roles`. Turns
    are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are kept.
    A null role or text is treated as empty, rows with a null `conv_id` form one conversation, and
    empty input yields empty output.

    Each formatted text is a single value, so it must fit in a task's memory. `turns_per_part` splits
    a conversation by turn number into separately formatted parts that concatenate to the same text.
    """
    source_expr = "struct(coalesce(role, '') AS role, coalesce(text, '') AS text)"
    part_expr = f"floor(turn / {turns_per_part})" if turns_per_part else "0L"
    conversations = (
        turns.selectExpr(
            "conv_id", f"{part_expr} AS part", "turn", f"{source_expr} AS source"
        )
        .selectExpr("*", f"{_escape_for_round_trip(template, 'source')} AS shown")
        .groupBy("conv_id", "part")
        .agg(
            expr(
                "sort_array(collect_list(struct(turn IS NULL, turn, source, shown))) AS turns"
            )
        )
    )
    rendered = f"transform(turns.shown, t -> {template.render('t.role', 't.text')})"
    turn_stops = prefix_scan("transform(rendered, turn -> length(turn))", "{} + {}")
    text_stop = f"turn_stop - {len(template.turn_end)}"
    is_loss_role = (
        f"array_contains(array({', '.join(map(literal, loss_roles))}), t.source.role)"
    )
    span = f"struct({text_stop} - length(t.shown.text) AS start, {text_stop} AS stop)"
    mask = f"zip_with(turns, {turn_stops}, (t, turn_stop) -> if({is_loss_role}, {span}, NULL))"
    return conversations.selectExpr("*", f"{rendered} AS rendered").selectExpr(
        "conv_id",
        "part",
        "array_join(rendered, '') AS formatted",
        f"array_compact({mask}) AS loss_mask",
    )


def masked_texts(template: ChatTemplate = INSTRUCTION_TEMPLATE) -> str:
    """Build SQL that extracts and unescapes the `loss_mask` spans of `formatted`."""
    text = template.unescape(fixed_width_substring("wide", "span.start", "span.stop"))
    return let(
        "wide", to_fixed_width("formatted"), f"transform(loss_mask, span -> {text})"
    )
