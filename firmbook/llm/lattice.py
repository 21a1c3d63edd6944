"""Segment words into pieces with the Viterbi algorithm over a lattice built by a join.

Every substring of a word that matches a piece is an edge between two character positions. A SQL
`aggregate` over the edges tracks the best path to each position. For a unigram model, that is the
most probable path.

A BPE model has no probabilities, and summing its scores would not reproduce its tokenizer's ids.
However, a segmentation matches BPE if and only if no merge across two adjacent pieces precedes the
merges within them (Berglund and van der Merwe, 2023). Rejecting such transitions leaves exactly
one path to each position.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from firmbook.frames import create_local_df
from firmbook.functions.cases import literals
from firmbook.llm.expressions import let
from firmbook.llm.piece_model import NEVER_MERGED, PIECE_SCHEMA, PieceModel

# The Viterbi accumulator. For each position, `via` holds the index of the best path's last edge and
# `totals` holds that path's score. Spark copies the state at every step, so it holds only numbers.
_INITIAL_STATE = "struct(array(-1) AS via, array(0D) AS totals)"

# Check whether an edge `c` crosses the start of `e` and merges before either of its own boundaries
# is merged away. Rank ties go to the leftmost merge. Such edges sort between the previous edge and `e`.
_PREVIOUS_EDGE = "best.via[e.start]"
_MERGES_ACROSS_BOUNDARY = f"""exists(slice(lattice, {_PREVIOUS_EDGE} + 2, e.index - {_PREVIOUS_EDGE} - 1), c ->
    c.start < e.start AND c.stop > e.start AND c.start >= lattice[{_PREVIOUS_EDGE}].start
    AND c.merged_at < lattice[{_PREVIOUS_EDGE}].seams[c.start - lattice[{_PREVIOUS_EDGE}].start]
    AND c.merged_at <= e.seams[c.stop - e.start])"""


def _viterbi(model: PieceModel) -> str:
    """Build SQL for each position's backpointer (`via`) from `edges` sorted by stop and start."""
    index_edge = (
        "(e, n) -> (n AS index, e.stop, e.start, e.score, e.merged_at, e.seams)"
    )
    path_score = "best.totals[e.start] + e.score"
    # BPE allows one transition to each position. The single character is the fallback.
    is_allowed = (
        f"e.start IN (0, e.stop - 1) OR NOT {_MERGES_ACROSS_BOUNDARY}"
        if model.is_bpe
        else "true"
    )

    def append_edge_if_allowed(backpointers: str, scores: str) -> str:
        state = f"(array_append({backpointers}, e.index) AS via, array_append({scores}, {path_score}) AS totals)"
        return f"if({is_allowed}, {state}, best)"

    step = f"""CASE
        WHEN size(best.via) = e.stop THEN {append_edge_if_allowed("best.via", "best.totals")}
        WHEN {path_score} > best.totals[e.stop]
            THEN {append_edge_if_allowed("slice(best.via, 1, e.stop)", "slice(best.totals, 1, e.stop)")}
        ELSE best END"""
    forward_pass = f"aggregate(lattice, {_INITIAL_STATE}, (best, e) -> {step}).via"
    return let("lattice", f"transform(edges, {index_edge})", forward_pass)


def _backtrack_ids(model: PieceModel) -> str:
    """Build SQL for the best path's token ids by following `via` back from the end of the word."""
    stops = """aggregate(sequence(length(word), 1, -1), array(length(word)), (stops, at) ->
        if(at = edges[via[stops[0]]].start, array_prepend(stops, at), stops))"""
    character_bytes = "regexp_extract_all(hex(substr(word, at, 1)), '..', 0)"
    byte_id = f"array({literals(model.byte_ids)})[int(conv(digits, 16, 10))]"
    byte_fallback_ids = f"transform({character_bytes}, digits -> {byte_id})"
    piece_id = "edges[via[at]].id"
    ids = f"if({piece_id} IS NULL, {byte_fallback_ids}, array({piece_id}))"
    return f"flatten(transform({stops}, at -> {ids}))"


def segment(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a column of piece `ids` to rows with a distinct, non-empty `word`.

    Only the piece table is broadcast, and its size is fixed by the model. If `words_df` is
    partitioned by any of its columns, edges are grouped within each partition without a shuffle.
    """
    pieces_df = create_local_df(words_df.sparkSession, model.piece_rows(), PIECE_SCHEMA)
    edge = (
        f"struct(stop, start, id, coalesce(score, {model.unknown_score!r}D) AS score, merged_at,"
        f" coalesce(seams, array({NEVER_MERGED}, {NEVER_MERGED})) AS seams)"
    )
    return (
        words_df.selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(stop - {model.longest_piece}, 0), stop - 1)) AS start",
        )
        .join(
            broadcast(pieces_df),
            expr("piece = substr(word, start + 1, stop - start)"),
            "left",
        )
        .filter("id IS NOT NULL OR stop - start = 1")
        .groupBy(*words_df.columns)
        .agg(expr(f"sort_array(collect_list({edge})) AS edges"))
        .selectExpr(
            *words_df.columns,
            f"{let('via', _viterbi(model), _backtrack_ids(model))} AS ids",
        )
    )
