"""Queries that run each corpus operator on its full table and summarize results per document."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.frames import exprs
from firmbook.llm.chat import INSTRUCTION_TEMPLATE, format_conversations, masked_texts
from firmbook.llm.corpus import IS_HELD_OUT, read_table
from firmbook.llm.de_bruijn import remove_repeated_spans
from firmbook.llm.decontamination import find_contamination
from firmbook.llm.language_id import identify_language, fit_language_profiles
from firmbook.llm.piece_codec import encode
from firmbook.llm.piece_model import PieceModel
from firmbook.llm.pii import fit_pii_model, detect_pii_spans
from firmbook.llm.pii_examples import generate_synthetic_examples
from firmbook.llm.quality_classifier import fit_quality_model, quality_score
from firmbook.llm.quality_rules import apply_rules
from firmbook.llm.simhash import find_near_duplicate_groups
from firmbook.llm.suffix_array import remove_earlier_seen


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing long byte sequences that occurred earlier."""
    return remove_earlier_seen(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "length AS n_bytes",
        "length - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    return encode(read_table(spark, data_dir, "documents"), PieceModel()).selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "token_ids", "round_trip"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing long word sequences that also occur elsewhere."""
    normalized_text_expr = (
        r"trim(regexp_replace(kept, r'[\t-\r][ \t-\r]*| [ \t-\r]+', ' '))"
    )
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "length AS n_words",
        "aggregate(removed, 0L, (total, run) -> total + run.stop - run.start) AS n_removed",
        f"sha2({normalized_text_expr}, 256) AS kept_sha256",
    )


def compute_chat_digests(turns: DataFrame, turns_per_part: int = 1000) -> DataFrame:
    """Format conversations, then hash the re-parsed turns and the text selected by the loss mask.

    Long conversations are formatted and parsed in parts, which are combined only for SHA-256.
    """
    serialized_turns_expr = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    conversations = (
        format_conversations(turns, turns_per_part=turns_per_part)
        .selectExpr("*", f"{INSTRUCTION_TEMPLATE.parse('formatted')} AS turns")
        .selectExpr(
            "*",
            f"{serialized_turns_expr} AS listed",
            f"array_join({masked_texts()}, '') AS trained",
        )
        .groupBy("conv_id")
        .agg(
            *exprs(
                "sum(size(turns)) AS n_turns",
                "sum(length(trained)) AS loss_chars",
                "sum(length(formatted)) AS formatted_chars",
                "sort_array(collect_list(struct(part IS NULL, part, listed, trained))) AS parts",
            )
        )
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.listed, ''), 256) AS turns_sha256",
        "loss_chars",
        "sha2(array_join(parts.trained, ''), 256) AS loss_sha256",
        "formatted_chars",
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `compute_chat_digests` on the conversations table."""
    return compute_chat_digests(read_table(spark, data_dir, "conversations"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_table(spark, data_dir, "documents")
    profiles = fit_language_profiles(docs.filter(f"NOT {IS_HELD_OUT}"))
    return docs.select(
        "doc_id", identify_language(profiles).alias("nearest")
    ).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "nearest.lang AS lang_pred",
        "nearest.score",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts of those flagged as `certain`."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"

    model = fit_pii_model(generate_synthetic_examples(spark))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", detect_pii_spans(model).alias("found"))
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(found, s -> s.certain AND s.kind = '{kind}'))) AS n_{kind}"
                for kind in ("email", "ip", "card", "phone")
            ),
            f"sha2({serialize_spans('filter(found, s -> s.certain)')}, 256) AS base_sha256",
            f"{serialize_spans('found')} AS spans",
        )
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality rules."""
    return apply_rules(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding held-out labels from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    score = quality_score(fit_quality_model(docs, labels))
    return docs.select("doc_id", score.alias("score")).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(size(hits)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hits) > 0 AS contaminated",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
