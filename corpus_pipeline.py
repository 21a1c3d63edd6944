"""Pipeline that converts raw documents into training-ready token IDs.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. All stages except the last preserve the input columns. Text may be null or
empty, and IDs may be null or duplicated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from firmbook.llm.corpus import StepMaterializer, filter_documents_by_keys, read_table
from firmbook.llm.decontamination import find_contamination
from firmbook.llm.piece_codec import encode
from firmbook.llm.piece_model import PieceModel
from firmbook.llm.pii import fit_pii_model, redact_pii
from firmbook.llm.pii_examples import generate_synthetic_examples
from firmbook.llm.quality_classifier import fit_quality_model, quality_score
from firmbook.llm.simhash import find_near_duplicate_groups


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled data and keep documents scoring at least 0.5."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(quality_score(model) >= 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest document ID."""
    return filter_documents_by_keys(
        docs, find_near_duplicate_groups(docs).filter("is_first"), once=True
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    report = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return filter_documents_by_keys(docs, report.filter("size(hits) = 0"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars` if present."""
    redacted_df = docs.withColumn(
        "text", redact_pii(fit_pii_model(generate_synthetic_examples(spark)))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs, token count and round-trip check result."""
    return encode(docs, PieceModel()).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = StepMaterializer(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = materializer.save(stage(spark, docs, sf_dir))
        materializer.keep_only(docs)
    return docs
