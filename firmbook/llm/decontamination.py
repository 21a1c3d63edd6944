"""Find benchmark passages in a corpus using a positional inverted index in pure Spark SQL.

The index is built once and reused across searches. A search derives candidate start positions from
the postings of each phrase's rarest term, minus that term's offset, then intersects them with the
postings of increasingly frequent terms. These join keys include document and position as well as
term, so common words do not cause skew. Postings are prefiltered to documents that still have a
candidate, so most of the index is scanned but never shuffled.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, monotonically_increasing_id

from firmbook.frames import exprs, union_all
from firmbook.llm.corpus import KEY_COLUMNS, StepMaterializer, with_document_key
from firmbook.operators.joins import MAX_BROADCAST_KEYS, KeyFilter
from firmbook.storage.workspace import Scratch

WINDOW_WORDS = 10

# Use half the broadcast limit because candidates are unevenly distributed across segments.
DOCUMENTS_PER_WAVE = MAX_BROADCAST_KEYS // 2

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORDS_EXPR = r"regexp_extract_all(text, r'[0-9A-Za-z\x{80}-\x{10FFFF}]+', 0)"

# End-of-document sentinel, distinct from any word. Its position equals the word count.
_END_TERM = "xxhash64('')"

# Files written by one task share a name prefix. Filtering on this enables file pruning.
_SEGMENT_EXPR = "hash(substring_index(_metadata.file_name, '-', 2))"

_DOCUMENT_KEY_SQL = ", ".join(KEY_COLUMNS)
_POSTING_COLUMNS = ["term", *KEY_COLUMNS, "position"]


def _hash_term(word: str) -> str:
    """Build SQL for a word's 64-bit hash, lowercasing only A-Z. `lower` is the ASCII fast path."""
    translated = (
        f"translate({word}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"xxhash64(if(length({word}) = octet_length({word}), lower({word}), {translated}))"


def build_index(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize one posting per word: `term`, `KEY_COLUMNS`, `position` and `segment`.

    A segment holds all postings for one task's documents, sorted by term. Filtering on `segment`
    skips the files of other segments.
    """
    postings = scratch.save(
        with_document_key(docs)
        .selectExpr(
            *KEY_COLUMNS,
            f"posexplode(concat({_WORDS_EXPR}, array(''))) AS (position, word)",
        )
        .selectExpr(f"{_hash_term('word')} AS term", *KEY_COLUMNS, "position")
        .sortWithinPartitions("term")
    )
    return postings.selectExpr("*", f"{_SEGMENT_EXPR} AS segment")


def document_lengths(index: DataFrame) -> DataFrame:
    """Return `KEY_COLUMNS` and `n_words` for every indexed document."""
    return (
        index.filter(f"term = {_END_TERM}")
        .selectExpr(*KEY_COLUMNS, "position AS n_words")
        .distinct()
    )


def extract_benchmark_phrases(
    items: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return `item_id` and `phrase` (an array of terms) for each sliding window of `window` words.

    An item shorter than the window produces one phrase. Items with null text or no words are
    skipped.
    """
    return (
        items.selectExpr(
            "item_id",
            f"transform({_WORDS_EXPR}, word -> {_hash_term('word')}) AS terms",
        )
        .filter("size(terms) > 0")
        .selectExpr(
            "item_id",
            f"explode(transform(sequence(1, greatest(size(terms) - {window} + 1, 1)),"
            f" first -> slice(terms, first, {window}))) AS phrase",
        )
        .distinct()
    )


def _build_probe_plans(
    index: DataFrame, phrases: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign each distinct `phrase` an id (`number`) and term/offset `probes`, rarest first."""
    distinct_phrases = phrases.select("phrase").distinct()
    terms = distinct_phrases.selectExpr(
        "phrase", "posexplode(phrase) AS (offset, term)"
    )
    frequencies = (
        KeyFilter(terms, "term", scratch)(index, "term").groupBy("term").count()
    )
    return scratch.save(
        terms.join(frequencies, "term")
        .groupBy("phrase")
        .agg(expr("sort_array(collect_list(struct(count, offset, term))) AS probes"))
        .filter("size(probes) = size(phrase)")
        .withColumn("number", monotonically_increasing_id())
    )


def _prefilter_postings(
    probes: DataFrame, index: DataFrame, scratch: Scratch
) -> DataFrame:
    """Filter the index to the terms in `probes`. Some false positives may remain."""
    return KeyFilter(probes.select(inline("probes")), "term", scratch)(index, "term")


def _intersect_postings(
    candidates: DataFrame,
    probes: DataFrame,
    postings: DataFrame,
    slop: int,
    scratch: Scratch,
) -> DataFrame:
    """Keep candidates whose `probes` all match a posting within `slop` of the expected position."""
    candidate_postings = KeyFilter(candidates, _DOCUMENT_KEY_SQL, scratch)(
        postings, _DOCUMENT_KEY_SQL
    )
    matched = (
        candidates.join(probes, "number")
        .selectExpr(*candidates.columns, "size(probes) AS needed", "inline(probes)")
        .selectExpr("*", f"explode(sequence({-slop}, {slop})) AS shift")
        .withColumn("position", expr("start + offset + shift"))
        .join(candidate_postings, _POSTING_COLUMNS, "left_semi")
        .groupBy(*candidates.columns)
        .agg(*exprs("size(collect_set(offset)) = max(needed) AS complete"))
        .filter("complete")
    )
    without_probes = candidates.join(
        probes.filter("size(probes) = 0"), "number", "left_semi"
    )
    return matched.drop("complete").unionByName(without_probes)


def _intersect_postings_in_batches(
    candidates: DataFrame,
    probes: DataFrame,
    postings: DataFrame,
    slop: int,
    scratch: Scratch,
) -> DataFrame:
    """Batch `_intersect_postings` for posting lists too large to shuffle, e.g. of common words.

    Each batch (`wave`) covers few enough segments to broadcast its candidates' document keys.
    Each segment is read once across all batches.
    """
    candidates, metrics = scratch.save_measured(
        candidates,
        f"approx_count_distinct(xxhash64({_DOCUMENT_KEY_SQL})) AS documents",
        "approx_count_distinct(segment) AS segments",
    )
    num_batches = 1 + min(
        metrics["documents"] // DOCUMENTS_PER_WAVE, metrics["segments"]
    )
    batch_expr = f"pmod(segment, {num_batches})"
    partitioned_candidates = scratch.save(
        candidates.selectExpr("*", f"{batch_expr} AS wave").hint("rebalance", "wave"),
        "wave",
    )

    def intersect_batch(batch_id: int) -> DataFrame:
        batch_candidates = partitioned_candidates.filter(f"wave = {batch_id}").drop(
            "segment", "wave"
        )
        batch_postings = (
            postings.filter(f"{batch_expr} = {batch_id}")
            if num_batches > 1
            else postings
        )
        return scratch.save(
            _intersect_postings(batch_candidates, probes, batch_postings, slop, scratch)
        )

    return union_all(map(intersect_batch, range(num_batches)))


def search(
    index: DataFrame, phrases: DataFrame, scratch: Scratch, slop: int = 0
) -> DataFrame:
    """Return each `phrase` occurrence with its document's `KEY_COLUMNS` and its `start` position.

    A positive `slop` enables proximity search: each term may be up to `slop` positions before or
    after its expected position relative to the phrase's rarest term.
    """
    plans = _build_probe_plans(index, phrases, scratch)
    rarest_terms = plans.selectExpr(
        "number", "probes[0].term AS term", "probes[0].offset AS offset"
    )
    candidates = scratch.save(
        KeyFilter(rarest_terms, "term", scratch)(index, "term")
        .join(rarest_terms, "term")
        .selectExpr("number", *KEY_COLUMNS, "position - offset AS start", "segment")
    )
    # The second-rarest term prunes most candidates before the remaining terms are exploded.
    second_probes = plans.selectExpr("number", "slice(probes, 2, 1) AS probes")
    other_probes = plans.selectExpr(
        "number", "slice(probes, 3, size(probes)) AS probes"
    )
    filtered = _intersect_postings(
        candidates,
        second_probes,
        _prefilter_postings(second_probes, index, scratch),
        slop,
        scratch,
    )
    matches = _intersect_postings_in_batches(
        filtered,
        other_probes,
        _prefilter_postings(other_probes, index, scratch),
        slop,
        scratch,
    )
    return (
        matches.distinct().join(plans, "number").select("phrase", *KEY_COLUMNS, "start")
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return `doc_id`, `KEY_COLUMNS`, `n_words`, `hits` and `item_ids` for each row of `docs`.

    `hits` lists the word positions covered by benchmark phrase matches, and `item_ids` lists the
    matching items. Both are sorted. Items with a null id contribute to `hits` but not `item_ids`.
    Null text has no words. Duplicate rows each get the same result (see `with_document_key`), and
    duplicate items count once. Empty `items` produces no hits; empty `docs` produces no rows.
    """
    materializer = StepMaterializer(docs.sparkSession, "decontamination")
    index = build_index(docs, materializer)
    phrases = materializer.save(extract_benchmark_phrases(items, window))
    matches = (
        search(index, phrases, materializer, slop)
        .join(phrases, "phrase")
        .groupBy(*KEY_COLUMNS)
        .agg(
            *exprs(
                "collect_set(struct(start, start + size(phrase) - 1 AS last)) AS spans",
                "sort_array(collect_set(item_id)) AS item_ids",
            )
        )
    )
    hit_positions = "transform(spans, s -> sequence(greatest(s.start, 0), least(s.last, n_words - 1)))"
    report = materializer.save(
        document_lengths(index)
        .join(matches, KEY_COLUMNS, "left")
        .selectExpr(
            *KEY_COLUMNS,
            "n_words",
            f"coalesce(sort_array(array_distinct(flatten({hit_positions}))), array()) AS hits",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )
    materializer.keep_only(report)
    return (
        with_document_key(docs)
        .drop("text")
        .join(report, KEY_COLUMNS)
        .select("doc_id", *report.columns)
    )
