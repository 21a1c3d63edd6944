"""Test SimHash grouping and the Hamming index against brute-force pairwise comparison."""

import random

import pytest
import xxhash

from firmbook.llm import queries
from firmbook.llm.hamming_index import choose_key_block_count, find_spanning_edges
from firmbook.llm.simhash import find_near_duplicate_groups
from firmbook.session import configured
from firmbook.storage.workspace import Scratch
from tests.llm.samples import (
    documents,
    sort_rows,
    generate_text,
    stored,
    with_edge_case_rows,
)
from tests.support import NO_COALESCE_CONF, make_df, collect_sorted_tuples


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints, max_distance):
    return groups(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def expected_groups(rows):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    components = group_by_hamming_distance(
        {fingerprint for _, fingerprint in doc_fingerprints}, 4
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                n
                for n, other in doc_fingerprints
                if other in components[fingerprint] and n is not None
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_key_block_count_grows_with_corpus_size():
    assert [choose_key_block_count(10**power, 4) for power in (0, 7, 8, 10, 11)] == [
        1,
        1,
        2,
        2,
        3,
    ]


@pytest.mark.parametrize(
    ("distance", "index"), [(4, (1, 50)), (4, (3, 200)), (7, (1, 10_000))]
)
def test_index_components_match_pairwise_comparison(spark, distance, index):
    rng = random.Random(0)

    def flip_random_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    for _ in range(500):
        fingerprints.append(
            flip_random_bits(
                rng.choice(fingerprints), rng.randint(distance - 1, distance + 1)
            )
        )
    fingerprints = {
        *fingerprints,
        *(flip_random_bits(fingerprints[5], 3) for _ in range(400)),
    }
    signed_df = make_df(
        spark,
        "fingerprint bigint",
        *(((fp + 2**63) % 2**64 - 2**63,) for fp in fingerprints),
    )
    with configured(spark, NO_COALESCE_CONF):
        edges = collect_sorted_tuples(
            find_spanning_edges(signed_df, distance, Scratch(spark, "test"), *index)
        )
    unsigned_edges = [(a % 2**64, b % 2**64) for a, b in edges]
    assert groups(fingerprints, unsigned_edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_groups_near_duplicates_and_edge_case_rows(spark):
    base = generate_text(0, 1500)
    edits = [f"{base[:pos]} edit{base[pos:]}" for pos in range(0, 6000, 500)]
    texts = [base, base.replace("w", "W").replace(" ", "\n "), base.upper(), *edits]
    rows = with_edge_case_rows(
        [*texts, "a b", "a b c d", "a b c d e", generate_text(1, 60_000)]
    )
    result = collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows)).drop("id", "variant")
    )
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id, _ in result
    ]
    assert sort_rows(actual) == sort_rows(expected_groups(rows))
    assert all(
        is_first == (doc_id == group_id) for doc_id, _, group_id, is_first in result
    )
    assert (
        len({fingerprint for _, fingerprint, group_id in actual if group_id == -2}) > 1
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(find_near_duplicate_groups(documents(spark, []))) == []


def test_sample_groups_match_reference(spark, tiny_dir):
    expected = expected_groups(stored(tiny_dir, "documents", "doc_id", "text"))
    assert collect_sorted_tuples(queries.simhash_dedup(spark, tiny_dir)) == sort_rows(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    )
