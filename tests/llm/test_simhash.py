import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from learnlake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    find_near_duplicate_groups,
)
from learnlake.operators.frames import create_literal_df
from tests.llm.corpora import (
    make_corpus,
    compute_expected_components,
    make_edge_case_rows,
    generate_prose,
)
from tests.support.frames import collect_sorted_tuples


def unsigned_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_strings = [
        f"{xxh64_intdigest(shingle.encode(), seed=42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "1" if 2 * bits.count("1") > len(bit_strings) else "0"
            for bits in zip(*bit_strings)
        ),
        2,
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def brute_force_groups(rows):
    """Return a Counter of each row's (ID, unsigned fingerprint, minimum ID in its connected component)."""
    doc_fingerprints = [(doc_id, unsigned_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = compute_expected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= 2
        ),
    )

    def get_min_doc_id(component):
        return min(
            (
                doc_id
                for doc_id, fingerprint in doc_fingerprints
                if fingerprint in component and doc_id is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, fingerprint, get_min_doc_id(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_all_pairs_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    bit_positions = [0, 1, 2, 3, 17, 30, 31, 32, 33, 45, 60, 61, 62, 63]
    cluster_centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    unsigned_values = (
        rng.choice(cluster_centers)
        ^ sum(1 << bit for bit in rng.sample(bit_positions, i % 5))
        for i in range(120)
    )
    fingerprints = [value - 2**64 * (value >> 63) for value in unsigned_values]
    edges = collect_sorted_tuples(
        find_near_duplicate_edges(
            create_literal_df(spark, zip(fingerprints), "fingerprint long"), radius
        )
    )
    assert len(set(edges)) == len(edges)
    assert all(0 < hamming_distance(*pair) <= radius for pair in edges)
    pairs_within_radius = (
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    )
    assert compute_expected_components(
        fingerprints, edges
    ) == compute_expected_components(fingerprints, pairs_within_radius)


def test_groups_match_brute_force(spark):
    words = generate_prose(1, 1500).split()
    sliding_window_rows = [(i, " ".join(words[i : i + 600])) for i in range(40)]
    rows = [
        *sliding_window_rows,
        *make_edge_case_rows(),
        (50, "Two Words"),
        (51, "two\nwords"),
        (52, "a b c d"),
        (53, "É"),
        (54, "é"),
    ]
    actual = collect_sorted_tuples(
        find_near_duplicate_groups(make_corpus(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert Counter(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == brute_force_groups(rows)
    fingerprint_by_id = {doc_id: fingerprint for doc_id, fingerprint, _ in actual}
    assert any(
        hamming_distance(fingerprint, fingerprint_by_id[component_id]) > 2
        for doc_id, fingerprint, component_id in actual
        if doc_id in range(40)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, either_join
):
    documents_df = make_corpus(
        spark,
        [
            *((doc_id, generate_prose(1, 50)) for doc_id in range(5, 300)),
            *make_edge_case_rows(),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    actual = collect_sorted_tuples(deduplicated_df)
    assert [row[0] for row in actual] == [
        None,
        -(2**63),
        5,
        901,
        904,
        905,
        906,
        907,
        908,
        908,
    ]
    assert set(actual) <= set(collect_sorted_tuples(documents_df))


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()
