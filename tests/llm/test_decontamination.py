import random
import re
from collections import Counter
from itertools import combinations

import numpy as np

from learnlake.llm.decontamination import (
    OverlapConfig,
    build_contamination_report,
    drop_contaminated,
    find_overlaps,
)
from learnlake.llm.sieve import build_bloom_filter, probe_bloom_filter
from learnlake.operators.frames import create_literal_df
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose
from tests.support.frames import collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def find_matching_alignments(doc_words, item_words):
    """Yield offsets where a 15-word item window, or a whole item of 8 to 14 words, has at most 20% mismatches."""
    window = min(15, len(item_words))
    for offset in (
        range(-len(item_words), len(doc_words)) if len(item_words) >= 8 else []
    ):
        matches = [
            0 <= pos + offset < len(doc_words) and doc_words[pos + offset] == word
            for pos, word in enumerate(item_words)
        ]
        if any(
            sum(matches[start : start + window]) >= window - window // 5
            for start in range(len(item_words))
        ):
            yield offset


def test_masks_cover_every_allowed_substitution_pattern():
    config = OverlapConfig()
    for length in range(config.min_words, config.window + 1):
        shifted_masks = [
            int(mask, 2) << start
            for mask in config.masks
            for start in range(length - len(mask) + 1)
        ]
        for substitutions in combinations(
            range(length), length // config.words_per_substitution
        ):
            assert any(
                not mask & sum(1 << pos for pos in substitutions)
                for mask in shifted_masks
            ), (length, substitutions)


def test_overlaps_match_brute_force(spark, either_join):
    rng = random.Random(0)
    items = [
        re.findall(r"\w+", generate_prose(length, length))
        for length in (7, 8, 9, 10, 14, 15, 16, 40)
    ] + [["la"] * 9]
    tokenized_docs = []
    for i in range(250):
        excerpt = rng.choice(items)[rng.choice([0, 0, 1, 3]) :]
        perturbed = [word if rng.random() < 0.85 else "other" for word in excerpt]
        tokenized_docs.append([*["before"] * (i % 3), *perturbed, *["after"] * (i % 2)])
    expected = [
        (doc_id, item_id, offset)
        for doc_id, doc_words in enumerate(tokenized_docs)
        for item_id, item_words in enumerate(items)
        for offset in find_matching_alignments(doc_words, item_words)
    ]
    benchmark_df = make_corpus(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    overlaps_df = find_overlaps(
        make_corpus(spark, enumerate(map(" ".join, tokenized_docs))), benchmark_df
    )
    assert (
        collect_sorted_tuples(
            overlaps_df.selectExpr("doc_id", "item_id", "start_word - item_start_word")
        )
        == expected
    )
    assert 50 < len({doc_id for doc_id, *_ in expected}) < 200


def test_matches_normalized_text_and_reports_span(spark):
    # Synthetic benchmark questions.
    items = [
        (1, "Wie groß ist die Fläche eines Kreises, dessen Radius genau fünf misst?"),
        (2, "光合作用需要哪三种原料"),
    ]
    texts = [
        "Frage 7:\nWIE GROSS IST DIE “FLA\u0308CHE” EINES ZIRKELS\u00a0DESSEN RADIUS GENAU FÜNF MISST",
        "问：光合作用需要哪三种原料？",
    ]
    overlaps_df = find_overlaps(
        make_corpus(spark, enumerate(texts)), make_corpus(spark, items, ITEMS_SCHEMA)
    ).drop("document")
    assert collect_sorted_tuples(overlaps_df) == [
        (0, 1, 2, 14, 0, 11, 12),
        (1, 2, 1, 12, 0, 11, 11),
    ]


def test_finds_all_items_in_long_document_containing_entire_benchmark(
    spark, either_join
):
    items = [generate_prose(i, 30) for i in range(2_000)]
    text = " ".join(
        f"{item} {generate_prose(10_000 + i, 70)}" for i, item in enumerate(items)
    )
    overlaps_df = find_overlaps(
        make_corpus(spark, [(1, text)]),
        make_corpus(spark, enumerate(items), ITEMS_SCHEMA),
    )
    expected = [(i, 100 * i, 100 * i + 30, 30) for i in range(len(items))]
    assert (
        collect_sorted_tuples(
            overlaps_df, "item_id", "start_word", "end_word", "matched_words"
        )
        == expected
    )


def test_short_items_are_counted_separately_and_match_brute_force(spark, either_join):
    rng = random.Random(0)
    items = [
        " ".join(rng.choices("abc", k=length))
        for length in range(1, 8)
        for _ in range(2)
    ]
    rows = [(i, " ".join(rng.choices("abc", k=i))) for i in range(40)]
    rows += [*((None, item) for item in items), rows[-1], (40, None)]
    benchmark_df = make_corpus(
        spark, [*enumerate(items), (0, items[0]), (20, None), (21, "?")], ITEMS_SCHEMA
    )
    actual = collect_sorted_tuples(
        build_contamination_report(make_corpus(spark, rows), benchmark_df),
        "doc_id",
        "contaminated",
        "n_short_items",
    )
    expected = (
        (doc_id, False, sum(f" {item} " in f" {text} " for item in items))
        for doc_id, text in rows
    )
    assert Counter(actual) == Counter(expected)


def test_short_item_match_is_reported_without_dropping_document(spark):
    # A synthetic benchmark question.
    question = "Which planet has the most known moons?"
    passage = generate_prose(1, 8)
    texts = [
        f"Quiz:\n{question.upper()}",
        question.replace("most", "fewest"),
        f"{passage} {question}",
        passage,
    ]
    documents_df = make_corpus(spark, enumerate(texts))
    benchmark_df = make_corpus(spark, [(None, question), (1, passage)], ITEMS_SCHEMA)
    actual = collect_sorted_tuples(
        build_contamination_report(documents_df, benchmark_df),
        "doc_id",
        "n_items",
        "n_short_items",
    )
    assert actual == [(0, 0, 1), (1, 0, 0), (2, 1, 1), (3, 1, 0)]
    assert collect_sorted_tuples(
        drop_contaminated(documents_df, benchmark_df), "doc_id"
    ) == [(0,), (1,)]


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    items = [
        (None, generate_prose(906, 60_000)[-200:]),
        (1, generate_prose(9081, 20)),
        *[(1, generate_prose(907, 20))] * 2,
        (2, None),
    ]
    documents_df = make_corpus(spark, make_edge_case_rows())
    benchmark_df = make_corpus(spark, [*items, (3, ""), (4, "alone")], ITEMS_SCHEMA)
    actual = Counter(
        collect_sorted_tuples(
            build_contamination_report(documents_df, benchmark_df),
            "doc_id",
            "contaminated",
            "n_items",
        )
    )
    contaminated_texts = {
        generate_prose(906, 60_000),
        generate_prose(9081, 40),
        generate_prose(907, 40),
    }
    assert actual == Counter(
        (doc_id, text in contaminated_texts, int(text in contaminated_texts))
        for doc_id, text in make_edge_case_rows()
    )
    decontaminated_df = drop_contaminated(documents_df, benchmark_df)
    assert decontaminated_df.columns == documents_df.columns
    assert collect_sorted_tuples(decontaminated_df) == [
        row
        for row in collect_sorted_tuples(documents_df)
        if row[1] not in contaminated_texts
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert build_contamination_report(
        make_corpus(spark, []),
        make_corpus(spark, [(1, generate_prose(1, 20))], ITEMS_SCHEMA),
    ).isEmpty()
    assert (
        drop_contaminated(
            make_corpus(spark, [(1, generate_prose(1, 20))]),
            make_corpus(spark, [], ITEMS_SCHEMA),
        ).count()
        == 1
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    bloom_filter = build_bloom_filter(
        create_literal_df(
            spark, zip(hashes[:3000].view(np.int64).tolist()), "hash long"
        )
    )
    hit_indices = probe_bloom_filter(hashes, bloom_filter.value).tolist()
    assert hit_indices[:3000] == list(range(3000))
    assert len(hit_indices) < 3005
