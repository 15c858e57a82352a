from collections import Counter

import numpy as np
import pytest

from learnlake.llm.documents import keep_matching_documents
from learnlake.llm.quality_ranker import (
    ACCEPTANCE_THRESHOLD,
    classify,
    fit_ranker,
    keep_accepted,
    build_preference_pairs,
)
from learnlake.operators.frames import create_literal_df
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose
from tests.support.frames import get_physical_plan, collect_sorted_tuples


def generate_synthetic_text(seed: int) -> str:
    """Generate a text, deliberately corrupting it in one of three ways if ``seed`` is a multiple of four."""
    text = generate_prose(seed, 30 + seed % 200)
    corrupted_variants = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        " ".join([text.split()[0]] * 80),
    ]
    return text if seed % 4 else corrupted_variants[seed % 3]


def make_labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def make_synthetic_corpus(spark, doc_ids):
    return make_corpus(
        spark, [(doc_id, generate_synthetic_text(doc_id)) for doc_id in doc_ids]
    )


@pytest.fixture(scope="module")
def ranker(spark):
    labels_df = make_labels(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)]
    )
    return fit_ranker(
        make_synthetic_corpus(spark, range(120)), build_preference_pairs(labels_df)
    )


@pytest.mark.parametrize("step", [1, 2], ids=["as in training", "half of it poor"])
def test_classifies_unseen_documents_accurately(spark, ranker, step):
    predictions = collect_sorted_tuples(
        classify(make_synthetic_corpus(spark, range(1000, 1400, step)), ranker),
        "doc_id",
        "accepted",
    )
    assert (
        np.mean([accepted == (doc_id % 4 > 0) for doc_id, accepted in predictions])
        >= 0.99
    )


def test_accepts_entire_clean_corpus_unless_reject_share_is_set(spark, ranker):
    clean_df = make_synthetic_corpus(spark, range(1001, 1401, 2))
    assert classify(clean_df, ranker).filter("NOT accepted").isEmpty()
    predictions = collect_sorted_tuples(
        classify(clean_df, ranker, reject_share=0.25), "strength", "score", "accepted"
    )
    assert [score for _, score, _ in predictions] == sorted(
        score for _, score, _ in predictions
    )
    assert all(
        accepted == (score >= ACCEPTANCE_THRESHOLD)
        for _, score, accepted in predictions
    )
    assert 45 <= sum(not accepted for *_, accepted in predictions) <= 50


@pytest.mark.parametrize("reject_share", [None, 0.6])
def test_filter_keeps_accepted_rows_without_shuffle(
    spark, ranker, tmp_path, reject_share
):
    source_df = make_corpus(
        spark,
        [
            *make_edge_case_rows(),
            *((doc_id, generate_synthetic_text(doc_id)) for doc_id in range(40)),
        ],
    )
    source_df.selectExpr("*", "'extra' AS strength").write.parquet(
        path := str(tmp_path / "documents")
    )
    documents_df = spark.read.parquet(path)
    accepted_df = keep_accepted(documents_df, ranker, reject_share)
    assert accepted_df.columns == documents_df.columns
    assert collect_sorted_tuples(accepted_df) == collect_sorted_tuples(
        keep_matching_documents(
            documents_df,
            classify(documents_df, ranker, reject_share).filter("accepted"),
        )
    )
    assert 0 < accepted_df.count() < documents_df.count()
    assert "Exchange" not in get_physical_plan(accepted_df)


def test_identical_texts_get_same_prediction(spark, ranker):
    duplicates_df = make_corpus(
        spark, [(doc_id, generate_prose(1, 50)) for doc_id in range(10)]
    )
    assert (
        classify(duplicates_df, ranker, reject_share=0.5).filter("accepted").count()
        == 10
    )


def test_rejects_entire_large_group_of_low_quality_duplicates(spark, ranker):
    low_confidence_ranker = ranker._replace(
        slope=ranker.slope / 3, intercept=ranker.intercept / 3
    )
    documents_df = make_corpus(
        spark,
        [
            (doc_id, generate_synthetic_text(doc_id if doc_id % 40 == 1 else 4))
            for doc_id in range(2000)
        ],
    )
    assert collect_sorted_tuples(
        classify(documents_df, low_confidence_ranker).filter("accepted"), "doc_id"
    ) == list(zip(range(1, 2000, 40)))


def test_learns_ranking_from_preferences_between_adjacent_quality_grades(spark):
    def generate_graded_text(seed):
        return generate_prose(seed, 200).replace(" ", " # ", 50 * (seed % 3))

    pairs_df = create_literal_df(
        spark,
        [(i, i + 1) for i in range(60) if i % 3 < 2],
        "better_id long, worse_id long",
    )
    model = fit_ranker(
        make_corpus(
            spark, [(doc_id, generate_graded_text(doc_id)) for doc_id in range(60)]
        ),
        pairs_df,
    )
    ranked_unseen_ids = sorted(
        range(100, 130),
        key=lambda doc_id: -model.strength(generate_graded_text(doc_id).encode()),
    )
    assert [doc_id % 3 for doc_id in ranked_unseen_ids] == [0] * 10 + [1] * 10 + [
        2
    ] * 10


def test_preference_pairs_are_bounded_and_exclude_invalid_labels(spark):
    edge_case_labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 0),
        (5, 7),
    ]
    assert collect_sorted_tuples(
        build_preference_pairs(make_labels(spark, edge_case_labels))
    ) == [(1, 2)]
    capped_pairs = collect_sorted_tuples(
        build_preference_pairs(
            make_labels(spark, [(i, i % 2) for i in range(500)]), max_documents=40
        )
    )
    assert len({doc_id for pair in capped_pairs for doc_id in pair}) == 40
    assert len(capped_pairs) <= 3 * 40


def test_trains_on_and_scores_edge_case_rows(spark):
    documents_df = make_corpus(spark, make_edge_case_rows())
    pairs = [(906, 901), (907, 902), (908, 904), (907, 907), (12345, 901), (None, 901)]
    model = fit_ranker(
        documents_df, create_literal_df(spark, pairs, "better_id long, worse_id long")
    )
    predictions = collect_sorted_tuples(
        classify(documents_df, model), "doc_id", "score"
    )
    assert Counter(doc_id for doc_id, _ in predictions) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(0 <= score <= 1 for _, score in predictions)
    assert dict(predictions)[901] == dict(predictions)[902] < dict(predictions)[907]


def test_accepts_all_documents_when_trained_on_single_class(spark):
    documents_df = make_synthetic_corpus(spark, range(8))
    model = fit_ranker(
        documents_df, build_preference_pairs(make_labels(spark, [(1, 1), (2, 1)]))
    )
    assert classify(documents_df, model).filter("accepted").count() == 8


def test_handles_empty_corpus(spark):
    documents_df = make_corpus(spark, [])
    pairs_df = build_preference_pairs(make_labels(spark, [(1, 1), (2, 0)]))
    model = fit_ranker(documents_df, pairs_df)
    assert classify(documents_df, model).isEmpty()
    assert keep_accepted(documents_df, model).isEmpty()
