import random

from learnlake.operators.frames import create_literal_df
from learnlake.operators.substring import substring_join
from tests.support.frames import get_physical_plan, collect_sorted_tuples


def run_substring_join(spark, phrases, documents):
    return substring_join(
        create_literal_df(spark, ([phrase] for phrase in phrases), "phrase string"),
        "phrase",
        create_literal_df(spark, documents, "id int, title string, body string"),
        "id",
        ["title", "body"],
    )


def test_substring_join_matches_brute_force_search(spark):
    rng = random.Random(1)

    def generate_text(max_length: int) -> str:
        return "".join(
            rng.choices("aab .\n%(é\U0001f600", k=rng.randint(1, max_length))
        )

    documents = [
        (doc_id, rng.choice([None, "", generate_text(12)]), generate_text(80))
        for doc_id in range(40)
    ]
    substrings = {
        body[start:end]
        for _, _, body in documents
        for start, end in [(0, 1), (3, 5), (5, 12), (9, 24)]
    }
    cross_field_phrases = {
        f"{title[-4:]} {body[:5]}" for _, title, body in documents if title
    }
    phrases = sorted(
        (substrings | cross_field_phrases | {generate_text(10) for _ in range(100)})
        - {""}
    )
    pairs = [
        (phrase, doc_id, phrase in (title or ""), phrase in body)
        for phrase in phrases
        for doc_id, title, body in documents
    ]

    matches_df = run_substring_join(spark, [*phrases, "", None], documents)
    assert collect_sorted_tuples(matches_df) == [
        pair for pair in pairs if pair[2] or pair[3]
    ]
    assert "NestedLoop" not in get_physical_plan(matches_df)


def test_substring_join_finds_matches_at_end_of_long_text(spark):
    matches_df = run_substring_join(
        spark,
        ["last words", "s", "first words"],
        [(1, None, "filler " * 100_000 + "last words")],
    )
    assert collect_sorted_tuples(matches_df) == [
        ("last words", 1, False, True),
        ("s", 1, False, True),
    ]
