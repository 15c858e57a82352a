import random
from collections import Counter

import pytest

from learnlake.llm import substring_dedup
from learnlake.llm.substring_dedup import deduplicate_substrings
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose
from tests.support.frames import get_physical_plan, records_of


def tokenize(text):
    return tuple((text or "").encode().split())


def brute_force_dedup(rows, length):
    seen, result = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed = tokenize(text), set()
        for start in range(len(words) - length + 1):
            if words[start : start + length] in seen:
                removed.update(range(start, start + length))
            seen.add(words[start : start + length])
        result[
            doc_id,
            len(words),
            len(removed),
            tuple(w for i, w in enumerate(words) if i not in removed),
        ] += 1
    return result


def summarize_results(records):
    return Counter(
        (row["doc_id"], row["n_words"], row["n_removed"], tokenize(row["text"]))
        for row in records
    )


@pytest.mark.parametrize(
    ("length", "chunk_bytes"), [(2, 2**20), (7, 2**20), (20, 2**20), (20, 1500)]
)
def test_overlapping_and_periodic_repeats_match_brute_force(spark, length, chunk_bytes):
    rng = random.Random(length)
    word_pool = [
        *generate_prose(1, 150).split(),
        *rng.choices("ab", k=100),
        *["x"] * 40,
    ]

    def sample_excerpt():
        start = rng.randrange(len(word_pool))
        return " ".join(word_pool[start : start + rng.randint(1, 2 * length + 3)])

    rows = [
        (doc_id, " ".join(sample_excerpt() for _ in range(rng.randint(0, 5))))
        for doc_id in range(120)
    ]
    actual = records_of(
        deduplicate_substrings(make_corpus(spark, rows), length, chunk_bytes)
    )
    assert summarize_results(actual) == brute_force_dedup(rows, length)
    words = {doc_id: tokenize(text) for doc_id, text in rows}
    for row in actual:
        for start, end, source_id, source_start in (
            repeat.values() for repeat in row["repeats"]
        ):
            assert (source_id, source_start) < (row["doc_id"], start)
            assert (
                words[row["doc_id"]][start:end]
                == words[source_id][source_start : source_start + end - start]
            )


def test_detects_twenty_word_repeats_at_any_offset_but_not_nineteen(spark):
    rows = []
    for offset in range(12):
        passage = generate_prose(offset, 20).split()
        rows += [
            (offset, f"{generate_prose(100 + offset, offset)} {' '.join(passage)}")
        ]
        rows += [
            (100 + offset, " ".join(passage)),
            (200 + offset, " ".join([*passage[1:], "other"])),
        ]
    removed_counts = {
        row["doc_id"]: row["n_removed"]
        for row in records_of(deduplicate_substrings(make_corpus(spark, rows)))
    }
    assert removed_counts == {doc_id: 20 * (doc_id // 100 == 1) for doc_id, _ in rows}


def test_removes_shared_passage_as_one_maximal_repeat_and_preserves_whitespace(spark):
    passage = generate_prose(1, 55)
    deduped_df = deduplicate_substrings(
        make_corpus(
            spark, [(n, f"head\ttop{n}\n\n{passage} foot{n}\n") for n in range(500)]
        )
    )
    for row in deduped_df.collect():
        if row.doc_id:
            assert row.text == f"head\ttop{row.doc_id}\n\nfoot{row.doc_id}\n"
            assert [tuple(repeat) for repeat in row.repeats] == [(2, 57, 0, 2)]
        else:
            assert (row.n_removed, row.repeats) == (0, [])
    assert get_physical_plan(deduped_df).count("ReusedExchange") >= 2


def test_duplicate_rows_are_chunked_only_once(spark, monkeypatch, either_join):
    passage = generate_prose(1, 20)
    input_counts = []
    original_cut_in_chunks = substring_dedup._cut_in_chunks

    def spy_cut_in_chunks(documents_df, *args):
        input_counts.append(documents_df.count())
        return original_cut_in_chunks(documents_df, *args)

    monkeypatch.setattr(substring_dedup, "_cut_in_chunks", spy_cut_in_chunks)
    rows = [
        (1, passage, 20_001),
        (2, passage, 2),
        (3, "too short", 3),
        (None, None, 10_002),
        (4, "alone", 1),
    ]
    copy_counts_df = make_corpus(spark, rows, "doc_id long, text string, copies int")
    deduped_df = deduplicate_substrings(
        copy_counts_df.selectExpr("*", "explode(sequence(1, copies)) AS copy")
    )
    actual = Counter(
        (row.doc_id, row.n_removed, row.text, *map(tuple, row.repeats))
        for row in deduped_df.collect()
    )
    assert actual == {
        (1, 0, passage): 1,
        (1, 20, "", (0, 20, 1, 0)): 20_000,
        (2, 20, "", (0, 20, 1, 0)): 1,
        (2, 20, "", (0, 20, 2, 0)): 1,
        (3, 0, "too short"): 3,
        (None, 0, ""): 10_002,
        (4, 0, "alone"): 1,
    }
    assert input_counts == [len(rows)]
    assert get_physical_plan(deduped_df).count("ReusedExchange") >= 2


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        (None, generate_prose(906, 100)),
        (2**63 - 2, generate_prose(910, 30)),
        (5, "again " * 50_000),
    ]
    assert summarize_results(
        records_of(deduplicate_substrings(make_corpus(spark, rows)))
    ) == brute_force_dedup(rows, 20)


def test_handles_empty_corpus(spark):
    assert records_of(deduplicate_substrings(make_corpus(spark, []))) == []
