import random
import re
from collections import Counter

from learnlake.llm.license_scan import scan_licenses
from learnlake.llm.license_templates import FAMILY_NAMES, NOTICES, Template
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose
from tests.support.frames import records_of


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def min_edit_distance(template_words, words):
    """Return the minimum word-level edit distance between the template and any contiguous span of ``words``."""
    row = [0] * (len(words) + 1)
    for template_word in template_words:
        prev_row, row = row, [row[0] + 1]
        for pos, word in enumerate(words):
            row.append(
                min(
                    prev_row[pos] + (word != template_word),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def get_matches_by_id(spark, texts, *templates):
    scanned_df = scan_licenses(make_corpus(spark, enumerate(texts)), *templates)
    return {row["doc_id"]: row["matches"] for row in records_of(scanned_df)}


def test_finds_every_exact_license_name_occurrence(spark, either_join):
    rng = random.Random(0)
    fragments = [
        "CC",
        "by",
        "MIT",
        "License",
        "licenseé",
        "Apache",
        "GNU general",
        "public",
        "lıcense",
    ]
    texts = (
        "".join(rng.choice(fragments) + rng.choice(" -_\n") for _ in range(60))
        for _ in range(100)
    )
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, "cc by " * 3000),
        (None, "cc by " * 3000),
        (908, "mit license"),
    ]
    phrases = [
        (template.label, tokenize(template.wording)) for template in FAMILY_NAMES
    ]

    def find_occurrences(words):
        starts = range(len(words))
        return (
            (start, label)
            for start in starts
            for label, phrase in phrases
            if words[start : start + len(phrase)] == phrase
        )

    actual = Counter(
        (
            row["doc_id"],
            row["n_words"],
            *((match["start"], match["label"]) for match in row["matches"]),
        )
        for row in records_of(scan_licenses(make_corpus(spark, rows), FAMILY_NAMES))
    )
    assert actual == Counter(
        (doc_id, len(tokenize(text)), *find_occurrences(tokenize(text)))
        for doc_id, text in rows
    )


def test_candidate_voting_finds_all_matches_within_max_edit_distance(spark):
    rng = random.Random(1)
    template_words = tokenize(generate_prose(1, 30))
    texts = []
    for i in range(200):
        words = list(template_words)
        for _ in range(i % 11):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], ["added", words[pos]]])
        texts.append(
            f"{generate_prose(100 + i, i % 9)} {' '.join(words)} {generate_prose(400 + i, i % 4)}"
        )
    matches_by_id = get_matches_by_id(
        spark,
        texts,
        [Template("made-up", " ".join(template_words), max_edit_share=0.2)],
    )
    for doc_id, text in enumerate(texts):
        edits = min_edit_distance(template_words, tokenize(text))
        assert [
            (match["edits"], match["similarity"]) for match in matches_by_id[doc_id]
        ] == [(edits, 1 - edits / 30)] * (edits <= 6)


def test_distinguishes_similar_notices_even_when_repeated_consecutively(spark):
    matches_by_id = get_matches_by_id(
        spark,
        [f"Copyright us. {notice.wording} {notice.wording}" for notice in NOTICES],
        NOTICES,
    )
    for doc_id, notice in enumerate(NOTICES):
        length = len(tokenize(notice.wording))
        expected = [
            (notice.label, start, start + length, 1.0) for start in (2, 2 + length)
        ]
        assert [
            (match["label"], match["start"], match["end"], match["similarity"])
            for match in matches_by_id[doc_id]
        ] == expected


def test_reports_license_variant_and_family_at_end_of_long_text(spark):
    matches_by_id = get_matches_by_id(
        spark,
        [
            generate_prose(1, 50_000) + " Licensed under CC BY-NC 4.0.",
            "Under the BSD License.",
        ],
    )
    assert [(match["label"], match["start"]) for match in matches_by_id[0]] == [
        ("cc-by", 50_002),
        ("cc-by-nc", 50_002),
    ]
    assert matches_by_id[1] == []


def test_handles_empty_corpus_or_template_list(spark):
    assert get_matches_by_id(spark, []) == {}
    assert get_matches_by_id(spark, ["mit license"], []) == {0: []}
