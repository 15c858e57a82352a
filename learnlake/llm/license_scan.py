"""License statement detection using diagonal voting.

Each word n-gram in a document is joined with its positions in the templates. A hit votes for a diagonal, the offset
between text and template. Insertions and deletions shift a match onto neighbouring diagonals, so these are merged
into bands. Each band with enough votes is verified by word-level alignment against its template.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, lag

from learnlake.llm.documents import document_key, make_document_udf, text_bytes
from learnlake.llm.license_templates import TEMPLATES, Template
from learnlake.llm.lookup import LookupTable
from learnlake.llm.words import normalize_and_tokenize, hash_windows, hash_words
from learnlake.operators.frames import create_literal_df, alias_columns
from learnlake.runtime.scratch import materialize

NGRAM_SIZE = 3

_SCAN_RESULT_SCHEMA = (
    "struct<n_words: long, "
    "matches: array<struct<start: int, end: int, template: int, label: string, edits: int, similarity: double>>>"
)


class _Pattern(NamedTuple):
    label: str
    words: np.ndarray
    gram_words: int
    max_edits: int

    @property
    def min_votes(self) -> int:
        """Lower bound on the n-gram hits of a true match, given that each edit breaks at most n n-grams."""
        return len(self.words) - self.gram_words + 1 - self.gram_words * self.max_edits


class _Match(NamedTuple):
    start: int
    end: int
    template: int
    label: str
    edits: int
    similarity: float


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches``, sorted by start position, for each input row.

    A match spans words ``start`` to ``end`` (exclusive). It includes the ``template`` index and ``label``, the edit
    distance (``edits``) and a ``similarity`` of 1 - edits / template length. Every occurrence of an exact template is
    reported. Among overlapping fuzzy matches, the one with the highest score (template length - 2 * edits) is kept,
    with ties going to the earliest. Voting never misses a match within a template's edit limit; to guarantee this,
    the limit is at most one edit per ``NGRAM_SIZE`` words.

    Matching ignores ASCII case and ASCII punctuation. Null text is treated as empty. Duplicate rows and rows with a
    null id are scanned normally, and other columns are ignored.
    """
    patterns = _compile_patterns(templates)
    keyed_documents = documents.select(
        *alias_columns(document=document_key(), text=text_bytes())
    )
    spans = (
        _find_candidate_spans(_count_diagonal_votes(keyed_documents, patterns))
        .groupBy("document")
        .agg(*alias_columns(spans="collect_list(span)"))
    )
    with_spans = keyed_documents.join(materialize(spans, "spans"), "document", "left")
    verify_udf = make_document_udf(
        lambda text, spans: _verify_matches(text, spans or [], patterns),
        _SCAN_RESULT_SCHEMA,
    )
    return with_spans.select(
        "document.doc_id", verify_udf("text", "spans").alias("scan")
    ).select("doc_id", "scan.*")


def _compile_patterns(templates: Sequence[Template]) -> list[_Pattern]:
    """Compile templates. Those under ``NGRAM_SIZE`` words use the shortest one's length, so n has at most 2 values."""
    template_words = [
        hash_words(normalize_and_tokenize(template.wording.encode()))
        for template in templates
    ]
    min_length = min(map(len, template_words), default=NGRAM_SIZE)
    if not min_length:
        raise ValueError("a template has no words")
    patterns = []
    for template, words in zip(templates, template_words, strict=True):
        ngram_size = NGRAM_SIZE if len(words) >= NGRAM_SIZE else min_length
        max_edits = min(
            int(template.max_edit_share * len(words)), len(words) // ngram_size - 1
        )
        patterns.append(_Pattern(template.label, words, ngram_size, max_edits))
    return patterns


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    return hash_windows(words, range(ngram_size)).view(np.int64)


def _count_diagonal_votes(
    keyed_documents: DataFrame, patterns: list[_Pattern]
) -> DataFrame:
    index_rows = (
        (
            ngram,
            template_index,
            position,
            len(pattern.words),
            pattern.max_edits,
            pattern.min_votes,
        )
        for template_index, pattern in enumerate(patterns)
        for position, ngram in enumerate(
            _hash_ngrams(pattern.words, pattern.gram_words).tolist()
        )
    )
    schema = "gram long, template int, template_place int, length int, max_edits int, min_votes int"
    ngram_index = LookupTable(
        create_literal_df(keyed_documents.sparkSession, index_rows, schema), "gram"
    )
    ngram_sizes = sorted({pattern.gram_words for pattern in patterns})

    def extract_ngrams(text: bytes) -> list[np.ndarray]:
        words = hash_words(normalize_and_tokenize(text))
        return [_hash_ngrams(words, ngram_size) for ngram_size in ngram_sizes]

    ngrams_by_size = keyed_documents.select(
        "document",
        make_document_udf(extract_ngrams, "array<array<long>>")("text").alias(
            "by_length"
        ),
    )
    ngrams = ngrams_by_size.selectExpr("document", "explode(by_length) AS grams")
    hits = ngram_index.join(
        ngrams.selectExpr("document", "posexplode(grams) AS (place, gram)"),
        ["document"],
    )
    diagonal = expr("place - template_place AS diagonal")
    hits_by_diagonal = hits.groupBy(
        "document", "template", "length", "max_edits", "min_votes", diagonal
    )
    return hits_by_diagonal.agg(*alias_columns(votes="count(*)"))


def _find_candidate_spans(votes: DataFrame) -> DataFrame:
    """Return the text ``span`` that bounds any match for each band of neighbouring diagonals with enough votes."""
    window_spec = Window.partitionBy("document", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window_spec) > col("max_edits")
    banded_votes = votes.withColumn("is_apart", is_new_band).withColumn(
        "band", count_if("is_apart").over(window_spec)
    )
    bands = banded_votes.groupBy("document", "template", "band").agg(
        *alias_columns(
            has_quorum="sum(votes) >= max(min_votes)",
            start="greatest(min(diagonal - max_edits), 0)",
            stop="max(diagonal + length + max_edits)",
        )
    )
    return bands.filter("has_quorum").selectExpr(
        "document", "array(template, start, stop) AS span"
    )


def _verify_matches(
    text: bytes, spans: list[list[int]], patterns: list[_Pattern]
) -> tuple[int, list[_Match]]:
    words = normalize_and_tokenize(text)
    exact_matches, fuzzy_matches = set(), set()
    for template_index, offset, stop in spans:
        pattern = patterns[template_index]
        for start, end, edits in _find_alignments(
            pattern, hash_words(words[offset:stop])
        ):
            match = _Match(
                offset + start,
                offset + end,
                template_index,
                pattern.label,
                edits,
                1 - edits / len(pattern.words),
            )
            (fuzzy_matches if pattern.max_edits else exact_matches).add(match)

    matches = list(exact_matches)
    is_covered = np.zeros(len(words), bool)
    for match in sorted(
        fuzzy_matches,
        key=lambda match: (
            2 * match.edits - len(patterns[match.template].words),
            match,
        ),
    ):
        if not is_covered[match.start : match.end].any():
            is_covered[match.start : match.end] = True
            matches.append(match)
    return len(words), sorted(matches)


def _find_alignments(
    pattern: _Pattern, words: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and edit distance of spans of ``words`` within ``max_edits`` of the pattern.

    Each dynamic programming cell packs ``edits * edit_cost + start``, so taking a minimum also propagates the start.
    """
    edit_cost = len(words) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for word in pattern.words:
        next_row = row + edit_cost
        next_row[1:] = np.minimum(next_row[1:], row[:-1] + edit_cost * (words != word))
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    for end in np.flatnonzero(row // edit_cost <= pattern.max_edits).tolist():
        edits, start = divmod(int(row[end]), edit_cost)
        yield start, end, edits
