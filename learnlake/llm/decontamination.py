"""Benchmark decontamination: detect training documents that contain benchmark items, allowing for word substitutions.

A spaced seed hashes the words at the 1 positions of a mask and skips the 0 positions, so it tolerates substitutions
that would break every contiguous n-gram of the same weight. Corpus seeds are joined with benchmark seeds, and each
candidate alignment is verified word by word. A Bloom filter of the benchmark seeds prefilters the corpus before the
join, so only candidate documents are materialized or shuffled. Items too short for seeds use an exact-match join.
"""

import re
import unicodedata
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor, least, lit, size, struct, xxhash64

from learnlake.llm.documents import document_key, make_batch_udf, text_bytes, without
from learnlake.llm.lookup import LookupTable
from learnlake.llm.sieve import build_bloom_filter, probe_bloom_filter
from learnlake.llm.words import normalize_text, hash_windows, encode_words
from learnlake.operators.frames import alias_columns
from learnlake.runtime.scratch import materialize

# Non-ASCII punctuation and whitespace, and CJK scripts written without spaces, where each character counts as a word.
_PUNCTUATION = re.compile(r"[\u0080-\u00bf\u2000-\u206f\u3000-\u303f]")
_CJK_CHARACTER = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")


class OverlapConfig(NamedTuple):
    """Overlap criteria: ``window`` consecutive words of an item, or all of a shorter item, with at most one
    substitution per ``words_per_substitution`` words. Items shorter than ``min_words`` are too common to indicate
    contamination, so their exact matches are reported separately.

    With the defaults, at least one mask avoids the substitutions in any such overlap, so there are no false negatives.
    """

    window: int = 15
    words_per_substitution: int = 5
    min_words: int = 8
    masks: tuple[str, ...] = ("111111", "1101111", "11011011", "11100111", "110101011")


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per overlapping document, item and alignment. ``benchmark`` must have ``item_id`` and ``text``.

    Output columns are ``document``, ``doc_id``, ``item_id``, ``start_word`` and ``end_word`` (the end-exclusive span in
    the document), ``item_start_word``, ``matched_words`` (matches in the span) and ``item_words`` (item length).

    Matching ignores case, punctuation, whitespace and Unicode normalization form. Null and empty texts never match.
    In both inputs, ids may be null or non-unique, rows are deduplicated by id and text, and other columns are ignored.
    """
    items = benchmark.select("item_id", "text").distinct()
    item_key = struct("item_id", xxhash64("text").alias("text_hash"))
    items = _extract_candidate_seeds(
        items, item_key.alias("item"), config, sieve=None
    ).filter(size("words") >= config.min_words)
    seed_index = LookupTable(
        items.selectExpr(
            "item", "inline(arrays_zip(seeds, places)) AS (seed, item_place)"
        ),
        "seed",
    )
    candidates = _extract_candidate_seeds(
        documents,
        document_key().alias("document"),
        config,
        build_bloom_filter(seed_index.table.select("seed")),
    )

    document_seeds = candidates.selectExpr(
        "document", "inline(arrays_zip(seeds, places)) AS (seed, place)"
    )
    hits = seed_index.join(document_seeds, ["document"]).groupBy(
        "document", "item", expr("place - item_place AS shift")
    )
    alignments = hits.agg(
        *alias_columns(first_hit="min(item_place)", last_hit="max(item_place)")
    )
    alignments = alignments.join(
        candidates.select("document", "words").dropDuplicates(["document"]), "document"
    )
    item_lookup = LookupTable(items.selectExpr("item", "words AS item_wording"), "item")
    return materialize(
        _verify_overlaps(
            item_lookup.join(_trim_to_match_context(alignments, config), ["document"]),
            config,
        ),
        "overlaps",
    )


def find_short_item_matches(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find exact, full-length matches of items shorter than ``min_words``, returning one row per document and item.

    Output columns are ``document``, ``doc_id``, ``item_id`` and ``item_words``. Normalization, nulls and duplicates are
    handled as in ``find_overlaps``. The documents are scanned only if the benchmark contains a short item.
    """

    def encode_short_items(texts: list[bytes]) -> list[tuple | None]:
        words, bounds = encode_words(map(comparable_text, texts))
        return [
            (
                (
                    item.tobytes(),
                    hash_windows(item, range(len(item))).view(np.int64).item(),
                    len(item),
                )
                if 0 < len(item) < config.min_words
                else None
            )
            for item in (words[start:end] for start, end in pairwise(bounds))
        ]

    encoded_item = make_batch_udf(
        encode_short_items, "struct<phrase: binary, seed: long, item_words: int>"
    )(text_bytes())
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", encoded_item.alias("whole"))
    )
    phrase_index = LookupTable(
        items.filter("whole IS NOT NULL").select("item_id", "whole.*"), "phrase"
    )
    lengths = [
        length
        for (length,) in phrase_index.table.select("item_words").distinct().collect()
    ]
    if lengths:
        phrases = _extract_candidate_phrases(
            documents, lengths, build_bloom_filter(phrase_index.table.select("seed"))
        )
    else:
        phrases = documents.limit(0).select(
            document_key().alias("document"), text_bytes().alias("phrase")
        )
    return phrase_index.join(phrases, ["document"]).select(
        "document", "document.doc_id", "item_id", "item_words"
    )


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the longest overlap's ``matched_words`` for each input row.

    ``n_short_items`` counts items from ``find_short_item_matches``; these alone do not flag a document as contaminated.
    """
    overlaps = find_overlaps(documents, benchmark, config)
    item_stats = overlaps.groupBy("document", "item_id").agg(
        *alias_columns(matched_words="max(matched_words)")
    )
    document_stats = item_stats.groupBy("document").agg(
        *alias_columns(n_items="count(*)", matched_words="bigint(max(matched_words))")
    )
    short_matches = (
        find_short_item_matches(documents, benchmark, config)
        .select("document", "item_id")
        .distinct()
    )
    short_match_counts = short_matches.groupBy("document").agg(
        *alias_columns(n_short_items="count(*)")
    )
    keys = documents.select(document_key().alias("document"))
    report = (
        keys.join(document_stats, "document", "left")
        .join(short_match_counts, "document", "left")
        .fillna(0)
    )
    return report.selectExpr(
        "document.doc_id",
        "n_items > 0 AS contaminated",
        "n_items",
        "matched_words",
        "n_short_items",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents matched by ``find_overlaps``, preserving all columns."""
    return without(documents, find_overlaps(documents, benchmark, config))


def comparable_text(text: bytes) -> bytes:
    """Normalize a text into space-separated words for matching."""
    if not text.isascii():
        casefolded = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        text = _CJK_CHARACTER.sub(
            r" \g<0> ", _PUNCTUATION.sub(" ", casefolded)
        ).encode()
    return normalize_text(text)


def _extract_candidate_seeds(
    df: DataFrame, key: Column, config: OverlapConfig, sieve: Broadcast | None
) -> DataFrame:
    """Return encoded ``words``, ``seeds`` and their positions for rows with seeds passing the optional Bloom filter."""

    def extract_seeds(texts: list[bytes]) -> list[tuple | None]:
        words, bounds = encode_words(map(comparable_text, texts))
        seeds, positions = [], []
        for mask_index, mask in enumerate(config.masks):
            hashes = (
                hash_windows(
                    words, [offset for offset, bit in enumerate(mask) if bit == "1"]
                )
                + mask_index
            )
            starts = (
                np.arange(len(hashes))
                if sieve is None
                else probe_bloom_filter(hashes, sieve.value)
            )
            starts = starts[
                starts + len(mask) <= bounds[bounds.searchsorted(starts, "right")]
            ]
            seeds.append(hashes[starts].view(np.int64))
            positions.append(starts)
        order = np.argsort(positions := np.concatenate(positions), kind="stable")
        seeds, positions = np.concatenate(seeds)[order], positions[order]
        seed_bounds = positions.searchsorted(bounds)
        return [
            (
                (
                    words[start:end].astype(np.int32),
                    seeds[seed_start:seed_end],
                    (positions[seed_start:seed_end] - start).astype(np.int32),
                )
                if seed_start < seed_end
                else None
            )
            for start, end, seed_start, seed_end in zip(
                bounds, bounds[1:], seed_bounds, seed_bounds[1:]
            )
        ]

    seeds_col = make_batch_udf(
        extract_seeds,
        "struct<words: array<int>, seeds: array<long>, places: array<int>>",
    )(text_bytes())
    candidates = df.select(key, seeds_col.alias("found")).filter("found IS NOT NULL")
    return materialize(candidates.select(candidates.columns[0], "found.*"), "seeds")


def _extract_candidate_phrases(
    documents: DataFrame, lengths: list[int], sieve: Broadcast
) -> DataFrame:
    """Return distinct ``document`` and encoded ``phrase`` pairs for n-grams of ``lengths`` passing the Bloom filter."""

    def extract_phrases(texts: list[bytes]) -> list[list[bytes]]:
        words, bounds = encode_words(map(comparable_text, texts))
        phrases = [set() for _ in texts]
        for length in lengths:
            starts = probe_bloom_filter(hash_windows(words, range(length)), sieve.value)
            doc_indices = bounds.searchsorted(starts, "right") - 1
            in_bounds = starts + length <= bounds[doc_indices + 1]
            for doc_index, start in zip(
                doc_indices[in_bounds].tolist(), starts[in_bounds].tolist(), strict=True
            ):
                phrases[doc_index].add(words[start : start + length].tobytes())
        return list(map(sorted, phrases))

    phrases_col = make_batch_udf(extract_phrases, "array<binary>")(text_bytes())
    document_phrases = documents.select(
        document_key().alias("document"), phrases_col.alias("phrases")
    )
    return materialize(
        document_phrases.selectExpr(
            "document", "explode(phrases) AS phrase"
        ).distinct(),
        "phrases",
    )


def _trim_to_match_context(alignments: DataFrame, config: OverlapConfig) -> DataFrame:
    """Keep only the words around the seed hits, to avoid shuffling the full document once per matched item."""
    with_offset = alignments.withColumn(
        "skipped", expr(f"greatest(first_hit + shift - {config.window}, 0)")
    )
    excerpt_expr = (
        f"slice(words, skipped + 1, last_hit + shift + {config.window} + 1 - skipped)"
    )
    return with_offset.withColumn("excerpt", expr(excerpt_expr)).drop("words")


def _verify_overlaps(alignments: DataFrame, config: OverlapConfig) -> DataFrame:
    """Compare the words around the seed hits and keep alignments with ``needed`` matches within one ``window``."""
    window_size = least(lit(config.window), size("item_wording"))
    with_thresholds = alignments.withColumns(
        {
            "window": window_size,
            "needed": window_size
            - floor(window_size / config.words_per_substitution).cast("int"),
        }
    )
    positions_expr = "sequence(first_hit - window, last_hit + window)"
    matches_expr = f"filter({positions_expr}, place -> get(item_wording, place) = get(excerpt, place + shift - skipped))"
    # Wrap the expression in a generator so it is evaluated once per row, regardless of predicate pushdown.
    spans = with_thresholds.selectExpr(
        "*", f"explode(array({matches_expr})) AS places"
    ).selectExpr(
        "*",
        "array_min(filter(places, (place, i) -> get(places, i + needed - 1) - place < window)) AS first",
        "array_max(filter(places, (place, i) -> place - get(places, i - needed + 1) < window)) AS last",
    )
    return spans.filter("first IS NOT NULL").selectExpr(
        "document",
        "document.doc_id",
        "item.item_id",
        "first + shift AS start_word",
        "last + shift + 1 AS end_word",
        "first AS item_start_word",
        "int(array_position(places, last) - array_position(places, first) + 1) AS matched_words",
        "size(item_wording) AS item_words",
    )
