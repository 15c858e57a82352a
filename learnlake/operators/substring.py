"""An exact substring join that uses an n-gram index to avoid a cross join.

A document can contain a phrase only if it contains every n-gram of that phrase. One n-gram per phrase is
therefore used as a blocking key: an equi-join on it finds the candidate documents, and only those are
searched. The index uses character n-grams, so matches inside words are found too.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from learnlake.operators.frames import alias_columns
from learnlake.operators.joins import lookup_join

# Each phrase's blocking key uses the largest of these lengths that fits in the phrase.
NGRAM_LENGTHS = (8, 3, 1)


def substring_join(
    phrases_df: DataFrame,
    phrase_col: str,
    documents_df: DataFrame,
    doc_id_col: str,
    fields: Sequence[str],
) -> DataFrame:
    """Return one row per distinct phrase and document that contains it in at least one of its text ``fields``.

    The result has ``phrase_col``, ``doc_id_col`` and a boolean ``in_<field>`` column per field. The full
    text is searched. Null phrases never match. Empty phrases would match every document, so they are
    excluded and left to the caller.
    """
    full_text_expr = f"concat_ws(' ', {', '.join(fields)})"
    ngrams_sql = ", ".join(
        _build_ngrams_expr(full_text_expr, length) for length in NGRAM_LENGTHS
    )
    # N-grams outnumber documents by orders of magnitude, so repartition across all cores before exploding.
    repartitioned_df = documents_df.repartition(
        documents_df.sparkSession.sparkContext.defaultParallelism, doc_id_col
    )
    index_df = _explode_ngram_hashes(
        repartitioned_df, doc_id_col, f"concat({ngrams_sql})"
    )
    # Force a sort-merge join: Spark estimates the index to be no larger than the documents and might broadcast it.
    candidates_df = index_df.join(
        _select_rarest_ngram(phrases_df, phrase_col).hint("merge"), "_fragment"
    )
    match_exprs = {
        f"in_{field}": f"contains({field}, {phrase_col}) <=> true" for field in fields
    }
    flagged_df = candidates_df.join(documents_df, doc_id_col).select(
        phrase_col, doc_id_col, *alias_columns(**match_exprs)
    )
    return flagged_df.filter(" OR ".join(match_exprs))


def _select_rarest_ngram(phrases_df: DataFrame, phrase_col: str) -> DataFrame:
    """Select each phrase's least frequent n-gram across all phrases, to avoid blocking on boilerplate text."""
    when_clauses = " ".join(
        f"WHEN length({phrase_col}) >= {length} THEN {_build_ngrams_expr(phrase_col, length)}"
        for length in NGRAM_LENGTHS
    )
    ngrams_df = _explode_ngram_hashes(
        phrases_df, phrase_col, f"CASE {when_clauses} END"
    )
    frequencies_df = ngrams_df.groupBy("_fragment").agg(
        *alias_columns(_phrases="count(*)")
    )
    joined_df = lookup_join(ngrams_df, frequencies_df, ["_fragment"])
    return joined_df.groupBy(phrase_col).agg(
        *alias_columns(_fragment="min_by(_fragment, struct(_phrases, _fragment))")
    )


def _explode_ngram_hashes(df: DataFrame, id_col: str, ngrams_expr: str) -> DataFrame:
    """Explode n-grams into hashed join keys. Collisions only add candidates, which the exact search rejects."""
    exploded_df = df.selectExpr(id_col, f"explode({ngrams_expr}) AS _fragment")
    return exploded_df.selectExpr(id_col, "xxhash64(_fragment) AS _fragment")


def _build_ngrams_expr(text_expr: str, length: int) -> str:
    """Build SQL for the distinct n-grams of ``length`` characters. A regex lookahead extracts them in one pass."""
    ngrams_expr = (
        f"split({text_expr}, '')"
        if length == 1
        else f"regexp_extract_all({text_expr}, '(?s)(?=(.{{{length}}}))')"
    )
    return f"array_distinct({ngrams_expr})"
