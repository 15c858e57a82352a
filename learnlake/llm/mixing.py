"""Resample data sources to match target mixture weights.

``plan_mix`` derives a sampling rate from each source's word count. ``resample_documents`` then emits each document
``floor(rate)`` times, plus once more with probability equal to the rate's fractional part. The random draw is a hash of
the document id, so the result is deterministic across reruns and task retries. Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from learnlake.llm.documents import get_unused_column_name, text_or_empty
from learnlake.llm.lookup import LookupTable
from learnlake.llm.words import extract_words
from learnlake.operators.frames import alias_columns
from learnlake.operators.joins import lookup_join
from learnlake.operators.numbering import add_global_row_number
from learnlake.runtime.scratch import materialize


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words, materialized so text is tokenized only once."""
    size = F.size(extract_words(text_or_empty())).cast("long").alias("size")
    return materialize(documents.select("doc_id", "source", size), "sizes")


def assign_weights_round_robin(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to sources round-robin, ordered by source name with nulls last."""
    sources = add_global_row_number(
        sizes.select("source").distinct(), [asc_nulls_last("source")], "turn", after=-1
    )
    assigned_weight = array(*(lit(float(weight)) for weight in weights))[
        (col("turn") % len(weights)).cast("int")
    ]
    return sources.select("source", assigned_weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    scale: float,
    max_rate: float,
    seeds: Sequence[int] = range(32),
) -> DataFrame:
    """Return one row per source with ``source``, ``source_size``, ``weight``, ``target``, ``rate`` and ``seed``.

    Null is treated as a regular source. A source with no words, or with a missing, null or non-positive weight, gets
    a target of 0. Multiple weights for the same source are summed.

    Args:
        sizes: Output of ``compute_document_sizes``, or the same schema with sizes in another unit, such as tokens.
        weights: DataFrame with ``source`` and ``weight`` columns.
        scale: Target size of the mixture, as a multiple of the corpus size.
        max_rate: Cap on each target, as a multiple of the source size. The excess is redistributed to the other
            sources by weight, so the mixture is undersized only if all of them are capped.
        seeds: Candidate random seeds. Sources with few documents have high sampling variance, so each source uses the
            seed that gets closest to its target, with ties going to the lowest. Pass one seed to disable the search.
    """
    if scale < 0 or max_rate < 0 or not seeds:
        raise ValueError(
            "scale and max_rate must not be negative, and there must be a seed"
        )
    source_sizes = sizes.groupBy("source").agg(
        *alias_columns(source_size="coalesce(sum(size), 0)")
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(*alias_columns(weight="double(sum(weight))"))
    )
    sources = materialize(
        lookup_join(source_sizes, positive_weights, ["source"]).fillna({"weight": 0.0}),
        "sources",
    )
    max_size = col("source_size") * float(max_rate)
    target = least(
        max_size, col("weight") * _solve_words_per_weight(sources, scale, max_size)
    )
    rate = least(
        coalesce(try_divide(target, col("source_size")), lit(0.0)), lit(float(max_rate))
    )
    return materialize(
        _with_best_seed(
            sources.withColumns({"target": target, "rate": rate}), sizes, seeds
        ),
        "plan",
    )


def resample_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Upsample or downsample ``documents`` according to ``plan``, adding a 1-based ``copy_number``.

    Rows with the same source and id, including a null id, share a random draw. Empty and null texts are sampled
    normally. Sources missing from the plan are dropped. All columns are preserved, but ``copy_number`` is overwritten.
    """
    plan_column = get_unused_column_name(documents, "plan")
    copy_count = _sample_copy_count(col(plan_column).rate, col(plan_column).seed)
    copy_numbers = explode(
        when(copy_count > 0, sequence(lit(1), copy_count.cast("int")))
    )
    return (
        with_plan(documents, plan, plan_column)
        .withColumn("copy_number", copy_numbers)
        .drop(plan_column)
    )


def with_plan(df: DataFrame, plan: DataFrame, plan_column: str) -> DataFrame:
    """Join ``df`` with ``plan`` on source, adding the plan row as a struct named ``plan_column``."""
    join_key = get_unused_column_name(df, "source_key")
    plan_lookup = LookupTable(
        plan.select(struct("source").alias(join_key), struct("*").alias(plan_column)),
        join_key,
    )
    return plan_lookup.join(df.withColumn(join_key, struct("source")), ["doc_id"]).drop(
        join_key
    )


def _solve_words_per_weight(
    sources: DataFrame, scale: float, max_size: Column
) -> float:
    """Solve for the words allocated per unit of weight by water-filling, iterating until no more sources are capped."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = max_size <= col("weight") * words_per_weight
        corpus_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_size).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (scale * corpus_size - capped_size) / uncapped_weight
        prev_n_capped = n_capped


def _with_best_seed(
    rates: DataFrame, sizes: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    def evaluate_seed(seed: Column) -> Column:
        sampled_size = F.sum(col("size") * _sample_copy_count(col("plan.rate"), seed))
        return struct(
            F.abs(sampled_size - col("plan.target")).alias("miss"), seed.alias("seed")
        )

    best_result = array_min(
        array(*(evaluate_seed(lit(seed).cast("long")) for seed in seeds))
    )
    return (
        with_plan(sizes, rates, "plan")
        .groupBy("plan")
        .agg(best_result.seed.alias("seed"))
        .select("plan.*", "seed")
    )


def _sample_copy_count(rate: Column, seed: Column) -> Column:
    uniform_draw = shiftrightunsigned(
        xxhash64(seed, col("doc_id").cast("long")), 11
    ) / float(2**53)
    return floor(rate) + (uniform_draw < rate - floor(rate)).cast("long")
