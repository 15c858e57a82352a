"""Rule-based quality filtering backed by a ledger of per-document results.

The texts are scanned once to compute metrics and evaluate every rule. The ledger stores the metrics and the results,
with one bit per rule. Applying a policy, comparing policy versions and running rule ablations then read only the
ledger. Only built-in Spark functions are used.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    raise_error,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from learnlake.llm.documents import document_key, text_or_empty
from learnlake.llm.words import WORD, extract_words
from learnlake.operators.frames import alias_columns

REPEAT_WINDOW_WORDS = 5


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics. Stored ledgers identify rules by bit, so a changed rule needs a new bit."""

    bit: int
    name: str
    fails_when: str

    def __post_init__(self) -> None:
        if not 0 <= self.bit < 63:
            raise ValueError(f"the bit of rule {self.name} must be between 0 and 62")


@dataclass(frozen=True)
class Policy:
    """Keeps documents that fail no ``fatal`` rule and at most ``tolerated`` of the ``minor`` rules."""

    version: int
    fatal: tuple[Rule, ...]
    minor: tuple[Rule, ...] = ()
    tolerated: int = 0

    @property
    def rules(self) -> tuple[Rule, ...]:
        return self.fatal + self.minor

    def keeps(self, waived: Iterable[Rule] = ()) -> Column:
        """Return the filter predicate for ledger rows. It raises if a policy rule was not evaluated for a row."""
        failed_bits = col("failed_bits").bitwiseAND(~build_rule_bitmask(waived))
        no_fatal_failures = failed_bits.bitwiseAND(build_rule_bitmask(self.fatal)) == 0
        within_tolerance = (
            bit_count(failed_bits.bitwiseAND(build_rule_bitmask(self.minor)))
            <= self.tolerated
        )
        is_complete = col("evaluated_bits").bitwiseAND(
            build_rule_bitmask(self.rules)
        ) == build_rule_bitmask(self.rules)
        stale_ledger_error = raise_error(
            f"the ledger lacks a rule of policy version {self.version}"
        )
        return when(is_complete, no_fatal_failures & within_tolerance).otherwise(
            stale_ledger_error
        )


RULES = (
    TOO_FEW_WORDS := Rule(0, "too_few_words", "n_words < 10"),
    REPEATED_PASSAGES := Rule(
        1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"
    ),
    MANY_SYMBOLS := Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    FEW_LETTERS := Rule(3, "few_letters", "100 * n_letters < 50 * word_chars"),
    MOSTLY_CAPITALS := Rule(4, "mostly_capitals", "100 * n_capitals > 50 * n_letters"),
    REPEATED_LINES := Rule(5, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    ODD_WORD_LENGTH := Rule(
        6, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    MANY_EXCLAMATIONS := Rule(
        7, "many_exclamations", "100 * n_exclamations > 20 * n_words"
    ),
)

BASE_POLICY = Policy(version=1, fatal=(TOO_FEW_WORDS, REPEATED_PASSAGES))
CURRENT_POLICY = Policy(
    version=2,
    fatal=(*BASE_POLICY.fatal, MANY_SYMBOLS, FEW_LETTERS, MOSTLY_CAPITALS),
    minor=(REPEATED_LINES, ODD_WORD_LENGTH, MANY_EXCLAMATIONS),
    tolerated=1,
)


def build_rule_bitmask(rules: Iterable[Rule]) -> int:
    return sum({1 << rule.bit for rule in rules})


def write_ledger(
    documents: DataFrame, path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Compute metrics and rule results for every row, write them to a new ``path``, and read the ledger back.

    A ledger row has ``document``, ``doc_id``, the metrics, ``failed_bits`` and ``evaluated_bits``. All metrics are 0
    for null or blank text. Duplicate rows and rows with a null id each get their own ledger row, other columns are
    ignored, and empty input produces an empty ledger. A predicate that evaluates to null is not a failure.
    """
    if len({rule.bit for rule in rules}) < len(rules):
        raise ValueError("two rules share a bit")
    failed_bits = (
        when(expr(rule.fails_when), 1 << rule.bit).otherwise(0).cast("long")
        for rule in rules
    )
    ledger = _compute_text_metrics(documents).withColumns(
        {
            "failed_bits": sum(failed_bits, lit(0).cast("long")),
            "evaluated_bits": lit(build_rule_bitmask(rules)).cast("long"),
        }
    )
    ledger.write.parquet(path)
    return documents.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules`` (the names of the failed policy rules) to the ledger."""
    failed_rules = concat_ws(
        ",", *(when(_fails_rule(rule), rule.name) for rule in policy.rules)
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def compute_ablations(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """For each policy rule, count the documents that fail it and the documents and words regained by waiving it.

    Returns one row per rule, with zero counts if the ledger is empty.
    """

    def build_ablation_stats(rule: Rule) -> Column:
        is_regained = policy.keeps(waived=[rule]) & ~policy.keeps()
        return struct(
            lit(rule.name).alias("rule"),
            _sum_if("n_documents", _fails_rule(rule)).alias("failed_documents"),
            _sum_if("n_documents", is_regained).alias("regained_documents"),
            _sum_if("n_words", is_regained).alias("regained_words"),
        )

    return (
        _aggregate_by_bitmask(ledger)
        .agg(array(*map(build_ablation_stats, policy.rules)).alias("effects"))
        .selectExpr("inline(effects)")
    )


def compare_policies(ledger: DataFrame, before: Policy, after: Policy) -> DataFrame:
    """Count documents and words for each observed combination of ``kept_before`` and ``kept_after``."""
    grouped = _aggregate_by_bitmask(ledger).groupBy(
        *alias_columns(kept_before=before.keeps(), kept_after=after.keeps())
    )
    return grouped.agg(
        *alias_columns(n_documents="sum(n_documents)", n_words="sum(n_words)")
    )


def _aggregate_by_bitmask(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failed_bits", "evaluated_bits").agg(
        *alias_columns(n_documents="count(*)", n_words="sum(n_words)")
    )


def _fails_rule(rule: Rule) -> Column:
    return col("failed_bits").bitwiseAND(1 << rule.bit) != 0


def _sum_if(column: str, condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def _compute_text_metrics(documents: DataFrame) -> DataFrame:
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    tokenized = documents.select(
        *alias_columns(
            document=document_key(), text=text, words=extract_words(text), lines=lines
        )
    )

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace("text", f"[^{char_class}]+", ""))

    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _let(
            col("words"),
            lambda words: _let(_word_ngrams(words), _count_words_in_repeated_ngrams),
        ),
        "n_lines": size("lines"),
        "n_letters": count_chars(r"\p{IsAlphabetic}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_exclamations": count_chars("!"),
    }
    metric_columns = (value.cast("long").alias(name) for name, value in metrics.items())
    return tokenized.select("document", "document.doc_id", *metric_columns)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how many lambdas in ``body`` reference it."""
    return transform(array(value), body)[0]


def _word_ngrams(words: Column) -> Column:
    first_words = F.slice(
        words, 1, greatest(size(words) - REPEAT_WINDOW_WORDS + 1, lit(0))
    )
    offsets = range(1, REPEAT_WINDOW_WORDS)
    return transform(
        first_words,
        lambda word, start: concat_ws(
            " ", word, *(words[start + offset] for offset in offsets)
        ),
    )


def _count_words_in_repeated_ngrams(ngrams: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicates adjacent. Most texts have none, so a cheaper hash-based distinct check runs first.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.words == get(sorted_entries, i - 1).words) | (
                entry.words == get(sorted_entries, i + 1).words
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, i: least(
                get(starts, i + 1) - start, lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    entries = transform(
        ngrams, lambda ngram, start: struct(ngram.alias("words"), start.alias("start"))
    )
    has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
    return when(
        has_duplicates,
        _let(_let(sort_array(entries), find_duplicate_starts), count_covered_words),
    ).otherwise(0)
