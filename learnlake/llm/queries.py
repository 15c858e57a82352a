"""Queries that run the corpus operators with production parameters on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html).
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    inline,
    length,
    lit,
    sha1,
    sha2,
    struct,
)

from learnlake.llm import mixing, quality_ranker, quality_rules
from learnlake.llm.decontamination import build_contamination_report
from learnlake.llm.license_scan import scan_licenses
from learnlake.llm.license_templates import FAMILY_NAMES, TEMPLATES
from learnlake.llm.secret_scan import DETECTORS, find_secrets
from learnlake.llm.simhash import find_near_duplicate_groups
from learnlake.llm.substring_dedup import deduplicate_substrings
from learnlake.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules
from learnlake.llm.warc.archive import archive_pages, read_pages
from learnlake.llm.words import extract_words
from learnlake.operators.frames import alias_columns
from learnlake.runtime.scratch import new_scratch_folder
from learnlake.runtime.session import configure_session
from learnlake.sources.raw import get_raw_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MAX_RATE = 2.0

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(get_raw_path(data_dir, name))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails the base policy, and whether it passes the current policy."""
    evaluated = quality_rules.apply_policy(
        _build_ledger(spark, data_dir), quality_rules.CURRENT_POLICY
    )
    base_failed = (~quality_rules.BASE_POLICY.keeps()).alias("base_failed")
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *metric_columns, base_failed, "kept", "failed_bits", "failed_rules"
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each rule of the current policy rejects, and how much the corpus would regain without it."""
    return quality_rules.compute_ablations(
        _build_ledger(spark, data_dir), quality_rules.CURRENT_POLICY
    )


def build_production_mix_plan(sizes: DataFrame) -> DataFrame:
    return mixing.plan_mix(
        sizes,
        mixing.assign_weights_round_robin(sizes, SOURCE_WEIGHTS),
        MIX_SCALE,
        MAX_RATE,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target.

    Rows with the same id and source are summed.
    """
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    plan = build_production_mix_plan(sizes)
    sampled = mixing.resample_documents(sizes, plan).selectExpr(
        "doc_id", "source", "0L AS size", "size AS taken"
    )
    grouped = (
        sizes.withColumn("taken", lit(0))
        .unionByName(sampled)
        .groupBy("doc_id", "source")
    )
    totals_with_plan = mixing.with_plan(
        grouped.agg(*alias_columns(size="sum(size)", taken="sum(taken)")), plan, "plan"
    )
    return totals_with_plan.select(
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        "taken",
        "source",
        "plan.rate",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, plus the spans of all its secrets."""

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    scanned = find_secrets(read_table(spark, data_dir, "documents"))
    scanned = scanned.withColumn(
        "plain", expr("filter(secrets, s -> size(s.encodings) = 0)")
    )
    counts = (
        f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind, *_ in DETECTORS
    )
    digest = f"sha2({format_spans_sql('plain')}, 256) AS base_sha256"
    return scanned.selectExpr(
        "doc_id", *counts, digest, f"{format_spans_sql('secrets')} AS spans"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, read them back, and return each page's record metadata, payload size and payload SHA-1."""
    archive_dir = new_scratch_folder(spark, "archive").qualified().path
    archive_pages(
        read_table(spark, data_dir, "pages"), archive_dir, captured_at=datetime.now(UTC)
    )
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    return read_pages(spark, archive_dir, **payload_columns).select(
        "page_id", *payload_columns, "record_type", "refers_to"
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out of training to evaluate the classifier."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def fit_ranker_from_labels(
    documents: DataFrame, labels: DataFrame
) -> quality_ranker.Ranker:
    """Fit a ranker on the labels that are not held out."""
    return quality_ranker.fit_ranker(
        documents, quality_ranker.build_preference_pairs(labels.filter(~is_held_out()))
    )


def classify_by_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Classify all documents with the ranker returned by ``fit_ranker_from_labels``."""
    return quality_ranker.classify(documents, fit_ranker_from_labels(documents, labels))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it is in the holdout set."""
    scored = classify_by_labels(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored.select(
        "doc_id",
        *alias_columns(
            held_out=is_held_out(), score="score", predicted="int(accepted)"
        ),
    )


def build_production_url_rules(spark: SparkSession) -> DataFrame:
    rows = (struct(*map(lit, rule)) for rule in URL_RULES)
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*rows)))
        .toDF("action", "host", "path")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked, and by which rule."""
    return evaluate_url_rules(
        read_table(spark, data_dir, "pages"), build_production_url_rules(spark)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of each document's words duplicate an earlier passage, and a digest of the remaining words."""
    deduplicated = deduplicate_substrings(read_table(spark, data_dir, "documents"))
    digest = sha2(array_join(extract_words(col("text")), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, and by how much."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family match positions, all its labels, and its highest similarity score."""

    def format_labels_sql(column: str) -> str:
        return f"array_join(array_sort(array_distinct({column}.label)), ',')"

    scanned = scan_licenses(read_table(spark, data_dir, "documents"), TEMPLATES)
    family_matches = F.filter(
        "matches",
        lambda match: match.template.isin(*map(TEMPLATES.index, FAMILY_NAMES)),
    )
    return scanned.withColumn("families", family_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(families)) AS n_base",
        "bigint(array_min(families.start)) AS first_word",
        "bigint(array_max(families.start)) AS last_word",
        f"{format_labels_sql('families')} AS base_labels",
        f"{format_labels_sql('matches')} AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )


def _build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_rules.write_ledger(
        read_table(spark, data_dir, "documents"),
        new_scratch_folder(spark, "ledger").path,
    )
