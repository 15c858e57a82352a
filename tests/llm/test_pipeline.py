from collections import Counter

import pytest

import corpus_pipeline
from learnlake.operators.frames import create_literal_df
from learnlake.runtime.scratch import materialize
from tests.llm.corpora import make_corpus, make_edge_case_rows, generate_prose
from tests.llm.test_quality_ranker import generate_synthetic_text
from tests.support.frames import collect_sorted_tuples

pytestmark = pytest.mark.slow

SCHEMA = "doc_id long, text string, source string, n_chars long"
QUESTION = generate_prose(5000, 30)

# The password is a dummy value for testing.
PLANTED_TEXTS = {
    200: generate_synthetic_text(1),
    201: generate_prose(201, 3000),
    202: generate_prose(201, 3000) + " postscript",
    203: f"{generate_prose(203, 80)} {QUESTION} {generate_prose(204, 80)}",
    205: f"{generate_prose(205, 150)} password=not-a-real-one",
}


def make_documents(spark, rows):
    rows_with_metadata = [
        (doc_id, text, ["web", None][len(text or "") % 2], len(text or ""))
        for doc_id, text in rows
    ]
    return make_corpus(spark, rows_with_metadata, SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents(
            spark,
            [
                *((i, generate_synthetic_text(i)) for i in range(160)),
                *PLANTED_TEXTS.items(),
            ],
        ),
        "labels": create_literal_df(
            spark, [(i, int(i % 4 > 0)) for i in range(120)], "doc_id long, quality int"
        ),
        "benchmark": create_literal_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def collect_stage_outputs(spark, documents_df, data_dir):
    input_columns = documents_df.columns
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, data_dir), name)
        assert [
            column for column in documents_df.columns if column != "copy_number"
        ] == input_columns
        yield collect_sorted_tuples(documents_df, "doc_id", "text", "n_chars")


def test_each_stage_affects_only_its_target_rows(spark, data_dir):
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    quality_filtered, deduplicated, decontaminated, redacted, mixed = (
        collect_stage_outputs(spark, documents_df, data_dir)
    )
    assert [row[0] for row in quality_filtered] == [
        *(doc_id for doc_id in range(160) if doc_id % 4),
        *PLANTED_TEXTS,
    ]
    assert deduplicated == [row for row in quality_filtered if row[0] not in (200, 202)]
    assert decontaminated == [row for row in deduplicated if row[0] != 203]
    redacted_text = f"{generate_prose(205, 150)} password=[REDACTED]"
    assert redacted == [*decontaminated[:-1], (205, redacted_text, len(redacted_text))]
    assert set(mixed) <= set(redacted)
    assert max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(row[1].split()) for row in rows) for rows in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, data_dir), "doc_id", "text", "n_chars"
        )
        == mixed
    )


def test_every_stage_handles_edge_case_rows(spark, data_dir):
    documents_df = make_documents(spark, make_edge_case_rows())
    input_rows = set(
        collect_sorted_tuples(documents_df, "doc_id", "text", "source", "document")
    )
    for _, stage in corpus_pipeline.STAGES:
        output_rows = set(
            collect_sorted_tuples(
                stage(spark, documents_df, data_dir),
                "doc_id",
                "text",
                "source",
                "document",
            )
        )
        assert output_rows and output_rows <= input_rows


def test_handles_empty_corpus(spark, data_dir):
    assert (
        list(collect_stage_outputs(spark, make_documents(spark, []), data_dir))
        == [[]] * 5
    )
