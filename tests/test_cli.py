import pytest

from learnlake.cli import EXIT_BLOCKED, EXIT_ERROR, EXIT_OK, main
from learnlake.tables import bronze, gold, quality, silver
from tests.support.frames import make_df
from tests.support.records import (
    time_at,
    make_pre_practice_feedback,
    make_profile,
    write_export,
    write_tables,
)


@pytest.fixture
def run(warehouse):
    warehouse_args = [
        "--warehouse",
        warehouse.root.path,
        "--namespace-prefix",
        warehouse.namespace_prefix,
    ]
    return lambda *arguments: main([*map(str, arguments), *warehouse_args])


def test_job_prints_report(run, tmp_path, capsys):
    write_export(tmp_path / "learner_profiles" / "one.json", [make_profile("ada")])
    assert run("ingest-files", tmp_path) == EXIT_OK
    assert "rows_inserted" in capsys.readouterr().out


def test_standalone_jobs_succeed_on_new_warehouse(run, tmp_path):
    commands = [
        ["provision"],
        ["import-raw", write_tables(tmp_path / "raw", {})],
        *(
            [job, "--archive", tmp_path / "empty"]
            for job in ("route-stream", "grade-stream", "track-progress")
        ),
        ["append-files", tmp_path / "empty"],
        ["release", "bronze.question_bank", "missing_question_text"],
        *([job] for job in ("check-all-feedback", "reconcile", "forecast")),
        ["recreate", "silver.question_bank"],
        *(
            [job]
            for job in (
                "purge-test-events",
                "update-question-catalog",
                "regrade-attempts",
            )
        ),
        *(
            [job]
            for job in (
                "rebuild-learners",
                "migrate-learners",
                "export-dashboard",
                "superseded-folders",
            )
        ),
    ]
    (tmp_path / "empty").mkdir()
    assert [command[0] for command in commands if run(*command) != EXIT_OK] == []


def test_job_failure_returns_error_exit_code(run, caplog):
    assert run("build-facts") == EXIT_ERROR
    assert "does not exist" in caplog.text


def test_failed_quality_gate_returns_blocked_exit_code(spark, run, warehouse):
    for table in (*silver.TABLES, quality.BRONZE_QUARANTINE):
        warehouse.create(table)
    feedback = make_pre_practice_feedback(
        "missing from silver", "ada", "s", time_at(), (5, 5, 5)
    )
    warehouse.append(
        bronze.LEARNING_FEEDBACK, make_df(spark, bronze.LEARNING_FEEDBACK, [feedback])
    )
    assert run("check-late-feedback") == EXIT_BLOCKED
    assert run("check-late-feedback", "--late-limit-hours", 0) == EXIT_OK


def test_training_without_both_labels_is_blocked(run, warehouse):
    for table in gold.DERIVED_TABLES:
        warehouse.create(table)
    assert run("train") == EXIT_BLOCKED


@pytest.mark.parametrize(
    "arguments",
    [["ingest-stream"], ["check-gold", "--minimum-rows", "nowhere=1"], ["dance"]],
)
def test_invalid_arguments_are_rejected(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)
