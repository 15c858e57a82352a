"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from learnlake.jobs import audit, gates, ingest, layers, maintenance, processing
from learnlake.jobs.export import export_dashboard
from learnlake.jobs.gates import Verdict
from learnlake.jobs.provision import provision
from learnlake.jobs.training import forecast_struggles, train_struggle_model
from learnlake.ml.model import confusion_counts
from learnlake.plans.stored import StoredTables
from learnlake.runtime.session import start_session
from learnlake.settings import (
    LATE_ARRIVAL_THRESHOLD,
    MINIMUM_GOLD_ROWS,
    TRAINING_PARTITIONS,
    Settings,
)
from learnlake.sources.documents import publish_rows
from learnlake.sources.topic import archived_messages, broker_messages
from learnlake.sources.warehouse import PERIOD_FORMATS, Warehouse
from learnlake.streaming.ingest import ingest_events, route_by_lateness
from learnlake.streaming.practice import grade_live_answers, track_daily_progress
from learnlake.tables import CORE_TABLES, Table, bronze, quality, silver
from learnlake.vocabulary import EVENT_SOURCES

log = logging.getLogger(__name__)

EXIT_OK, EXIT_ERROR, EXIT_BLOCKED = 0, 1, 3

_MAX_DISPLAY_ROWS = 100

CommandResult = Verdict | DataFrame | str | None


@dataclass(frozen=True)
class CommandContext:
    """The warehouse, settings and parsed options passed to a command handler."""

    warehouse: Warehouse
    settings: Settings
    options: argparse.Namespace

    @property
    def messages(self) -> DataFrame:
        if self.options.kafka:
            return broker_messages(self.warehouse.spark, *self.options.kafka)
        return archived_messages(self.warehouse.spark, self.options.archive)


@dataclass(frozen=True)
class Command:
    """A subcommand's description, handler, and positional ``arguments`` mapped to their help text."""

    purpose: str
    run: Callable[[CommandContext], CommandResult]
    arguments: Mapping[str, str] = field(default_factory=dict)
    reads_topic: bool = False


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 0 on success, 3 if a gate or the training checks failed, and 1 on an error."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("learnlake").setLevel(logging.INFO)
    try:
        spark = start_session(f"learnlake {options.job}")
        warehouse = Warehouse(
            spark, options.warehouse, options.namespace_prefix, options.partition_period
        )
        result = COMMANDS[options.job].run(
            CommandContext(warehouse, _settings(options), options)
        )
        _show_report(result.report if isinstance(result, Verdict) else result)
    except Exception:
        log.exception("%s failed", options.job)
        return EXIT_ERROR
    return (
        EXIT_BLOCKED if isinstance(result, Verdict) and not result.passed else EXIT_OK
    )


def _make_stage_handler(
    job: Callable[[Warehouse, Settings], CommandResult],
) -> Callable[[CommandContext], CommandResult]:
    return lambda ctx: job(ctx.warehouse, ctx.settings)


def _process(ctx: CommandContext) -> Verdict:
    return _summarize_results(ctx, processing.process(ctx.warehouse, ctx.settings))


def _run_daily_cycle(ctx: CommandContext) -> Verdict:
    return _summarize_results(
        ctx,
        processing.daily_cycle(
            ctx.warehouse, ctx.settings, ctx.options.folder, ctx.messages
        ),
    )


def _summarize_results(
    ctx: CommandContext, results: list[processing.StageResult]
) -> Verdict:
    return Verdict(
        processing.all_succeeded(results), processing.run_report(ctx.warehouse, results)
    )


def _train(ctx: CommandContext) -> Verdict:
    training_run = train_struggle_model(ctx.warehouse, ctx.settings)
    return Verdict(
        training_run.readiness.ready, confusion_counts(training_run.predictions)
    )


def _forecast(ctx: CommandContext) -> str:
    return publish_rows(
        forecast_struggles(ctx.warehouse, ctx.settings),
        ctx.warehouse.report_folder("forecast"),
    )


def _route_stream(ctx: CommandContext) -> DataFrame:
    routed = route_by_lateness(ctx.warehouse, ctx.messages, ctx.settings)
    return routed.groupBy("late_arrival_status", "is_stored").count()


def _grade_stream(ctx: CommandContext) -> None:
    grade_live_answers(
        ctx.warehouse, ctx.messages, ctx.warehouse.read(silver.QUESTION_BANK)
    )


def _release_quarantined(ctx: CommandContext) -> DataFrame:
    table = _get_table_by_name(ctx.options.table, (*bronze.TABLES, *silver.TABLES))
    condition = (col("source_table") == table.qualified_name) & (
        col("failed_rule") == ctx.options.rule
    )
    return maintenance.release_quarantined(
        ctx.warehouse, quality.QUARANTINE_BY_LAYER[table.layer], condition
    )


def _update_question_catalog(ctx: CommandContext) -> DataFrame:
    catalog = maintenance.update_question_catalog(
        ctx.warehouse, ctx.warehouse.read(silver.QUESTION_BANK)
    )
    return catalog.groupBy("merge_action").count()


def _regrade_attempts(ctx: CommandContext) -> DataFrame:
    events = StoredTables(ctx.warehouse).usable(bronze.LEARNING_EVENTS)
    changes = maintenance.regrade_attempts(
        ctx.warehouse, events, ctx.warehouse.read(silver.QUESTION_BANK)
    )
    return changes.groupBy("change_kind").count()


def _rebuild_learners(ctx: CommandContext) -> DataFrame:
    learners = maintenance.rebuild_current_learners(
        ctx.warehouse, ctx.warehouse.read(silver.LEARNER_PROFILES)
    )
    return learners.groupBy().count()


def _migrate_learners(ctx: CommandContext) -> DataFrame:
    learners = maintenance.migrate_learner_history(
        ctx.warehouse, ctx.warehouse.read(silver.LEARNER_PROFILES)
    )
    return learners.groupBy("migration_action").count()


def _recreate_table(ctx: CommandContext) -> None:
    ctx.warehouse.recreate(_get_table_by_name(ctx.options.table))


def _list_superseded_folders(ctx: CommandContext) -> str:
    return "\n".join(
        folder
        for table in CORE_TABLES
        for folder in ctx.warehouse.superseded_folders(table)
    )


def _get_table_by_name(name: str, choices: Sequence[Table] = CORE_TABLES) -> Table:
    tables_by_name = {table.qualified_name: table for table in choices}
    if name not in tables_by_name:
        raise ValueError(f"{name} is not one of: {', '.join(tables_by_name)}")
    return tables_by_name[name]


_DELIVERY_ARGUMENTS = {
    "folder": "folder of delivered JSON files, with one subfolder per raw table"
}

COMMANDS = {
    "provision": Command(
        "create the missing namespaces and tables", lambda ctx: provision(ctx.warehouse)
    ),
    "import-raw": Command(
        "start Bronze from raw Parquet tables",
        lambda ctx: ingest.import_raw_tables(ctx.warehouse, ctx.options.folder),
        {"folder": "folder that holds <table>.parquet for each raw table"},
    ),
    "ingest-files": Command(
        "insert delivered records whose key Bronze lacks",
        lambda ctx: ingest.ingest_delivery(ctx.warehouse, ctx.options.folder),
        _DELIVERY_ARGUMENTS,
    ),
    "append-files": Command(
        "append all delivered records to Bronze, repeats included",
        lambda ctx: ingest.append_delivery(ctx.warehouse, ctx.options.folder),
        _DELIVERY_ARGUMENTS,
    ),
    "ingest-stream": Command(
        "drain the topic into Bronze",
        lambda ctx: ingest_events(ctx.warehouse, ctx.messages, ctx.settings),
        reads_topic=True,
    ),
    "process": Command("run the nine stages from Bronze to predictions", _process),
    "daily-cycle": Command(
        "ingest files and messages, process, and export",
        _run_daily_cycle,
        _DELIVERY_ARGUMENTS,
        reads_topic=True,
    ),
    "audit-bronze": Command(
        "stage 1: check Bronze and quarantine failing rows",
        _make_stage_handler(audit.audit_bronze),
    ),
    "build-silver": Command(
        "stage 2: derive the Silver tables", _make_stage_handler(layers.build_silver)
    ),
    "check-late-feedback": Command(
        "stage 3: gate on the lateness rule",
        _make_stage_handler(gates.check_late_feedback),
    ),
    "audit-silver": Command(
        "stage 4: check Silver and quarantine failing rows",
        _make_stage_handler(audit.audit_silver),
    ),
    "load-dimensions": Command(
        "stage 5: upsert the dimensions", _make_stage_handler(layers.load_dimensions)
    ),
    "build-facts": Command(
        "stage 6: derive the facts", _make_stage_handler(layers.build_facts)
    ),
    "build-aggregates": Command(
        "stage 7: derive the aggregates and features",
        _make_stage_handler(layers.build_aggregates),
    ),
    "check-gold": Command(
        "stage 8: gate on Gold's integrity", _make_stage_handler(gates.check_gold)
    ),
    "train": Command(
        "stage 9: train the struggle model and store its predictions", _train
    ),
    "refresh": Command(
        "merge audited Bronze into Silver and Gold, counting changes",
        _make_stage_handler(layers.refresh_layers),
    ),
    "reconcile": Command(
        "account for the rows lost between Bronze and Gold",
        _make_stage_handler(gates.check_row_counts),
    ),
    "forecast": Command(
        "publish each learner's risk of struggling in their next session", _forecast
    ),
    "check-all-feedback": Command(
        "gate on the lateness rule over all raw feedback, quarantined or not",
        lambda ctx: gates.check_late_feedback(
            ctx.warehouse, ctx.settings, include_quarantined=True
        ),
    ),
    "export-dashboard": Command(
        "publish the dashboard's JSON document", _make_stage_handler(export_dashboard)
    ),
    "route-stream": Command(
        "store the live events that arrived in time", _route_stream, reads_topic=True
    ),
    "grade-stream": Command(
        "grade the answers in live practice messages", _grade_stream, reads_topic=True
    ),
    "track-progress": Command(
        "keep daily practice progress current from live messages",
        lambda ctx: track_daily_progress(ctx.warehouse, ctx.messages),
        reads_topic=True,
    ),
    "purge-test-events": Command(
        "delete the stream's test traffic from Bronze",
        lambda ctx: maintenance.purge_test_events(ctx.warehouse),
    ),
    "release": Command(
        "release the quarantine entries of one rule",
        _release_quarantined,
        {
            "table": "the audited table, such as bronze.question_bank",
            "rule": "the rule whose entries to release",
        },
    ),
    "update-question-catalog": Command(
        "upsert each question's newest version", _update_question_catalog
    ),
    "regrade-attempts": Command(
        "refresh the attempts after late events", _regrade_attempts
    ),
    "rebuild-learners": Command(
        "replace the learner dimension by the current profiles", _rebuild_learners
    ),
    "migrate-learners": Command(
        "upgrade a current-only learner dimension to full history", _migrate_learners
    ),
    "recreate": Command(
        "start a table over, empty and as declared",
        _recreate_table,
        {"table": "the table, such as silver.question_bank"},
    ),
    "superseded-folders": Command(
        "list the table folders that a retention policy may remove",
        _list_superseded_folders,
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_option = common_parser.add_argument
    add_option("--warehouse", required=True, help="location of the warehouse")
    add_option(
        "--namespace-prefix",
        default="",
        help="prefix of the warehouse's namespaces in the catalog",
    )
    add_option(
        "--partition-period",
        choices=PERIOD_FORMATS,
        default="month",
        help="the time that a partition spans",
    )
    add_option(
        "--processing-time",
        type=_parse_timestamp,
        help="ISO-8601 time of the run (default: now); repeat it to resume",
    )
    add_option(
        "--run-id",
        default=Settings.run_id,
        help="id under which Bronze quality results are kept",
    )
    add_option(
        "--late-limit-hours",
        type=float,
        default=LATE_ARRIVAL_THRESHOLD / timedelta(hours=1),
        help="how late data may arrive",
    )
    add_option(
        "--event-type",
        action="append",
        choices=EVENT_SOURCES,
        help="an event type for Silver to keep",
    )
    add_option(
        "--minimum-rows",
        action="append",
        type=_parse_min_row_count,
        default=[],
        metavar="TABLE=N",
        help="a Gold minimum",
    )
    add_option(
        "--exact-rows",
        action="append",
        type=_parse_exact_row_count,
        default=[],
        metavar="TABLE=N",
        help="an exact row count",
    )
    add_option(
        "--training-partitions",
        type=int,
        default=TRAINING_PARTITIONS,
        help="the tasks that fit the model",
    )
    add_option(
        "--waive",
        action="append",
        default=[],
        metavar="TABLE.RULE",
        help="a Gold check that may fail",
    )

    parser = argparse.ArgumentParser("learnlake", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=command.purpose,
            description=command.purpose,
        )
        for argument, help_text in command.arguments.items():
            subparser.add_argument(argument, help=help_text)
        if command.reads_topic:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--kafka",
                nargs=2,
                metavar=("SERVERS", "TOPIC"),
                help="read a Kafka topic",
            )
            source_group.add_argument(
                "--archive", metavar="PATH", help="read messages archived as Parquet"
            )
    return parser


def _settings(options: argparse.Namespace) -> Settings:
    return Settings(
        processing_time=options.processing_time or datetime.now(UTC),
        run_id=options.run_id,
        event_types=tuple(options.event_type or Settings.event_types),
        late_limit=timedelta(hours=options.late_limit_hours),
        minimum_gold_rows=MINIMUM_GOLD_ROWS | dict(options.minimum_rows),
        exact_rows=dict(options.exact_rows),
        waived_gold_checks=options.waive,
        training_partitions=options.training_partitions,
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_min_row_count(text: str) -> tuple[str, int]:
    return _parse_row_count(text, "Gold", list(MINIMUM_GOLD_ROWS))


def _parse_exact_row_count(text: str) -> tuple[str, int]:
    return _parse_row_count(
        text,
        "Silver or Gold",
        [*MINIMUM_GOLD_ROWS, *(table.name for table in silver.TABLES)],
    )


def _parse_row_count(
    text: str, layer_label: str, tables: Sequence[str]
) -> tuple[str, int]:
    table, _, row_count = text.partition("=")
    if table not in tables or not row_count.isdigit():
        raise argparse.ArgumentTypeError(
            f"expected a {layer_label} table and a row count, not {text}"
        )
    return table, int(row_count)


def _show_report(report: DataFrame | str | None) -> None:
    if isinstance(report, DataFrame):
        report.orderBy(*report.columns).show(_MAX_DISPLAY_ROWS, truncate=False)
    elif report:
        print(report)
