"""Streaming practice tables: graded answers and daily progress.

Events are deduplicated to their earliest message. Offsets need not be in timestamp order, so a later batch can
contain an earlier message, which then replaces the previous message and its results. Each consumer records
the retained message for each event as its last step, so an interrupted batch can safely be reprocessed.
A batch writes only to the affected date partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, lit

from learnlake.operators.dedupe import get_first_per_key
from learnlake.operators.frames import alias_columns
from learnlake.operators.joins import semi_join
from learnlake.runtime.scratch import materialize
from learnlake.silver.activity import grade_answers, explode_submitted_answers
from learnlake.sources.raw import with_payload
from learnlake.sources.warehouse import Warehouse
from learnlake.streaming.consumer import Consumer
from learnlake.streaming.decode import ARRIVAL_ORDER, decode_messages
from learnlake.tables import Table, bronze, live
from learnlake.vocabulary import PRACTICE_EVENT


def grade_live_answers(
    warehouse: Warehouse,
    messages_df: DataFrame,
    questions_df: DataFrame,
    consumer_name: str = "graded_answers",
) -> None:
    """Grade the answers in live practice messages against the cleaned ``questions_df``."""

    def process_batch(batch_df: DataFrame) -> None:
        dedup = _DeduplicationResult(warehouse, live.GRADED_MESSAGES, batch_df)
        graded_df = grade_answers(
            explode_submitted_answers(
                with_payload(dedup.winners, bronze.LEARNING_EVENTS)
            ),
            questions_df,
        )
        if dedup.displaces_any:
            warehouse.exchange(
                live.GRADED_ANSWERS, dedup.winners.select("event_id"), graded_df
            )
        else:
            warehouse.insert_new(live.GRADED_ANSWERS, graded_df)
        dedup.record()

    warehouse.create(live.GRADED_ANSWERS)
    required_columns = (
        *live.GRADED_MESSAGES.columns,
        "user_id",
        "session_id",
        "event_type",
        "event_time",
        "raw_payload",
    )
    Consumer(warehouse, consumer_name).each_batch(
        decode_messages(messages_df).select(*required_columns), process_batch
    )


def track_daily_progress(
    warehouse: Warehouse, messages_df: DataFrame, consumer_name: str = "daily_progress"
) -> None:
    """Update each learner's daily practice totals. Late messages count toward their event date.

    Totals for the affected days are recomputed rather than incremented, so reprocessing a batch is idempotent.
    """
    key_columns = live.DAILY_PROGRESS.key

    def process_batch(batch_df: DataFrame) -> None:
        dedup = _DeduplicationResult(warehouse, live.COUNTED_MESSAGES, batch_df)
        affected_keys_df = (
            dedup.winners.select(*key_columns)
            .union(dedup.displaced.select(*key_columns))
            .filter("date IS NOT NULL")
            .distinct()
        )
        # Filter on date literals so that the scan can skip files for other dates.
        epoch_days = affected_keys_df.selectExpr("unix_date(date)").distinct().collect()
        dates = [date_from_unix_date(lit(epoch_day)) for (epoch_day,) in epoch_days]
        totals_df = _compute_daily_totals(
            semi_join(dedup.standing.filter(col("date").isin(dates)), affected_keys_df)
        )
        warehouse.exchange(live.DAILY_PROGRESS, affected_keys_df, totals_df)
        dedup.record()

    warehouse.create(live.DAILY_PROGRESS)
    date_expr = f"if(event_type = '{PRACTICE_EVENT}' AND user_id IS NOT NULL, to_date(event_time), NULL) AS date"
    events_df = live.COUNTED_MESSAGES.conform(
        decode_messages(messages_df).selectExpr("*", date_expr)
    )
    Consumer(warehouse, consumer_name).each_batch(events_df, process_batch)


class _DeduplicationResult:
    """The result of deduplicating a batch by event ID against the messages stored in ``table``.

    Attributes:
        winners: Batch messages that are now the earliest for their event.
        displaced: Stored messages superseded by ``winners``.
        standing: The earliest message for every event after the batch is applied.
    """

    def __init__(self, warehouse: Warehouse, table: Table, batch_df: DataFrame) -> None:
        self._warehouse, self._table = warehouse, table
        existing_df = warehouse.read_or_create(table)
        deduped_df = materialize(
            get_first_per_key(batch_df, ["event_id"], ARRIVAL_ORDER), "first_messages"
        )
        matched_df = materialize(
            existing_df.join(deduped_df, "event_id", "left_semi"), "rival_messages"
        )
        arrival_expr = f"struct({', '.join(ARRIVAL_ORDER)})"
        candidates_df = deduped_df.join(
            matched_df.selectExpr("event_id", f"{arrival_expr} AS rival"),
            "event_id",
            "left",
        )
        self.winners = candidates_df.filter(
            f"rival IS NULL OR {arrival_expr} < rival"
        ).drop("rival")
        self.displaced = matched_df.join(self.winners, "event_id", "left_semi")
        self.displaces_any = not self.displaced.isEmpty()
        self.standing = existing_df.join(
            self.displaced, "event_id", "left_anti"
        ).unionByName(table.conform(self.winners))

    def record(self) -> None:
        if self.displaces_any:
            self._warehouse.exchange(
                self._table,
                self.displaced.select("event_id"),
                self._table.conform(self.winners),
            )
        else:
            self._warehouse.append(self._table, self.winners)


def _compute_daily_totals(attempts_df: DataFrame) -> DataFrame:
    return attempts_df.groupBy(*live.DAILY_PROGRESS.key).agg(
        *alias_columns(
            total_attempts="count(*)",
            successful_attempts="count_if(is_correct)",
            avg_practice_score="avg(score)",
            hint_usage_rate="count_if(hints_used > 0) / count(*)",
        )
    )
