"""Per-run pipeline configuration."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from learnlake.vocabulary import TUTORING_EVENT

# Feedback and streaming events with an arrival delay above this threshold are classified as too late.
LATE_ARRIVAL_THRESHOLD = timedelta(hours=48)

# Number of partitions used to train the struggle model.
TRAINING_PARTITIONS = 16

# Minimum row count required in each Gold table before model training.
MINIMUM_GOLD_ROWS = {
    "dim_learner": 4,
    "dim_topic": 10,
    "dim_content_type": 6,
    "dim_reference_source": 6,
    "fact_learning_interaction": 6,
    "fact_practice_attempt": 5,
    "fact_learning_session": 3,
    "fact_learning_feedback": 11,
    "fact_ai_insight_validation": 9,
    "fact_learner_concept_state": 12,
    "agg_learner_overview_daily": 9,
    "agg_concept_weakness_daily": 17,
    "agg_learning_progress_daily": 9,
    "agg_illusion_of_learning": 3,
    "ml_learning_difficulty_features": 3,
}


@dataclass(frozen=True)
class Settings:
    """Configuration for a single pipeline run.

    Attributes:
        processing_time: The run's only source of current time, used to timestamp stored rows and name model
            versions. Reusing the same value resumes an interrupted run.
        run_id: Key for Bronze quality results. Reusing an id overwrites its earlier results.
        event_types: The event types that Silver keeps as learning events.
        late_limit: Maximum allowed arrival delay for feedback and streaming events.
        minimum_gold_rows: Minimum row counts by table name for the Gold quality gate; unlisted tables have no minimum.
        exact_rows: Exact row counts by table name, enforced by the Gold quality gate and row count reconciliation.
        waived_gold_checks: Checks, as ``table.rule``, whose failures are reported but do not block training.
        training_partitions: MLlib samples split thresholds per partition, so this is a model parameter, like the
            seed. Raise it to about one partition per million training rows.
    """

    processing_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    run_id: str = "manual"
    event_types: tuple[str, ...] = (TUTORING_EVENT,)
    late_limit: timedelta = LATE_ARRIVAL_THRESHOLD
    minimum_gold_rows: Mapping[str, int] = field(default_factory=MINIMUM_GOLD_ROWS.copy)
    exact_rows: Mapping[str, int] = field(default_factory=dict)
    waived_gold_checks: Collection[str] = ()
    training_partitions: int = TRAINING_PARTITIONS

    def __post_init__(self) -> None:
        if self.processing_time.tzinfo is None:
            raise ValueError("processing_time needs a time zone")
