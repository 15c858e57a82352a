"""Live: tables maintained by optional streaming consumers. Each is created on first use."""

from learnlake.tables.table import Table

_MESSAGE_SCHEMA = "event_id string, kafka_timestamp timestamp, kafka_partition int, kafka_offset bigint"

ACCEPTED_EVENTS = Table(
    "live",
    "accepted_events",
    key=("event_id",),
    partitioned_by="kafka_timestamp",
    schema=f"""{_MESSAGE_SCHEMA},
        user_id string, session_id string, event_type string, event_time timestamp, source_system string,
        raw_payload string, arrival_delay_hours double""",
)

GRADED_ANSWERS = Table(
    "live",
    "graded_answers",
    key=("event_id", "answer_position"),
    partitioned_by="event_time",
    schema="""
        event_id string, answer_position int, user_id string, event_time timestamp, question_id string,
        question_version int, selected_option_letter string, is_correct boolean, score double""",
)

# Deduplication state for GRADED_ANSWERS: the earliest message per event.
GRADED_MESSAGES = Table(
    "live",
    "graded_messages",
    key=("event_id",),
    partitioned_by="kafka_timestamp",
    schema=_MESSAGE_SCHEMA,
)

DAILY_PROGRESS = Table(
    "live",
    "daily_progress",
    key=("user_id", "date"),
    partitioned_by="date",
    schema="""
        user_id string, date date, total_attempts bigint, successful_attempts bigint,
        avg_practice_score double, hint_usage_rate double""",
)

# Deduplication state for DAILY_PROGRESS: the earliest message per event. The date is null for non-attempt events.
COUNTED_MESSAGES = Table(
    "live",
    "counted_messages",
    key=("event_id",),
    partitioned_by="date",
    schema=f"{_MESSAGE_SCHEMA}, user_id string, date date, is_correct boolean, score double, hints_used int",
)
