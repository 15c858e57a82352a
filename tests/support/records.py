"""Factories for valid raw records that tests can modify. All names, text and tutoring exchanges are synthetic."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from learnlake.tables import RawTable, bronze

START_TIME = datetime(2025, 3, 3, 9, tzinfo=UTC)
INGESTION_DELAY = timedelta(seconds=20)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def time_at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def copy_with_overrides(
    record: dict, payload: dict | None = None, **column_overrides
) -> dict:
    """Return a copy of the record with the given columns and payload fields overridden."""
    if payload:
        column_overrides["raw_payload"] = json.dumps(
            json.loads(record["raw_payload"]) | payload
        )
    return record | column_overrides


def make_profile(
    user_id: str, updated_at: datetime = time_at(days=-30), level: str = "beginner"
) -> dict:
    payload = {
        "registration_date": "2025-01-01",
        "preferred_language": "en",
        "declared_background_level": level,
        "learning_goal": "Pass the exam",
        "main_domain": "Computing",
    }
    return _make_record(
        payload,
        updated_at,
        user_id=user_id,
        profile_updated_at=updated_at,
        source_system="accounts",
    )


def make_question(
    question_id: str,
    topic: str,
    subtopic: str | None,
    correct_option: str = "A",
    version: int = 1,
) -> dict:
    payload = {
        "question_text": f"Which statement about {subtopic} is true?",
        "question_type": "multiple_choice",
        "domain": "Computing",
        "topic": topic,
        "subtopic": subtopic,
        "difficulty_level": 3,
        **{f"option_{option}_text": f"Statement {option}" for option in "abcd"},
        "correct_option_letter": correct_option,
        "created_by": "teacher",
        "validation_status": "approved",
        "is_active": True,
        "content_hash": f"hash of {question_id} v{version}",
    }
    created_at = time_at(days=-40 + version)
    envelope = {
        "question_id": question_id,
        "question_version": version,
        "created_at": created_at,
    }
    return _make_record(payload, created_at, source_system="editor", **envelope)


def make_passage(
    reference_id: str, topic: str, title: str, text: str, reliability: str = "official"
) -> dict:
    payload = {
        "title": title,
        "domain": "Computing",
        "topic": topic,
        "content_text": text,
        "author_or_owner": "Course staff",
        "reliability_level": reliability,
    }
    source = {
        "batch_id": "first",
        "source_type": "notes",
        "source_name": "Course notes",
        "file_name": "notes.pdf",
    }
    return _make_record(
        payload,
        time_at(days=-50),
        reference_id=reference_id,
        import_time=time_at(days=-50),
        **source,
    )


def make_tutoring_event(
    event_id: str,
    user_id: str,
    session_id: str,
    time: datetime,
    concepts: Sequence[str | None],
) -> dict:
    payload = {
        "user_prompt": "Could you explain?",
        "detected_concepts": concepts,
        "processing_model": "tagger",
    }
    envelope = {
        "event_id": event_id,
        "user_id": user_id,
        "session_id": session_id,
        "event_time": time,
    }
    return _make_record(
        payload,
        time,
        event_type="ai_learning_interaction",
        source_system="chat",
        **envelope,
    )


def make_answer(
    question_id: str | None,
    selected_option: str | None,
    version: int = 1,
    hints: int = 0,
    seconds: int = 30,
) -> dict:
    return {
        "question_id": question_id,
        "question_version": version,
        "selected_option_letter": selected_option,
        "hints_used": hints,
        "attempt_duration_seconds": seconds,
    }


def make_practice_event(
    event_id: str,
    user_id: str,
    session_id: str,
    time: datetime,
    answers: Sequence[dict | None],
) -> dict:
    """Build a practice submission event. Each session has a single practice ID."""
    payload = {"practice_id": f"practice of {session_id}", "answers": answers}
    envelope = {
        "event_id": event_id,
        "user_id": user_id,
        "session_id": session_id,
        "event_time": time,
    }
    return _make_record(
        payload,
        time,
        event_type="practice_submitted",
        source_system="practice_app",
        **envelope,
    )


def make_pre_practice_feedback(
    feedback_id: str,
    user_id: str,
    session_id: str,
    time: datetime,
    ratings: tuple[int, int, int],
) -> dict:
    """Build a pre-practice feedback record. ``ratings`` is (confidence, understanding, difficulty)."""
    fields = (
        "confidence_before_score",
        "perceived_understanding_before_score",
        "expected_difficulty_score",
    )
    return _make_feedback(
        feedback_id,
        user_id,
        session_id,
        time,
        "before_practice",
        dict(zip(fields, ratings, strict=True)),
    )


def make_post_practice_feedback(
    feedback_id: str,
    user_id: str,
    session_id: str,
    time: datetime,
    ratings: tuple[int, int, int, bool],
) -> dict:
    """Build a post-practice feedback record. ``ratings`` is (confidence, understanding, difficulty, still_confused)."""
    fields = (
        "confidence_after_score",
        "perceived_understanding_after_score",
        "perceived_difficulty_score",
    )
    payload = dict(zip((*fields, "still_confused"), ratings, strict=True))
    return _make_feedback(
        feedback_id, user_id, session_id, time, "after_practice", payload
    )


def check_in(
    feedback_id: str,
    user_id: str,
    session_id: str,
    time: datetime,
    topic_ratings: Sequence[tuple],
) -> dict:
    """Build a check-in record. Each topic rating is (topic slug, confidence, understanding, still_confused)."""
    fields = (
        "topic_id",
        "confidence_score",
        "perceived_understanding_score",
        "still_confused",
    )
    payload = {
        "overall_confidence_score": 6,
        "overall_motivation_score": 7,
        "overall_stress_score": 4,
        "topics_feedback": [
            dict(zip(fields, rating, strict=True)) for rating in topic_ratings
        ],
    }
    return _make_feedback(
        feedback_id, user_id, session_id, time, "general_check_in", payload
    ) | {"practice_id": None}


def make_kafka_message(
    offset: int, timestamp: datetime, value: dict | bytes | None, partition: int = 0
) -> dict:
    return {
        "kafka_offset": offset,
        "kafka_partition": partition,
        "kafka_topic": "activity",
        "kafka_timestamp": timestamp,
        "kafka_key": b"key",
        "kafka_value": (
            json.dumps(value, default=datetime.isoformat).encode()
            if isinstance(value, dict)
            else value
        ),
    }


def write_tables(data_dir: Path, tables: Mapping[RawTable, list[dict]]) -> str:
    """Write all five raw tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in bronze.TABLES:
        _write_parquet(
            data_dir / f"{table.name}.parquet", table.schema, tables.get(table, [])
        )
    return str(data_dir)


def write_export(path: Path, records: list[dict]) -> None:
    """Write raw records as an export file: a multi-line JSON array with nested payloads."""
    nested_records = [
        record | {"raw_payload": json.loads(record["raw_payload"])}
        for record in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(nested_records, indent=1, default=datetime.isoformat))


def _make_feedback(
    feedback_id: str,
    user_id: str,
    session_id: str,
    time: datetime,
    stage: str,
    payload: dict,
) -> dict:
    envelope = {
        "feedback_id": feedback_id,
        "user_id": user_id,
        "session_id": session_id,
        "feedback_time": time,
    }
    return _make_record(
        payload,
        time,
        feedback_stage=stage,
        practice_id=f"practice of {session_id}",
        **envelope,
    )


def _make_record(payload: dict, time: datetime, **envelope) -> dict:
    return {
        **envelope,
        "ingestion_time": time + INGESTION_DELAY,
        "raw_payload": json.dumps(payload),
    }


def _write_parquet(path: Path, schema: str, records: list[dict]) -> None:
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in (column.split() for column in schema.split(","))
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)
