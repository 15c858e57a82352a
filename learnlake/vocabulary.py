"""Learning platform constants shared across layers."""

TUTORING_EVENT = "ai_learning_interaction"
PRACTICE_EVENT = "practice_submitted"

# Expected source system for each event type.
EVENT_SOURCES = {TUTORING_EVENT: "chat", PRACTICE_EVENT: "practice_app"}

# Default source for streaming messages of any other type, which in practice are test traffic.
STREAM_SOURCE = "kafka"

BEFORE_PRACTICE = "before_practice"
AFTER_PRACTICE = "after_practice"
CHECK_IN = "general_check_in"
FEEDBACK_STAGES = (BEFORE_PRACTICE, AFTER_PRACTICE, CHECK_IN)

OPTION_LETTERS = ("A", "B", "C", "D")

# Levels of the content hierarchy, ordered from root to leaf.
TAXONOMY_LEVELS = ("domain", "topic", "subtopic", "concept")
