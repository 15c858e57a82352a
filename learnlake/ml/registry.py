"""Model registry with one folder per version. Versions are immutable."""

from datetime import UTC, datetime
from learnlake.runtime.folders import Folder


def format_version_name(trained_at: datetime) -> str:
    """Return a version name that sorts by training time."""
    return f"struggle_model_{trained_at.astimezone(UTC):%Y%m%d_%H%M%S_%f}"
