"""Name normalization for matching and comparison."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim

from learnlake.functions import ColumnOrName


def normalized(name: ColumnOrName) -> Column:
    """Lowercase, trim and collapse ASCII whitespace to single spaces. Accents are preserved."""
    return lower(trim(regexp_replace(name, r"\s+", " ")))


def slug_to_name(topic_id: ColumnOrName) -> Column:
    """The name behind a topic slug: ``topic_core_notation`` gives ``core notation``."""
    return lower(trim(translate(regexp_replace(topic_id, "^topic_", ""), "_", " ")))
