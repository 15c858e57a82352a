"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from learnlake.operators.frames import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "document",
        "_document",
        "salt",
        "plan",
        "source_key",
        "row",
        "size",
        "words",
        "part",
        "node",
        "component",
    ),
    *(
        "fingerprint",
        "score",
        "n_words",
        "host",
        "payload",
        "record_id",
        "seed",
        "odd.name",
    ),
)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprstv" for vowel in "aeiou"]
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) + rng.choice(separators)
        for _ in range(n_words)
    )
    return "".join(words).strip()


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        create_literal_df(spark, rows, schema)
        .select("*", *extra_columns)
        .repartition(3)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, short and very long texts; null, duplicate and extreme IDs; and a duplicate row."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, "alone"),
        (905, "Ünï\u00a0cödé 𝔘 \u2003 İI \x00\x1c\x85 end"),
        (906, generate_prose(906, 60_000)),
        (907, generate_prose(907, 40)),
        (907, generate_prose(907, 40)),
        (908, generate_prose(9081, 40)),
        (908, generate_prose(9082, 40)),
        (None, generate_prose(909, 40)),
        (None, None),
        (-(2**63), generate_prose(910, 40)),
    ]


def compute_expected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, computed by merging sets."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
