"""Near-duplicate detection with SimHash fingerprints.

Two fingerprints within a given Hamming radius have intersecting Hamming balls of half that radius, rounded up. Each
distinct fingerprint therefore emits every variant in its ball, and a shuffle groups equal variants. Exact duplicates
share a fingerprint, which is expanded only once, and the number of fingerprints per variant is bounded by the ball
size, so no corpus produces hot keys.
"""

from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    posexplode,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from learnlake.llm.components import connected_components
from learnlake.llm.documents import (
    document_key,
    keep_matching_documents,
    make_document_udf,
    text_bytes,
)
from learnlake.llm.lookup import LookupTable
from learnlake.operators.dedupe import get_first_per_key
from learnlake.operators.frames import alias_columns
from learnlake.runtime.scratch import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
_SHINGLE_SEED = 42

# Each fingerprint emits 65 variants for a radius of 1 or 2, and 2,081 for 3 or 4. Larger radii are impractical.
_MAX_HAMMING_RADIUS = 4


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased. A text shorter than a shingle is one shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return distinct edges ``(a, b)`` between fingerprints within ``radius`` bits, enough to connect all such pairs.

    Fingerprints that share a variant are paired only with the one nearest to that variant. This preserves
    connectivity: any two within the radius share a variant at most ``radius // 2`` bits from one of them, and both
    are within the radius of that variant's nearest fingerprint.
    """
    if not 0 <= radius <= _MAX_HAMMING_RADIUS:
        raise ValueError(f"the radius must be between 0 and {_MAX_HAMMING_RADIUS}")
    flipped_bits = (
        bits
        for count in range((radius + 1) // 2 + 1)
        for bits in combinations(range(64), count)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    ).view(np.int64)
    mask_array = expr(f"array({', '.join(f'{mask}L' for mask in masks)})")

    # Repartition explicitly, or Spark would size these tasks by their small input rather than their exploded output.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_fingerprints = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, xxhash64("fingerprint"))
    )
    # Shuffle each variant with its mask index, which is much smaller than the fingerprint and can reconstruct it.
    exploded = distinct_fingerprints.select(
        "*", posexplode(mask_array).alias("flip", "mask")
    )
    variants = exploded.selectExpr("fingerprint ^ mask AS variant", "flip")
    collisions = variants.withColumn(
        "nearest", F.min("flip").over(Window.partitionBy("variant"))
    ).filter("flip <> nearest")
    variant = col("variant")
    pairs = collisions.select(
        *alias_columns(
            a=variant.bitwiseXOR(mask_array[col("flip")]),
            b=variant.bitwiseXOR(mask_array[col("nearest")]),
        )
    )
    distinct_pairs = pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    return distinct_pairs.filter(f"bit_count(a ^ b) <= {radius}")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns ``document``, ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``is_first`` per input row.

    A group is a connected component of fingerprints linked within ``radius`` bits. Its first document has the smallest
    id, which is the ``component_id``. Null ids sort last, and ties are broken by a hash of the text. Null and blank
    texts have fingerprint 0 and are matched like any other. Other columns are ignored.
    """
    simhash = make_document_udf(lambda text: fingerprint(text, shingle_words), "long")(
        text_bytes()
    )
    fingerprints = materialize(
        documents.select(*alias_columns(document=document_key(), fingerprint=simhash)),
        "fingerprints",
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    assignments = LookupTable(components, "fingerprint").join(
        fingerprints, ["document"], "left"
    )
    assignments = assignments.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    group_stats = assignments.groupBy("component").agg(
        *alias_columns(
            head="min(struct(document.doc_id IS NULL, document)).document",
            group_size="count(*)",
        )
    )
    joined = LookupTable(group_stats.filter("group_size > 1"), "component").join(
        assignments, ["document"], "left"
    )
    return joined.selectExpr(
        "document",
        "document.doc_id",
        "fingerprint",
        "coalesce(head, document).doc_id AS component_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(head, document) = document AS is_first",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep the first document of each group from ``find_near_duplicate_groups``, with all its columns.

    If several rows share that id and text, one is kept, using the other column values as a tiebreaker.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, radius)
    canonical_keys = materialize(
        groups.filter("is_first")
        .groupBy("document")
        .agg(*alias_columns(copies="count(*)")),
        "firsts",
    )
    unique_rows = keep_matching_documents(
        documents, canonical_keys.filter("copies = 1")
    )
    if canonical_keys.filter("copies > 1").isEmpty():
        return unique_rows
    duplicate_rows = keep_matching_documents(
        documents, canonical_keys.filter("copies > 1")
    ).select(*alias_columns(document=document_key(), row=struct("*")))
    return unique_rows.union(
        get_first_per_key(duplicate_rows, ["document"], [to_json("row")]).select(
            "row.*"
        )
    )
