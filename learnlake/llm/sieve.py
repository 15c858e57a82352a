"""A size-bounded Bloom filter, built with Spark and probed inside tasks."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

_NUM_PROBES = 8
_BITS_PER_HASH = 64
_MAX_BITS = 2**27


def build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a single-column DataFrame of 64-bit hashes.

    The filter is capped at 16 MB, so too many values raise the false positive rate.
    """
    hashes = hashes.toDF("value")
    num_bits = min(1 << (_BITS_PER_HASH * (hashes.count() + 1)).bit_length(), _MAX_BITS)
    probes = hashes.selectExpr(
        "value", f"explode(sequence(0, {_NUM_PROBES - 1})) AS probe"
    )
    bit_positions = probes.selectExpr(
        f"((value & {num_bits - 1}) + probe * shiftrightunsigned(value, 32)) & {num_bits - 1} AS place"
    )
    bitmasks = bit_positions.selectExpr(
        "shiftright(place, 6) AS cell", "shiftleft(1L, int(place & 63)) AS bit"
    )
    merged_bitmasks = bitmasks.groupBy("cell").agg({"bit": "bit_or"}).toArrow()
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[merged_bitmasks[0].to_numpy()] = merged_bitmasks[1].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bloom_filter.view(np.uint64))


def probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the unsigned ``hashes`` found in the filter, including occasional false positives."""
    indices = np.arange(len(hashes))
    for probe in range(_NUM_PROBES):
        bit_positions = (hashes + probe * (hashes >> 32)) & (64 * len(bloom_filter) - 1)
        is_set = (bloom_filter[bit_positions >> 6] >> (bit_positions & 63) & 1).astype(
            bool
        )
        indices, hashes = indices[is_set], hashes[is_set]
    return indices
