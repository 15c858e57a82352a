"""Corpus-wide substring deduplication: remove passages that have already occurred.

Each text is split into anchors, blocks of half the minimum passage length. The first occurrence of a passage contains
a whole anchor, so every later occurrence matches that anchor with one of its rolling windows. Only these hits are
extended and compared. They are compared by aggregation rather than pairwise, so a passage shared by a million texts
costs no more per occurrence than one shared by two.

The texts are partitioned once into fixed-size chunks, and the hashes into the same number of buckets. Five steps
alternate between the two:

1. Each chunk sends the hashes of its distinct anchors and rolling windows to their buckets, at four bytes each.
2. Each bucket returns the hashes that are anchor hits.
3. Each chunk extends its hits in both directions to minimum-length passages, and sends each one's first occurrence.
4. Each bucket returns the global first occurrence of every duplicated passage.
5. Each chunk merges overlapping passages into maximal repeats and removes them.

Each chunk deduplicates its hashes before sending them, which avoids bucket skew. Rows with the same id and text are
pre-aggregated map-side and enter a chunk only once, which avoids chunk skew. Step 2 can produce false positives but no
false negatives. Passages are considered equal if their bucket and 64 further hash bits match, which gives less than
one expected collision in 100 TB.
"""

import math
import re
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from learnlake.llm.documents import (
    document_key,
    keep_matching_documents,
    text_bytes,
    text_or_empty,
    without,
)
from learnlake.llm.words import (
    PRIMARY_HASH_MULTIPLIER,
    SECONDARY_HASH_MULTIPLIER,
    hash_windows,
    encode_words,
    extract_words,
)
from learnlake.operators.frames import alias_columns
from learnlake.runtime.scratch import materialize

MIN_WORDS = 20

_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_ROW_OVERHEAD_BYTES = 64
_COPIES_PER_BATCH = 10_000
_WORD_AND_SPACE = re.compile(rb"\S+\s*")

_ANCHORS_SCHEMA = "part int, sender int, key array<int>, is_anchor boolean"
_HITS_SCHEMA = "part int, sender int, key array<int>"
_PASSAGES_SCHEMA = "part int, sender int, key array<long>, doc_id array<long>, start array<int>, recurs array<boolean>"
_SOURCES_SCHEMA = "part int, sender int, key array<long>, doc_id array<long>, start array<int>, is_own array<boolean>"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text binary, "
    "repeats array<struct<start: int, end: int, source_id: long, source_start: int>>"
)


def deduplicate_substrings(
    documents: DataFrame, min_words: int = MIN_WORDS, chunk_bytes: int = 8 * 2**20
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence of each.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the remaining ``text`` and its ``repeats`` per input row.

    A word is removed if it is part of ``min_words`` consecutive words that also start earlier, either in a document
    with a smaller id or in the same document. Passages are always matched against the original input. Each repeat spans
    words ``[start, end)`` and first occurred at ``source_start`` in ``source_id``; repeats with different sources may
    overlap. Retained words keep their trailing whitespace.

    Null text is treated as empty. Null ids sort last, and ties are broken by a hash of the text. A duplicate row is
    treated as a later copy, with a single repeat whose source is its own id. Other columns are ignored.
    ``chunk_bytes`` sets how much text a task holds at a time and does not affect the result.
    """
    if min_words < 2:
        raise ValueError("a passage needs at least two words")
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sizes = texts.select(
        *alias_columns(
            document=document_key(), size=f"octet_length(text) + {_ROW_OVERHEAD_BYTES}L"
        )
    )
    key_counts = materialize(
        sizes.groupBy("document", "size").agg(*alias_columns(copies="count(*)")),
        "census",
    )
    total_bytes, has_duplicate_rows = key_counts.selectExpr(
        "coalesce(sum(size), 0)", "bool_or(copies > 1)"
    ).first()
    num_partitions = max(
        math.ceil(total_bytes / chunk_bytes),
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    if not has_duplicate_rows:
        return _cut_in_chunks(texts, min_words, num_partitions)

    duplicate_keys = materialize(
        key_counts.filter("copies > 1").select("document"), "repeated_keys"
    )
    duplicates = materialize(
        keep_matching_documents(texts, duplicate_keys)
        .groupBy("doc_id", "text")
        .agg(*alias_columns(copies="count(*)")),
        "repeated",
    )
    distinct_texts = without(texts, duplicate_keys).unionByName(
        duplicates.drop("copies")
    )
    return _cut_in_chunks(distinct_texts, min_words, num_partitions).unionByName(
        _expand_duplicate_results(duplicates, min_words, num_partitions)
    )


def _expand_duplicate_results(
    duplicates: DataFrame, min_words: int, num_partitions: int
) -> DataFrame:
    """Generate results for all but the first of each row's ``copies``, in batches distributed across tasks."""
    is_removed = f"n_words >= {min_words}"
    repeat_struct = "named_struct('start', 0, 'end', int(n_words), 'source_id', doc_id, 'source_start', 0)"
    with_word_counts = duplicates.withColumn(
        "n_words", F.size(extract_words(col("text"))).cast("long")
    )
    batches = with_word_counts.filter("copies > 1").selectExpr(
        "doc_id",
        "n_words",
        f"if({is_removed}, n_words, 0) AS n_removed",
        f"if({is_removed}, '', text) AS text",
        f"if({is_removed}, array({repeat_struct}), array()) AS repeats",
        "xxhash64(doc_id, text) AS lot",
        f"explode(sequence(copies - 1, 1, -{_COPIES_PER_BATCH})) AS copies_left",
    )
    copy_index = explode(expr(f"sequence(1, least(copies_left, {_COPIES_PER_BATCH}))"))
    return (
        batches.repartition(num_partitions, "lot", "copies_left")
        .withColumn("copy", copy_index)
        .drop("lot", "copies_left", "copy")
    )


def _cut_in_chunks(
    documents: DataFrame, min_words: int, num_partitions: int
) -> DataFrame:
    """Run the five steps described in the module docstring. Documents must be unique on (id, text)."""
    texts = documents.select("doc_id", text_bytes().alias("text"))

    def group_by_partition(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_partitions, "part").groupBy("part")

    # The texts are shuffled once, and all three steps that read the chunks reuse that shuffle.
    hashed_texts = texts.withColumn(
        "lot", shiftrightunsigned(xxhash64("doc_id", "text"), 32)
    )
    chunks = group_by_partition(
        hashed_texts.withColumn(
            "part", shiftright(col("lot") * num_partitions, 32).cast("int")
        )
    )
    make_chunk = partial(_Chunk, min_words=min_words, buckets=num_partitions)

    anchors = chunks.applyInArrow(
        lambda rows: make_chunk(rows).anchors_and_probes(), _ANCHORS_SCHEMA
    )
    hits = group_by_partition(anchors).applyInArrow(_find_shared_anchors, _HITS_SCHEMA)
    passages = chunks.cogroup(group_by_partition(hits)).applyInArrow(
        lambda rows, messages: make_chunk(rows).extended(messages), _PASSAGES_SCHEMA
    )
    sources = group_by_partition(passages).applyInArrow(
        _find_first_occurrences, _SOURCES_SCHEMA
    )
    result = chunks.cogroup(group_by_partition(sources)).applyInArrow(
        lambda rows, messages: make_chunk(rows).cut(messages), _RESULT_SCHEMA
    )
    return result.withColumn("text", col("text").cast("string"))


class _Chunk:
    """One task's documents in corpus order, with their words flattened into one array. Offsets index that array."""

    def __init__(self, rows: pa.Table, min_words: int, buckets: int) -> None:
        self.rows = rows.sort_by(
            [(column, "ascending") for column in ("doc_id", "lot", "text")]
        )
        self.number = rows["part"][0].as_py()
        self.min_words = min_words
        self.block_words = (min_words + 1) // 2
        self.buckets = buckets
        self.texts = self.rows["text"].to_pylist()
        self.words, self.bounds = encode_words(self.texts)
        doc_starts = self.bounds[:-1].astype(np.int32)
        doc_lengths = np.diff(self.bounds).astype(np.int32)
        self.position = np.arange(len(self.words), dtype=np.int32) - np.repeat(
            doc_starts, doc_lengths
        )
        self.words_left = np.repeat(doc_lengths, doc_lengths) - self.position

    def anchors_and_probes(self) -> pa.Table:
        _, keys, anchors = self._blocks()
        probes = _sorted_unique(keys)
        tables = []
        for is_anchor, outgoing_keys in (
            (True, anchors),
            (False, probes[~_isin_sorted(probes, anchors)]),
        ):
            table = _pack_messages(
                outgoing_keys >> 32, self.number, key=outgoing_keys.astype(np.int32)
            )
            tables.append(
                table.append_column("is_anchor", pa.repeat(is_anchor, len(table)))
            )
        return pa.concat_tables(tables)

    def extended(self, hits: pa.Table) -> pa.Table:
        offsets, keys, anchors = self._blocks()
        bucket, short_key = _unpack_messages(hits, "key")
        remote_hits = bucket.astype(np.int64) << 32 | short_key.view(np.uint32)
        local_hits = anchors[_isin_sorted(anchors, _find_duplicates(keys))]
        hit_offsets = offsets[
            _isin_sorted(keys, np.sort(np.concatenate([remote_hits, local_hits])))
        ]

        # A passage's first complete block starts less than one block length after the start of the passage.
        is_candidate = _build_coverage_mask(
            np.maximum(hit_offsets - self.block_words + 1, 0),
            hit_offsets + 1,
            len(self.words),
        )
        starts = np.flatnonzero(is_candidate & (self.words_left >= self.min_words))
        key, first_idx, count = np.unique(
            self._hashes(self.min_words)[starts], return_index=True, return_counts=True
        )
        starts = starts[first_idx]
        doc_ids = (
            self.rows["doc_id"]
            .fill_null(_NULL_ID_SENTINEL)
            .to_numpy()[self.bounds.searchsorted(starts, "right") - 1]
        )
        buckets = self._bucket(
            self._hashes(self.min_words, SECONDARY_HASH_MULTIPLIER)[starts]
        )
        return _pack_messages(
            buckets,
            self.number,
            key=key,
            doc_id=doc_ids,
            start=self.position[starts],
            recurs=count > 1,
        )

    def cut(self, sources: pa.Table) -> pa.Table:
        _, key, source_id, source_start, is_local_source = _unpack_messages(
            sources, "key", "doc_id", "start", "is_own"
        )
        order = np.argsort(key)
        starts = np.flatnonzero(self.words_left >= self.min_words)
        passage_hashes = self._hashes(self.min_words)[starts]
        has_source = _isin_sorted(passage_hashes, key[order])
        starts = starts[has_source]
        source_idx = order[key[order].searchsorted(passage_hashes[has_source])]

        is_repeat = np.ones(len(starts), bool)
        unique_source_idx, first_idx = np.unique(source_idx, return_index=True)
        is_repeat[first_idx[is_local_source[unique_source_idx]]] = False
        starts = starts[is_repeat]
        source_idx = source_idx[is_repeat]

        removal_masks = np.split(
            _build_coverage_mask(starts, starts + self.min_words, len(self.words)),
            self.bounds[1:-1],
        )
        cleaned_texts = [
            (
                b"".join(
                    compress(_WORD_AND_SPACE.findall(text), (~is_removed).tolist())
                )
                if is_removed.any()
                else text
            )
            for text, is_removed in zip(self.texts, removal_masks, strict=True)
        ]
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_words": np.diff(self.bounds),
                "n_removed": pa.array(map(np.count_nonzero, removal_masks), pa.int64()),
                "text": pa.array(cleaned_texts, pa.binary()),
                "repeats": self._chained(
                    starts, source_id[source_idx], source_start[source_idx]
                ),
            }
        )

    def _chained(
        self, starts: np.ndarray, source_id: np.ndarray, source_start: np.ndarray
    ) -> pa.ListArray:
        """Merge passages that start at consecutive words in both this document and their source."""
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(starts) != 1)
            | (np.diff(source_start) != 1)
            | (source_id[1:] != source_id[:-1])
        )
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        fields = {
            "start": self.position[starts[is_first]],
            "end": self.position[starts[is_last]] + self.min_words,
            "source_id": pa.array(
                source_id[is_first], mask=source_id[is_first] == _NULL_ID_SENTINEL
            ),
            "source_start": source_start[is_first],
        }
        repeats = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            starts[is_first].searchsorted(self.bounds), repeats
        )

    def _blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all valid block offsets, their keys (bucket plus 32 hash bits), and the distinct anchor keys."""
        offsets = np.flatnonzero(self.words_left >= self.block_words)
        hashes = self._hashes(self.block_words)[offsets]
        keys = self._bucket(hashes) << 32 | hashes & 0xFFFFFFFF
        return (
            offsets,
            keys,
            _sorted_unique(keys[self.position[offsets] % self.block_words == 0]),
        )

    def _hashes(
        self, length: int, multiplier: int = PRIMARY_HASH_MULTIPLIER
    ) -> np.ndarray:
        return hash_windows(self.words, range(length), multiplier).view(np.int64)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 32 & 0xFFFFFFFF) * self.buckets >> 32


def _find_shared_anchors(messages: pa.Table) -> pa.Table:
    """For each chunk, return its keys that are an anchor in any chunk and also occur in another chunk."""
    chunk_id, key = _unpack_messages(messages, "key")
    anchors = _sorted_unique(
        _unpack_messages(messages.filter(messages["is_anchor"]), "key")[1]
    )
    is_hit = _isin_sorted(key, anchors[_isin_sorted(anchors, _find_duplicates(key))])
    return _pack_messages(
        chunk_id[is_hit], messages["part"][0].as_py(), key=key[is_hit]
    )


def _find_first_occurrences(messages: pa.Table) -> pa.Table:
    """For each chunk, return the first occurrence of every passage that it must remove at least once."""
    chunk_id, key, doc_id, start, recurs = _unpack_messages(
        messages, "key", "doc_id", "start", "recurs"
    )
    corpus_order = np.lexsort((chunk_id, doc_id))
    _, first_idx, group_idx = np.unique(
        key[corpus_order], return_index=True, return_inverse=True
    )
    source_idx = corpus_order[first_idx[group_idx]]
    needs_removal = (source_idx != corpus_order) | recurs[corpus_order]
    duplicate_idx = corpus_order[needs_removal]
    source_idx = source_idx[needs_removal]
    payload = {
        "key": key[duplicate_idx],
        "doc_id": doc_id[source_idx],
        "start": start[source_idx],
        "is_own": duplicate_idx == source_idx,
    }
    return _pack_messages(
        chunk_id[duplicate_idx], messages["part"][0].as_py(), **payload
    )


def _pack_messages(
    target_partitions: np.ndarray, sender: int, **columns: np.ndarray
) -> pa.Table:
    """Pack the columns into one row of arrays per target partition, which shuffles far less than one row per value."""
    order = np.argsort(target_partitions, kind="stable")
    counts = np.bincount(target_partitions)
    partition_ids = np.flatnonzero(counts).astype(np.int32)
    offsets = np.concatenate([[0], np.cumsum(counts[partition_ids])])
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.table(
        {"part": partition_ids, "sender": np.full_like(partition_ids, sender), **arrays}
    )


def _unpack_messages(messages: pa.Table, *columns: str) -> list[np.ndarray]:
    """Flatten rows built by ``_pack_messages``, returning each value's sender followed by each column's values."""
    senders = np.repeat(
        messages["sender"].to_numpy(),
        pc.list_value_length(messages[columns[0]]).to_numpy(),
    )
    return [
        senders,
        *(pc.list_flatten(messages[column]).to_numpy() for column in columns),
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]


def _isin_sorted(values: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    """Test each value for membership in ``sorted_hashes``. A low-bit prefilter skips the binary search for most misses."""
    low_bits_mask = (1 << (8 * len(sorted_hashes)).bit_length()) - 1
    prefilter = np.zeros(low_bits_mask + 1, bool)
    prefilter[sorted_hashes & low_bits_mask] = True
    is_member = prefilter[values & low_bits_mask]
    candidates = np.flatnonzero(is_member)
    is_member[candidates] = (
        sorted_hashes.take(sorted_hashes.searchsorted(values[candidates]), mode="clip")
        == values[candidates]
    )
    return is_member


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the offsets covered by any ``[start, end)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )
