"""Pack tokenised documents into training sequences, splitting only those that exceed the capacity.

Only the length histogram is collected to the driver, where ``packing_plan`` turns it into patterns. Each piece is
then assigned a slot by its rank among pieces of the same length, so the packing is global, not per partition.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from meterline.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from meterline.llm.packing_plan import PackingPattern, plan_patterns
from meterline.llm.tasks import map_texts, ship_package
from meterline.llm.words import WordCache, Words
from meterline.session import get_shuffle_partitions
from meterline.sources.scratch import materialize

SEQUENCE_CAPACITY = 4096

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_WORDS_PER_CALL = 2_000
_GROUPS_PER_TASK = 8


class TextTokenizer:
    """A ``tokenizers`` wrapper that is read from file once and then broadcast. It adds no special tokens."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count per text."""
        if not self._ignores_spacing:
            id_lists = pa.array(
                map(self._ids, texts.to_pylist()), pa.list_(pa.uint32())
            )
            return id_lists.flatten().to_numpy(), id_lists.value_lengths().to_numpy()
        words = Words.of(texts)
        id_lists = self._cache.look_up(words.distinct).take(words.codes)
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        return id_lists.flatten().to_numpy(), np.diff(
            offsets[lengths_to_offsets(words.counts)]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        """Whether whitespace acts only as a delimiter, so that words can be tokenised independently."""
        words = ["It", "'s", "1", "2", "?", "!", "é", "a"]
        expected_ids = [token for word in words for token in self._ids(word)]
        return all(
            self._ids(sep + sep.join(words) + sep) == expected_ids
            for sep in (*" \t\n\v\f\r", "  ")
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts[start : start + len(batch)] = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            )
        return list_array(lengths_to_offsets(counts), np.array(ids, np.uint32))


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer: TextTokenizer,
    eos_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split any over ``capacity`` into full pieces and a remainder.

    Returns one row per piece: ``doc_id``, the ``piece`` index, ``start`` and ``length`` in tokens, and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only the EOS id. Rows
    with a null or duplicate ``doc_id`` are processed like any other row.
    """
    ship_package(docs_df.sparkSession)
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, token_counts = broadcast_tokenizer.value.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(token_counts), eos_id).astype("<u4")
        token_counts = token_counts.astype(np.int64) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = lengths_to_parent_indices(piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": binary_array(ids.itemsize * lengths_to_offsets(lengths), ids),
            }
        )

    return map_texts(
        docs_df.select(col("doc_id").cast("long").alias("doc_id"), "text"),
        split_batch,
        _PIECE_SCHEMA,
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; any other length raises ValueError.
    Equal-length pieces are placed deterministically by ``doc_id`` and ``piece``. Duplicate rows each get a slot.
    """
    spark = pieces_df.sparkSession
    pieces_df = materialize(pieces_df.drop("sequence_id", "offset"))
    counts = np.zeros(capacity + 1, np.int64)
    length_bucket = when(col("length").between(1, capacity), col("length")).otherwise(0)
    for length, count in pieces_df.groupBy(length_bucket).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")

    placements_df = spark.createDataFrame(_build_placements(plan_patterns(counts)))
    slot = col("rank") - col("first_rank")
    return (
        _rank_within_length(pieces_df, counts)
        .join(broadcast(placements_df), "length")
        .filter((slot >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            (
                col("first_sequence") + call_function("div", slot, col("per_sequence"))
            ).alias("sequence_id"),
            (col("first_offset") + slot % col("per_sequence") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the ``doc_ids`` and ``offsets`` of the pieces for masking."""
    sorted_parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_placements(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, with the rank range of its pieces and the position of the first one."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            placements.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + per_sequence * num_sequences,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences
    return pa.table(
        dict(
            zip(
                _PLACEMENT_COLUMNS,
                np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T,
            )
        )
    )


def _rank_within_length(pieces_df: DataFrame, counts: np.ndarray) -> DataFrame:
    """Return each piece as the struct ``row``, with its ``length`` and 0-based ``rank`` among pieces of that length.

    To avoid skew, frequent lengths are salted into groups, each a fraction of a task's rows. The group count is at
    most the number of lengths plus a few per task, so the groups' starting ranks are small enough to broadcast.
    """
    spark = pieces_df.sparkSession
    group_size = max(
        1, math.ceil(counts.sum() / (_GROUPS_PER_TASK * get_shuffle_partitions(spark)))
    )
    group_counts_df = spark.createDataFrame(
        pa.table({"length": np.arange(len(counts)), "groups": counts // group_size + 1})
    )
    salted_df = (
        pieces_df.select(struct("*").alias("row"), "length")
        .join(broadcast(group_counts_df), "length")
        .select(
            "row",
            "length",
            pmod(xxhash64("row.doc_id", "row.piece"), "groups").alias("group"),
        )
    )
    row_count = col("count")
    first_rank = (
        F.sum(row_count).over(Window.partitionBy("length").orderBy("group")) - row_count
    )
    first_ranks_df = (
        salted_df.groupBy("length", "group")
        .count()
        .select("length", "group", first_rank.alias("first"))
    )
    rank_in_group = (
        row_number().over(
            Window.partitionBy("length", "group").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    joined_df = salted_df.join(broadcast(first_ranks_df), ["length", "group"])
    return joined_df.select(
        "row", "length", (col("first") + rank_in_group).alias("rank")
    )
