"""Fuzzy line deduplication across a corpus, using only DataFrame operations.

Lines are normalised and counted, and each distinct line gets a 64-bit SimHash of its words. When split into blocks,
two hashes with a small Hamming distance must match in several blocks (Manku et al., WWW 2007), so each combination
of blocks is a join key. Similar lines often differ in more bits than these keys can cover, so MinHash bands are
used as keys too. Lines that share a key are verified by edit distance, and one occurrence is kept per connected
component.

Chance key collisions grow with the size of the corpus. Keys, bucket members and candidate pairs are therefore
processed in *passes*: batches sized by the line count, each of which frees its disk space before the next runs.
"""

import math
from collections.abc import Iterable
from contextlib import ExitStack
from functools import reduce
from itertools import combinations, pairwise
from string import ascii_lowercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from meterline.functions.columns import is_true
from meterline.llm.edit_distance import are_similar
from meterline.llm.min_hashes import Banding
from meterline.llm.tables import document_key, with_document_key
from meterline.operators.components import connected_components
from meterline.operators.joins import fits_broadcast, look_up
from meterline.operators.rows import with_expensive_column
from meterline.session import configured, release_memory, get_shuffle_partitions
from meterline.sources.scratch import materialize, materialized

_SIMHASH_BITS = 64
_NARROW_LANE, _WIDE_LANE = 16, 32
_COMPARED_ROWS = 200
_SIGNATURES_PER_TASK = 25_000
# Row budget of a pass, per distinct line: bare keys, bucket members with sketches, and pairs with both texts.
_KEYS_PER_LINE = 8
_MEMBERS_PER_LINE = 2
_PAIRS_PER_LINE = 0.25
# Lower bound on the line count used to size passes.
_MIN_LINES = 1_000_000
_ZSTD_PARQUET_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
# Spark regenerates the plan description after each stage and retains it long after the query has finished.
_SIMPLE_EXPLAIN_CONF = {"spark.sql.ui.explainMode": "simple"}
# Bit offset of the shingle width in a bucket key. The width is 0 for SimHash keys.
_WIDTH_BIT = 56
# Bit offset in a node ID of the log2 of the line's occurrence count.
_FREQUENCY_BIT = 57
_WORD_CHARACTERS = r"\p{L}\p{N}\p{M}"


class LineMatchConfig(NamedTuple):
    """Settings that determine when two normalised lines are duplicates.

    Their similarity, 1 - edit distance / longer length, must be at least ``min_similarity``. The other fields
    control candidate generation, and a pair is verified if either MinHash or SimHash finds it.

    MinHash: a pair whose shingles have a Jaccard similarity of ``min_overlap`` is missed with probability
    ``miss_rate``, and more similar pairs far less often. A similarity of 1/3 means half of the shingles differ, as
    when a fifth of a line is changed word by word. Single-character edits scattered over a long line affect more
    shingles and need a lower ``min_overlap``.

    SimHash: a pair is a candidate if its hashes differ in at most ``max_bits`` bits and match in ``agreeing`` of
    ``blocks`` blocks. The block match is guaranteed up to a Hamming distance of ``blocks - agreeing``.

    A SimHash key has 64 * agreeing / blocks bits, and should have about as many values as there are distinct lines.
    The defaults suit a few hundred million; 3 of 6 blocks or 5 of 8 give the same guarantee for larger corpora.
    """

    min_similarity: float = 0.8
    blocks: int = 5
    agreeing: int = 2
    max_bits: int = 12
    min_overlap: float = 1 / 3
    miss_rate: float = 0.01

    def banding(self) -> Banding:
        return Banding.planned(self.min_overlap, self.miss_rate)

    def masks(self) -> list[int]:
        """Return the bitmask of each SimHash key as a signed 64-bit integer."""
        boundaries = [
            _SIMHASH_BITS * block // self.blocks for block in range(self.blocks + 1)
        ]
        block_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
        return [
            (sum(selected) + 2**63) % 2**64 - 2**63
            for selected in combinations(block_masks, self.agreeing)
        ]


def dedup_lines(
    docs: DataFrame,
    config: LineMatchConfig = LineMatchConfig(),
    drop_emptied: bool = False,
) -> DataFrame:
    """Keep only the first occurrence of each cluster of near-duplicate lines, and add a ``lines_removed`` count.

    Occurrences are ordered by ``doc_id`` (nulls last), then by line number. Text is split on line feeds. Lines
    without a letter or digit are always kept, and null text stays null. Rows with the same ID and text are treated
    as one document and get the same result. With ``drop_emptied``, a document is dropped if it had lines eligible
    for deduplication and all of them were removed.
    """
    spark_conf = _ZSTD_PARQUET_CONF | _SIMPLE_EXPLAIN_CONF
    with configured(docs.sparkSession, spark_conf), materialized(
        _distinct_lines(docs)
    ) as lines:
        clusters = lines.join(_cluster_lines(lines, config), "node", "left").groupBy(
            coalesce("root", "node")
        )
        first_occurrences = clusters.agg(F.min("first").alias("first")).select(
            "first.*"
        )
        retained_lines = materialize(
            first_occurrences.groupBy("document").agg(
                collect_list("number").alias("kept")
            )
        )

    joined = with_document_key(docs).join(retained_lines, "document", "left")
    if drop_emptied:
        joined = joined.filter(
            col("kept").isNotNull() | ~is_true(_has_words(col("row.text")))
        )
    exempt_indices = transform(
        "lines", lambda line, index: when(~_has_words(line), index)
    )
    retained_indices = sort_array(
        concat(array_compact(exempt_indices), coalesce("kept", array()))
    )
    annotated = joined.withColumn("lines", split("row.text", "\n")).withColumn(
        "staying", retained_indices
    )
    removed_count = coalesce(array_size("lines") - array_size("staying"), lit(0))
    text = array_join(transform("staying", lambda index: col("lines")[index]), "\n")
    row = col("row").withField("text", text).withField("lines_removed", removed_count)
    return annotated.select(row.alias("row")).select("row.*")


def with_normalized_line(df: DataFrame, input_column: str) -> DataFrame:
    """Add ``line``: the alphanumeric tokens of ``input_column``, lowercased and separated by single spaces."""
    # The first character class cheaply skips most characters, so the expensive lookbehind only sees the rest. Java
    # looks behind by code point only if the pattern contains a supplementary character, so one is included.
    separator = f"[^{ascii_lowercase} ](?<![{_WORD_CHARACTERS}\U00020000])[^{_WORD_CHARACTERS}]*"
    cleaned = df.withColumn(
        "spaced", trim(regexp_replace(lower(input_column), separator, " "))
    )
    line = when(
        col("spaced").contains("  "), regexp_replace("spaced", "  +", " ")
    ).otherwise(col("spaced"))
    # An outer generator blocks predicate pushdown, so the line is normalised only once.
    return cleaned.withColumn("line", explode_outer(array(line))).drop("spaced")


def compute_simhashes(lines: DataFrame) -> DataFrame:
    """Replace each normalised ``line`` with its ``simhash``. The remaining columns must identify the line.

    The features are the line's distinct words, weighted by length.
    """
    is_short = octet_length("line") < 2 ** (_NARROW_LANE - 2)
    return _compute_packed_simhashes(lines.filter(is_short), _NARROW_LANE).union(
        _compute_packed_simhashes(lines.filter(~is_short), _WIDE_LANE)
    )


def _compute_packed_simhashes(lines: DataFrame, lane_bits: int) -> DataFrame:
    """Compute SimHashes with several counters per 64-bit sum, in lanes two bits wider than the line length needs."""
    id_columns = [name for name in lines.columns if name != "line"]
    lane_mask = sum(1 << start for start in range(0, _SIMHASH_BITS, lane_bits))
    carry_bit = lane_bits - 2
    words = lines.select(
        *id_columns, explode(array_distinct(split("line", " "))).alias("word")
    )
    weight = octet_length("word").cast("long").alias("weight")
    word_hashes = words.select(*id_columns, xxhash64("word").alias("hash"), weight)
    sums = [
        F.sum(
            shiftrightunsigned("hash", bit).bitwiseAND(lane_mask) * col("weight")
        ).alias(f"tally_{bit}")
        for bit in range(lane_bits)
    ]
    # Bias each counter so that its carry bit is set exactly when it holds more than half of the total weight.
    bias = (2**carry_bit - 1 - shiftright(F.sum("weight"), 1)) * lane_mask
    bits = [
        shiftleft(
            shiftright(col(f"tally_{bit}") + col("head_start"), carry_bit).bitwiseAND(
                lane_mask
            ),
            bit,
        )
        for bit in range(lane_bits)
    ]
    counters = word_hashes.groupBy(*id_columns).agg(bias.alias("head_start"), *sums)
    return counters.select(
        *id_columns, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits).alias("simhash")
    )


def _has_words(text: Column) -> Column:
    return text.rlike(f"[{_WORD_CHARACTERS}]")


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct normalised ``line`` and its ``first`` position. Frequent lines get higher ``node`` IDs."""
    raw_lines = docs.select(
        document_key().alias("document"),
        posexplode(split("text", "\n")).alias("number", "raw"),
    )
    lines = with_normalized_line(raw_lines, "raw").filter(col("line") != "")
    # Group by the hash first so the sort-based aggregation avoids comparing strings.
    distinct = lines.groupBy(xxhash64("line"), "line").agg(
        count("*").alias("copies"), F.min(struct("document", "number")).alias("first")
    )
    node_id = (
        shiftleft(ceil(log2("copies")), _FREQUENCY_BIT) + monotonically_increasing_id()
    )
    return distinct.select(node_id.alias("node"), "line", "first")


def _cluster_lines(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node ID in its cluster.

    The result equals that of an all-pairs comparison within each bucket, at lower cost. Each line is first compared
    with its bucket's leader (the most frequent line), which merges large sets of variants in linear time. Only the
    lines still outside the leader's cluster are then compared with the rest of their bucket.
    """
    line_count = lines.count()
    with ExitStack() as stack:
        members, sketches = _build_bucket_members(lines, line_count, config, stack)
        num_passes = _passes(members.count(), _MEMBERS_PER_LINE, line_count)
        pairs = (
            _pairs_with_leaders(batch, sketches, config)
            for batch in _split_into_passes(members, num_passes, "node")
        )
        initial_clusters = connected_components(
            _verify_pairs(_materialize_passes(pairs, stack), lines, line_count, config)
        )

        large_bucket_members = members.filter("is_crowded").withColumn(
            "key", xxhash64("other", "number", "width")
        )
        pairs = []
        for batch in _split_into_passes(large_bucket_members, num_passes, "key"):
            with materialized(
                _find_mixed_buckets(batch, initial_clusters, sketches)
            ) as mixed_members:
                pairs.append(
                    stack.enter_context(
                        materialized(_pairs_between_groups(mixed_members, config))
                    )
                )
        links = _verify_pairs(reduce(DataFrame.union, pairs), lines, line_count, config)
    merged_roots = connected_components(links.select("group", "other_group"))
    remapped = look_up(
        initial_clusters, merged_roots.toDF("root", "merged_root"), ["root"]
    )
    return remapped.select("node", coalesce("merged_root", "root").alias("root")).union(
        merged_roots
    )


def _passes(row_count: int, rows_per_line: float, line_count: int) -> int:
    return max(1, math.ceil(row_count / (rows_per_line * max(line_count, _MIN_LINES))))


def _split_into_passes(df: DataFrame, num_passes: int, *keys: str) -> list[DataFrame]:
    """Split rows into passes by key hash. It differs from the salting hash, so salts still spread a pass over all tasks."""
    return [
        df.filter(pmod(xxhash64(lit("pass"), *keys), lit(num_passes)) == n)
        for n in range(num_passes)
    ]


def _materialize_passes(batches: Iterable[DataFrame], stack: ExitStack) -> DataFrame:
    """Materialize the passes sequentially and return their union, which is valid until ``stack`` closes."""
    return reduce(
        DataFrame.union, [stack.enter_context(materialized(batch)) for batch in batches]
    )


def _build_bucket_members(
    lines: DataFrame, line_count: int, config: LineMatchConfig, stack: ExitStack
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all buckets, and the ``length`` and ``sketch`` for each ``node`` and ``width``.

    Each member row pairs a ``node`` with its bucket's leader (the highest node ID) as ``other``. The leader has no
    row of its own. ``is_crowded`` marks buckets with more than two nodes, which are identified by ``other`` together
    with the ``number`` and ``width`` of their key.
    """
    banding = config.banding()
    lines = lines.select("node", length("line").alias("length"), "line")
    width_bits = shiftleft(col("width").cast("long"), _WIDTH_BIT)
    band_keys = [
        width_bits + (index << 32) + value
        for index, value in enumerate(banding.values())
    ]
    num_partitions = max(
        get_shuffle_partitions(lines.sparkSession), line_count // _SIGNATURES_PER_TASK
    )
    signatures = banding.signatures(
        lines.repartition(num_partitions, "node"), config.min_similarity
    )
    with materialized(signatures) as minhashes, materialized(
        compute_simhashes(lines)
    ) as simhashes:
        member_batches = []
        for hashes, keys in (
            (simhashes, list(map(_bucket_key, config.masks()))),
            (minhashes, band_keys),
        ):
            keys_per_pass = math.ceil(
                len(keys) / _passes(line_count * len(keys), _KEYS_PER_LINE, line_count)
            )
            for start in range(0, len(keys), keys_per_pass):
                batch = _materialize_bucket_members(
                    hashes, keys[start : start + keys_per_pass], stack
                )
                member_batches.append(batch.withColumn("number", col("number") + start))
                release_memory(lines.sparkSession)
        members = reduce(DataFrame.union, member_batches)

        sketches = minhashes.select(
            "node", "width", "length", banding.sketch().alias("sketch")
        )
        sketches = sketches.union(
            simhashes.select("node", lit(0), "length", array("simhash"))
        )
        return members, stack.enter_context(materialized(sketches))


def _materialize_bucket_members(
    hashes: DataFrame, keys: list[Column], stack: ExitStack
) -> DataFrame:
    """Materialize the bucket members for the given keys. The result is valid until ``stack`` closes.

    Most buckets contain only their minimum and maximum node, so only larger buckets need a join.
    """
    keyed_nodes = hashes.select(posexplode(array(*keys)).alias("number", "key"), "node")
    node_bounds = F.min("node").alias("node"), F.max("node").alias("other")
    bucket_sizes = keyed_nodes.groupBy("key").agg(
        count("*").alias("rows"), *node_bounds
    )
    with materialized(bucket_sizes.filter(col("rows") > 1)) as shared_buckets:
        large_buckets = shared_buckets.filter(col("rows") > 2).drop("node")
        members = look_up(
            keyed_nodes,
            large_buckets,
            ["key"],
            broadcast=fits_broadcast(large_buckets),
            how="inner",
            counts=large_buckets,
        )
        members = members.unionByName(
            shared_buckets.filter(col("rows") == 2), allowMissingColumns=True
        )
        non_leaders = members.filter(col("node") != col("other")).select(
            "node",
            "other",
            "number",
            _width_from_key(),
            (col("rows") > 2).alias("is_crowded"),
        )
        return stack.enter_context(materialized(non_leaders))


def _pairs_with_leaders(
    members: DataFrame, sketches: DataFrame, config: LineMatchConfig
) -> DataFrame:
    pairs = (
        members.select("node", "other", "width").repartition("node", "width").distinct()
    )
    leader_sketches = sketches.toDF("other", "width", "other_length", "other_sketch")
    key_counts = members.groupBy("other", "width").agg(count("*").alias("rows"))
    pairs_with_sketch = pairs.join(sketches, ["node", "width"])
    joined = look_up(
        pairs_with_sketch,
        leader_sketches,
        ["other", "width"],
        spread_by=xxhash64("node"),
        counts=key_counts,
    )
    return joined.filter(_is_candidate_pair(config)).select("node", "other")


def _find_mixed_buckets(
    members: DataFrame, clusters: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Return members of multi-cluster buckets with sketches. ``is_outside`` marks those not in the leader's cluster."""
    labeled = members.join(clusters, "node", "left").withColumn(
        "group", coalesce("root", "node")
    )
    labeled = labeled.select("key", "width", "node", "other", "group")
    is_mixed = (F.min("group") < F.max("group")).alias("is_mixed")
    mixed_buckets = (
        labeled.groupBy("key", "other")
        .agg(is_mixed, count("*").alias("rows"))
        .filter("is_mixed")
    )
    leader_clusters = mixed_buckets.join(
        clusters.toDF("other", "root"), "other", "left"
    )
    leader_clusters = leader_clusters.select(
        "key", coalesce("root", "other").alias("leading")
    )
    is_outside = (col("group") != col("leading")).alias("is_outside")
    mixed_members = look_up(
        labeled, leader_clusters, ["key"], how="inner", counts=mixed_buckets
    )
    return mixed_members.select("key", "width", "node", "group", is_outside).join(
        sketches, ["node", "width"]
    )


def _pairs_between_groups(members: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return cross-cluster candidate pairs. The join condition compares sketches to filter out chance key collisions."""
    unmatched = members.filter("is_outside").select(
        "key", "node", "group", "length", "sketch"
    )
    unmatched = unmatched.toDF(
        "key", "other", "other_group", "other_length", "other_sketch"
    )

    is_canonical_order = ~col("is_outside") | (col("group") < col("other_group"))
    pairs = look_up(
        members,
        unmatched,
        ["key"],
        is_canonical_order & _is_candidate_pair(config),
        how="inner",
        piece_rows=_COMPARED_ROWS,
    )
    return pairs.select("node", "other", "group", "other_group")


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, line_count: int, config: LineMatchConfig
) -> DataFrame:
    """Deduplicate candidate pairs and keep those whose ``node`` and ``other`` lines are similar."""
    release_memory(lines.sparkSession)
    with materialized(pairs.distinct()) as distinct:
        batches = _split_into_passes(
            distinct,
            _passes(distinct.count(), _PAIRS_PER_LINE, line_count),
            "node",
            "other",
        )
        return reduce(
            DataFrame.union,
            [_filter_similar_pairs(batch, lines, config) for batch in batches],
        )


def _filter_similar_pairs(
    pairs: DataFrame, lines: DataFrame, config: LineMatchConfig
) -> DataFrame:
    with ExitStack() as stack:
        node_ids = _materialize_passes(
            [pairs.select(explode(array("node", "other")).alias("node")).distinct()],
            stack,
        )
        node_ids = broadcast(node_ids) if fits_broadcast(node_ids) else node_ids
        texts = _materialize_passes(
            [lines.select("node", "line").join(node_ids, "node", "left_semi")], stack
        )
        key_counts = pairs.groupBy("other").agg(count("*").alias("rows"))
        joined = look_up(pairs, texts, ["node"], spread_by=xxhash64("other"))
        joined = look_up(
            joined,
            texts.toDF("other", "other_line"),
            ["other"],
            spread_by=xxhash64("node"),
            counts=key_counts,
        )
        repartitioned = joined.repartition(
            get_shuffle_partitions(pairs.sparkSession), "node", "other"
        )
        is_similar = are_similar(col("line"), col("other_line"), config.min_similarity)
        return materialize(
            with_expensive_column(repartitioned, "is_similar", is_similar)
            .filter("is_similar")
            .select(pairs.columns)
        )


def _bucket_key(mask: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(mask), col("simhash").bitwiseAND(lit(mask))),
        _SIMHASH_BITS - _WIDTH_BIT,
    )


def _width_from_key() -> Column:
    return shiftright("key", _WIDTH_BIT).cast("int").alias("width")


def _is_candidate_pair(config: LineMatchConfig) -> Column:
    has_similar_length = (
        least("length", "other_length") + 1
        > greatest("length", "other_length") * config.min_similarity
    )
    is_simhash_match = (
        bit_count(col("sketch")[0].bitwiseXOR(col("other_sketch")[0]))
        <= config.max_bits
    )
    is_minhash_match = config.banding().are_close("sketch", "other_sketch")
    return has_similar_length & when(col("width") == 0, is_simhash_match).otherwise(
        is_minhash_match
    )
