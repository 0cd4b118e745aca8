"""Consistent sharding with a Maglev hashing lookup table (Eisenbud et al., NSDI 2016).

Each shard name hashes to a permutation of the slots in a prime-sized table. The table is filled round-robin, with
each shard taking the next free slot in its permutation. Slot counts therefore differ by at most one, and adding or
removing a shard reassigns few slots among the others. A row's slot is a hash of its key.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

TABLE_SIZE = 65_537
# Capped because the table is broadcast, at two integers per slot.
MAX_TABLE_SIZE = 2**21


def shard_names(num_shards: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(num_shards)]


def build_lookup_table(shards: Iterable[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot. Order and duplicates in ``shards`` are ignored.

    Keep ``size`` fixed for the lifetime of a dataset, at roughly a hundred times its maximum number of shards.
    """
    shards = sorted(set(shards))
    if not 1 < size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"The table size must be a prime up to {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(shards) <= size:
        raise ValueError(
            f"A table of {size} slots takes 1 to {size} shards, not {len(shards)}"
        )
    permutations = [_slot_permutation(shard, size) for shard in shards]
    slot_to_shard: dict[int, str] = {}
    for i in range(size):
        shard_index = i % len(shards)
        slot_to_shard[
            next(
                slot for slot in permutations[shard_index] if slot not in slot_to_shard
            )
        ] = shards[shard_index]
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame, key_col: str, shards: Iterable[str], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Rows with the same key, including duplicate rows, go to the same shard. All null keys also map to one shard.
    """
    spark = df.sparkSession
    names, shard_indices = np.unique(
        build_lookup_table(shards, table_size), return_inverse=True
    )
    slots_df = spark.createDataFrame(
        pa.table(
            {"slot": np.arange(table_size, dtype=np.int32), "number": shard_indices}
        )
    )
    shards_df = spark.createDataFrame(
        pa.table({"number": np.arange(len(names)), "shard": names})
    )
    slot = pmod(xxhash64(key_col), lit(table_size)).cast("int")
    return (
        df.select(struct("*").alias("row"), slot.alias("slot"))
        .join(broadcast(slots_df), "slot")
        .join(broadcast(shards_df), "number")
        .select(
            col("row")
            .withField("slot", col("slot"))
            .withField("shard", col("shard"))
            .alias("row")
        )
        .select("row.*")
    )


def write_shards(
    df: DataFrame,
    key_col: str,
    shards: Iterable[str],
    path: str,
    table_size: int = TABLE_SIZE,
) -> None:
    """Write Parquet partitioned by shard to a new ``path``. A shard with a hot key is split into more files."""
    assign_shards(df, key_col, shards, table_size).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)


def _slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. Since the size is prime, any step visits each slot once."""
    offset_hash, step_hash = (
        xxhash.xxh64_intdigest(shard.encode(), seed) for seed in (0, 1)
    )
    step = step_hash % (size - 1) + 1
    return ((offset_hash + i * step) % size for i in range(size))
