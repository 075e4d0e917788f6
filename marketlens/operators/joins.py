"""Skew-tolerant joins, and lookups whose shuffles scale with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys are broadcast as 8-byte hashes, so this limit caps the lookup table at about 100 MB.
MAX_BROADCAST_KEYS = 2_000_000
# Below this size, shuffling the table is faster than counting and broadcasting a batch.
MIN_BYTES_TO_NARROW = 256 << 20


def join_parent(
    children: DataFrame, parents: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join child rows to their parents, tolerating skewed join keys.

    No join strategy is forced. Spark broadcasts the parents if they are small enough. Otherwise it
    shuffles both sides, and adaptive query execution (AQE) splits skewed partitions across tasks.

    AQE only handles skew when both join inputs come directly from a shuffle. Parents that were
    just grouped by the join key would keep their partitioning, leaving a hot key in one task.
    Wrapping the key in an identity expression forces a new shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    reshuffled_parents = parents.withColumns(
        {key: F.greatest(key, key) for key in join_keys}
    )
    return children.join(reshuffled_parents, join_keys, how)


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, on: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Prefilter a table at scan time to the rows that may match a batch's join keys.

    This is only an optimisation: all matching rows are kept, but others may be too, so the actual
    join must follow. The batch is counted first, so it should be cheap to read. For batches of up
    to ``max_keys`` rows, the key hashes are broadcast. Larger batches use a Bloom filter of
    ``max_keys`` words, with a false positive rate of about 10% at ten keys per word.
    """
    if _estimate_size_bytes(table) < MIN_BYTES_TO_NARROW:
        return table
    # Cast first, because equal values of different types can hash differently.
    key_hash = F.xxhash64(F.col(on).cast(table.schema[on].dataType))
    if batch.count() <= max_keys:
        batch_hashes = F.broadcast(batch.select(key_hash.alias("_wanted")))
        return table.join(batch_hashes, key_hash == F.col("_wanted"), "left_semi")

    def bit_mask(offset: int) -> Column:
        bit_index = F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    word = F.shiftrightunsigned(key_hash, 12) % max_keys
    mask = bit_mask(0).bitwiseOR(bit_mask(6))
    bloom = F.broadcast(
        batch.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask)
    return table.join(bloom, may_match, "left_semi")


def flag_parent_exists(
    children: DataFrame, parents: DataFrame, on: str | list[str], flag: str
) -> DataFrame:
    """Add a boolean ``flag`` for whether the key is in ``parents``, which may have duplicates."""
    parent_keys = parents.select(on).distinct().withColumn(flag, F.lit(True))
    return join_parent(children, parent_keys, on, "left").withColumn(
        flag, F.col(flag).isNotNull()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which for a scan is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
