"""Isolate rows with potentially duplicate keys without shuffling the full dataset."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import any_of
from marketlens.sources.scratch import Staging

# Keys are broadcast as 8-byte hashes, so this limit caps the lookup table at about 50 MB.
MAX_SUSPECT_KEYS = 1_000_000


class KeySplit(NamedTuple):
    """Rows with known unique, non-null keys, and the remaining rows that need an exact check."""

    unique: DataFrame
    doubtful: DataFrame


def split_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    staging: Staging,
    max_keys: int = MAX_SUSPECT_KEYS,
) -> KeySplit:
    """Split out and stage the rows whose key may be duplicated or contain nulls.

    Only key hashes are shuffled. Hash collisions cause false positives, so an exact comparison
    must follow. If there are more than ``max_keys`` suspect hashes, all rows are returned as
    ``doubtful``. The input is scanned several times, so it should be cheap to read.
    """
    key_hash = F.xxhash64(*key_cols)
    has_null_key = any_of(map(F.isnull, key_cols))
    is_suspect = (F.count("*") > 1) | F.bool_or(has_null_key)
    hash_flags = df.groupBy(key_hash.alias("_hash")).agg(is_suspect.alias("_doubt"))
    suspect_hashes = staging.keep(hash_flags.filter("_doubt").select("_hash"))
    suspect_count = suspect_hashes.count()
    if not suspect_count:
        return KeySplit(df, df.limit(0))
    if suspect_count > max_keys:
        return KeySplit(df.limit(0), df)
    unique_df, suspect_df = (
        df.join(F.broadcast(suspect_hashes), key_hash == F.col("_hash"), how)
        for how in ("left_anti", "left_semi")
    )
    return KeySplit(unique_df, staging.keep(suspect_df))
