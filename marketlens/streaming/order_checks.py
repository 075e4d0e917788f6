"""Validate streaming order rows and quarantine the invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.columns import any_of
from marketlens.functions.times import day_of
from marketlens.plans.constraints import with_violation_flags
from marketlens.sources.scratch import checkpoint
from marketlens.streaming.feeds import BatchOutput, publish_batches

DAILY_FINDINGS = "daily_findings"
ACCEPTED = "accepted"
REJECTED = "rejected"
_VIOLATION_FLAGS = ("bad_dates", "bad_status", "unknown_customer")


def check_orders(
    updates: DataFrame, customers: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that validates order updates against the constraints.

    Each release contains the micro-batch's ``accepted`` rows, its ``rejected`` rows with their
    violation flags, and the cumulative ``daily_findings`` across all batches.
    """

    def write_batch(batch_df: DataFrame, output: BatchOutput) -> None:
        flagged_df = checkpoint(with_violation_flags(batch_df, customers))
        is_rejected = any_of(map(F.col, _VIOLATION_FLAGS))
        output.release.write(
            ACCEPTED, flagged_df.filter(~is_rejected).drop(*_VIOLATION_FLAGS)
        )
        output.release.write(REJECTED, flagged_df.filter(is_rejected))
        daily_counts = flagged_df.groupBy(
            day_of("received_at").alias("received_date")
        ).agg(
            F.count("*").alias("updates"),
            *(F.count_if(flag).alias(flag) for flag in _VIOLATION_FLAGS),
            F.count_if(is_rejected).alias("rejected"),
            F.count_if(~is_rejected).alias("accepted"),
        )
        output.add_to(DAILY_FINDINGS, daily_counts, ["received_date"])

    return publish_batches(updates, output_dir, write_batch, every)
