"""Incrementally aggregate review scores over day-aligned sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.business import is_negative
from marketlens.functions.numbers import average_per, rate
from marketlens.functions.times import day_of
from marketlens.sources.schemas import REVIEWS
from marketlens.streaming.feeds import BatchOutput, publish_batches

SCORE_WINDOWS = "score_windows"
_ANSWER_TIME_COLUMN = "review_answer_timestamp"


def track_review_scores(
    reviews: DataFrame, output_dir: str, every: str | None = None, window_days: int = 7
) -> StreamingQuery:
    """Start a query that maintains ``score_windows``, with a window starting at each midnight.

    Reviews are pre-aggregated by answer date, and the windows are computed from the daily totals.
    Each review is therefore processed once rather than once per window, and a late-arriving review
    updates every window that contains it.
    """

    def write_batch(batch_df: DataFrame, output: BatchOutput) -> None:
        increments = batch_df.groupBy(day_of(_ANSWER_TIME_COLUMN).alias("day")).agg(
            F.count("*").alias("answers"),
            F.sum("review_score").alias("points"),
            F.count_if(is_negative("review_score")).alias("negative"),
        )
        daily_totals = output.add_to("daily_scores", increments, ["day"])
        output.release.write(
            SCORE_WINDOWS, _aggregate_sliding_windows(daily_totals, window_days)
        )

    scored_reviews = reviews.select(
        *REVIEWS.key, "review_score", _ANSWER_TIME_COLUMN
    ).dropna()
    return publish_batches(scored_reviews, output_dir, write_batch, every)


def _aggregate_sliding_windows(daily_totals: DataFrame, window_days: int) -> DataFrame:
    window = F.window(
        F.col("day").cast("timestamp_ntz"), f"{window_days} days", "1 day"
    )
    return daily_totals.groupBy(day_of(window["start"]).alias("window_start")).agg(
        F.sum("answers").alias("reviews"),
        average_per(F.sum("points"), F.sum("answers")).alias("average_review_score"),
        F.sum("negative").alias("negative_reviews"),
        rate(F.sum("negative"), F.sum("answers")).alias("negative_rate"),
    )
