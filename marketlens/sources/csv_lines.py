"""Split CSV files into records, using any number of tasks per file.

A task cannot tell from its block alone whether the block starts inside a quoted field. The first
pass therefore computes each block's end state for both cases, and chaining those states in file
order resolves every block's start state. The second pass assembles records within each partition.
Only records that cross a block boundary are shuffled.

Only lines with an odd number of quotes can change the state. Inside a quoted field, such a line
ends the record. Outside, it starts a multiline field if it is well formed up to the opening quote.
Otherwise, or if the field is never closed, it becomes one malformed record and parsing resumes on
the next line.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.functions.csv_fields import ends_inside_quotes
from marketlens.session import apply_defaults
from marketlens.workers import map_batches

_BLOCK_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "block": pa.int64(),
        "first_slot": pa.int64(),
        "last_slot": pa.int64(),
        "first_record": pa.int64(),
        "unclosed_slot": pa.int64(),
        "starts_inside": pa.bool_(),
        "ends_inside": pa.bool_(),
    }
)
_FRAGMENT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "block": pa.int64(),
        "record_no": pa.int64(),
        "line": pa.binary(),
        "is_whole": pa.bool_(),
    }
)
_HEADER_SCHEMA = pa.schema({"file_name": pa.string(), "record_text": pa.string()})
_FRAGMENTS_PER_BATCH = 4096


@dataclass(frozen=True)
class CsvSet:
    """CSV ``records (file_name, record_no, record_text)``, plus a copy of each file's header.

    The header is the first non-blank line and is record 0. Later blank lines consume a record
    number but produce no record. LF and CRLF line endings may be mixed.
    """

    records: DataFrame
    headers: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvSet:
    """Read the records of a CSV file or directory. Long records are never dropped or truncated."""
    # Both passes must see the same blocks, even if executors are added or removed in between.
    parallelism = str(spark.sparkContext.defaultParallelism)
    apply_defaults(spark, {"spark.sql.files.minPartitionNum": parallelism})
    lines = _read_lines(spark, path)
    # Safe to collect: one small row per block, and the driver already tracks each to plan the scan.
    summaries = sorted(
        _summarize_blocks(lines).collect(), key=attrgetter("file_name", "block")
    )
    files = [list(blocks) for _, blocks in groupby(summaries, attrgetter("file_name"))]
    blocks = [block for file in files for block in _resolve_block_states(file)]

    block_states = F.broadcast(
        spark.createDataFrame(pa.Table.from_pylist(blocks, _BLOCK_SCHEMA))
    )
    in_block_range = F.col("slot").between(F.col("first_slot"), F.col("last_slot"))
    error = F.raise_error(
        F.lit(f"{path} or its division into tasks changed while it was read")
    )
    lines_with_state = lines.join(
        block_states, ["file_name", "block"], "left"
    ).withColumn(
        "first_record", F.when(in_block_range, F.col("first_record")).otherwise(error)
    )
    if any(summary.has_odd_lines for summary in summaries):
        raw_records = _join_lines(
            lines_with_state, any(block["ends_inside"] for block in blocks)
        )
    else:
        line_offset = F.col("slot") - F.col("first_slot")
        raw_records = lines_with_state.withColumn(
            "record_no", F.col("first_record") + line_offset
        )
    text = _strip_carriage_return(F.col("line")).alias("record_text")
    records = raw_records.select("file_name", "record_no", text).where(
        F.col("record_text") != ""
    )

    headers = [
        {"file_name": first.file_name, "record_text": first.header}
        for first, *_ in files
    ]
    if all(header["record_text"] for header in headers):
        return CsvSet(
            records,
            spark.createDataFrame(pa.Table.from_pylist(headers, _HEADER_SCHEMA)),
        )
    return CsvSet(records, records.where(F.col("record_no") == 0).drop("record_no"))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    has_odd_quotes = line.contains('"') & (quote_count % 2 == 1)
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("slot"),
        line.alias("line"),
        has_odd_quotes.alias("is_odd"),
        (has_odd_quotes & ends_inside_quotes(line)).alias("can_open"),
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Summarize each block for both start states: outside and inside a quoted field.

    In each end state, ``joined`` counts the continuation lines of closed fields and ``opened_at``
    identifies the line whose quote is still open, if any.
    """
    line_id, line = F.col("slot"), F.col("line")
    non_blank_line_id = F.when(~line.isin("", "\r"), line_id)
    odd_quote_lines = F.collect_list(
        F.when(F.col("is_odd"), F.struct(line_id, "can_open"))
    )
    header_candidate = F.when((F.col("block") == 0) & ~F.col("is_odd"), line)

    def compute_end_state(opened_at: Column) -> Column:
        def update_state(state: Column, entry: Column) -> Column:
            next_opened_at = F.when(
                state["opened_at"].isNull() & entry["can_open"], entry["slot"]
            )
            num_joined = state["joined"] + F.coalesce(
                entry["slot"] - state["opened_at"], F.lit(0)
            )
            return F.struct(
                next_opened_at.alias("opened_at"), num_joined.alias("joined")
            )

        start_state = F.struct(
            opened_at.alias("opened_at"), F.lit(0).cast("long").alias("joined")
        )
        return F.aggregate("odd_lines", start_state, update_state)

    return (
        lines.groupBy("file_name", "block")
        .agg(
            F.min(line_id).alias("first_slot"),
            F.max(line_id).alias("last_slot"),
            F.min(non_blank_line_id).alias("filled_slot"),
            _strip_carriage_return(F.min_by(header_candidate, non_blank_line_id)).alias(
                "header"
            ),
            F.sort_array(odd_quote_lines).alias("odd_lines"),
        )
        .withColumns(
            {
                "has_odd_lines": F.size("odd_lines") > 0,
                "from_outside": compute_end_state(F.lit(None).cast("long")),
                "from_inside": compute_end_state(F.col("first_slot") - 1),
            }
        )
        .drop("odd_lines")
    )


def _resolve_block_states(summaries: Sequence[Row]) -> Iterator[dict]:
    """Scan a file's blocks in order to resolve each one's quote state and first record number."""
    record_no = 0
    for summary in summaries:
        if summary.filled_slot is not None:
            record_no -= summary.filled_slot - summary.first_slot
            break
        record_no -= summary.last_slot + 1 - summary.first_slot

    last_odd_quote_block = max(
        (s.block for s in summaries if s.has_odd_lines), default=0
    )
    in_quotes = False
    for summary in summaries:
        opened_at, num_joined = (
            summary.from_inside if in_quotes else summary.from_outside
        )
        ends_in_quotes = opened_at is not None and summary.block < last_odd_quote_block
        yield summary.asDict() | {
            "first_record": record_no,
            "unclosed_slot": None if ends_in_quotes else opened_at,
            "starts_inside": in_quotes,
            "ends_inside": ends_in_quotes,
        }
        last_record_start = opened_at if ends_in_quotes else summary.last_slot
        record_no += last_record_start + 1 - summary.first_slot - num_joined
        in_quotes = ends_in_quotes


def _join_lines(lines_with_state: DataFrame, spans_blocks: bool) -> DataFrame:
    """Concatenate each record's lines into one ``(file_name, record_no, line)`` row."""
    opens_quote = F.col("can_open") & ~F.col("slot").eqNullSafe(F.col("unclosed_slot"))

    def build_fragments(lines: DataFrame) -> DataFrame:
        input_df = lines.select(
            *("file_name", "block", "first_record", "starts_inside"),
            *(F.col("line").cast("binary"), "is_odd", opens_quote.alias("opens")),
        )
        fragments = map_batches(
            input_df, _join_within_blocks, from_arrow_schema(_FRAGMENT_SCHEMA)
        )
        return fragments.withColumn("line", F.col("line").cast("string"))

    complete_records = (
        build_fragments(lines_with_state)
        .where("is_whole")
        .select("file_name", "record_no", "line")
    )
    if not spans_blocks:
        return complete_records
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "line")))
    return complete_records.union(
        build_fragments(
            lines_with_state.where(F.col("starts_inside") | F.col("ends_inside"))
        )
        .where(~F.col("is_whole"))
        .groupBy("file_name", "record_no")
        .agg(F.array_join(sorted_fragments["line"], "\n"))
    )


def _join_within_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_columns = (
        [col.to_numpy(zero_copy_only=False).tolist() for col in b] for b in batches
    )
    fragments = _iter_record_fragments(
        row for columns in batch_columns for row in zip(*columns)
    )
    while rows := list(islice(fragments, _FRAGMENTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), schema=_FRAGMENT_SCHEMA)


def _iter_record_fragments(rows: Iterable[tuple]) -> Iterator[tuple]:
    for (file_name, block, first_record, in_quotes), lines in groupby(
        rows, itemgetter(0, 1, 2, 3)
    ):
        record_no = first_record - in_quotes
        is_complete = not in_quotes
        buffer = []
        for *_, line, has_odd_quotes, opens_quote in lines:
            buffer.append(line)
            if has_odd_quotes:
                in_quotes = opens_quote and not in_quotes
            if not in_quotes:
                yield file_name, block, record_no, b"\n".join(buffer), is_complete
                record_no = record_no + 1
                is_complete = True
                buffer = []
        if buffer:
            yield file_name, block, record_no, b"\n".join(buffer), False
