"""Parallel reader for CSV files of any size, with support for multiline quoted fields and per-file headers.

Spark splits the files at line boundaries. A split starts inside a quoted field if an odd number of quotes precedes
it. The first pass therefore counts each split's quotes, and its records for both possible starting states. A
cumulative sum then gives each split its quote state and first record number. The second pass parses the splits in
parallel. Only the few records that span a split boundary are shuffled for reassembly.
"""

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    sort_array,
    struct,
)

from panelprep.workspace import (
    create_local_dataframe,
    materialize,
    create_scratch_folder,
)

QUOTE, COMMA, LINE_FEED, RETURN = b'",\n\r'

_LINE_COLUMNS = ["file", "start", "text"]
_SUMMARY_SCHEMA = (
    "file string, start long, flips boolean, records array<long>, header binary"
)
_FRAGMENT_SCHEMA = "file string, start long, line long, fragment binary"

# Pickle this module's functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class MalformedCsvError(ValueError):
    """Raised when a CSV file is malformed in a way that could shift or merge its fields."""


class _ParsePlan(NamedTuple):
    """The column mapping of each file and the initial parser state of each split.

    ``columns`` maps each file's fields to indices among the ``width`` output columns, or to None if pruned.
    ``states`` holds, per split, whether it starts inside quotes, the position of the next record to start, and the
    header position, which is one before the file's first record.
    """

    width: int
    columns: dict[str, tuple[int | None, ...]]
    states: dict[tuple[str, int], tuple[bool, int, int]]
    multi_line: bool


def read_records(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    required_header: Sequence[str] | None = None,
    lazy: bool = False,
    columns: Sequence[str] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Read the CSV files at ``path`` and return the materialized records and their column names.

    The first column is a 0-based record index, ordered by file name (by code point) and then by position in the file.
    The others hold the fields as strings, unquoted but otherwise unchanged; empty fields are null. Files may reorder or
    omit columns, unless ``required_header`` is set, which every header must then match. A blank column name becomes
    ``_c<index>``, and duplicate names get their index appended. Short records are padded with nulls, and blank lines
    are skipped.

    The read fails on a record with too many fields, or on a stray quote that would escape a delimiter without enclosing
    its field. If ``multi_line`` is false, each line is one record.

    If ``lazy`` is true, the records are not materialized, which suits single use: every action reparses the files, and
    a malformed record fails that action. Headers and unclosed quotes are still validated eagerly.

    If ``columns`` is set, only those columns (matched case-insensitively) are returned and materialized. Validation
    still covers the full record.
    """
    lines_df = _with_fixed_splits(spark).read.text(path, lineSep="\n")
    meta = lines_df.metadataColumn("_metadata")
    lines_df = lines_df.select(
        meta.file_path, meta.file_block_start, col("value").cast("binary")
    ).toDF(*_LINE_COLUMNS)
    # This collects only one row per split, and the driver has already planned that many splits.
    summaries = lines_df.mapInArrow(
        partial(_summarize_splits, multi_line=multi_line), _SUMMARY_SCHEMA
    ).collect()
    names, plan = _build_parse_plan(summaries, multi_line, required_header)
    if not names:
        raise MalformedCsvError(f"{path} has no file with a header")
    if columns is not None:
        names, plan = _prune_plan_columns(names, plan, columns)

    # Broadcasts use standard pickle, so the value must not reference a class from this package.
    shared = spark.sparkContext.broadcast(tuple(plan))
    schema = ", ".join(
        ["position long", *(f"field_{index} string" for index in range(plan.width))]
    )

    def parse_lines(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_parse_splits, shared), f"{schema}, {_FRAGMENT_SCHEMA}"
        )

    parsed_df = parse_lines(lines_df)
    if not lazy:
        scratch_folder = create_scratch_folder(spark, "csv")
        parsed_df.write.parquet(scratch_folder, compression="zstd")
        parsed_df = spark.read.schema(parsed_df.schema).parquet(scratch_folder)
    # A union inherits the session of its left side, and the result must use the caller's session.
    records_df = create_local_dataframe(spark, [], schema)
    records_df = records_df.union(
        parsed_df.where("fragment IS NULL").select(*records_df.columns)
    )
    if not (split_keys := _find_splits_with_partial_records(summaries, plan)):
        return records_df, names

    # Use one predicate over both columns: a file-only predicate would prune the listing and shift split boundaries.
    boundary_df = (
        parse_lines(lines_df.where(concat_ws(" ", "start", "file").isin(split_keys)))
        if lazy
        else parsed_df
    )
    fragments = sort_array(
        collect_list(
            struct("start", "line", col("fragment").cast("string").alias("text"))
        )
    )
    grouped_fragments = boundary_df.where("fragment IS NOT NULL").groupBy(
        "file", "position"
    )
    reassembled_df = grouped_fragments.agg(
        array_join(fragments["text"], "\n").cast("binary").alias("record")
    )
    cross_split_df = reassembled_df.mapInArrow(
        partial(_parse_reassembled_records, shared), schema
    )
    return (
        records_df.union(
            cross_split_df if lazy else materialize(cross_split_df, "csv-borders")
        ),
        names,
    )


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Return a copy of the session whose split boundaries stay fixed, even if executors are added or removed."""
    session = spark.newSession()
    default_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    for key, value in (
        default_conf | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        # Keys without the Spark prefix are Hadoop settings, such as file system credentials.
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session


def _build_parse_plan(
    summaries: list[Row], multi_line: bool, required_header: Sequence[str] | None
) -> tuple[list[str], _ParsePlan]:
    output_columns = {
        name.lower(): (index, name) for index, name in enumerate(required_header or ())
    }
    columns, states, position = {}, {}, 0
    summaries.sort(key=lambda split: (unquote(split.file), split.start))
    for file, splits in groupby(summaries, key=lambda split: split.file):
        in_quotes = False
        header = None
        header_position = position - 1
        next_position = header_position
        for split in splits:
            states[file, split.start] = in_quotes, next_position, header_position
            next_position += split.records[in_quotes]
            in_quotes = in_quotes != split.flips
            header = header or split.header
        if in_quotes or (next_position > header_position and not header):
            raise MalformedCsvError(
                f"{unquote(file)} has a quote that is never closed, or no header at its start"
            )
        if header:
            names = _parse_header_names(header)
            if required_header is not None and [name.lower() for name in names] != list(
                output_columns
            ):
                raise MalformedCsvError(
                    f"{unquote(file)} is headed {names}, not {list(required_header)}"
                )
            columns[file] = tuple(
                output_columns.setdefault(name.lower(), (len(output_columns), name))[0]
                for name in names
            )
            position = next_position
    return [name for _, name in output_columns.values()], _ParsePlan(
        len(output_columns), columns, states, multi_line
    )


def _prune_plan_columns(
    names: list[str], plan: _ParsePlan, selected: Sequence[str]
) -> tuple[list[str], _ParsePlan]:
    selected_lower = {name.lower() for name in selected}
    selected_indices = [
        index for index, name in enumerate(names) if name.lower() in selected_lower
    ]
    index_map = {old: new for new, old in enumerate(selected_indices)}
    columns = {
        file: tuple(map(index_map.get, targets))
        for file, targets in plan.columns.items()
    }
    return [names[index] for index in selected_indices], plan._replace(
        width=len(selected_indices), columns=columns
    )


def _find_splits_with_partial_records(
    summaries: list[Row], plan: _ParsePlan
) -> list[str]:
    """Return a ``"<start> <file>"`` key for each split that starts or ends mid-record."""
    partial_splits = (
        split
        for split in summaries
        if split.flips or plan.states[split.file, split.start][0]
    )
    return [f"{split.start} {split.file}" for split in partial_splits]


def _parse_header_names(header: bytes) -> list[str]:
    names = next(csv.reader(io.StringIO(header.decode(errors="replace"), newline="")))
    lowercase_names = [name.lower() for name in names]
    return [
        (
            name
            if name and lowercase_names.count(name.lower()) == 1
            else f"{name or '_c'}{index}"
        )
        for index, name in enumerate(names)
    ]


def _iter_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.Array]]]:
    """Yield each split in a partition, along with its lines in chunks of bounded size."""

    def iter_chunks() -> Iterator[tuple[tuple[str, int], pa.Array]]:
        for files, starts, lines in (
            batch.select(_LINE_COLUMNS).columns for batch in batches if len(batch)
        ):
            is_new_split = pc.or_(
                pc.not_equal(files[1:], files[:-1]),
                pc.not_equal(starts[1:], starts[:-1]),
            )
            for first, end in pairwise(
                [0, *(np.flatnonzero(is_new_split) + 1).tolist(), len(lines)]
            ):
                yield (files[first].as_py(), starts[first].as_py()), lines[first:end]

    return (
        (split, (lines for _, lines in group))
        for split, group in groupby(iter_chunks(), key=lambda item: item[0])
    )


def _compute_line_states(
    lines: pa.Array, in_quotes: bool, multi_line: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-quotes state before each line and after the last one, and a mask of the non-blank lines."""
    data = np.frombuffer(_join_lines(lines), np.uint8)
    lengths = pc.binary_length(lines).to_numpy()
    starts = np.append(0, np.cumsum(lengths + 1))
    quotes_before = np.searchsorted(np.flatnonzero(data == QUOTE), starts) * multi_line
    return (in_quotes + quotes_before) % 2 == 1, lengths > (data[starts[:-1]] == RETURN)


def _join_lines(lines: pa.Array) -> bytes:
    """Concatenate the lines, terminating each with a line feed."""
    return (
        pc.binary_join(
            pa.ListArray.from_arrays([0, len(lines)], lines.cast(pa.binary())), b"\n"
        )[0].as_py()
        + b"\n"
    )


def _align_chunks_to_records(
    chunks: Iterator[pa.Array], in_quotes: bool, multi_line: bool
) -> Iterator[pa.Array]:
    """Rechunk a split's lines so that only the last chunk can end mid-record."""
    buffered = []
    for lines in chunks:
        states, _ = _compute_line_states(lines, in_quotes, multi_line)
        if end := int(np.flatnonzero(~states).max(initial=0)):
            yield (
                pa.concat_arrays([*buffered, lines[:end]]) if buffered else lines[:end]
            )
            buffered = []
        if in_quotes := states[-1]:
            buffered.append(lines[end:])
    if buffered:
        yield pa.concat_arrays(buffered)


def _summarize_splits(
    batches: Iterator[pa.RecordBatch], multi_line: bool
) -> Iterator[pa.RecordBatch]:
    for (file, start), chunks in _iter_splits(batches):
        in_quotes = False
        record_counts = np.zeros(2, np.int64)
        header = []
        needs_header = start == 0
        for lines in chunks:
            states, has_text = _compute_line_states(lines, in_quotes, multi_line)
            record_counts += np.bincount(states[:-1][has_text], minlength=2)
            in_quotes = bool(states[-1])
            for line_index in (
                np.flatnonzero(has_text | states[:-1]) if needs_header else ()
            ):
                header.append(lines[line_index].as_py())
                if not (needs_header := states[line_index + 1]):
                    break
        header = pa.array([None if needs_header else b"\n".join(header)], pa.binary())
        summary = {
            "file": [file],
            "start": [start],
            "flips": [in_quotes],
            "records": [record_counts],
            "header": header,
        }
        yield pa.record_batch(summary)


def _parse_splits(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse the complete records in each split, and emit fragments for records that span a split boundary."""
    plan = _ParsePlan(*shared.value)
    fragment_types = {
        "file": pa.string(),
        "start": pa.int64(),
        "line": pa.int64(),
        "fragment": pa.binary(),
    }

    def build_fragment(position: int, first: int, end: int) -> pa.RecordBatch:
        values = (
            file,
            start,
            line_offset + first,
            b"\n".join(lines[first:end].to_pylist()),
        )
        columns = {
            name: pa.array([value], dtype)
            for (name, dtype), value in zip(fragment_types.items(), values)
        }
        return pa.record_batch(_build_null_fields(plan, np.array([position])) | columns)

    for (file, start), chunks in _iter_splits(batches):
        (in_quotes, position, header_position), line_offset = (
            plan.states[file, start],
            0,
        )
        for lines in _align_chunks_to_records(chunks, in_quotes, plan.multi_line):
            states, has_text = _compute_line_states(lines, in_quotes, plan.multi_line)
            record_bounds = np.flatnonzero(~states).tolist() or [len(lines)]
            first, end = record_bounds[0], record_bounds[-1]
            if first > 0:
                yield build_fragment(position - 1, 0, first)
            if count := np.count_nonzero((has_text & ~states[:-1])[first:end]):
                record_lines = lines[first:end].filter(
                    (has_text | states[:-1])[first:end]
                )
                fields = _fields(record_lines, position + np.arange(count), plan, file)
                null_columns = {
                    name: pa.nulls(count, dtype)
                    for name, dtype in fragment_types.items()
                }
                yield pa.record_batch(fields | null_columns).slice(
                    int(position == header_position)
                )
                position += count
            if end < len(lines):
                yield build_fragment(position, end, len(lines))
                position += 1
            in_quotes, line_offset = states[-1], line_offset + len(lines)


def _parse_reassembled_records(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        record = pa.array([row["record"]])
        position = np.array([row["position"]])
        yield pa.record_batch(
            _fields(record, position, _ParsePlan(*shared.value), row["file"])
        )


def _build_null_fields(plan: _ParsePlan, positions: np.ndarray) -> dict[str, pa.Array]:
    nulls = pa.nulls(len(positions), pa.string())
    return {"position": pa.array(positions)} | {
        f"field_{index}": nulls for index in range(plan.width)
    }


def _fields(
    lines: pa.Array, positions: np.ndarray, plan: _ParsePlan, file: str
) -> dict[str, pa.Array]:
    """Parse ``lines``, which must form complete records, into Arrow columns."""
    text = _join_lines(lines)
    data = np.frombuffer(text, np.uint8)
    token_offsets = np.flatnonzero(
        (data == QUOTE) | (data == COMMA) | (data == LINE_FEED)
    )
    is_quote = data[token_offsets] == QUOTE
    in_quotes = np.logical_xor.accumulate(is_quote)
    delimiters = token_offsets[~is_quote & ~in_quotes]
    escaped = token_offsets[~is_quote & in_quotes]
    ends_record = data[delimiters] == LINE_FEED
    starts = np.append(0, delimiters + 1)[:-1]
    ends = delimiters - (ends_record & (data[delimiters - 1] == RETURN))
    is_quoted = (data[starts] == QUOTE) & (data[ends - 1] == QUOTE)
    bounds = np.append(0, np.flatnonzero(ends_record) + 1)

    if (
        len(bounds) - 1 != len(positions)
        or in_quotes[-1]
        or not is_quoted[np.searchsorted(ends, escaped)].all()
    ):
        raise MalformedCsvError(
            f"{unquote(file)} has a stray quote, at or after record {positions[0]} of the export"
        )
    if (too_long := np.diff(bounds) > len(plan.columns[file])).any():
        raise MalformedCsvError(
            f"{unquote(file)} has more fields than its header in record {positions[too_long][0]}"
        )

    starts = starts + is_quoted
    ends = ends - is_quoted
    offsets = pa.py_buffer(
        np.append(np.column_stack([starts, ends]), len(data)).astype(np.int32)
    )
    fields_and_gaps = pa.Array.from_buffers(
        pa.string(), 2 * len(starts), [None, offsets, pa.py_buffer(text)]
    )
    columns = _build_null_fields(plan, positions)
    for source, target in enumerate(plan.columns[file]):
        if target is None:
            continue
        idx = np.minimum(bounds[:-1] + source, bounds[1:] - 1)
        values = fields_and_gaps.take(
            pa.array(
                2 * idx, mask=(np.diff(bounds) <= source) | (starts[idx] == ends[idx])
            )
        )
        if is_quoted[idx].any():
            values = pc.if_else(
                is_quoted[idx], pc.replace_substring(values, '""', '"'), values
            )
        columns[f"field_{target}"] = values
    return columns
