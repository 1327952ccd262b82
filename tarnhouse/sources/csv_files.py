"""Parallel reader for public-sector bulk CSV files with inconsistent headers, multiline fields and invalid UTF-8.

Spark's CSV reader cannot split files in multiline mode, so each file goes to a single task. This module reads files as
blocks of lines instead. The first pass summarises each block for both possible start states: inside or outside a quoted
field. Chaining the summaries gives each block's actual state and first record number. The second pass splits records.
"""

import csv
import posixpath
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    from_csv,
    lit,
    make_valid_utf8,
    rtrim,
    sort_array,
    struct,
    transform,
)

from tarnhouse.functions.rules import first_match
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.scratch import materialise
from tarnhouse.sources.shipping import ship_library

_TRIM_CHARS = " \t\N{BYTE ORDER MARK}"
# Matches a line that ends inside a quoted field. Only a quote at the start of a field counts as an opening quote.
_UNCLOSED_QUOTE_PATTERN = (
    r'^(?:(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*)?,)*"(?:[^"]|"")*$'
)

# Each array is indexed by the block's start state: 0 for outside a quoted field, 1 for inside.
_BLOCK_SUMMARY_SCHEMA = "file string, block long, digest long, records array<long>, ends_inside array<boolean>"
_FRAGMENT_SCHEMA = (
    "file string, block long, piece long, position long, text binary, is_whole boolean"
)

BlockKey = tuple[str, int]


def read_csv(
    spark: SparkSession, path: str, column_aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read CSV files into the string columns named in `column_aliases`, plus `file_id`, `position` and `line_no`.

    Each column coalesces the header aliases present in a file, and is null if there are none. Headers are trimmed,
    invalid UTF-8 bytes are replaced with U+FFFD, and blank lines are skipped. `file_id` is derived from the file's
    name and content, so it is stable when the file moves. `position` is the 1-based record number within a file, and
    `line_no` is the record number across all files.
    """
    ship_library(spark)
    block_key_cols = col("_metadata.file_path").alias("file"), col(
        "_metadata.file_block_start"
    ).alias("block")
    lines_df = spark.read.text(path, lineSep="\n").select(
        *block_key_cols, col("value").cast("binary").alias("line")
    )
    summaries = (
        lines_df.withColumn("digest", F.hash("line"))
        .mapInArrow(_summarise_blocks, _BLOCK_SUMMARY_SCHEMA)
        .collect()
    )

    start_states = {}
    file_entries = []
    line_offset = 0
    for file, blocks in groupby(sorted(summaries), lambda summary: summary.file):
        in_quotes, record_count, digest = False, 0, 0
        for block in blocks:
            start_states[file, block.block] = in_quotes, record_count
            in_quotes, record_count = (
                block.ends_inside[in_quotes],
                record_count + block.records[in_quotes],
            )
            digest += block.digest
        file_entries.append(
            (file, f"{posixpath.basename(file)}:{digest:x}", line_offset)
        )
        line_offset += record_count + in_quotes - 1

    fragments_df = materialise(
        lines_df.mapInArrow(
            partial(_split_records, starts=spark.sparkContext.broadcast(start_states)),
            _FRAGMENT_SCHEMA,
        )
    )
    records_df = _assemble_records(fragments_df)
    header_by_file = dict(
        records_df.filter("position = 0").select("file", "text").collect()
    )
    distinct_headers = sorted(set(header_by_file.values()))
    file_metadata = [
        (*entry, distinct_headers.index(header_by_file[entry[0]]))
        for entry in file_entries
    ]
    files_df = create_literal_df(
        spark,
        file_metadata,
        "file string, file_id string, lines_before long, layout int",
    )

    parsers = [
        (col("layout") == index, _parse_cells(header, column_aliases))
        for index, header in enumerate(distinct_headers or [""])
    ]
    cells = explode(first_match(parsers)).alias("cells")
    parsed_df = (
        records_df.filter("position > 0 AND text <> ''")
        .join(files_df, "file")
        .select("*", cells)
    )
    columns = [
        col("cells")[index].alias(name) for index, name in enumerate(column_aliases)
    ]
    return parsed_df.select(
        *columns,
        "file_id",
        "position",
        (col("lines_before") + col("position")).alias("line_no"),
    )


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[BlockKey, pa.RecordBatch]]:
    """Split batches at block boundaries and yield each slice with its (file, block) key."""
    for batch in batches:
        run_ends = {
            end
            for name in ("file", "block")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, stop in pairwise(sorted({0, *run_ends})):
            yield (batch["file"][start].as_py(), batch["block"][start].as_py()), batch[
                start:stop
            ]


def _compute_quote_states(
    lines: pa.Array, initial_states: Sequence[bool]
) -> np.ndarray:
    """For each initial state, return whether each line starts inside a quoted field, followed by the end state."""
    prefixed_lines = pc.binary_replace_slice(lines, 0, 0, b'"')
    transitions = list(
        zip(
            *(
                pc.match_substring_regex(variant, _UNCLOSED_QUOTE_PATTERN).to_pylist()
                for variant in (lines, prefixed_lines)
            )
        )
    )
    state_sequences = (
        accumulate(
            transitions,
            lambda state, transition: transition[state],
            initial=initial_state,
        )
        for initial_state in initial_states
    )
    return np.array(list(map(list, state_sequences)))


def _summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, block), keyed_batches in groupby(
        _split_batches_by_block(batches), lambda item: item[0]
    ):
        digest = 0
        record_counts = np.zeros(2, np.int64)
        in_quotes = [False, True]
        for _, batch in keyed_batches:
            states = _compute_quote_states(batch["line"], in_quotes)
            digest += pc.sum(batch["digest"]).as_py()
            record_counts = record_counts + (~states[:, 1:]).sum(axis=1)
            in_quotes = states[:, -1].tolist()
        summary = {
            "file": file,
            "block": block,
            "digest": digest,
            "records": record_counts,
            "ends_inside": in_quotes,
        }
        yield pa.RecordBatch.from_pylist([summary])


def _split_records(
    batches: Iterator[pa.RecordBatch], starts: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Split each batch of lines into CSV records. The first and last record of a batch may be fragments."""
    for (file, block), keyed_batches in groupby(
        _split_batches_by_block(batches), lambda item: item[0]
    ):
        in_quotes, position = starts.value[file, block]
        for batch_index, (_, batch) in enumerate(keyed_batches):
            (states,) = _compute_quote_states(batch["line"], [in_quotes])
            offsets = np.union1d(np.flatnonzero(~states), [0, len(batch)])
            record_texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["line"]), b"\n"
            )
            batch_key = {"file": file, "block": block, "piece": batch_index}
            columns = {
                name: pa.repeat(value, len(record_texts))
                for name, value in batch_key.items()
            }
            columns |= {
                "position": position + np.arange(len(record_texts)),
                "text": record_texts,
            }
            yield pa.record_batch(
                columns | {"is_whole": ~(states[offsets[:-1]] | states[offsets[1:]])}
            )
            in_quotes = bool(states[-1])
            position = position + int((~states[1:]).sum())


def _assemble_records(fragments_df: DataFrame) -> DataFrame:
    """Reassemble fragments into (`file`, `position`, `text`) records. Only fragmented records are shuffled."""
    fragments_df = fragments_df.withColumn(
        "text", make_valid_utf8(col("text").cast("string"))
    )
    sorted_fragments = sort_array(collect_list(struct("block", "piece", "text")))[
        "text"
    ]
    reassembled_df = (
        fragments_df.filter("NOT is_whole")
        .groupBy("file", "position")
        .agg(array_join(sorted_fragments, "\n"))
    )
    records_df = (
        fragments_df.filter("is_whole")
        .select("file", "position", "text")
        .union(reassembled_df)
    )
    return records_df.withColumn("text", rtrim("text", lit("\r")))


def _parse_cells(header: str, column_aliases: Mapping[str, Sequence[str]]) -> Column:
    """Parse a record using the given header line. Return its requested fields wrapped in a single-element array."""
    header_names = [name.strip(_TRIM_CHARS) for name in next(csv.reader([header]))] or [
        ""
    ]
    parsed = from_csv(
        "text",
        ", ".join(f"c{index} string" for index in range(len(header_names))),
        {"escape": '"'},
    )

    def select_fields(record: Column) -> Column:
        fields_by_name = {
            name: record[f"c{index}"] for index, name in enumerate(header_names)
        }
        candidates = [
            [fields_by_name[name] for name in aliases if name in fields_by_name]
            for aliases in column_aliases.values()
        ]
        return array(*[coalesce(*fields, lit(None)) for fields in candidates]).cast(
            "array<string>"
        )

    return transform(array(parsed), select_fields)
