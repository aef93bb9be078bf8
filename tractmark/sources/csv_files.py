"""Splittable reader for CSV files (RFC 4180) with multiline quoted values.

Spark's built-in reader either treats each line as a record or reads a whole file in one task, because
a task that starts mid-file cannot know whether it is inside quotes. Here, each task numbers its
records for both initial quote states. A running sum over one row per block then resolves the actual
state. Only the lines of multiline records are shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractmark.functions.basics import (
    Sql,
    array,
    evaluate_once,
    aliased_columns,
    quoted,
    struct,
    with_columns,
)
from tractmark.operators.joins import broadcast_if_small
from tractmark.sources.csv_dialect import DEFAULT_DIALECT, Dialect
from tractmark.sources.errors import InputError
from tractmark.sources.scratch import stage

# Maps each required column name, in lower case, to its header aliases.
ColumnAliases = Mapping[str, Sequence[str]]

RECORD_KEY = ["file", "record_no"]
MAX_RECORD_LINES = 10_000


def read_csv(
    spark: SparkSession,
    path: str,
    columns: ColumnAliases,
    dialect: Dialect = DEFAULT_DIALECT,
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Read ``columns`` from a CSV file or directory, as parsed by :func:`with_parsed_values`.

    A malformed record fails the job that reads it.
    """
    records = with_parsed_values(
        read_records(spark, path, dialect, max_record_lines), path, columns, dialect
    )
    return fail_on_malformed_records(records).select("values.*")


def read_records(
    spark: SparkSession,
    path: str,
    dialect: Dialect = DEFAULT_DIALECT,
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Read each record's raw ``text``, with its ``file`` and zero-based ``record_no``.

    Lines end in LF or CRLF, and blank lines between records are skipped. ``is_garbled`` flags records
    with bytes that are invalid in the encoding. Raises :class:`InputError` if a quote stays open for
    more than ``max_record_lines``.
    """
    lines = _read_lines_with_record_numbers(spark, path, dialect)
    multiline_groups = lines.filter("NOT is_whole").groupBy(*RECORD_KEY)
    if (
        oversized := multiline_groups.count()
        .filter(f"count > {max_record_lines}")
        .first()
    ):
        raise InputError(
            f"record {oversized.record_no} of {oversized.file} has a quote that is not closed"
        )
    sorted_lines = "sort_array(collect_list(struct(block, serial, text))).text"
    multiline_records = multiline_groups.agg(
        *aliased_columns(
            text=rf"array_join({sorted_lines}, '\n')", is_garbled="bool_or(is_garbled)"
        )
    )
    records = (
        lines.filter("is_whole AND NOT is_blank")
        .select(*multiline_records.columns)
        .union(multiline_records)
    )
    return with_columns(records, text=r"trim(TRAILING '\r' FROM text)")


def with_parsed_values(
    records: DataFrame,
    path: str,
    columns: ColumnAliases,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Parse non-header records into a ``values`` struct of strings, setting ``problem`` if malformed.

    Each file has its own header, with columns in any order and case; a missing column raises
    :class:`InputError`. Values are trimmed, then converted to null if empty or ``NA``.
    """
    sentinel = quoted(f"{dialect.delimiter}.{dialect.delimiter}")
    fields = f"regexp_extract_all(text || {sentinel}, {quoted(rf'\G({dialect.field}){dialect.separator}')})"
    headers = _parse_headers(
        with_columns(records.filter("record_no = 0"), fields=fields), path, columns
    )
    # Matching stops at an unclosed quote, so the appended sentinel field is not captured.
    error_reason = """CASE
        WHEN is_garbled THEN 'bad_encoding'
        WHEN length(array_join(fields, ',')) <= length(text) THEN 'open_quote'
        WHEN size(fields) != size(header) THEN 'wrong_field_count'
    END"""
    values = {}
    for col_idx, (name, aliases) in enumerate(columns.items()):
        field_exprs = (
            _parse_field(f"get(fields, places_{col_idx}[{i}])")
            for i in range(len(aliases) + 1)
        )
        values[name] = f"coalesce({', '.join(field_exprs)})"
    return (
        with_columns(records.filter("record_no > 0"), fields=evaluate_once(fields))
        .join(headers, "file")
        .select(
            *records.columns,
            *aliased_columns(values=struct(**values), problem=error_reason),
        )
    )


def fail_on_malformed_records(records: DataFrame) -> DataFrame:
    """Add a lazy check that fails on any record with a ``problem``, reporting its file and record number."""
    error_message = (
        "'record ' || record_no || ' of ' || file || ' cannot be read: ' || problem"
    )
    return records.filter(f"if(problem IS NULL, true, raise_error({error_message}))")


def _read_lines_with_record_numbers(
    spark: SparkSession, path: str, dialect: Dialect
) -> DataFrame:
    """Read lines with a zero-based ``record_no`` per file. ``is_whole`` flags single-line records."""
    raw_lines = spark.read.text(path, lineSep="\n")
    line_cols = aliased_columns(
        file="_metadata.file_path",
        block="_metadata.file_block_start",
        serial="monotonically_increasing_id()",
        text=dialect.decoded("value"),
        is_garbled=dialect.is_garbled("value"),
        is_blank=r"trim(BOTH ' \r' FROM text) = ''",
        opens=f"NOT text RLIKE {quoted(dialect.quotes_closed)}",
        stays_open=f"""NOT ('"' || text) RLIKE {quoted(dialect.quotes_closed)}""",
    )
    quote_state_udf = F.arrow_udf(
        _track_quote_state,
        "inside_0 boolean, ended_0 long, inside_1 boolean, ended_1 long",
    )
    quote_states = quote_state_udf(
        F.struct(F.xxhash64("file", "block"), "opens", "stays_open", "is_blank")
    )
    lines = stage(
        raw_lines.select(*line_cols)
        .withColumn("cases", quote_states)
        .select("*", "cases.*")
        .drop("cases")
    )

    block_aggs = {}
    for initial_state in "01":
        is_open = f"int(if(inside_{initial_state}, stays_open, opens))"
        block_aggs[f"open_{initial_state}"] = f"max_by({is_open}, serial)"
        block_aggs[f"n_{initial_state}"] = f"count_if({is_open} = 0 AND NOT is_blank)"
    preceding_window = "OVER (PARTITION BY file ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    # A block either preserves its initial quote state, toggles it, or ends in a state independent of it.
    last_known_state = f"zeroifnull(last(if(open_0 = open_1, open_0 - turns, NULL), true) {preceding_window})"
    blocks = stage(
        lines.groupBy("file", "block")
        .agg(*aliased_columns(**block_aggs))
        .transform(with_columns, turns=f"count_if(open_0 > open_1) {preceding_window}")
        .transform(with_columns, starts_open=f"({last_known_state} + turns) % 2 = 1")
        .transform(
            with_columns,
            before=f"zeroifnull(sum(if(starts_open, n_1, n_0)) {preceding_window})",
        )
        .select("file", "block", "starts_open", "before")
    )
    record_cols = aliased_columns(
        record_no="before + if(starts_open, ended_1, ended_0)",
        is_whole="NOT (opens OR if(starts_open, inside_1, inside_0))",
    )
    lines_with_offsets = lines.join(broadcast_if_small(blocks), ["file", "block"])
    return lines_with_offsets.select(
        "file", "block", "serial", "text", "is_garbled", "is_blank", *record_cols
    )


def _track_quote_state(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield whether each line starts inside quotes and how many records in its block end before it.

    Both are computed for a block that starts outside quotes (``_0``) and one that starts inside (``_1``).
    """
    current_block, carry_state = None, []
    for batch in batches:
        block_ids, opens, stays_open, is_blank = map(np.asarray, batch.flatten())
        columns = [np.empty(len(batch), dtype) for dtype in (bool, np.int64) * 2]
        for indices in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(block_ids)) + 1
        ):
            if block_ids[indices[0]] != current_block:
                current_block = block_ids[indices[0]]
                carry_state = [(False, 0), (True, 0)]
            toggle_parity = np.logical_xor.accumulate(
                np.append(False, opens[indices] > stays_open[indices])
            )
            is_state_known = np.append(True, opens[indices] == stays_open[indices])
            last_known_idx = np.maximum.accumulate(
                np.arange(len(toggle_parity)) * is_state_known
            )
            for initial_state, (was_in_quotes, n_completed) in enumerate(carry_state):
                in_quotes = (np.append(was_in_quotes, opens[indices]) ^ toggle_parity)[
                    last_known_idx
                ] ^ toggle_parity
                record_counts = np.cumsum(
                    np.append(n_completed, ~in_quotes[1:] & ~is_blank[indices])
                )
                (
                    columns[2 * initial_state][indices],
                    columns[2 * initial_state + 1][indices],
                ) = (in_quotes[:-1], record_counts[:-1])
                carry_state[initial_state] = in_quotes[-1], record_counts[-1]
        yield pa.StructArray.from_arrays(
            columns, ["inside_0", "ended_0", "inside_1", "ended_1"]
        )


def _parse_headers(
    header_records: DataFrame, path: str, columns: ColumnAliases
) -> DataFrame:
    """Parse and validate each file's ``header``, adding the positions of each required column and its aliases."""
    position_exprs, missing_exprs = {}, []
    for col_idx, (name, aliases) in enumerate(columns.items()):
        positions = (
            f"int(array_position(header, {quoted(alias)})) - 1"
            for alias in (name, *aliases)
        )
        position_exprs[f"places_{col_idx}"] = array(positions)
        missing_exprs.append(
            f"if(array_max(places_{col_idx}) < 0, {quoted(name)}, NULL)"
        )
    header_names = header_records.select(
        "file",
        *aliased_columns(
            header=f"transform(fields, field -> lower({_parse_field('field')}))"
        ),
    )
    headers = stage(with_columns(header_names, **position_exprs))
    missing_by_file = headers.select(
        "file", *aliased_columns(absent=f"array_compact({array(missing_exprs)})")
    )
    most_incomplete = missing_by_file.orderBy(-F.size("absent")).first()
    if most_incomplete is None:
        raise InputError(f"{path} has no header")
    if most_incomplete.absent:
        raise InputError(
            f"{most_incomplete.file} has no column {', '.join(most_incomplete.absent)}"
        )
    return broadcast_if_small(headers)


def _parse_field(field: Sql) -> Sql:
    trimmed = f"trim({field})"
    is_quoted = f"""startswith({trimmed}, '"') AND endswith({trimmed}, '"')"""
    unquoted = (
        f"""trim(replace(substr({trimmed}, 2, length({trimmed}) - 2), '""', '"'))"""
    )
    return f"nullif(nullif(if({is_quoted}, {unquoted}, {trimmed}), ''), 'NA')"
