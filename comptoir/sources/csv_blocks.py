"""Parallel block reads of CSV files with multiline quoted fields.

A task cannot know whether its block starts inside quotes, so it evaluates both start states. One
summary row per block then resolves the actual state, and only multiline records are reassembled.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from comptoir.functions.fields import ends_inside_quotes
from comptoir.operators.joins import join_lookup
from comptoir.sources.scratch import stage

_BLOCK_KEY = ["id_file", "block"]
# Columns recording whether a text segment ends inside quotes, one per possible start state.
_QUOTE_START_STATES = ("from_outside", "from_inside")


def read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's exact text as ``raw_line``, with ``id_file`` and ``line_no``.

    ``line_no`` is the record number within the file. Records must end with LF or CRLF; the read
    fails if a file's header ends with a bare CR.
    """
    text = col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("id_file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("sequence"),
        text,
        ends_inside_quotes(text).alias("from_outside"),
        ends_inside_quotes(concat(lit('"'), text)).alias("from_inside"),
    )
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("sequence")
    states = {
        start_state: struct(
            lag(start_state, 1, start_state == "from_inside")
            .over(block_window)
            .alias("continued"),
            col(start_state).alias("continues"),
            count_if(~col(start_state)).over(block_window).alias("ended"),
        )
        for start_state in _QUOTE_START_STATES
    }
    lines = stage(_accumulate_quote_states(lines, block_window).withColumns(states))

    numbered_lines = (
        join_lookup(lines, _compute_block_start_states(lines), _BLOCK_KEY)
        .withColumn("state", expr("if(starts_inside, from_inside, from_outside)"))
        .withColumn(
            "line_no", expr("records_before + state.ended + int(state.continues)")
        )
    )
    is_fragment = expr("state.continued OR state.continues")
    fragments = sort_array(collect_list(struct("block", "sequence", text)))["value"]
    reassembled = (
        numbered_lines.filter(is_fragment)
        .groupBy("id_file", "line_no")
        .agg(array_join(fragments, "\n"))
    )
    records = (
        numbered_lines.filter(~is_fragment)
        .select("id_file", "line_no", text)
        .union(reassembled)
    )
    header_has_bare_cr = (col("line_no") == 1) & text.rlike(r"(?s)\r[^\n]")
    line_ending_check = when(
        header_has_bare_cr, raise_error("CSV records must end with LF or CRLF")
    )
    raw_line = line_ending_check.otherwise(regexp_replace(text, r"\r\z", ""))
    return records.select("id_file", "line_no", raw_line.alias("raw_line"))


def _accumulate_quote_states(segments: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert per-segment quote states to cumulative states, for both start states.

    A segment preserves the state, toggles it, or resets it to a fixed value. The cumulative state
    therefore depends only on the last reset and the parity of the toggles since then.
    """
    from_outside, from_inside = map(col, _QUOTE_START_STATES)
    flipped = col("flipped")
    last_reset = last(
        when(from_outside == from_inside, from_outside != flipped), ignorenulls=True
    ).over(window)
    return (
        segments.withColumn(
            "flipped", count_if(from_outside & ~from_inside).over(window) % 2 == 1
        )
        .withColumns(
            {
                c: coalesce(last_reset, lit(c == "from_inside")) != flipped
                for c in _QUOTE_START_STATES
            }
        )
        .drop("flipped")
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's ``starts_inside`` quote state and ``records_before`` file offset."""
    file_window = Window.partitionBy("id_file").orderBy("block")
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        *(
            max_by(f"{start_state}.continues", "sequence").alias(start_state)
            for start_state in _QUOTE_START_STATES
        ),
        *(
            F.max(f"{start_state}.ended").alias(f"ended_{start_state}")
            for start_state in _QUOTE_START_STATES
        ),
    )
    record_count = expr("if(starts_inside, ended_from_inside, ended_from_outside)")
    return (
        _accumulate_quote_states(blocks, file_window)
        .withColumn("starts_inside", lag("from_outside", 1, False).over(file_window))
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
        .select(*_BLOCK_KEY, "starts_inside", "records_before")
    )
