"""Deduplicate repeated runs of lines with a suffix array over line ids, using only DataFrame operations.

A unique line can't be part of a repeat, so the suffix array covers only the spans between unique lines. Suffixes that
start with the same minimum-length run form an interval of the array. The earliest occurrence is the original, and
every other suffix duplicates it for a number of lines equal to the minimum longest common prefix (LCP) between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    broadcast,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from sensorlake.functions.evaluation import bind_value
from sensorlake.llm.frames import (
    Materializer,
    broadcast_if_small,
    deduplicate_by_id,
    with_row_number,
    scratch_tables,
    with_group_totals,
    with_running_min,
)
from sensorlake.llm.suffix_array import build_lcp_array, rank_suffixes
from sensorlake.session import get_broadcast_row_limit, checkpointed

MIN_CHARS = 50
MIN_LINES = 1


def find_repeated_runs(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = MIN_LINES
) -> DataFrame:
    """Return maximal duplicate runs: `doc_id`, `first_line` (zero-based), `n_lines`, `source_doc_id`, `source_line`.

    Lines are split on "\\n" and compared exactly. A run must have at least `min_lines` lines and `min_chars`
    characters, counting one per line ending. A duplicate starts at any line whose shortest qualifying run has occurred
    earlier, ordered by `doc_id` and line, and extends for as long as it matches the first occurrence. Duplicates
    nested in another duplicate are omitted. A run may repeat within a document, but never spans two documents.

    Null text has no lines. Rows are deduplicated by `doc_id`, null ids are dropped, and only `text` is compared.
    Empty input returns no rows.
    """
    return _compute_repeated_runs(
        deduplicate_by_id(docs, "doc_id"), min_chars, min_lines
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_lines: int = MIN_LINES
) -> DataFrame:
    """Remove the runs found by `find_repeated_runs` from each document.

    Returns `doc_id`, the deduplicated `text`, the original `n_lines` and `removed_lines`. Null text stays null, and
    fully duplicated text becomes empty.
    """
    docs = deduplicate_by_id(docs, "doc_id").select("doc_id", "text")
    runs = _compute_repeated_runs(docs, min_chars, min_lines)
    span = struct(
        col("first_line").alias("start"),
        (col("first_line") + col("n_lines")).alias("stop"),
    )
    duplicate_spans = runs.groupBy("doc_id").agg(
        sort_array(collect_list(span)).alias("cuts")
    )
    if runs.count() <= get_broadcast_row_limit(docs.sparkSession):
        duplicate_spans = broadcast(duplicate_spans)
    lines = docs.join(duplicate_spans, "doc_id", "left").withColumn(
        "lines", split("text", "\n")
    )
    retained = when(col("cuts").isNull(), col("lines")).otherwise(
        bind_value(col("lines"), _slice_retained_lines)
    )
    return lines.withColumn("left", retained).select(
        "doc_id",
        array_join("left", "\n").alias("text"),
        zeroifnull(array_size("lines")).cast("long").alias("n_lines"),
        zeroifnull(array_size("lines") - array_size("left"))
        .cast("long")
        .alias("removed_lines"),
    )


def _slice_retained_lines(lines: Column) -> Column:
    starts = array_prepend("cuts.stop", 0)
    stops = array_append("cuts.start", size(lines))
    return flatten(
        zip_with(
            starts,
            stops,
            lambda start, stop: F.slice(
                lines, start + 1, greatest(stop - start, lit(0))
            ),
        )
    )


def _compute_repeated_runs(
    docs: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    if min_chars < 1 or min_lines < 1:
        raise ValueError("a run needs at least one character and one line")
    with scratch_tables(docs.sparkSession, "lines") as materialize:
        symbols = _with_min_run_length(
            _find_duplicate_lines(docs, materialize), min_chars, min_lines
        )
        lcp_pairs = build_lcp_array(
            rank_suffixes(symbols, materialize), materialize
        ).filter("common >= at.needed")
        duplicates = _find_later_occurrences(materialize(lcp_pairs), materialize)
        preceding_window = (
            Window.partitionBy("doc_id")
            .orderBy("first_line")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        stop = col("first_line") + col("n_lines")
        flagged_df = duplicates.withColumn(
            "maximal", stop > zeroifnull(F.max(stop).over(preceding_window))
        )
        return checkpointed(flagged_df.filter("maximal").drop("maximal"))


def _find_duplicate_lines(docs: DataFrame, materialize: Materializer) -> DataFrame:
    """Return `doc_id`, `place`, `chars` and `symbol` (line id) for lines whose 128-bit digest occurs more than once."""
    lines = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("place", "line")
    )
    digest = {"high": xxhash64("line"), "low": xxhash64(lit(1), "line")}
    lines = materialize(
        lines.withColumns({**digest, "chars": length("line") + 1}).drop("line")
    )
    duplicate_digests = lines.groupBy(*digest).count().filter("count > 1")
    line_ids = materialize(
        duplicate_digests.select(*digest, monotonically_increasing_id().alias("symbol"))
    )
    return lines.join(broadcast_if_small(line_ids), list(digest)).drop(*digest)


def _with_min_run_length(lines: DataFrame, min_chars: int, min_lines: int) -> DataFrame:
    """Add `needed`, the minimum line count of a qualifying run from each line, or null if the document ends first."""
    doc_window = Window.partitionBy("doc_id")
    char_window = doc_window.orderBy("offset").rangeBetween(0, min_chars - 1)
    min_length = when(
        F.sum("chars").over(char_window) >= min_chars,
        greatest(count("*").over(char_window), lit(min_lines)),
    )
    offsets_df = lines.withColumn(
        "offset", F.sum("chars").over(doc_window.orderBy("place")) - col("chars")
    )
    return offsets_df.select("doc_id", "place", "symbol", min_length.alias("needed"))


def _find_later_occurrences(
    lcp_pairs: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return all but the earliest occurrence in each suffix array interval, with their match lengths against it.

    `lcp_pairs` holds the adjacent suffixes within intervals. Each pair represents its suffix further from the original.
    """
    numbered_df = with_row_number(lcp_pairs, "number", [], ["slot"])
    pairs = materialize(
        numbered_df.withColumn("interval", col("slot") - col("number")).drop("number")
    )
    suffixes = (
        struct("before.doc_id", "before.place", (col("slot") - 1).alias("slot")),
        struct("at.doc_id", "at.place", "slot"),
    )
    distances = with_group_totals(
        pairs, ["interval"], {"original": F.min(least(*suffixes))}, "slot"
    ).selectExpr(
        "interval",
        "slot > original.slot AS after",
        "abs(slot - original.slot) AS distance",
        "IF(slot > original.slot, at, before) AS copy",
        "original",
        "common",
    )
    matches = with_running_min(
        materialize(distances),
        "n_lines",
        col("common"),
        ["interval", "after"],
        ["distance"],
    )
    return matches.selectExpr(
        "copy.doc_id",
        "copy.place AS first_line",
        "n_lines",
        "original.doc_id AS source_doc_id",
        "original.place AS source_line",
    )
