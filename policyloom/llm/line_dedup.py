"""Removing runs of lines that already occurred elsewhere in the corpus, in built-in functions.

Only hashes of the windows are shuffled to find the repeats. The texts move once, to meet their removals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom.llm.corpus import document_key
from policyloom.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    positions_to_spans,
    window_starts,
)
from policyloom.operators.joins import skew_join


def remove_repeated_lines(
    documents: DataFrame, *, window: int = 3, carry: Sequence[str] = ()
) -> DataFrame:
    """Cut every later occurrence of `window` consecutive lines out of the rows of doc_id and text.

    Lines end at line feeds and must be equal exactly. Windows overlap and step over lines without a word; such a
    line goes only if it lies inside a removed window. The first occurrence is that of the lowest doc_id, null
    lowest, then the earliest in its text; two texts with one id are ordered by their hash.

    Returns doc_id, the remaining `text`, the `carry` columns, n_lines, n_removed_lines, and `removed`: the merged
    spans of removed lines, counted from 0, the end exclusive. Null, empty and too short texts come back as they
    are, and a text that loses all its lines comes back empty. Rows with the same id and text are one occurrence
    and are all returned. An empty table gives no rows, and other columns are ignored.
    """
    # The key comes first: beside the windows it would hash the whole text again for each of them.
    keyed = documents.select(document_key(), "text")
    windows = keyed.select(
        "document",
        F.inline(
            bind_once(
                F.split("text", "\n"), lambda lines: _hash_line_windows(lines, window)
            )
        ),
    )
    place = F.struct("document", "first_line")
    repeated = (
        windows.groupBy("high", "low")
        .agg(F.min(place).alias("original"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    removals = (
        skew_join(windows, repeated, ["high", "low"], "inner")
        .filter(place != F.col("original"))
        .select(
            "document", F.explode(F.sequence("first_line", "last_line")).alias("line")
        )
        .groupBy("document")
        .agg(F.collect_set("line").alias("covered"))
    )
    rows = documents.select(
        document_key(), F.struct("doc_id", "text", *carry).alias("row")
    )
    covered = F.coalesce("covered", F.array().cast("array<int>"))
    marked = skew_join(rows, removals, "document").select(
        "row",
        F.split("row.text", "\n").alias("lines"),
        positions_to_spans(covered).alias("removed"),
        F.size(covered).alias("lost"),
    )
    return marked.select(
        "row.doc_id",
        F.array_join(
            bind_once(F.struct("lines", "removed"), _remaining_lines), "\n"
        ).alias("text"),
        *(F.col("row")[name].alias(name) for name in carry),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.col("lost").cast("long").alias("n_removed_lines"),
        "removed",
    )


def _hash_line_windows(lines: Column, width: int) -> Column:
    """Each window's first and last line and its hash, which has 128 bits so that trillions do not collide."""

    def from_filled(filled: Column) -> Column:
        def window(start: Column) -> Column:
            content = [lines[filled[start + step]] for step in range(width)]
            return F.struct(
                filled[start].alias("first_line"),
                filled[start + width - 1].alias("last_line"),
                F.xxhash64(F.lit(0), *content).alias("high"),
                F.xxhash64(F.lit(1), *content).alias("low"),
            )

        return F.transform(window_starts(filled, width), window)

    return bind_once(
        F.filter(window_starts(lines, 1), lambda at: lines[at].rlike(WORD_PATTERN)),
        from_filled,
    )


def _remaining_lines(marked: Column) -> Column:
    lines = marked["lines"]
    removed = marked["removed"]
    starts = F.array_prepend(removed["end"], 0)
    ends = F.array_append(removed["start"], F.array_size(lines))
    return F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
    )
