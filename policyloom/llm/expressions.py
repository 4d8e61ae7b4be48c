"""Column expressions over texts and arrays, all made of built-in functions."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, with `value` computed once even where `body` uses it inside a loop over an array."""
    return F.transform(F.array(value), lambda computed: body(computed))[0]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def window_starts(items: Column, width: int) -> Column:
    """The positions, from 0, at which `width` consecutive items begin."""
    last = F.size(items) - width
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(
        F.array().cast("array<int>")
    )


def positions_to_spans(positions: Column) -> Column:
    """Merge distinct positions into an ordered array of (start, end) spans, the end exclusive."""

    def merged(ordered: Column) -> Column:
        firsts = F.filter(
            ordered, lambda at, i: ~F.get(ordered, i - 1).eqNullSafe(at - 1)
        )
        lasts = F.filter(
            ordered, lambda at, i: ~F.get(ordered, i + 1).eqNullSafe(at + 1)
        )
        return F.zip_with(
            firsts,
            lasts,
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    return bind_once(F.sort_array(positions), merged)
