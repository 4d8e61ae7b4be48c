"""Rejecting documents whose statistics lie far from what is usual for their language and source.

Everything here runs in built-in functions. The texts are read once, and all later steps use their statistics.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from policyloom.llm.corpus import document_key, staging
from policyloom.llm.expressions import WHITESPACE_PATTERN, WORD_PATTERN, bind_once
from policyloom.llm.robust_covariance import (
    chi_squared_quantile,
    fit_mcd,
    squared_distance,
)
from policyloom.operators.joins import skew_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# The transformed statistics, each with the least standard deviation assumed for it. The arcsine of the root
# gives shares about the same spread whether they are small or large.
FEATURES = {
    "ln(word_chars / n_words)": 0.12,
    "ln(n_distinct_words) / ln(n_words)": 0.035,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_marks / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


def evaluate_quality(
    documents: DataFrame,
    *,
    significance: float = 1e-4,
    support: float = 0.75,
    min_group: int = 50,
) -> DataFrame:
    """Give every row of doc_id, text, lang and source its `text_statistics`, a `distance` and the verdict `kept`.

    A document is kept if it passes the base rules and its Mahalanobis distance from the robust estimate of its
    group is within the chi-squared bound for `significance`. Estimates come from all distinct documents that
    pass the base rules, so copies cannot pull a group towards themselves, and they withstand up to
    1 - `support` of junk. A source with fewer than `min_group` such documents in a language is held to the
    estimate of the whole language. Where that has too few as well, `distance` is null and the base rules decide.

    Null and empty texts fail the base rules. A null language or source is a group like any other. Repeated rows
    are all returned with one verdict, an empty table gives no rows, and other columns are ignored.
    """
    size = len(FEATURES)
    vector = F.when(~F.col("base_failed"), F.array(*map(F.expr, FEATURES)))
    source = F.expr("struct(lang, source, false AS is_pooled)")
    language = F.expr(
        "struct(lang, if(false, source, NULL) AS source, true AS is_pooled)"
    )
    with staging(documents.sparkSession) as space:
        statistics = space.stage(
            text_statistics(documents, "lang", "source")
        ).withColumn("vector", vector)
        groups = F.explode(F.array(source, language)).alias("group")
        vectors = space.stage(
            statistics.filter("NOT base_failed").select(groups, "vector").distinct()
        )
        estimates = fit_mcd(vectors, list(FEATURES.values()), support, min_group, space)
        judged = statistics.withColumn("squared", F.lit(None).cast("double"))
        for group in (source, language):
            judged = skew_join(judged.withColumn("group", group), estimates, "group")
            judged = judged.withColumn(
                "squared", F.coalesce("squared", squared_distance(size))
            )
            judged = judged.drop(*estimates.columns)
        is_outlier = F.coalesce(
            F.col("squared") > chi_squared_quantile(1 - significance, size),
            F.lit(False),
        )
        verdicts = {
            "distance": F.sqrt("squared"),
            "kept": ~F.col("base_failed") & ~is_outlier,
        }
        return space.result(judged.withColumns(verdicts).drop("vector", "squared"))


def text_statistics(documents: DataFrame, *carry: str) -> DataFrame:
    """Counts over each whole text, and `base_failed` for one that is too short or repeats too many of its words."""
    text = F.coalesce("text", F.lit(""))

    def counts(pieces: Column, words: Column, lines: Column, signs: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - F.size(pieces) + 1,
            "n_symbols": F.regexp_count(signs, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_capitals": F.regexp_count(signs, F.lit(r"\p{Lu}")),
            "n_marks": F.regexp_count(signs, F.lit(r"\p{P}")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in named.items())
        )

    def from_pieces(pieces: Column) -> Column:
        parts = F.struct(
            F.array_remove(pieces, "").alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
                "lines"
            ),
            # Most of a text is small letters and spaces, which the three counts of characters need not read.
            F.regexp_replace(text, r"[\p{Ll} ]+", "").alias("signs"),
        )
        return bind_once(
            parts,
            lambda part: counts(pieces, part["words"], part["lines"], part["signs"]),
        )

    statistics = F.inline(
        F.transform(F.array(F.split(text, WHITESPACE_PATTERN)), from_pieces)
    )
    counted = documents.select(document_key(), "doc_id", *carry, statistics)
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counted.withColumn("base_failed", F.expr(failed))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once. Only windows with a shared hash are compared."""

    def entry(start: Column) -> Column:
        window = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(window.alias("words"), start.alias("start"))

    def repeated_starts(ordered: Column) -> Column:
        return F.sort_array(
            F.array_distinct(
                _adjacent_duplicates(ordered, lambda a, b: a["words"] == b["words"])[
                    "start"
                ]
            )
        )

    def covered(found: Column) -> Column:
        gains = F.transform(
            found,
            lambda start, i: F.least(start - F.get(found, i - 1), F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    def from_hashes(hashes: Column) -> Column:
        entries = F.transform(_duplicate_hash_positions(hashes), entry)
        exact = bind_once(bind_once(F.sort_array(entries), repeated_starts), covered)
        # The nulls of the unfinished windows count as one more value.
        return F.when(F.size(F.array_distinct(hashes)) > n_windows, 0).otherwise(exact)

    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    return F.when(
        n_windows > 1, bind_once(_window_hashes(words), from_hashes)
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """By starting position, a hash of a window's first two and last two words; null where the text ends before it."""

    def paired(hashes: Column, distance: int) -> Column:
        later = F.slice(hashes, distance + 1, F.size(hashes))
        return F.zip_with(
            hashes,
            later,
            lambda first, second: first.bitwiseXOR(F.shiftleft(second, distance)),
        )

    pairs = bind_once(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: paired(hashes, 1),
    )
    return bind_once(pairs, lambda hashes: paired(hashes, REPEAT_WINDOW - 2))


def _duplicate_hash_positions(hashes: Column) -> Column:
    """The positions of all hashes whose lower half occurs twice. Both are packed into one number, which sorts fast."""
    packed = F.transform(
        hashes,
        lambda value, at: F.shiftleft(F.coalesce(value, F.lit(0)), 32).bitwiseOR(at),
    )
    twins = bind_once(
        F.sort_array(packed),
        lambda ordered: _adjacent_duplicates(ordered, _same_upper_half),
    )
    return F.transform(
        F.array_distinct(twins), lambda twin: twin.bitwiseAND(0xFFFFFFFF).cast("int")
    )


def _same_upper_half(first: Column, second: Column) -> Column:
    return F.shiftright(first.bitwiseXOR(second), 32) == 0


def _adjacent_duplicates(
    ordered: Column, are_alike: Callable[[Column, Column], Column]
) -> Column:
    """Both items of every two neighbours that are alike."""
    firsts, seconds = (
        F.slice(ordered, start, F.greatest(F.size(ordered) - 1, F.lit(0)))
        for start in (1, 2)
    )
    pairs = F.zip_with(
        firsts,
        seconds,
        lambda first, second: F.when(are_alike(first, second), F.array(first, second)),
    )
    return F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))
