"""Small corpora for the operator tests. All texts are synthetic."""

import re
from itertools import accumulate, product
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = [
    "".join(syllables)
    for syllables in product("ba de ki lo mu né ra so ti vu".split(), repeat=3)
]
Random(0).shuffle(VOCABULARY)
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 5) for rank in range(len(VOCABULARY))))

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """
    document row id text_hash group vector lines removed count score kept n_words start length bucket node host path
    linked spans draw toxic held_out
""".split()


def generate_text(seed: int, n_words: int, words_per_line: int = 40) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    rng = Random(seed)
    words = rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    starts_sentence = True
    for i, word in enumerate(words):
        ends_sentence = rng.random() < 0.1
        separator = " " if (i + 1) % words_per_line else "\n"
        words[i] = (
            (word.capitalize() if starts_sentence else word)
            + "." * ends_sentence
            + separator
        )
        starts_sentence = ends_sentence
    return "".join(words).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts, a duplicate row, an id with two texts, and null and extreme ids."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-4, generate_text(-4, 60_000)),
        (-5, generate_text(9005, 30)),
        (-5, generate_text(9005, 30)),
        (-6, generate_text(9006, 30)),
        (-6, generate_text(9007, 30)),
        (-7, "Ünï\u00a0code 😀 \x00 İ\u2028ends"),
        (None, generate_text(9008, 30)),
        (None, None),
        (2**63 - 1, "x" * 100_000),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows, adding `CONFLICTING_COLUMN_NAMES`."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id bigint, text string, lang string, source string"
    ).coalesce(partitions)
    return with_conflicting_columns(
        df.withColumn("n_chars", F.length("text").cast("long"))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("in the way")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
