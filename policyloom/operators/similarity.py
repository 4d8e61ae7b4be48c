"""Find strings with an edit distance of 1 without comparing all pairs."""

from pyspark.sql import DataFrame


def find_single_edit_pairs(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """Return the pairs `text_a` < `text_b` within each `key` that differ by one insertion, deletion or substitution.

    Uses symmetric deletion: two such strings become equal after deleting at most one character from each. Each
    string is indexed by itself and its single-deletion variants, and only strings that share a variant are
    compared, so the cost of a common key is linear rather than quadratic. The rows of `df` must be distinct.
    """
    variants = df.selectExpr(
        key, text_col, f"explode(sequence(0, length({text_col}))) AS kept"
    ).selectExpr(
        key,
        f"xxhash64(concat(left({text_col}, kept), substr({text_col}, kept + 2))) AS entry",
        text_col,
    )
    # Force a sort-merge join: Spark estimates the exploded size from the input size, so it would
    # broadcast far more data than it expects.
    return (
        variants.toDF(key, "entry", "text_a")
        .hint("merge")
        .join(variants.toDF(key, "entry", "text_b"), [key, "entry"])
        .filter("text_a < text_b AND levenshtein(text_a, text_b, 1) = 1")
        .drop("entry")
        .distinct()
    )
