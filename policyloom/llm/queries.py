"""Queries that run each corpus operator with production parameters, given a SparkSession and an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyloom.llm.corpus import read_table, staging
from policyloom.llm.decontamination import find_contamination
from policyloom.llm.katz import fit_katz
from policyloom.llm.katz_scoring import score_documents
from policyloom.llm.line_dedup import remove_repeated_lines
from policyloom.llm.near_dedup import near_duplicates
from policyloom.llm.packing import pack_documents
from policyloom.llm.pii import find_personal_data
from policyloom.llm.quality_rules import evaluate_quality
from policyloom.llm.toxicity import fit_toxicity_model, score_toxicity
from policyloom.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from policyloom.llm.weak_labels import fit_quality_model, score_quality

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
TOXICITY_THRESHOLD = 0.3
# PII types included in the report's counts and digest.
COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def quality_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-document text statistics and flag outliers within each language and source."""
    scored = evaluate_quality(read_table(spark, input_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.round("distance", 6).alias("distance"),
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its host's position in the link graph."""
    return filter_urls(read_table(spark, input_dir, "pages"), URL_RULES)


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, with a count and digest of the matched items."""
    overlap = find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return overlap.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate three-line spans across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(read_table(spark, input_dir, "documents"))


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build training sequences, replacing token ids with a checksum. Each sequence holds a single document chunk."""
    sequences = pack_documents(read_table(spark, input_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "bucket",
        "batch_id",
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score document quality with a model trained on the consensus of heuristic labelling functions."""
    documents = read_table(spark, input_dir, "documents")
    return score_quality(documents, fit_quality_model(documents))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score document toxicity, holding out the labels of a quarter of the documents from training."""
    documents = read_table(spark, input_dir, "documents")
    held_out = _is_held_out(folds=4)
    model = fit_toxicity_model(
        documents, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "n_clauses",
        "worst_clause",
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at an 85% Jaccard similarity threshold."""
    clusters = near_duplicates(read_table(spark, input_dir, "documents"), percent=85)
    return clusters.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four main PII types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in COUNTED_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a Katz bigram model trained on the corpus. One document in seven is held out."""
    documents = read_table(spark, input_dir, "documents")
    held_out = _is_held_out(folds=7)
    with staging(spark) as workspace:
        model = fit_katz(documents.filter(~held_out), workspace)
        scored = score_documents(documents, model, workspace).withColumns(
            {"held_out": held_out, "train_tokens": F.lit(model.n_tokens).cast("long")}
        )
        count_cols = ("n_tokens", "n_known", "train_tokens")
        return workspace.result(
            scored.select(
                "doc_id", "held_out", *count_cols, "base_score", "score", "perplexity"
            )
        )


def _is_held_out(folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
