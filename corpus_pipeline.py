"""Convert raw documents into training sequences: filter, deduplicate, decontaminate and pack.

Each stage consumes the output of the previous one. All but the last return exactly the `documents` schema.
Null and empty texts are dropped in the first stage and duplicate rows in the third; null ids, languages
and sources pass through. An empty table produces no sequences.

    spark-submit corpus_pipeline.py --input-dir /data/corpus --output-dir /data/prepared
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyloom.llm.corpus import read_table, staging, exclude_documents
from policyloom.llm.decontamination import find_contamination
from policyloom.llm.expressions import WORD_PATTERN
from policyloom.llm.line_dedup import remove_repeated_lines
from policyloom.llm.near_dedup import near_duplicates
from policyloom.llm.packing import pack_documents
from policyloom.llm.quality_rules import evaluate_quality
from policyloom.session import build_session
from policyloom.sources.tables import Table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_usual_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return exclude_documents(
        docs.select(*COLUMNS), evaluate_quality(docs).filter("NOT kept")
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeat occurrences of three-line passages, and drop documents left with no words as a result."""
    deduplicated = remove_repeated_lines(docs, carry=("lang", "source"))
    remaining = deduplicated.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return remaining.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id per cluster."""
    clusters = near_duplicates(docs)
    duplicate_rows = clusters.groupBy("document").count().filter("count > 1")
    return exclude_documents(
        docs.select(*COLUMNS), clusters.filter("NOT kept"), duplicate_rows
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(
        docs.select(*COLUMNS), contamination.filter("contaminated")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences whose lengths are powers of two."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_usual_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Results are staged in the shared directory; only the final one is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with staging(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.stage(stage(spark, docs, sf_dir))
        return workspace.result(final_stage(spark, docs, sf_dir))


def publish(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Publish each stage's result to `output_dir` as a table named after the stage, and return all results.

    Tables are published atomically, so calling this again resumes an interrupted run: completed stages are read
    instead of recomputed. This assumes the input is unchanged. Tables built from another input directory are rejected.
    """
    docs = read_table(spark, input_dir, "documents")
    results = {}
    for name, stage in STAGES:
        table = Table(spark, f"{output_dir}/{name}")
        if table.last_label() != input_dir:
            table.require_absent()
            with staging(spark):
                table.publish(stage(spark, docs, input_dir), label=input_dir)
        docs = results[name] = table.read()
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--input-dir",
        required=True,
        help="the folder of documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output-dir",
        required=True,
        help="where to publish the stages; finished ones are reused",
    )
    args = parser.parse_args(argv)
    try:
        results = publish(build_session(args.master), args.input_dir, args.output_dir)
    except FileExistsError:
        parser.exit(
            1,
            f"{parser.prog}: {args.output_dir} holds tables that were not made from this input\n",
        )
    for name, df in results.items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
