"""Save and load fitted Katz models, so a model trained on a trusted corpus can be reused to score others.

model/ngrams/n=2/    n-gram counts, partitioned by order and sorted by shard
model/terms/         word counts, context totals and backoff weights
model/common_words/  common words broadcast to every task, with their ranks
model/model.json     totals and discounts; written last, so its absence indicates an incomplete write
"""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from policyloom.llm.katz import NGRAM_SCHEMA, CommonWords, KatzModel
from policyloom.llm.sharing import broadcast_with_class
from policyloom.sources.folders import Folder

_METADATA_FILE = "model.json"
_METADATA_FIELDS = ("order", "n_words", "word_total", "unknown_count")


def save_katz(model: KatzModel, path: str) -> None:
    """Write the model's tables to a new or empty folder so they persist after the training workspace is removed."""
    spark = model.ngrams.sparkSession
    common_words = model.common.value
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    model.ngrams.sortWithinPartitions("n", "shard").write.parquet(
        f"{path}/ngrams", partitionBy="n"
    )
    model.terms.write.parquet(f"{path}/terms")
    ranked_words = pa.table(
        {
            "rank": np.arange(len(common_words.counts)),
            "word": common_words.hashes.to_numpy(),
            "count": common_words.counts,
        }
    )
    spark.createDataFrame(ranked_words).write.parquet(f"{path}/common_words")
    metadata = {
        name: getattr(model, name)
        for name in (*_METADATA_FIELDS, "discounts", "n_tokens")
    }
    folder.create_text(
        _METADATA_FILE, json.dumps({**metadata, "n_shards": common_words.n_shards})
    )


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    """Load a model written by `save_katz`. Only the bounded common words table is collected to the driver."""
    folder = Folder(spark, path)
    if not folder.has(_METADATA_FILE):
        raise FileNotFoundError(f"{path} holds no finished model")
    metadata = json.loads(folder.read_text(_METADATA_FILE))
    ranked_words = spark.read.parquet(f"{path}/common_words").toArrow().sort_by("rank")
    hashes = pd.Index(ranked_words["word"].to_numpy())
    counts = ranked_words["count"].to_numpy()
    return KatzModel(
        **{name: metadata[name] for name in _METADATA_FIELDS},
        discounts={int(n): discounts for n, discounts in metadata["discounts"].items()},
        common=broadcast_with_class(
            spark,
            CommonWords(hashes, counts, metadata["n_tokens"], metadata["n_shards"]),
        ),
        ngrams=spark.read.schema(NGRAM_SCHEMA).parquet(f"{path}/ngrams"),
        terms=spark.read.parquet(f"{path}/terms"),
    )
