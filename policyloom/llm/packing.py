"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset decomposition", 2024).

A 1,300-token document is split into sequences of 1024, 256, 16 and 4 tokens. Sequences need no padding and never
cross document boundaries. Sequences of equal length form a bucket, from which batches with equal token counts
are drawn. No shuffle is required.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyloom.llm.sharing import broadcast_with_class
from policyloom.llm.tokenizing import ID_TYPE, BatchEncoder
from policyloom.llm.words import (
    buffers_to_array,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Sequence id layout, from high to low bits: bucket, input partition, and index within that bucket and partition.
_BUCKET_SHIFT, _PARTITION_SHIFT = 58, 32

_SEQUENCE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, bucket long, sequence_id long, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    *,
    max_length: int = 1024,
    batch_tokens: int = 8192,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each (doc_id, text) row, append `end_id`, and split the tokens into sequences, longest first.

    The tokenizer defaults to `DEFAULT_TOKENIZER` in the TOKENIZER_DIR directory. Returns one row per
    sequence: doc_id, the `start` offset within the document's `doc_tokens`, `length`, `bucket` (log2 of the length),
    `sequence_id`, `ids` as little-endian 32-bit values, and `batch_id`. A batch holds `batch_tokens` tokens from one
    bucket; a bucket's last batch in each input partition may hold fewer. Sequence and batch ids are unique but not
    consecutive, and depend on the input partitioning.

    A null or empty text produces one sequence containing only `end_id`. Every row is packed, including those with
    null or duplicate ids. Empty input returns no rows, and other columns are ignored.
    """
    if (
        not 0 < max_length <= batch_tokens <= 1 << 30
        or max_length.bit_count() != 1
        or batch_tokens.bit_count() != 1
    ):
        raise ValueError(
            "max_length and batch_tokens must be powers of two, and a batch must hold a sequence"
        )
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    encoder = broadcast_with_class(
        documents.sparkSession, BatchEncoder(path.read_text(encoding="utf-8"))
    )
    decompose = partial(
        _split_into_sequences,
        encoder=encoder,
        top_bucket=max_length.bit_length() - 1,
        end_id=end_id,
    )
    sequences = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        decompose, _SEQUENCE_SCHEMA
    )
    return sequences.withColumn(
        "batch_id", F.expr(f"sequence_id - sequence_id % ({batch_tokens} DIV length)")
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to Parquet, partitioned by bucket and in batch order. The path must not exist."""
    sequences.sortWithinPartitions("bucket", "sequence_id").write.parquet(
        path, partitionBy="bucket"
    )


def _split_into_sequences(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, top_bucket: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    buckets = np.arange(top_bucket, -1, -1)
    next_ids = (
        buckets << _BUCKET_SHIFT | TaskContext.get().partitionId() << _PARTITION_SHIFT
    )
    for batch in text_slices(batches):
        token_ids, offsets = encoder.value.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1

        # The number of sequences per document and bucket follows from the binary digits of the document length.
        counts = doc_tokens[:, None] >> buckets
        counts[:, 1:] &= 1
        doc_indices = np.repeat(np.arange(len(batch)), counts.sum(axis=1))
        sequence_buckets = np.repeat(np.tile(buckets, len(batch)), counts.ravel())
        sequence_offsets = lengths_to_offsets(1 << sequence_buckets)
        first_ids = next_ids + counts.cumsum(axis=0) - counts
        next_ids = next_ids + counts.sum(axis=0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": sequence_offsets[:-1]
                - lengths_to_offsets(doc_tokens)[doc_indices],
                "length": 1 << sequence_buckets,
                "doc_tokens": doc_tokens[doc_indices],
                "bucket": sequence_buckets,
                "sequence_id": concat_ranges(first_ids.ravel(), counts.ravel()),
                "ids": buffers_to_array(
                    token_ids, sequence_offsets * ID_TYPE.itemsize, pa.binary()
                ),
            }
        )
