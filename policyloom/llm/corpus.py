"""Shared utilities for corpus operators: document keys, document filtering and staging of intermediate tables."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyloom.operators.joins import union_all
from policyloom.sources.scratch import Workspace, materialise

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# Maximum number of 64-bit blocks in the broadcast bitmap of document keys.
BITMAP_BLOCKS = 1 << 20

_STAGING_SETTINGS = {
    # Delete each step's shuffle files once its table is written, instead of at the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows may contain full texts, and several copies of a batch are held in memory during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}
_ACTIVE_WORKSPACE: ContextVar[Workspace | None] = ContextVar(
    "innermost_staging", default=None
)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def document_key() -> Column:
    """Build the `document` key, used to join results back to rows even when ids are duplicated or null.

    Rows with the same id and text are treated as one document and always get the same result.
    """
    return F.expr(
        "struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash) AS document"
    )


def exclude_documents(
    documents: DataFrame, rejected: DataFrame, duplicates: DataFrame | None = None
) -> DataFrame:
    """Drop rows whose `document` key is in `rejected` and deduplicate those in `duplicates`, keeping all columns.

    A fixed-size bitmap identifies candidate matches. All other rows bypass the join, so their text is not shuffled.
    """
    all_keys = union_all(
        keys.select("document") for keys in (rejected, duplicates) if keys is not None
    )
    keyed_df, may_match = _probe_bitmap(documents, all_keys)
    candidates = (
        keyed_df.filter(may_match)
        if duplicates is None
        else keyed_df.filter(may_match).dropDuplicates(["document"])
    )
    retained = candidates.join(rejected.select("document"), "document", "left_anti")
    return keyed_df.filter(~may_match).select("row.*").union(retained.select("row.*"))


def prefilter_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows whose `document` is in `keys`, plus possible false positives, without shuffling their text."""
    keyed_df, may_match = _probe_bitmap(documents, keys)
    return keyed_df.filter(may_match).select("row.*")


def _probe_bitmap(documents: DataFrame, keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return each `document` key with its `row`, and a predicate that tests it against the bitmap of `keys`."""
    bit_index = f"pmod(xxhash64(document), {64 * BITMAP_BLOCKS})"
    block = F.expr(f"{bit_index} DIV 64 AS block")
    bit_mask = F.expr(f"shiftleft(1L, int({bit_index} % 64))")
    bitmap = F.broadcast(keys.groupBy(block).agg(F.bit_or(bit_mask).alias("bits")))
    keyed_df = (
        documents.select(document_key(), F.struct("*").alias("row"))
        .select("*", block)
        .join(bitmap, "block", "left")
    )
    return keyed_df, F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0


class Staging(Workspace):
    """A staging workspace scoped to one operator or pipeline."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._enclosing = _ACTIVE_WORKSPACE.get()

    def result(self, df: DataFrame) -> DataFrame:
        """Materialise `df` to outlive this workspace: until the enclosing `staging` exits, or indefinitely if none."""
        return self._enclosing.stage(df) if self._enclosing else materialise(df)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Staging]:
    """Yield a workspace for intermediate tables, temporarily configuring the session to reduce disk and memory use."""
    with Staging(spark) as workspace, ExitStack() as stack:
        stack.callback(_ACTIVE_WORKSPACE.reset, _ACTIVE_WORKSPACE.set(workspace))
        for name, value in _STAGING_SETTINGS.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield workspace
