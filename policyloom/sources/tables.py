"""Output tables stored as plain Parquet directories, where any reader sees only published rows.

    marts/report/part-*.parquet           published data
    marts/.versions/report/draft-*        in-progress or abandoned writes
    marts/.versions/report/superseded-*   data replaced by later writes; never deleted

Completed drafts are renamed into place, so the file system should support atomic directory renames, as HDFS does.
A whole table or partition then becomes visible atomically. Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from policyloom.operators.joins import null_safe_semi_join, null_safe_anti_join
from policyloom.sources.folders import Folder

# Upserts also compact files below this size in the partitions they read, so small files do not accumulate.
SMALL_FILE_BYTES = 8 << 20

_MARKER_FILE = "_table.json"
_PENDING = "pending"

Check = Callable[[DataFrame], None]


class TableExists(FileExistsError):
    """The table is already published, and the caller did not ask to replace it."""


class Table:
    """An output table at `path`, optionally partitioned by the `partition_by` column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._folder = Folder(spark, path)
        self._versions = self._folder.parent().child(f".versions/{self._folder.name()}")
        self.spark = spark
        self.path = self._folder.path
        self.partition_by = partition_by

    def exists(self) -> bool:
        """Return whether the table is published. Writer only: this first completes any interrupted commit."""
        self._finish_commit()
        return self._folder.has(_MARKER_FILE)

    def last_label(self) -> str | None:
        """Return the latest commit's label, which lets a restarted job or stream detect work it already committed."""
        return self._marker()["label"] if self.exists() else None

    def read(self) -> DataFrame:
        return self._scan(self._folder, self._schema())

    def require_absent(self) -> None:
        if self.exists():
            raise TableExists(f"{self.path} is already published; ask to replace it")

    def publish(
        self,
        df: DataFrame,
        *,
        replace: bool = False,
        label: str | None = None,
        check: Check | None = None,
    ) -> DataFrame:
        """Write `df` as the whole table and read it back. `check` can reject the written rows by raising."""
        if not replace:
            self.require_absent()
        self._commit(df, [""], label, check)
        return self.read()

    def append(self, df: DataFrame, *, label: str | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        self._commit(df, [_MARKER_FILE], label)

    def replace_partition(
        self, value: str, df: DataFrame, *, check: Check | None = None
    ) -> None:
        """Overwrite one partition with the matching rows of `df`, leaving other partitions' files untouched."""
        self._finish_commit()
        old_partitions = [
            name
            for name in self._folder.names()
            if unquote(name) == f"{self.partition_by}={value}"
        ]
        self._commit(
            df.filter(F.col(self.partition_by) == value),
            [*old_partitions, _MARKER_FILE],
            None,
            check,
        )

    def upsert(
        self, df: DataFrame, keys: DataFrame, *, label: str | None = None
    ) -> None:
        """Replace all rows matching `keys` with `df` by rewriting the files that contain those keys."""
        self._finish_commit()
        file_sizes = self._file_sizes(self._near(keys))
        files_to_rewrite = [
            file for file, size in file_sizes.items() if size < SMALL_FILE_BYTES
        ]
        if large_files := sorted(file_sizes.keys() - files_to_rewrite):
            existing_df = self._scan(self._folder, self._schema(), large_files).select(
                *keys.columns, "_metadata.file_path"
            )
            matched_files = (
                null_safe_semi_join(existing_df, keys)
                .select("file_path")
                .distinct()
                .collect()
            )
            files_to_rewrite += [
                unquote("/".join(path.split("/")[-2 if self.partition_by else -1 :]))
                for (path,) in matched_files
            ]
        if files_to_rewrite:
            df = null_safe_anti_join(
                self._scan(self._folder, self._schema(), files_to_rewrite), keys
            ).unionByName(df)
        self._commit(df, [*files_to_rewrite, _MARKER_FILE], label)

    def add_missing(
        self, df: DataFrame, keys: DataFrame, *, label: str | None = None
    ) -> None:
        """Insert rows not already stored, rewriting only small files. `df` must hold distinct rows for `keys`."""
        small_files = []
        if self.exists():
            partitions = self._near(keys)
            schema = self._schema()
            existing_df = null_safe_semi_join(
                self._scan(self._folder, schema, partitions), keys
            )
            row = F.struct(*schema.names).alias("row")
            df = (
                df.select(row)
                .join(existing_df.select(row), "row", "left_anti")
                .select("row.*")
            )
            small_files = [
                file
                for file, size in self._file_sizes(partitions).items()
                if size < SMALL_FILE_BYTES
            ]
            df = self._scan(self._folder, schema, small_files).unionByName(df)
        self._commit(df, [*small_files, _MARKER_FILE], label)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match `keys`, using a null-safe semi join on its columns."""
        return null_safe_semi_join(
            self._scan(self._folder, self._schema(), self._near(keys)), keys
        )

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and abandoned writes, which can be deleted while no writer is active."""
        return [
            f"{self._versions.path}/{name}"
            for name in self._versions.names()
            if name != _PENDING
        ]

    def _near(self, keys: DataFrame) -> list[str]:
        """Return the partition directories that may contain `keys`, or the table root if unpartitioned."""
        return (
            [name for name in self._folder.names() if "=" in name]
            if self.partition_by
            else [""]
        )

    def _file_sizes(self, partitions: Sequence[str]) -> dict[str, int]:
        return {
            file: size
            for partition in partitions
            for file, size in self._folder.data_files(partition).items()
        }

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df

    def _marker(self) -> dict:
        if not self._folder.has(_MARKER_FILE):
            raise FileNotFoundError(f"no table is published at {self.path}")
        return json.loads(self._folder.read_text(_MARKER_FILE))

    def _schema(self) -> StructType:
        return StructType.fromJson(self._marker()["schema"])

    def _scan(
        self, folder: Folder, schema: StructType, relative_paths: Sequence[str] = ("",)
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", folder.path)
        return reader.parquet(
            *(f"{folder.path}/{path}" for path in relative_paths)
        ).select(*schema.names)

    def _commit(
        self,
        df: DataFrame,
        paths_to_replace: Sequence[str],
        label: str | None,
        check: Check | None = None,
    ) -> None:
        """Write a draft that supersedes `paths_to_replace`. Renaming it to `_PENDING` is the commit point."""
        if not self.exists() and self._folder.names():
            raise FileExistsError(
                f"{self.path} holds files that are not a published table"
            )
        draft_dir = self._versions.child(f"draft-{uuid4().hex}")
        is_first_write = not self._folder.has("")
        data_dir = draft_dir if is_first_write else draft_dir.child("new")
        self._laid_out(df).write.parquet(data_dir.path, partitionBy=self.partition_by)
        if check:
            check(self._scan(data_dir, df.schema))
        data_dir.create_text(
            _MARKER_FILE, json.dumps({"schema": df.schema.jsonValue(), "label": label})
        )
        if is_first_write:
            data_dir.move_to(self._folder)
            return
        draft_dir.create_text(
            "replacing.json",
            json.dumps([path for path in paths_to_replace if self._folder.has(path)]),
        )
        draft_dir.move_to(self._versions.child(_PENDING))
        self._finish_commit()

    def _finish_commit(self) -> None:
        """Apply the pending commit. Every step is idempotent, so the next writer can resume after a failure."""
        if not self._versions.has(_PENDING):
            return
        pending_dir = self._versions.child(_PENDING)
        for path in json.loads(pending_dir.read_text("replacing.json")):
            if not pending_dir.has(f"old/{path}"):
                self._folder.child(path).move_to(pending_dir.child(f"old/{path}"))
        pending_dir.child("new").merge_into(self._folder)
        pending_dir.move_to(self._versions.child(f"superseded-{uuid4().hex}"))


class KeyedTable(Table):
    """A table hash-partitioned into buckets by `keys`. Lookups and upserts read only the buckets for their keys.

    The number of buckets must stay the same for the lifetime of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int
    ):
        super().__init__(spark, path, partition_by=f"bucket_of_{buckets}")
        self._bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
        if any(
            "=" in name and not name.startswith(f"{self.partition_by}=")
            for name in self._folder.names()
        ):
            raise ValueError(f"{self.path} was not written with {buckets} buckets")

    def _near(self, keys: DataFrame) -> list[str]:
        if not (existing_partitions := super()._near(keys)):
            return []
        key_partitions = {
            f"{self.partition_by}={bucket}"
            for (bucket,) in keys.select(self._bucket).distinct().collect()
        }
        return [name for name in existing_partitions if name in key_partitions]

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_by, self._bucket).hint(
            "rebalance", self.partition_by
        )
