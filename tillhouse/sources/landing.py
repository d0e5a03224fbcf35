"""List and inspect the landing folder as DataFrames with one row per file."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial, reduce
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    struct,
)

from tillhouse.entities import RETAIL_RULES, EntityRule
from tillhouse.functions.paths import extract_batch_label, file_name, resolve_entity
from tillhouse.sources import landing_tasks
from tillhouse.sources.csv_files import get_failed_file_uri, read_bytes
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import empty_dataframe

cloudpickle.register_pickle_by_value(landing_tasks)

# Paths that Spark's file sources skip, and paths with colons, which some Hadoop file systems reject.
_SPARK_UNREADABLE_PATH = r"(^|/)[_.][^/]*$|\._COPYING_$|:"

_HEADER_COLUMNS = "header array<string>, has_rows boolean, error string"

FILES_PER_SCAN = 10_000

# Spark passes a file's contents to a task as a single value, and several copies must fit in memory.
_FETCH_BYTES = 128 << 20


class _HadoopStore:
    """A driver-side store using the session's Hadoop configuration, which Python workers lack."""

    def __init__(self, fs: FileSystem, root: str):
        self._files, self._root = fs, root

    def entries(self, folder: str) -> Iterator[tuple[str, int | None, int]]:
        return self._files.entries(f"{self._root}/{folder}")

    def open(self, path: str) -> BinaryIO:
        return self._files.open(f"{self._root}/{path}")


class Landing:
    """A landing folder for source files, which are identified by their relative paths.

    Executors list files and read headers through Arrow. If Arrow does not support the scheme or
    lacks credentials, both fall back to the session's Hadoop file system, one file at a time. In
    that case, Spark fetches compressed files for verification on executors, unless their name or
    size prevents it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files = FileSystem(spark, folder)
        self.root = self._files.qualify(folder)

    def list_files(self) -> DataFrame:
        """List files recursively, returning `file_path`, `size_bytes` and `modified_micros`.

        Each task lists a bounded number of folders. The rest are redistributed in the next round.
        """
        if not self._files.exists(self.root):
            raise FileNotFoundError(f"there is no landing folder at {self.root}")
        schema = "file_path string, size_bytes bigint, modified_micros bigint"
        folders = self.spark.sql("SELECT '' AS file_path")
        listings = []
        while not (listings and folders.isEmpty()):
            task_input = self._spread(folders) if listings else folders
            listings.append(
                materialize(self._run(landing_tasks.list_folders, task_input, schema))
            )
            folders = listings[-1].filter(isnull("size_bytes"))
        return reduce(DataFrame.union, listings).filter(isnotnull("size_bytes"))

    def with_headers(
        self, files: DataFrame, condition: Column, verify_all: bool = True
    ) -> DataFrame:
        """Add `header`, `has_rows` and, if unreadable, `error` for files matching `condition`.

        All three are null for non-matching and zero-byte files. Compressed files are read in full
        to verify their integrity. If `verify_all` is false, this applies only to formats in which
        Spark might not detect corruption.
        """
        flagged = files.withColumn("wanted", condition & (col("size_bytes") > 0))
        schema = f"{flagged.schema.toDDL()}, {_HEADER_COLUMNS}"
        task = partial(landing_tasks.read_headers, verify_all=verify_all)
        if not isinstance(self._store, _HadoopStore):
            return self._run(task, self._spread(flagged), schema).drop("wanted")

        flagged = materialize(flagged)
        path = col("file_path")
        extension = lower(regexp_extract(path, r"\.[^./]*$", 0))
        should_fetch = (
            col("wanted").eqNullSafe(True)
            & extension.isin(landing_tasks.get_verified_extensions(verify_all))
            & ~path.rlike(_SPARK_UNREADABLE_PATH)
            & (col("size_bytes") <= _FETCH_BYTES)
        )
        results = [self._run(task, flagged.filter(~should_fetch), schema)]
        to_fetch = flagged.filter(should_fetch).select(
            "file_path", lit(0).alias("modified_micros")
        )
        for page in paginate_by_arrival(to_fetch.distinct()):
            headers = self._fetched_headers(
                [file.file_path for file in page], verify_all
            )
            results.append(flagged.join(headers, ["file_path", "wanted"]))
        return reduce(DataFrame.unionByName, results).drop("wanted")

    def locate(self, file_paths: Sequence[str], scratch_path: str) -> dict[str, str]:
        """Return a mapping of encoded URI to Spark-readable path for each file, in input order.

        Files with names that Spark would skip are first copied to the folder `scratch_path`.
        """
        scratch_path = FileSystem(self.spark, scratch_path).qualify(scratch_path)
        copies = {
            path: f"{scratch_path}/{uuid.uuid4().hex}"
            + re.search(r"(\.[A-Za-z0-9]+)?$", path)[0]
            for path in file_paths
            if re.search(_SPARK_UNREADABLE_PATH, path)
        }
        self._copy(copies)
        paths = [copies.get(path, f"{self.root}/{path}") for path in file_paths]
        return {self._files.uri(path): path for path in paths}

    def copy_on_executors(self, file_paths: Sequence[str], folder: str) -> bool:
        """Copy files into `folder` under new names that preserve their sort order.

        Return False without copying if Arrow cannot access the source or the target.
        """
        target = Landing(self.spark, folder)
        prefix = f"part-{uuid.uuid4().hex}"
        if any(isinstance(landing._store, _HadoopStore) for landing in (self, target)):
            return False
        self._copy({path: f"{target.root}/{prefix}-{path}" for path in file_paths})
        return True

    @cached_property
    def _store(self) -> landing_tasks.Store:
        try:
            return landing_tasks.ArrowStore(self._arrow_uri(self.root))
        except (OSError, pa.ArrowException):
            return _HadoopStore(self._files, self.root)

    def _spread(self, files: DataFrame) -> DataFrame:
        return files.repartition(
            self.spark.sparkContext.defaultParallelism, "file_path"
        )

    def _run(self, task: Callable, files: DataFrame, schema: str) -> DataFrame:
        if not isinstance(self._store, _HadoopStore):
            return files.mapInArrow(partial(task, self._store), schema)
        batches = [
            batch
            for batch in task(self._store, files.toArrow().to_batches())
            if len(batch)
        ]
        if not batches:
            return empty_dataframe(self.spark, schema)
        return self.spark.createDataFrame(pa.Table.from_batches(batches), schema)

    def _fetched_headers(
        self, file_paths: Sequence[str], verify_all: bool
    ) -> DataFrame:
        paths = [f"{self.root}/{path}" for path in file_paths]
        files = pa.table({"file_path": file_paths, "wanted": [True] * len(paths)})
        schema = f"file_path string, wanted boolean, {_HEADER_COLUMNS}"
        try:
            contents = read_bytes(
                self.spark, {self._files.uri(p): p for p in paths}, files
            )
            task = partial(landing_tasks.read_fetched_headers, verify_all=verify_all)
            return materialize(contents.mapInArrow(task, schema))
        except (Py4JJavaError, PySparkException) as error:
            if not get_failed_file_uri(error) and "PATH_NOT_FOUND" not in str(error):
                raise
        # One unreadable file fails the whole scan, so retry file by file to isolate the failure.
        task = partial(landing_tasks.read_headers, verify_all=verify_all)
        return self._run(task, self.spark.createDataFrame(files), schema)

    def _copy(self, targets: dict[str, str]) -> None:
        if isinstance(self._store, _HadoopStore):
            for file_path, target in targets.items():
                with self._store.open(file_path) as source:
                    FileSystem(self.spark, target).write_from(target, source)
        elif targets:
            columns = {
                "source": [f"{self.root}/{path}" for path in targets],
                "target": targets.values(),
            }
            uris = {
                name: list(map(self._arrow_uri, paths))
                for name, paths in columns.items()
            }
            copy_plan = self.spark.createDataFrame(pa.table(uris))
            copy_plan.mapInArrow(landing_tasks.copy_files, copy_plan.schema).count()

    def _arrow_uri(self, qualified_path: str) -> str:
        return quote(self._files.uri(qualified_path), safe="%/:@")


def with_routing(files: DataFrame, rules: Sequence[EntityRule]) -> DataFrame:
    """Add `file_name`, `snapshot_batch` and `entity_name` columns derived from `file_path`."""
    path = col("file_path")
    return files.withColumns(
        {
            "file_name": file_name(path),
            "snapshot_batch": extract_batch_label(path),
            "entity_name": resolve_entity(file_name(path), rules),
        }
    )


def build_landing_manifest(
    spark: SparkSession, landing_path: str, rules: Sequence[EntityRule] = RETAIL_RULES
) -> DataFrame:
    """List each landing file's size, batch label and target entity without opening it."""
    routed = with_routing(Landing(spark, landing_path).list_files(), rules)
    return routed.select(
        "file_path", "file_name", "size_bytes", "snapshot_batch", "entity_name"
    )


def paginate_by_arrival(
    files: DataFrame, page_size: int = FILES_PER_SCAN
) -> Iterator[list[Row]]:
    """Yield pages of a materialized file listing, ordered by modification time and then path.

    Spark's readers take their paths as a list. Pagination bounds the size of that list and of any
    per-file data that is broadcast.
    """
    sort_keys = ("modified_micros", "file_path")
    page = files.orderBy(*sort_keys).take(page_size)
    while page:
        yield page
        if len(page) < page_size:
            return
        cursor = struct(*[lit(page[-1][name]).alias(name) for name in sort_keys])
        page = (
            files.filter(struct(*sort_keys) > cursor)
            .orderBy(*sort_keys)
            .take(page_size)
        )
