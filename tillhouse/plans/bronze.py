"""Landing to bronze: ingest each new file once, as string columns with lineage metadata."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from functools import partial, reduce
from itertools import accumulate, count, groupby
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.entities import BRONZE_LINEAGE, INGESTION_TS, RETAIL_RULES, EntityRule
from tillhouse.functions.columns import to_ddl
from tillhouse.functions.dates import to_utc_ntz
from tillhouse.lake import Lake, get_bronze_table
from tillhouse.session import run_concurrently, log_stored
from tillhouse.sources.csv_files import (
    column_names,
    get_failed_file_uri,
    read_csv_files,
)
from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.landing import (
    FILES_PER_SCAN,
    Landing,
    paginate_by_arrival,
    with_routing,
)
from tillhouse.sources.ledger import FileLedger
from tillhouse.sources.scratch import materialize, scratch_folder, temporary_folder
from tillhouse.sources.tables import PARTITION_COLUMN, Table, empty_dataframe

logger = logging.getLogger(__name__)

# File statuses. A run moves each pending file to either loaded or error.
UNMATCHED = "unmatched"
ALREADY_LOADED = "already_loaded"
ERROR = "error"
EMPTY = "empty"
PENDING = "pending"
LOADED = "loaded"

_INCOMPLETE_READ_MESSAGE = "the file could not be read to its end"
_FILE_KEY = ["entity_name", "file_path"]


class UnreadableFileError(OSError):
    """Raised when a landing file cannot be read and `fail_fast` is set."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading landing files.

    `renames` maps case-insensitive header names to column names. `files_per_load` and
    `bytes_per_load` limit the batch size; a larger backlog is split into several batches. With
    `fail_fast`, an unreadable file fails the run instead of being reported.
    """

    renames: Mapping[str, str] = field(default_factory=dict)
    files_per_load: int = FILES_PER_SCAN
    fail_fast: bool = False
    bytes_per_load: int = 256 * 2**30


class _PendingFile(NamedTuple):
    """A file awaiting ingestion: its size and header, followed by its lineage column values."""

    size_bytes: int
    header: list[str]
    source_file_path: str
    source_file_name: str
    snapshot_batch: str
    ingestion_ts: datetime
    entity_name: str

    @classmethod
    def of(cls, file: Row, load_time: datetime) -> _PendingFile:
        lineage = (
            file.file_path,
            file.file_name,
            file.snapshot_batch,
            load_time,
            file.entity_name,
        )
        return cls(file.size_bytes, file.header, *lineage)


class BronzeLoader:
    """Loads files from a landing folder into a lake's bronze tables."""

    def __init__(
        self,
        landing: Landing,
        bronze_path: str,
        rules: Sequence[EntityRule] = RETAIL_RULES,
        options: LoadOptions = LoadOptions(),
        on_stored: Callable[[str], None] = log_stored,
    ):
        if not rules:
            raise ValueError("at least one entity rule is needed")
        self._spark = landing.spark
        self._landing = landing
        self._bronze = bronze_path
        self._rules = rules
        self._options = options
        self._on_stored = on_stored
        self._tables = {
            rule.entity: get_bronze_table(self._spark, bronze_path, rule.entity)
            for rule in rules
        }
        self._ledgers = {
            name: FileLedger(table) for name, table in self._tables.items()
        }

    def plan(self, files: DataFrame) -> DataFrame:
        """Assign a status to each file in the landing listing `files`. Nothing is written."""
        return self._classify(files, self._stored_files(), verify_all=True)

    def load(self, files: DataFrame, scratch_dir: str | None = None) -> DataFrame:
        """Load the pending files and return all `files` with their pre-load status.

        The result is materialized in `scratch_dir`, or in the default scratch space.
        """
        FileSystem(self._spark, self._bronze).make_folder(self._bronze)
        run_concurrently(
            self._spark, [ledger.catch_up for ledger in self._ledgers.values()]
        )
        loaded_files = self._stored_files()
        jobs = [
            partial(
                materialize,
                self._classify(files, loaded_files, verify_all=False),
                scratch_dir,
            ),
            loaded_files.select(F.max(INGESTION_TS)).first,
        ]
        plan, (last_load_time,) = run_concurrently(self._spark, jobs)

        load_times = _generate_load_times(after=last_load_time)
        files_to_process = plan.filter(col("status").isin(PENDING, ERROR))
        for page in paginate_by_arrival(files_to_process, self._options.files_per_load):
            by_entity = defaultdict(list)
            for file in page:
                if file.status == ERROR:
                    self._give_up_on(file.file_path, file.error)
                else:
                    by_entity[file.entity_name].append(
                        _PendingFile.of(file, next(load_times))
                    )
            run_concurrently(
                self._spark,
                [
                    partial(self._append, *entity_batch)
                    for entity_batch in by_entity.items()
                ],
            )
            self._on_stored("bronze.load")
        return plan

    def report(self, plan: DataFrame) -> DataFrame:
        """Return the outcome of each file in `plan`, based on the current contents of bronze."""
        was_pending = col("status") == PENDING
        is_loaded = isnotnull("row_count")
        outcome = (
            when(~was_pending, col("status")).when(is_loaded, LOADED).otherwise(ERROR)
        )
        return plan.join(self._stored_files(), _FILE_KEY, "left").select(
            "file_path",
            "entity_name",
            outcome.alias("status"),
            when(was_pending & is_loaded, col("row_count"))
            .otherwise(0)
            .alias("rows_loaded"),
            coalesce(
                "error", when(was_pending & ~is_loaded, _INCOMPLETE_READ_MESSAGE)
            ).alias("error"),
        )

    def _stored_files(self) -> DataFrame:
        """Return one row per entity and loaded path, with its load time and row count."""
        ledgers = run_concurrently(
            self._spark, [ledger.read for ledger in self._ledgers.values()]
        )
        entity_ledgers = [
            files.withColumn("entity_name", lit(name))
            for name, files in zip(self._ledgers, ledgers)
        ]
        return (
            reduce(DataFrame.unionByName, entity_ledgers)
            .groupBy("entity_name", col("source_file_path").alias("file_path"))
            .agg(
                F.max(INGESTION_TS).alias(INGESTION_TS),
                F.sum("row_count").alias("row_count"),
            )
        )

    def _classify(
        self, files: DataFrame, loaded_files: DataFrame, verify_all: bool
    ) -> DataFrame:
        """Assign file statuses, opening only new, routed files to read their first two lines."""
        loaded_keys = loaded_files.select(*_FILE_KEY, lit(True).alias("is_stored"))
        routed = with_routing(files, self._rules).join(loaded_keys, _FILE_KEY, "left")
        is_new = isnotnull("entity_name") & isnull("is_stored")
        status = (
            when(isnull("entity_name"), UNMATCHED)
            .when(col("is_stored"), ALREADY_LOADED)
            .when(isnotnull("error"), ERROR)
            .when(col("has_rows"), PENDING)
            .otherwise(EMPTY)
        )
        return self._landing.with_headers(routed, is_new, verify_all).withColumn(
            "status", status
        )

    def _append(self, entity_name: str, files: list[_PendingFile]) -> None:
        """Append files in order, in size-limited batches.

        A file can still fail after its header was read. Its batch is then aborted, since no later
        run would complete a partially loaded file, and the remaining files are retried in two
        halves. Another bad file then fails only its own half and never affects committed data.
        """
        batches = _batch_by_size(files, self._options.bytes_per_load)
        while batches:
            batch = batches.pop(0)
            if failed_file := self._try_to_append(entity_name, batch):
                self._give_up_on(failed_file.source_file_path, _INCOMPLETE_READ_MESSAGE)
                batch.remove(failed_file)
                batches[:0] = filter(
                    None, (batch[: len(batch) // 2], batch[len(batch) // 2 :])
                )

    def _try_to_append(
        self, entity_name: str, files: list[_PendingFile]
    ) -> _PendingFile | None:
        """Append files as one batch. Return the file that could not be read, or None on success."""
        with temporary_folder(self._spark) as scratch_dir:
            locations = self._landing.locate(
                [file.source_file_path for file in files], scratch_dir
            )
            df = _read_bronze_rows(self._spark, files, locations, self._options.renames)
            try:
                self._tables[entity_name].append(df)
            except (PySparkException, Py4JJavaError) as error:
                if failed_file := dict(zip(locations, files)).get(
                    get_failed_file_uri(error)
                ):
                    return failed_file
                raise
        return None

    def _give_up_on(self, file_path: str, reason: str) -> None:
        if self._options.fail_fast:
            raise UnreadableFileError(f"{file_path}: {reason}")
        logger.warning(
            "%s was not loaded and will be tried again: %s", file_path, reason
        )


def _batch_by_size(
    files: Sequence[_PendingFile], max_bytes: int
) -> list[list[_PendingFile]]:
    """Split files into consecutive batches that exceed `max_bytes` by at most one file."""
    file_offsets = zip(
        accumulate((file.size_bytes for file in files), initial=0), files
    )
    groups = groupby(file_offsets, key=lambda pair: pair[0] // max_bytes)
    return [[file for _, file in group] for _, group in groups]


def _generate_load_times(after: datetime | None) -> Iterator[datetime]:
    """Generate strictly increasing timestamps from now, or from `after` if the clock is behind."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    start = max(now, after or now)
    return (start + timedelta(microseconds=offset) for offset in count(1))


def _read_bronze_rows(
    spark: SparkSession,
    files: Sequence[_PendingFile],
    locations: Mapping[str, str],
    renames: Mapping[str, str],
) -> DataFrame:
    """Read the CSV records in `files` as bronze rows with lineage columns."""
    headers = [
        column_names(file.header, {*BRONZE_LINEAGE, PARTITION_COLUMN}, renames)
        for file in files
    ]
    lineage = pa.table(
        {name: [getattr(file, name) for file in files] for name in BRONZE_LINEAGE}
    )
    return read_csv_files(spark, locations, headers, lineage)


def ingest_landing(
    spark: SparkSession,
    landing_path: str,
    lake_path: str,
    rules: Sequence[EntityRule] = RETAIL_RULES,
    options: LoadOptions = LoadOptions(),
    on_stored: Callable[[str], None] = log_stored,
) -> DataFrame:
    """Load each new file in the landing folder into its entity's bronze table.

    Files are identified by path: an edited file is not reloaded, but a copy is loaded. Each file is
    parsed with its own header, and new columns extend the schema. Each gets a unique load time,
    later than all existing ones and in arrival order, so the latest file takes precedence in silver.

    Each batch is committed atomically, and the committed rows are the only record of progress, so
    a run can be interrupted at any point and safely restarted.

    Returns one row per file: `file_path`, `entity_name`, `rows_loaded`, `error`, and the first
    applicable `status` out of unmatched, already_loaded, error, empty and loaded. Empty and
    unreadable files are not recorded, so the next run retries them.
    """
    landing = Landing(spark, landing_path)
    loader = BronzeLoader(landing, Lake(lake_path).bronze, rules, options, on_stored)
    return loader.report(loader.load(landing.list_files()))


def plan_ingest(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    rules: Sequence[EntityRule] = RETAIL_RULES,
) -> DataFrame:
    """Dry-run a load into `bronze_path` and return the status of each landing file.

    The statuses match those of `ingest_landing`, with `pending` for files that would be loaded.
    """
    landing = Landing(spark, landing_path)
    plan = BronzeLoader(landing, bronze_path, rules).plan(landing.list_files())
    return plan.select(
        "file_path", "entity_name", "snapshot_batch", "size_bytes", "status", "error"
    )


def preview_landing(
    spark: SparkSession,
    landing_path: str,
    entity_name: str,
    rules: Sequence[EntityRule] = RETAIL_RULES,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Return the rows of an entity's readable landing files, parsed as they would be in a load.

    Columns are matched by name across files, and are null where a file lacks them. Nothing is
    written to bronze, so the rows have lineage columns but no load time.
    """
    landing = Landing(spark, landing_path)
    scratch_dir = scratch_folder(spark)
    routed = with_routing(landing.list_files(), rules).filter(
        col("entity_name") == entity_name
    )
    files = materialize(
        landing.with_headers(routed, lit(True)).filter("has_rows"), scratch_dir
    )
    preview_df = empty_dataframe(spark, to_ddl(BRONZE_LINEAGE))
    for page in paginate_by_arrival(files, options.files_per_load):
        page_df = read_as_loaded(
            landing,
            page,
            _generate_load_times(after=None),
            options.renames,
            scratch_dir,
        )
        preview_df = page_df.unionByName(preview_df, allowMissingColumns=True)
    return preview_df.drop(INGESTION_TS)


def read_as_loaded(
    landing: Landing,
    files: Sequence[Row],
    load_times: Iterable[datetime],
    renames: Mapping[str, str],
    scratch_dir: str,
) -> DataFrame:
    """Read routed files with parsed headers as bronze rows, stamped with `load_times`."""
    if not files:
        return empty_dataframe(landing.spark, to_ddl(BRONZE_LINEAGE))
    locations = landing.locate([file.file_path for file in files], scratch_dir)
    return _read_bronze_rows(
        landing.spark, list(map(_PendingFile.of, files, load_times)), locations, renames
    )


def summarise_ingest(report: DataFrame) -> DataFrame:
    """Count files and loaded rows per entity and status, for logging or alerting after a run."""
    return report.groupBy("entity_name", "status").agg(
        F.count("*").alias("file_count"), F.sum("rows_loaded").alias("rows_loaded")
    )


def log_ingest(report: DataFrame, lake_path: str) -> None:
    """Append a run's report to the bronze table `load_log`, excluding already loaded files.

    Empty, unmatched and unreadable files are not recorded anywhere else, so use this table to find
    out when a file was first skipped, and why.
    """
    new_entries = report.filter(col("status") != ALREADY_LOADED)
    log_table = Table(report.sparkSession, Lake(lake_path).bronze, "load_log")
    log_table.append(
        new_entries.withColumn("logged_at", to_utc_ntz(current_timestamp()))
    )
