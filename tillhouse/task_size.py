"""Limit how much data each task sorts or aggregates, regardless of table size.

Spark sizes tasks by compressed bytes. A transaction compresses to about ten bytes, so by default a
task gets over ten million rows, whose hash table takes gigabytes. With a fixed number of shuffle
partitions, each partition also grows with the input.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import FileSystem
from tillhouse.sources.scratch import materialize

TASK_BYTES = 16 * 2**20

# Above this limit, tracking shuffle metadata on the driver costs more than letting tasks spill.
_MAX_PARTITIONS = 20_000

_FILE_SAMPLE_SIZE = 32

_SPLIT_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_PARTITION_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# A session appears once per active context; its original settings are kept until the last exits.
_sessions_in_use: list[SparkSession] = []
_original_settings: dict[SparkSession, dict[str, str | None]] = {}
_lock = threading.Lock()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total input file size of `rows`, estimated by sampling if there are many files."""
    paths = sorted(map(unquote, rows.inputFiles()))
    sampled_paths = paths[:: len(paths) // _FILE_SAMPLE_SIZE + 1]
    sizes = [
        FileSystem(rows.sparkSession, path).size(path).bytes for path in sampled_paths
    ]
    return sum(sizes) * len(paths) // max(len(sampled_paths), 1)


@contextmanager
def small_tasks(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily configure Spark to split jobs reading `size` bytes into more, smaller tasks.

    Settings that already produce smaller tasks are preserved. Contexts may overlap across threads;
    the last one to exit restores the original settings.
    """
    if size <= TASK_BYTES:
        yield
        return
    byte_limits = {
        _SPLIT_BYTES_CONF: TASK_BYTES,
        _PARTITION_BYTES_CONF: TASK_BYTES // 2,
    }
    # Shuffled rows take several times their stored size.
    num_partitions = min(4 * size // TASK_BYTES, _MAX_PARTITIONS)
    with _lock:
        current_settings = {
            key: spark.conf.get(key, None)
            for key in (*byte_limits, _SHUFFLE_PARTITIONS_CONF)
        }
        _original_settings.setdefault(spark, current_settings)
        _sessions_in_use.append(spark)
    try:
        with _lock:
            for key, limit in byte_limits.items():
                spark.conf.set(key, min(_parse_bytes(spark.conf.get(key)), limit))
            spark.conf.set(
                _SHUFFLE_PARTITIONS_CONF,
                max(int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)), num_partitions),
            )
        yield
    finally:
        with _lock:
            _sessions_in_use.remove(spark)
            if spark not in _sessions_in_use:
                _restore_settings(spark, _original_settings.pop(spark))


def materialize_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Materialize `rows` using `small_tasks` if its input is large; otherwise return it as is."""
    input_bytes = estimate_input_bytes(rows)
    with small_tasks(rows.sparkSession, input_bytes):
        return materialize(rows) if input_bytes > TASK_BYTES else rows


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _parse_bytes(size_str: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size_str.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
