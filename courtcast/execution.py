"""Execution utilities: checkpointing, config overrides, repartitioning and concurrent jobs."""

import sys
import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
CONCURRENT_JOBS_KEY = "spark.courtcast.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 12
_MAX_TASKS_PER_SPLIT = 6
# Rows of small numeric values take about 30x their Parquet size in memory.
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT = "16m"

_CONF_OVERRIDE_LOCK = Lock()
# Maps (session, config key) to a stack of previous values, one per active override.
_active_conf_overrides = defaultdict(list)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory configured by ``spark.checkpoint.dir``.

    Only local mode, where all executors share one disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="courtcast-")
    if not current_dir:
        sc.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def switched_on(spark: SparkSession, name: str, value: str = "true") -> Iterator[None]:
    """Temporarily override a Spark config. If overrides overlap, the last to exit restores it."""
    with _CONF_OVERRIDE_LOCK:
        previous_values = _active_conf_overrides[spark, name]
        previous_values.append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            spark.conf.set(name, previous_values.pop())
            if not previous_values:
                del _active_conf_overrides[spark, name]


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small input splits, for heavy work such as sorting or parsing every row."""
    return switched_on(spark, SPLIT_SETTING, SMALL_SPLIT)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits before work that costs far more per row than a shuffle.

    A scan that already uses at least half the cores, as any large scan does, is returned unchanged.
    """
    num_splits = df.rdd.getNumPartitions()
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        num_splits * _MAX_TASKS_PER_SPLIT,
    )
    return df.repartition(num_tasks) if num_tasks > 2 * num_splits else df


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    ``spark.courtcast.concurrentJobs`` limits how many run at once.
    """
    max_workers = int(spark.conf.get(CONCURRENT_JOBS_KEY, str(DEFAULT_CONCURRENT_JOBS)))
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
