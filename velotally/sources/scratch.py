"""Materialize intermediate results on shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from velotally.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, defaulting to a new temporary directory in the warehouse."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = TemporaryFolder(spark, warehouse_dir, "scratch").uri
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory, deleted when the scratch scope or the application exits."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark), prefix)
    if (scope := _current_scope.get()) is not None:
        scope.callback(folder.discard)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once so that multiple consumers can reuse it.

    The result is written as Parquet, which enables column pruning and gives the planner accurate
    size statistics when it chooses between a broadcast and a shuffle join.
    """
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, "table"))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observed_df, observation = _observe_metrics(df, metrics)
    return materialize(observed_df), observation.get


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the scratch directories it created."""
    output_dir = create_scratch_folder(spark, "table")
    with scratch_scope():
        return _write_and_read_back(build_fn(), output_dir)


def _write_and_read_back(df: DataFrame, output_dir: str) -> DataFrame:
    df.write.parquet(f"{output_dir}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/rows")


def _observe_metrics(
    df: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return df.observe(observation, *metric_exprs), observation


def checkpoint(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint an iteration step to truncate its lineage, computing metrics in the same pass."""
    _get_scratch_root(df.sparkSession)
    observed_df, observation = _observe_metrics(df, metrics)
    return observed_df.checkpoint(), observation.get
