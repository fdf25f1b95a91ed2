import pytest

from tests.awkward import generate_edge_case_tables, write_archive
from tests.support import (
    SMALL_SLICES_CONF,
    NO_BROADCAST_CONF,
    configured,
    data_folder,
    shuffled_columns,
)
from velotally.session import build_session
from velotally.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:MetaspaceSize=1g",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with configured(spark, SMALL_SLICES_CONF):
        yield


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Record the columns of each shuffle in DataFrames written or checkpointed during the test."""
    recorded, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_shuffles(df):
        recorded.extend(shuffled_columns(df))
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_shuffles(df)))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_shuffles(df))
    )
    with configured(spark, NO_BROADCAST_CONF):
        yield recorded


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "störe one"))


@pytest.fixture(scope="session")
def archive():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory):
    return write_archive(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )
