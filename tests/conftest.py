import io
import os
import pickle

import pytest
from hypothesis import HealthCheck, settings
from pyspark.serializers import CloudPickleSerializer

from tabsift.session import build_session
from tests.datasets import Dataset, write_edge_case_tables, write_empty_tables

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def library_absent_from_executors(monkeypatch):
    """Fail if deserializing a function on the executors would require tabsift to be installed there."""

    class ExecutorUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith(
                "tabsift"
            ), f"executors would have to import {module}.{name}"
            # Unpickling a class in the process that defined it would overwrite its methods with deserialized copies.
            return (
                (lambda *_: None)
                if name == "_class_setstate"
                else super().find_class(module, name)
            )

    def dumps_with_import_check(serializer, obj, dumps=CloudPickleSerializer.dumps):
        ExecutorUnpickler(io.BytesIO(pickled := dumps(serializer, obj))).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_with_import_check)


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Treat every table as too large to broadcast."""
    monkeypatch.setattr("tabsift.operators.joins.TINY_LOOKUP_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing of small shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def split_size(spark):
    """Yield a function that sets the maximum input split size for file reads."""
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(scope="session")
def small():
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium():
    return Dataset(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(medium, tmp_path_factory):
    return write_edge_case_tables(medium, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(small, tmp_path_factory):
    return write_empty_tables(small, tmp_path_factory.mktemp("empty"))
