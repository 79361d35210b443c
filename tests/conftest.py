import os
from pathlib import Path

import pytest

from ledgerloom.operators import components, joins, ordering, similarity
from ledgerloom.session import build_session
from ledgerloom.sinks import store
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.driver.memory": "6g",
        # Tests run many tiny jobs, which are faster with only the JVM's C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small inputs trigger slicing, salting and graph contraction."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(components, "MAX_LINKS_IN_ONE_TASK", 20)
    monkeypatch.setattr(similarity, "CROWDED_BLOCK", 3)


@pytest.fixture
def folding_early(monkeypatch):
    """Trigger compaction as soon as a store has two commits."""
    monkeypatch.setattr(store, "MAX_COMMITS", 1)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample tables with default thresholds, then the edge-case tables on the large-data code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output folder")


@pytest.fixture
def with_settings(spark):
    """Override Spark session settings and restore them after the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def counting_reads(spark):
    """Wrap a DataFrame with an accumulator that counts the rows read from it."""

    def wrap(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return wrap


@pytest.fixture
def calls_to(monkeypatch):
    """Spy on a function, recording the positional arguments and return value of each subsequent call."""

    def spy_on(target, name):
        original, calls = getattr(target, name), []

        def wrapper(*args, **kwargs):
            calls.append((args, original(*args, **kwargs)))
            return calls[-1][1]

        monkeypatch.setattr(target, name, wrapper)
        return calls

    return spy_on
