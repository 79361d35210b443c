"""Test that store commits are atomic and intermediate results use the shared directory."""

from types import SimpleNamespace

import pytest

from ledgerloom.session import (
    TUNING_DEFAULTS,
    get_shared_dir,
    task_count,
    apply_tuning_defaults,
)
from ledgerloom.sinks.store import ConcurrentWriteError, KeyedTable, Store
from ledgerloom.sources.tables import read_table
from tests.support.tables import collect_sorted_tuples


def test_commits_append_overwrite_or_roll_back(spark, output):
    store = Store(spark, output)
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    for number, replace in enumerate([False, True, False]):
        with store.commit(replace) as commit:
            commit.write("numbers", spark.range(number, number + 1))
    with pytest.raises(InterruptedError), store.commit(replace=True) as commit:
        commit.write("numbers", spark.range(100))
        raise InterruptedError
    assert collect_sorted_tuples(Store(spark, output).read("numbers")) == [(1,), (2,)]


def test_commits_are_ordered_numerically(spark, output):
    store = Store(spark, output)
    commit_numbers = [3, 499, 500, 70_000]
    for number in commit_numbers:
        with store.commit(replace=number == 499, number=number):
            pass
    assert ([commit.number for commit in store.commits()], store.next_number()) == (
        commit_numbers[1:],
        70_001,
    )


def test_concurrent_write_rejects_later_commit(spark, output):
    with pytest.raises(ConcurrentWriteError), Store(spark, output).commit():
        with Store(spark, output).commit() as successful_commit:
            pass
    assert Store(spark, output).commits() == [successful_commit]


def test_keyed_table_keeps_latest_rows_after_compaction(spark, output):
    table = KeyedTable(Store(spark, output), ("key",), max_commits=2)
    for batch in ([("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", None)]):
        table.upsert(spark.createDataFrame(batch, "key string, value int"))
    assert collect_sorted_tuples(table.read()) == [("a", 2), ("b", None), ("c", 3)]
    assert len(table.store.commits()) == 2


def test_compaction_bounds_commit_count_and_write_amplification(spark, output):
    store, rewritten_steps = Store(spark, output), []

    def merge_commits(commits, target_commit):
        target_commit.write_note(
            "steps",
            steps := [step for commit in commits for step in commit.read_note("steps")],
        )
        rewritten_steps.extend(steps)

    for step in range(100):
        with store.commit(number=7 * step) as commit:
            commit.write_note("steps", [step])
        store.fold(merge_commits, max_commits=8)
    assert [
        step for commit in store.commits() for step in commit.read_note("steps")
    ] == list(range(100))
    assert len(store.commits()) <= 8 and len(rewritten_steps) < 300


def test_read_table_does_not_modify_session_config(spark, sample_dir):
    session = spark.newSession()
    read_table(session, sample_dir, "workbooks")
    assert not any(session.conf.get(key, None) for key in TUNING_DEFAULTS)


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:/shared"})
        )
        == "hdfs:/shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session(master, {}))


def test_tuning_defaults_preserve_user_overrides(spark):
    session = spark.newSession()
    overridden_key, *other_keys = TUNING_DEFAULTS
    session.conf.set(overridden_key, "9000")
    assert [
        apply_tuning_defaults(session).conf.get(key) for key in TUNING_DEFAULTS
    ] == ["9000", *map(TUNING_DEFAULTS.get, other_keys)]


def test_task_count_scales_with_row_count(spark):
    assert [
        task_count(spark, row_count, 100) for row_count in (0, 250, 10**6, 4 * 10**9)
    ] == [1, 3, 5, 1000]
