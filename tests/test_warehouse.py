"""Test that warehouse tables update atomically and access only the files they need."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.rows import collect_by_key
from unspent.sources import warehouse as storage
from unspent.sources.scratch import materialize, self_contained_step, get_scratch_root

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))


@pytest.fixture
def rows(spark):
    def make_df(month_by_key):
        values = ", ".join(
            f"({key}, try_cast('{month}' AS date))"
            for key, month in month_by_key.items()
        )
        return spark.sql(f"SELECT * FROM VALUES {values} AS rows(key, month)")

    return make_df


def test_failed_or_unpublished_write_leaves_table_unchanged(warehouse, rows):
    table = warehouse.table("layer", "things")
    table.replace(rows({1: JANUARY}), {"step": 1})
    with pytest.raises(Exception, match="lost"):
        table.replace(
            warehouse.spark.range(2).where("IF(id = 0, true, raise_error('lost'))")
        )
    table.draft(rows({2: FEBRUARY}), {"step": 2})

    reopened = warehouse.table("layer", "things")
    assert collect_by_key(reopened.read(), "key", "month") == {1: JANUARY}
    assert reopened.progress() == {"step": 1}
    assert len(reopened.unused_folders()) == 2


def test_reader_keeps_snapshot_and_conflicting_write_is_rejected(warehouse, rows):
    table = warehouse.table("layer", "things")
    concurrent_writer = warehouse.table("layer", "things")
    table.replace(rows({1: JANUARY}))
    snapshot_df = table.read()
    stale_draft = concurrent_writer.draft(rows({3: MARCH}))
    table.replace(rows({2: FEBRUARY}))
    with pytest.raises(FileExistsError):
        concurrent_writer.publish(stale_draft)
    assert collect_by_key(snapshot_df, "key", "month") == {1: JANUARY}
    assert collect_by_key(concurrent_writer.read(), "key", "month") == {2: FEBRUARY}


@pytest.mark.parametrize("partition_by", ["month", None])
def test_upsert_updates_deletes_and_inserts_rows(warehouse, rows, partition_by):
    table = warehouse.table("layer", "things", partition_by)
    table.replace(rows({1: JANUARY, 2: FEBRUARY, 3: None, 4: None}))
    january_files = {name for name in table.read().inputFiles() if "2026-01-01" in name}
    table.upsert(
        rows({2: MARCH, 5: JANUARY}), rows(dict.fromkeys([2, 3, 5])).select("key")
    )
    assert collect_by_key(table.read(), "key", "month") == {
        1: JANUARY,
        2: MARCH,
        4: None,
        5: JANUARY,
    }
    assert january_files <= set(table.read().inputFiles())


def test_empty_table_keeps_schema_and_missing_table_raises(warehouse, rows):
    table = warehouse.table("layer", "things", "month")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows({1: JANUARY}))
    table.replace_partitions(rows({1: JANUARY}).limit(0), [JANUARY])
    assert (table.read().columns, table.read().count()) == (["key", "month"], 0)


def test_compaction_preserves_rows_and_progress_and_leaves_old_folders_unused(
    warehouse, rows
):
    table = warehouse.table("layer", "things", "month")
    for key in range(3):
        table.append(rows({key: JANUARY}), {"step": key})
    warehouse.table("layer", "things").compact()
    assert collect_by_key(table.read(), "key", "month") == dict.fromkeys(
        range(3), JANUARY
    )
    assert (len(table.read().inputFiles()), table.progress()) == (1, {"step": 2})
    assert len(table.unused_folders()) == 3


@pytest.mark.parametrize("partition_by", ["month", None])
def test_auto_compaction_limits_folder_count(
    warehouse, rows, monkeypatch, partition_by
):
    monkeypatch.setattr(storage, "MERGE_EVERY", 4)
    table = warehouse.table("layer", "things", partition_by)
    for key in range(16):
        table.append(rows({key: JANUARY}))
        assert len(table.latest().folders) <= 7
    assert len(table.latest().folders) == 2
    assert collect_by_key(table.read(), "key", "month") == dict.fromkeys(
        range(16), JANUARY
    )


def test_auto_compaction_rewrites_only_appended_partitions(warehouse, rows):
    table = warehouse.table("layer", "things", "month")
    expected = {0: JANUARY, 1: FEBRUARY, -1: None}
    table.replace(rows(expected))
    for key in range(2, storage.MERGE_EVERY + 1):
        previous_folders = set(table.latest().folders)
        expected[key] = FEBRUARY if key % 2 else None
        table.append(rows({key: expected[key]}), {"step": key})
    unchanged_folders = previous_folders & set(table.latest().folders)
    assert [name.partition("/")[2] for name in unchanged_folders] == [
        f"month={JANUARY}"
    ]
    assert collect_by_key(table.read(), "key", "month") == expected
    assert (table.read().count(), table.progress()) == (
        len(expected),
        {"step": storage.MERGE_EVERY},
    )


@pytest.mark.parametrize("partition_by", ["event_date", "event_month"])
def test_read_partitions_uses_partition_pruning(
    warehouse, rows, unreadable, capsys, partition_by
):
    table = warehouse.table("layer", "things", partition_by)
    table.replace(rows({3: None}).toDF("key", "event_date"))
    assert [table.read_partitions([value]).count() for value in (JANUARY, None)] == [
        0,
        1,
    ]
    table.append(rows({1: JANUARY, 2: FEBRUARY}).toDF("key", "event_date"))
    with unreadable(FEBRUARY):
        pruned_df = table.read_partitions([JANUARY, MARCH, None])
        assert sorted(map(tuple, pruned_df.collect())) == [(1, JANUARY), (3, None)]
        assert table.read_partitions([]).collect() == []
    pruned_df.explain("formatted")
    assert (
        partition_by
        in capsys.readouterr().out.partition("PartitionFilters:")[2].split("\n")[0]
    )


def test_registered_view_refreshes_on_publish_from_any_writer(spark, warehouse, rows):
    view = "test_views.things"
    warehouse.table("layer", "things", "month").register(view)
    table = warehouse.table("layer", "things", "month")
    table.replace(rows({1: None}))
    assert collect_by_key(spark.table(view), "key", "month") == {1: None}
    table.append(rows({2: FEBRUARY, 3: MARCH}))
    table.replace_partitions(rows({4: MARCH}), [MARCH])
    assert collect_by_key(spark.table(view), "key", "month") == {
        1: None,
        2: FEBRUARY,
        4: MARCH,
    }
    table.replace(rows({1: None}).limit(0))
    assert spark.table(view).collect() == []


def test_step_deletes_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with self_contained_step():
        inner_files = materialize(spark.range(3)).inputFiles()
    assert not any(Path(name.removeprefix("file://")).exists() for name in inner_files)
    assert outer_df.count() == 3


def test_materialize_writes_under_scratch_root(spark):
    scratch_root = Path(get_scratch_root(spark).removeprefix("file:"))
    assert all(
        str(scratch_root) in name for name in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_dir_is_required_unless_session_is_local():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
    context.master = "local[2]"
    assert get_scratch_root(session) == get_scratch_root(session) == checkpoint_dirs[1]
