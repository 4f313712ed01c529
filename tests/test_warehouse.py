"""Tests for atomic multi-table updates and safe ledger merges."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from farelake.session import new_scratch_path, get_scratch_root
from farelake.store.folder import Folder
from farelake.store.warehouse import ConcurrentUpdateError, Table, Warehouse
from tests.builders import at, make_df
from tests.comparing import assert_same_rows, get_physical_plan

COUNTS = Table("counts", "month string, n bigint")
NOTES = Table("notes", "note string", monthly=False)


def write_counts(warehouse, rows, months=()):
    with warehouse.update() as update:
        update.replace_months(
            COUNTS, make_df(warehouse.spark, rows, COUNTS.columns), months
        )


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    assert warehouse.read(COUNTS).dtypes == [("month", "string"), ("n", "bigint")]
    assert warehouse.read(COUNTS).count() == 0


def test_replace_months_overwrites_or_clears_only_target_partitions(warehouse):
    write_counts(warehouse, [("2024-09", 1), ("2024-10", 2), ("2024-11", 3)])
    write_counts(warehouse, [("2024-10", 20)], months=["2024-10", "2024-11"])
    assert_same_rows(warehouse.read(COUNTS), [("2024-09", 1), ("2024-10", 20)])
    assert warehouse.snapshot().months(COUNTS) == ["2024-09", "2024-10"]


def test_month_filter_prunes_partitions(warehouse):
    write_counts(warehouse, [("2024-09", 1), ("2024-10", 2)])
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
        warehouse.read(COUNTS).filter("month = '2024-10'")
    )


def test_reader_snapshot_is_isolated_from_later_overwrite(warehouse):
    write_counts(warehouse, [("2024-09", 1)])
    snapshot_df = warehouse.read(COUNTS)
    write_counts(warehouse, [("2024-09", 2)])
    assert_same_rows(snapshot_df, [("2024-09", 1)])


def test_failed_update_is_not_committed(spark, warehouse):
    write_counts(warehouse, [("2024-09", 1)])
    with pytest.raises(KeyError), warehouse.update() as update:
        update.replace_months(COUNTS, make_df(spark, [("2024-09", 2)], COUNTS.columns))
        assert_same_rows(update.read(COUNTS), [("2024-09", 2)])
        raise KeyError
    assert_same_rows(Warehouse(spark, warehouse.root).read(COUNTS), [("2024-09", 1)])


def test_rejects_stale_update_after_concurrent_commit(spark, warehouse):
    with pytest.raises(ConcurrentUpdateError), warehouse.update() as stale_update:
        stale_update.replace_months(
            COUNTS, make_df(spark, [("2024-09", 1)], COUNTS.columns)
        )
        write_counts(warehouse, [("2024-10", 2)])
    assert_same_rows(warehouse.read(COUNTS), [("2024-10", 2)])


def test_unused_folders_contain_exactly_the_unreferenced_files(spark, warehouse):
    write_counts(warehouse, [("2024-09", 1), ("2024-10", 2)])
    for version in (3, 4):
        write_counts(warehouse, [("2024-10", version)])
        warehouse.store(NOTES, make_df(spark, [(f"version {version}",)], NOTES.columns))
    unused_folders = warehouse.unused_folders()
    all_files = {str(path) for path in Path(warehouse.root).rglob("*.parquet")}
    active_files = {
        uri.removeprefix("file://")
        for table in (COUNTS, NOTES)
        for uri in warehouse.read(table).inputFiles()
    }
    assert len(unused_folders) == 3
    assert {
        path for path in all_files if not path.startswith(tuple(unused_folders))
    } == active_files


def test_old_commits_excludes_latest_commit(warehouse):
    for version in range(3):
        write_counts(warehouse, [("2024-09", version)])
    assert [int(Path(commit_path).stem) for commit_path in warehouse.old_commits()] == [
        1,
        2,
    ]


def test_repeated_appends_compact_partition_without_data_loss(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("farelake.store.warehouse.MAX_LOADS_PER_MONTH", 2)
    rows = [("2024-09", index) for index in range(4)]
    for row in rows:
        with warehouse.update() as update:
            update.append(COUNTS, make_df(spark, [row], COUNTS.columns))
    assert len(warehouse.snapshot().folders()) == 2
    assert_same_rows(warehouse.read(COUNTS), rows)


def make_stub_session(master, **conf):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "run").startswith(
        "hdfs:///shared/farelake/run-"
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_stub_session("yarn"))


def test_reader_finds_new_commits_without_full_listing(spark, warehouse, monkeypatch):
    def commit():
        with warehouse.update():
            pass

    commit()
    reader = Warehouse(spark, warehouse.root)
    assert reader.snapshot().commit_no == 1
    monkeypatch.delattr(Folder, "last_match")
    commit()
    commit()
    assert reader.snapshot().commit_no == 3


def test_read_prunes_subpartitions_and_ignores_months_written_without_them(
    spark, warehouse
):
    base_table = Table("kinds", "month string, kind string, n bigint")
    subpartitioned_table = replace(base_table, split_by="kind")
    with warehouse.update() as update:
        update.replace_months(
            base_table, make_df(spark, [("2024-08", "a", 1)], base_table.columns)
        )
        df = make_df(
            spark,
            [("2024-09", "a", 2), ("2024-09", "b", 3)],
            subpartitioned_table.columns,
        )
        update.replace_months(subpartitioned_table, df, ["2024-09", "2024-10"])
    snapshot = warehouse.snapshot()
    assert_same_rows(
        snapshot.read(subpartitioned_table, splits=["a"]), [("2024-09", "a", 2)]
    )
    assert [
        snapshot.was_written(subpartitioned_table, f"2024-{month:02d}")
        for month in range(8, 12)
    ] == [False, True, True, False]
    assert warehouse.unused_folders() == []
