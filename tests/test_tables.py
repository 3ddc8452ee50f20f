"""Tests for table storage and the workspace, including recovery from interrupted writes."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from swipelake.sources.tables import Table, date_range
from swipelake.workspace import Workspace, get_shared_dir
from tests.comparing import collect_rows
from tests.samples import list_data_files, make_df

SCHEMA = "id int, day date"
FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))


class SimulatedCrash(Exception):
    """Raised to simulate a Spark application crash."""


@pytest.fixture
def table(spark, tmp_path):
    df = make_df(spark, SCHEMA, [(1, FIRST), (2, FIRST), (3, SECOND), (4, THIRD)])
    partitioned_table = Table(spark, str(tmp_path / "table"), df.schema, "day")
    assert partitioned_table.overwrite(df) == 4
    return partitioned_table


def ids(table):
    return sorted(row[0] for row in collect_rows(table.read()))


def test_overwrite_drops_stale_partitions_even_in_dynamic_mode(
    spark, table, configured
):
    with configured({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.overwrite(make_df(spark, SCHEMA, [(9, SECOND)]))
    assert table.partitions() == ["2024-03-02"]
    assert table.overwrite(make_df(spark, SCHEMA, [])) == 0
    assert ids(table) == []


def test_writes_one_file_per_date_regardless_of_input_partitioning(spark, table):
    table.overwrite(
        make_df(spark, SCHEMA, [(n, FIRST) for n in range(50)]).repartition(8)
    )
    assert len(list_data_files(table.path)) == 1


def test_overwrite_partitions_preserves_other_partitions(spark, table):
    untouched_files = list_data_files(f"{table.path}/day={THIRD}")
    table.overwrite_partitions(
        make_df(spark, SCHEMA, [(9, FIRST)]), date_range(FIRST, SECOND)
    )
    assert ids(table) == [4, 9]
    assert untouched_files <= list_data_files(table.path)


def test_read_partitions_scans_only_requested_partitions(table):
    df = table.read_partitions(date_range(SECOND, date(2024, 4, 1)))
    scanned_partitions = {Path(name).parent.name for name in df.inputFiles()}
    assert scanned_partitions == {f"day={SECOND}", f"day={THIRD}"}
    assert collect_rows(table.read_partitions(["2030-01-01"])) == []


def test_missing_table_and_reversed_date_range_raise_errors(spark, table):
    with pytest.raises(FileNotFoundError):
        Table(spark, f"{table.path}-typo", table.schema, "day").read_partitions(
            ["2024-03-01"]
        )
    with pytest.raises(ValueError):
        date_range(SECOND, FIRST)


def test_delete_can_empty_partition_and_cleans_up_staging(spark, table):
    table.delete(make_df(spark, "id int", [(1,), (3,), (99,)]))
    assert ids(table) == [2, 4]
    assert table.leftover_copies() == []


def test_recover_completes_rewrite_interrupted_during_publish(
    spark, table, monkeypatch
):
    def drop_partition_and_crash(self, *args):
        shutil.rmtree(f"{self.path}/day={FIRST}")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_publish", drop_partition_and_crash)
        table.delete(make_df(spark, "id int", [(1,), (3,)]))
    assert ids(table) == [3, 4]

    table.append(make_df(spark, SCHEMA, [(5, FIRST)]))
    table.recover()
    assert ids(table) == [2, 4, 5]


def test_rewrite_failure_during_staging_leaves_table_unchanged(table):
    files_before = list_data_files(table.path)
    with pytest.raises(Exception, match="broken"):
        table.rewrite(table.read().withColumn("id", raise_error("broken").cast("int")))
    table.recover()
    assert list_data_files(table.path) == files_before
    assert table.leftover_copies() == []


def test_maintenance_preserves_columns_outside_declared_schema(spark, table):
    extended_df = make_df(spark, f"{SCHEMA}, note string", [(5, FIRST, "keep me")])
    Table(spark, table.path, extended_df.schema, "day").append(extended_df)
    maintenance_table = Table(spark, table.path, table.schema).open_for_maintenance()
    maintenance_table.delete(make_df(spark, "id int", [(1,)]))
    assert (5, FIRST, "keep me") in collect_rows(maintenance_table.read())
    assert maintenance_table.partition_by == "day"


def test_workspace_uses_shared_dir_and_cleans_up_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(shared_dir.iterdir())
    with Workspace(spark, "test") as workspace:
        stored_df, count = workspace.store_and_count(spark.range(5))
        assert count == 5
        assert all(str(shared_dir) in name for name in stored_df.inputFiles())
    assert set(shared_dir.iterdir()) == entries_before


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
