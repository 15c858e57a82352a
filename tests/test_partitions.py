"""Tests that only affected partitions are rewritten and that interrupted writes lose no rows."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from learnlake.operators.frames import create_literal_df
from learnlake.runtime.folders import Folder
from learnlake.sources.warehouse import Warehouse
from learnlake.tables import Table
from tests.support.frames import collect_sorted_tuples
from tests.support.records import time_at

MARKS_TABLE = Table(
    "silver",
    "marks",
    key=("name",),
    partitioned_by="time",
    run_stamps=("run",),
    schema="name string, time timestamp, score double, run int",
)
JANUARY = time_at(days=-50)
MARCH = time_at()
MAY = time_at(days=70)
STORED_ROWS = [
    ("ada", JANUARY, 0.3, 1),
    ("ben", MARCH, 0.5, 1),
    ("cai", MARCH, None, 1),
    ("dee", None, 1.0, 1),
]
ADA, BEN, CAI, DEE = STORED_ROWS


def make_marks_df(warehouse, *rows):
    return create_literal_df(warehouse.spark, rows, MARKS_TABLE.schema)


def list_data_files(warehouse) -> set[str]:
    return set(warehouse.read(MARKS_TABLE).inputFiles())


def get_partition_names(paths) -> set[str]:
    return {Path(path).parent.name.partition("=")[2] for path in paths}


def assert_table_rows(warehouse, new_warehouse, *expected_rows):
    """Assert that the writer, Spark SQL and a warehouse with no catalog entry for the table all read the expected rows."""
    catalog_df = warehouse.spark.table(warehouse.name(MARKS_TABLE)).select(
        *MARKS_TABLE.columns
    )
    for actual_df in (
        warehouse.read(MARKS_TABLE),
        catalog_df,
        new_warehouse(warehouse.root.path).read(MARKS_TABLE),
    ):
        assert collect_sorted_tuples(actual_df) == list(expected_rows)


@pytest.fixture
def loaded(warehouse):
    warehouse.replace(MARKS_TABLE, make_marks_df(warehouse, *STORED_ROWS))
    return warehouse


def test_insert_adds_one_file_and_skips_keys_existing_in_other_partitions(
    loaded, new_warehouse
):
    files_before = list_data_files(loaded)
    loaded.insert_new(
        MARKS_TABLE, make_marks_df(loaded, ("ada", MAY, 0.9, 2), ("eve", MARCH, 0.9, 2))
    )
    assert (
        files_before < list_data_files(loaded)
        and len(list_data_files(loaded)) == len(files_before) + 1
    )
    assert_table_rows(loaded, new_warehouse, *STORED_ROWS, ("eve", MARCH, 0.9, 2))


def test_upsert_rewrites_old_and_new_partitions_of_moved_row(loaded, new_warehouse):
    files_before = list_data_files(loaded)
    loaded.upsert(MARKS_TABLE, make_marks_df(loaded, ("ada", MAY, 0.9, 2)))
    assert get_partition_names(files_before ^ list_data_files(loaded)) == {
        "2025-01",
        "2025-05",
    }
    assert_table_rows(loaded, new_warehouse, ("ada", MAY, 0.9, 2), BEN, CAI, DEE)


def test_delete_rewrites_only_affected_partition(loaded, new_warehouse):
    files_before = list_data_files(loaded)
    loaded.delete(MARKS_TABLE, col("score") == 0.5)
    assert get_partition_names(files_before ^ list_data_files(loaded)) == {"2025-03"}
    assert_table_rows(loaded, new_warehouse, ADA, CAI, DEE)


def test_refresh_rewrites_only_changed_partitions(loaded, new_warehouse):
    files_before = list_data_files(loaded)
    assert (
        loaded.refresh(
            MARKS_TABLE,
            make_marks_df(loaded, ("ada", JANUARY, 0.1 + 0.2, 2), BEN, CAI, DEE),
        )
        == {}
    )
    assert list_data_files(loaded) == files_before
    source_rows = [ADA, ("cai", MARCH, 0.0, 2), DEE, ("eve", MAY, 0.9, 2)]
    assert loaded.refresh(MARKS_TABLE, make_marks_df(loaded, *source_rows)) == {
        "inserted": 1,
        "updated": 1,
        "deleted": 1,
    }
    assert get_partition_names(files_before ^ list_data_files(loaded)) == {
        "2025-03",
        "2025-05",
    }
    assert_table_rows(loaded, new_warehouse, *source_rows)


def test_upsert_finds_rows_after_switching_to_daily_partitions(
    spark, loaded, new_warehouse
):
    daily_warehouse = Warehouse(
        spark, loaded.root.path, loaded.namespace_prefix, period="day"
    )
    daily_warehouse.upsert(
        MARKS_TABLE, make_marks_df(daily_warehouse, ("ben", MARCH, 0.7, 2))
    )
    assert get_partition_names(list_data_files(daily_warehouse)) == {
        "2025-01",
        "2025-03",
        "2025-03-03",
        "none",
    }
    assert_table_rows(
        daily_warehouse, new_warehouse, ADA, ("ben", MARCH, 0.7, 2), CAI, DEE
    )


def test_linked_data_is_copied_only_when_modified(warehouse, new_warehouse, tmp_path):
    external_dir = tmp_path / "outside"
    make_marks_df(warehouse, ADA, BEN).coalesce(1).write.parquet(str(external_dir))
    warehouse.link(MARKS_TABLE, str(external_dir))
    warehouse.insert_new(MARKS_TABLE, make_marks_df(warehouse, ADA, CAI))
    assert (
        len(list(Path(warehouse.root.path.removeprefix("file:")).rglob("*.parquet")))
        == 1
    )
    assert_table_rows(warehouse, new_warehouse, ADA, BEN, CAI)
    warehouse.delete(MARKS_TABLE, col("name") == "ada")
    assert_table_rows(warehouse, new_warehouse, BEN, CAI)


def test_linking_single_file_ignores_other_files_in_directory(
    warehouse, new_warehouse, tmp_path
):
    make_marks_df(warehouse, ADA).coalesce(1).write.parquet(
        str(tmp_path), mode="append"
    )
    warehouse.link(MARKS_TABLE, str(next(tmp_path.glob("*.parquet"))))
    make_marks_df(warehouse, BEN).write.parquet(str(tmp_path), mode="append")
    warehouse.insert_new(MARKS_TABLE, make_marks_df(warehouse, ADA, CAI))
    assert collect_sorted_tuples(
        new_warehouse(warehouse.root.path).read(MARKS_TABLE)
    ) == [ADA, CAI]


@pytest.mark.parametrize(
    "step",
    [(Folder, "mark_complete"), (Warehouse, "_publish")],
    ids=["unmarked", "unpublished"],
)
def test_interrupted_refresh_does_not_lose_or_duplicate_rows(
    spark, loaded, new_warehouse, step
):
    def simulate_failure(*_):
        raise OSError("stopped")

    moved_row = ("ada", MARCH, 0.9, 2)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(*step, simulate_failure)
        loaded.refresh(MARKS_TABLE, make_marks_df(loaded, moved_row, *STORED_ROWS[1:]))
    assert collect_sorted_tuples(new_warehouse(loaded.root.path).read(MARKS_TABLE)) in (
        STORED_ROWS,
        [moved_row, *STORED_ROWS[1:]],
    )
    loaded.refresh(MARKS_TABLE, make_marks_df(loaded, moved_row, *STORED_ROWS[1:]))
    assert_table_rows(loaded, new_warehouse, moved_row, *STORED_ROWS[1:])
