import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from learnlake.jobs.provision import provision
from learnlake.operators.frames import create_literal_df
from learnlake.plans.sandbox import drop_namespaces, create_sandbox
from learnlake.sources.warehouse import Warehouse
from learnlake.tables import CORE_TABLES, Table, bronze
from tests.support.frames import make_df, collect_sorted_tuples
from tests.support.records import make_profile, write_tables

SCORES_TABLE = Table("silver", "scores", ("name",), "name string, score int")


@pytest.fixture
def scores(spark):
    return lambda **scores_by_name: create_literal_df(
        spark, scores_by_name.items(), SCORES_TABLE.schema
    )


def local(folder: str) -> Path:
    return Path(folder.removeprefix("file:"))


def test_changes_are_visible_to_sql(spark, warehouse, scores):
    warehouse.append(SCORES_TABLE, scores(a=1, b=1))
    warehouse.insert_new(SCORES_TABLE, scores(b=2, c=2))
    warehouse.upsert(SCORES_TABLE, scores(c=3, d=3))
    warehouse.update(SCORES_TABLE, scores(d=4, e=4), ["score"])
    warehouse.delete(SCORES_TABLE, col("name") == "a")
    warehouse.append(SCORES_TABLE, scores(b=5))
    result_df = spark.sql(f"SELECT name, score FROM {warehouse.name(SCORES_TABLE)}")
    assert collect_sorted_tuples(result_df) == [("b", 1), ("b", 5), ("c", 3), ("d", 4)]


def test_failed_write_preserves_existing_data(warehouse, new_warehouse, scores):
    warehouse.replace(SCORES_TABLE, scores(a=1))
    failing_df = warehouse.read(SCORES_TABLE).withColumn(
        "score", expr("if(score = 1, raise_error('stopped'), score)")
    )
    with pytest.raises(PySparkException, match="stopped"):
        warehouse.upsert(SCORES_TABLE, failing_df)
    assert collect_sorted_tuples(warehouse.read(SCORES_TABLE)) == [("a", 1)]
    assert collect_sorted_tuples(
        new_warehouse(warehouse.root.path).read(SCORES_TABLE)
    ) == [("a", 1)]

    warehouse.upsert(SCORES_TABLE, scores(b=2))
    assert collect_sorted_tuples(warehouse.read(SCORES_TABLE)) == [("a", 1), ("b", 2)]


def test_staged_files_from_interrupted_append_are_not_committed(warehouse, scores):
    warehouse.append(SCORES_TABLE, scores(a=1))
    table_dir = local(warehouse.partitions(SCORES_TABLE).root.path)
    staging_dir = table_dir / "_temporary" / "0" / "task_202501010000_0001_m_000000"
    staging_dir.mkdir(parents=True)
    shutil.copy(
        next(table_dir.rglob("*.parquet")), staging_dir / "part-left-behind.parquet"
    )

    warehouse.insert_new(SCORES_TABLE, scores(b=2))
    assert collect_sorted_tuples(warehouse.read(SCORES_TABLE)) == [("a", 1), ("b", 2)]


def test_replace_keeps_previous_snapshot_readable(warehouse, scores):
    warehouse.replace(SCORES_TABLE, scores(a=1))
    previous_df = warehouse.read(SCORES_TABLE)
    warehouse.replace(SCORES_TABLE, scores(b=2))
    assert collect_sorted_tuples(previous_df) == [("a", 1)]
    assert list(map(local, warehouse.superseded_folders(SCORES_TABLE))) == [
        local(previous_df.inputFiles()[0]).parent
    ]


def test_delete_without_matches_skips_rewrite(warehouse, scores):
    warehouse.append(SCORES_TABLE, scores(a=1))
    warehouse.delete(SCORES_TABLE, col("score") > 1)
    assert warehouse.superseded_folders(SCORES_TABLE) == []


def test_linked_external_data_is_not_modified(spark, warehouse, scores, tmp_path):
    external_path = str(tmp_path / "outside")
    scores(a=1).write.parquet(external_path)
    warehouse.link(SCORES_TABLE, external_path)
    warehouse.insert_new(SCORES_TABLE, scores(a=2, b=2))
    assert collect_sorted_tuples(warehouse.read(SCORES_TABLE)) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(spark.read.parquet(external_path)) == [("a", 1)]


def test_link_rejects_missing_path(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.link(SCORES_TABLE, str(tmp_path / "misspelt"))


def test_only_missing_columns_are_added(warehouse, new_warehouse, scores):
    warehouse.replace(SCORES_TABLE.without("score"), scores(a=1))
    reopened = new_warehouse(warehouse.root.path)
    assert reopened.missing_columns(SCORES_TABLE) == ["score"]
    reopened.add_missing_columns(SCORES_TABLE)
    reopened.add_missing_columns(SCORES_TABLE)
    assert collect_sorted_tuples(reopened.read(SCORES_TABLE)) == [("a", None)]


def test_recreated_table_is_empty_and_has_declared_columns(
    warehouse, new_warehouse, scores
):
    warehouse.replace(SCORES_TABLE.without("score"), scores(a=1))
    warehouse.recreate(SCORES_TABLE)
    for reader in (warehouse, new_warehouse(warehouse.root.path)):
        assert (
            reader.read(SCORES_TABLE).columns,
            reader.read(SCORES_TABLE).count(),
        ) == (SCORES_TABLE.columns, 0)
    assert list(
        local(warehouse.superseded_folders(SCORES_TABLE)[-1]).rglob("*.parquet")
    )


def test_warehouse_path_supports_special_characters(new_warehouse, scores, tmp_path):
    warehouse = new_warehouse(tmp_path / "teacher's données 100%")
    warehouse.replace(SCORES_TABLE, scores(a=1))
    warehouse.append(SCORES_TABLE, scores(b=1))
    warehouse.upsert(SCORES_TABLE, scores(b=2))
    assert collect_sorted_tuples(warehouse.read(SCORES_TABLE)) == [("a", 1), ("b", 2)]
    assert len(warehouse.superseded_folders(SCORES_TABLE)) == 1


def test_namespace_used_by_another_warehouse_is_rejected(spark, warehouse, tmp_path):
    warehouse.create(SCORES_TABLE)
    with pytest.raises(ValueError, match="in use"):
        Warehouse(spark, tmp_path, warehouse.namespace_prefix).read(SCORES_TABLE)


def test_drop_namespaces_removes_only_sandbox_catalog_entries(
    spark, warehouse, tmp_path
):
    sandbox = create_sandbox(spark, write_tables(tmp_path, {}), bronze.TABLES)
    warehouse.create(SCORES_TABLE)
    drop_namespaces(sandbox)
    assert not spark.catalog.databaseExists(f"{sandbox.namespace_prefix}bronze")
    assert spark.catalog.tableExists(warehouse.name(SCORES_TABLE))
    assert len(list(tmp_path.glob("*.parquet"))) == 5


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="silver.scores"):
        warehouse.read(SCORES_TABLE)


def test_reprovisioning_preserves_existing_rows(spark, warehouse):
    provision(warehouse)
    warehouse.append(
        bronze.LEARNER_PROFILES,
        make_df(spark, bronze.LEARNER_PROFILES, [make_profile("ada")] * 2 + [{}]),
    )
    expected = [
        (table.layer, table.name, 3 if table == bronze.LEARNER_PROFILES else 0)
        for table in CORE_TABLES
    ]
    assert collect_sorted_tuples(provision(warehouse)) == sorted(expected)
    assert len(expected) == 39
    assert all(
        dict(warehouse.read(table).dtypes) == table.types for table in CORE_TABLES
    )
