"""Tests for atomic multi-table publishing and the shared scratch directory."""

import pytest
from pyspark.errors import PySparkException

from comptoir.sources import scratch, storage
from comptoir.sources.tables import open_tables
from comptoir.sources.warehouse import MissingTableError, Warehouse
from tests.compare import collect_column


def get_row_counts(warehouse) -> dict[str, int]:
    return {name: df.count() for name, df in warehouse.items()}


def test_publish_replaces_appends_and_truncates_atomically(spark, tmp_path):
    writer = Warehouse(spark, str(tmp_path))
    writer.publish(
        replace=dict.fromkeys("abcd", spark.range(2)), notes={"x": 1, "y": 1}
    )
    reader = open_tables(spark, str(tmp_path))
    writer.publish(
        replace={"a": writer["a"].limit(1)},
        append={"b": spark.range(3)},
        reset={"c": writer["c"].schema},
        notes={"y": 2},
    )
    latest = Warehouse(spark, str(tmp_path))
    assert get_row_counts(latest) == {"a": 1, "b": 5, "c": 0, "d": 2}
    assert latest.notes == {"x": 1, "y": 2}
    assert (
        get_row_counts(reader)
        == get_row_counts(latest.at(1))
        == dict.fromkeys("abcd", 2)
    )


def test_one_failed_write_publishes_nothing(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish(replace={"a": spark.range(1)})
    failing_df = spark.range(3).selectExpr(
        "if(id = 2, raise_error('disk lost'), id) AS id"
    )
    with pytest.raises(PySparkException, match="disk lost"):
        warehouse.publish(
            replace={"a": spark.range(9), "b": failing_df}, notes={"done": True}
        )
    for snapshot in (warehouse, Warehouse(spark, str(tmp_path))):
        assert get_row_counts(snapshot) == {"a": 1} and snapshot.notes == {}


def test_draft_is_invisible_until_published_and_is_not_rewritten(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    draft = warehouse.draft("a", spark.range(4))
    assert draft.rows.count() == 4 and "a" not in Warehouse(spark, str(tmp_path))
    warehouse.publish(replace={"a": draft})
    assert sorted(warehouse["a"].inputFiles()) == sorted(draft.rows.inputFiles())


def test_stale_writer_cannot_overwrite_newer_release(spark, tmp_path):
    writer = Warehouse(spark, str(tmp_path))
    stale_writer = Warehouse(spark, str(tmp_path))
    writer.publish(replace={"a": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.publish(replace={"a": spark.range(2)})
    assert get_row_counts(Warehouse(spark, str(tmp_path))) == {"a": 1}


def test_append_copies_base_table_and_validates_schema(spark, tmp_path):
    base_tables = {"a": spark.range(2)}
    warehouse = Warehouse(spark, str(tmp_path), base_tables)
    warehouse.publish(append={"a": spark.range(5, 6)})
    assert sorted(collect_column(Warehouse(spark, str(tmp_path))["a"], "id")) == [
        0,
        1,
        5,
    ]
    with pytest.raises(ValueError, match="id:string"):
        warehouse.publish(append={"a": spark.range(1).selectExpr("string(id) AS id")})


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="'purchases' is missing from"):
        open_tables(spark, str(tmp_path))["purchases"]


def test_stage_writes_to_configured_checkpoint_dir(spark):
    files = scratch.stage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scope_deletes_only_its_own_staged_files(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.scope(spark):
        (scoped_file,) = scratch.stage(spark.range(1).coalesce(1)).inputFiles()
        assert storage.exists(spark, scoped_file)
    assert not storage.exists(spark, scoped_file) and outer_df.count() == 3


def test_cluster_never_falls_back_to_local_dir(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(type(session.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
