"""Tests for scratch storage and atomic, idempotent writes."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from clickrank import storage
from clickrank.sinks.tables import AppendTable, TotalsTable, VersionedTable
from tests.support import rows

SCHEMA = {"id": "bigint"}


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialized_files_use_shared_folder_and_are_deleted_on_exit(spark):
    shared_folder = Path(urlparse(storage.get_shared_folder(spark)).path)
    with storage.materialized(spark.range(3)) as materialized_df:
        files = get_input_files(materialized_df)
        assert files and all(
            file.is_relative_to(shared_folder) and file.exists() for file in files
        )
    assert shared_folder.exists() and not any(file.exists() for file in files)


def test_cluster_requires_configured_shared_folder():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(session)


def test_folder_refuses_to_delete_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(KeyError):
        storage.Folder(spark, str(tmp_path)).discard("theirs")
    assert (tmp_path / "theirs").exists()


def test_load_or_initialize_keeps_first_stored_value(spark, tmp_path):
    values = [
        storage.load_or_initialize(spark, str(tmp_path), lambda: [value])
        for value in (2**62 + 1, 2)
    ]
    assert values == [[2**62 + 1]] * 2


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(PySparkException):
        table.append(
            spark.range(9).filter(assert_true(col("id") < 8).isNull()), "first"
        )
    assert rows(table.read()) == []
    for token in ("first", "first", "second"):
        table.append(spark.range(1), token)
    assert rows(table.read()) == [(0,), (0,)]


def test_versioned_table_updates_idempotently_and_prunes_only_its_own_versions(
    spark, tmp_path
):
    VersionedTable(spark, str(tmp_path), SCHEMA).update(
        lambda _: spark.range(1), "earlier"
    )
    table = VersionedTable(spark, str(tmp_path), SCHEMA, kept_versions=1)
    for token in "abbc":
        table.update(lambda df: df.withColumn("id", col("id") + 1), token)
    assert rows(table.read()) == [(3,)]
    assert sorted(folder.name.split("-")[2] for folder in tmp_path.iterdir()) == [
        "c",
        "earlier",
    ]


def test_sessions_in_same_application_share_scratch_folder(spark):
    paths = [
        Path(storage.new_scratch_path(session, "rows"))
        for session in (spark, spark.newSession())
    ]
    assert paths[0] != paths[1] and paths[0].parent == paths[1].parent


def test_small_upserts_are_compacted_without_rewriting_the_large_part(spark, tmp_path):
    def open_table() -> TotalsTable:
        return TotalsTable(
            spark, str(tmp_path), SCHEMA, lambda df: df.distinct(), most_parts=3
        )

    table = open_table()
    table.upsert(spark.range(50_000), "large")
    large_part_files = set(get_input_files(table.read()))
    for batch_id in [*range(1, 9), 8]:
        table.upsert(spark.range(-batch_id, 1), f"small-{batch_id}")
    assert rows(open_table().read()) == [(row_id,) for row_id in range(-8, 50_000)]
    assert (
        large_part_files < set(get_input_files(open_table().read()))
        and len(list(tmp_path.iterdir())) <= 5
    )
