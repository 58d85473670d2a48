"""Resets of named tables and the removal of old versions. People and zones are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from layerflow import schemas
from layerflow.operators import tables
from layerflow.plans import streams
from layerflow.plans import tables as table_jobs
from layerflow.plans.sql import statement
from layerflow.session import path_exists, remove_folder, run_folder
from layerflow.streaming import layers
from layerflow.streaming.tables import stream_table

from .support import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (streams.table_reset_and_reload, "rows_before_and_after_reset"),
    (table_jobs.table_history_cleanup, "versions_after_cleanup"),
])
def test_jobs_match_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data).collect(), duckdb_rows(data, statement(sql)))


def zones(spark, *ids):
    return spark.createDataFrame([(i, "Here", f"Zone {i}", None) for i in ids], schemas.ZONES)


def test_a_reset_forgets_files_and_loaded_input(spark):
    source = run_folder(spark, "zone-input")
    zones(spark, 1, 2).write.parquet(source)
    layer = layers.create_layer(spark, "zone_layer", schemas.ZONES)

    def load():
        return layers.load_layer(spark, layer, stream_table(spark, source, schemas.ZONES))

    assert (load(), load()) == (2, 2)
    zones(spark, 3).write.mode("append").parquet(source)
    assert load() == 3 == spark.read.parquet(layer.location).count()
    for _ in range(2):
        spark.sql(f"DROP TABLE {tables.qualified(spark, 'zone_layer')}")
        layers.reset_layer(spark, layer)
        assert tables.read(spark, "zone_layer").count() == 0 and tables.read(spark, "zone_layer").schema == schemas.ZONES
        assert load() == 3 == spark.read.parquet(layer.location).count()


def test_clean_up_keeps_current_rows_and_removes_failed_writes(spark):
    table = tables.provision_table(spark, "zone_history", schemas.ZONES, reset=True)
    for n in range(1, 5):
        tables.rewrite_table(spark, table, zones(spark, *range(n)))
    failing = zones(spark, 1).withColumn("Zone", F.raise_error(F.lit("broken row")).cast("string"))
    with pytest.raises(Exception, match="broken row"):
        tables.rewrite_table(spark, table, zones(spark, 7).union(failing))
    removed = tables.remove_old_versions(spark, table, keep=2)
    assert len(removed) >= 2 and not any(path_exists(spark, f) for f in removed)
    assert list(tables.versions(spark, table).values()) == [True, True]
    assert tables.read(spark, table).count() == 4
    assert tables.remove_old_versions(spark, table, keep=2) == []
    tables.remove_old_versions(spark, table, keep=0)
    assert tables.read(spark, table).count() == 4


def test_only_own_folders_are_removed(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("made by someone else")
    with pytest.raises(ValueError, match="not made in this run"):
        remove_folder(spark, str(tmp_path))
    assert (tmp_path / "kept.txt").exists()
