"""Exports that stop halfway, and streams over tables stored as folders of part files."""

from __future__ import annotations

import os

import pytest

from featsieve.plans.features import copied_features
from featsieve.session import work_dir
from featsieve.sources import exports, store
from featsieve.sources.feature_tables import TableLayout
from featsieve.streaming.jobs import SCORED_SCHEMA, evaluation_stream, table_stream


@pytest.mark.parametrize("next_run", ["a", "b"])
def test_export_stopped_between_two_renames_loses_nothing(spark, tmp_path, monkeypatch, next_run):
    layout, target = TableLayout(num_features=2), str(tmp_path / "out")
    rows = spark.createDataFrame([(i, float(i), 0.5, i) for i in range(30)], layout.schema()).repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # for several part files
    rename, done = store.rename, []

    def stops(session, src, dst):
        if done:
            raise RuntimeError("stopped")
        done.append(rename(session, src, dst))

    monkeypatch.setattr(store, "rename", stops)
    with pytest.raises(RuntimeError):
        exports.append_rows(spark, rows, target, "a", layout)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    monkeypatch.setattr(store, "rename", rename)
    exports.append_rows(spark, rows, target, next_run, layout)
    assert sorted(r.label for r in exports.read_rows(spark, target, layout).collect()) == list(range(30))


def test_stream_reads_single_files_and_folders(spark, tmp_path):
    spark.range(20).repartition(3).write.parquet(str(tmp_path / "rows.parquet"))
    stream = table_stream(spark, str(tmp_path), "rows", spark.range(1).schema)
    query = stream.writeStream.format("memory").queryName("seen").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("seen").count() == 20


def test_evaluation_resumes_from_state_on_disk(spark, tmp_path):
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCORED_SCHEMA)

    def arrive(name, ids, prediction):
        rows = [("nb-1", "nb", "test", i, 1.0, prediction, None, None) for i in ids]
        spark.createDataFrame(rows, columns).coalesce(1).write.parquet(str(tmp_path / name))

    arrive("scored_rows_1.parquet", range(30), 1.0)
    first = {r.metric: r.value for r in evaluation_stream(spark, str(tmp_path), "resumed").collect()}
    arrive("scored_rows_2.parquet", range(20, 60), 0.0)  # ten of these samples were there before
    second = {r.metric: r.value for r in evaluation_stream(spark, str(tmp_path), "resumed").collect()}
    assert first["accuracy"] == 1.0 and second["accuracy"] == pytest.approx(0.5)
    state = os.path.join(work_dir(spark, "streams", "evaluation", "resumed"), "checkpoint", "state").removeprefix("file:")
    written = {name.rsplit(".", 1)[-1] for _, _, names in os.walk(state) for name in names}
    assert written & {"zip", "changelog"}, written  # the files of the RocksDB provider
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass", "")


def test_copied_features_survive_all_rows(spark):
    # made-up rows: 2 copies 0 but for nulls, 3 copies 1 until the last row, 4 is null throughout
    rows = [([float(i), float(i % 3), None if i % 5 == 0 else float(i), float(i % 3) if i < 499 else 9.0, None],) for i in range(500)]
    table = spark.createDataFrame(rows, "features array<double>").repartition(4)
    assert copied_features(table, 5) == [2, 4]
    assert copied_features(table.limit(0), 2) == [1]
