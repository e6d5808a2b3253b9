"""Jobs that run again over the same landing folder: tables are replaced, streams resume, old versions don't pile up."""

from __future__ import annotations

import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from claimlens.jobs import ingest, tables
from claimlens.plans.layers import Layers
from claimlens.sources import manifest
from claimlens.sources.landing import delivered_landing, read_landing_csv
from claimlens.sources.schema import RAW_COLUMNS
from claimlens.sources.storage import LastingTables, Workspace, checkpoint_root
from claimlens.streaming.incremental import incremental_load
from tests.builders import catalog, cell, file_for, landing


@pytest.fixture
def folder(spark, tmp_path):
    """An invented landing folder with two catalogued years and one superseded file."""
    lines = landing(spark, cell(range(1, 6), year=2022) + cell(range(1, 4), year=2023, start=100)
                    + [{"Rndrng_NPI": "9", "source_file": "superseded.csv"}])
    lines.write.parquet(f"{tmp_path}/provider_service_raw.parquet")
    catalog(spark, [2022, 2023]).write.parquet(f"{tmp_path}/release_catalog.parquet")
    states = "state_code string, state_name string, census_region string, census_division string"
    spark.createDataFrame([("CA", "California", "West", "Pacific")], states).write.parquet(
        f"{tmp_path}/state_regions.parquet")
    return str(tmp_path)


def test_a_table_keeps_its_version_and_the_one_before(spark, tmp_path):
    store = LastingTables(spark, str(tmp_path))
    results = [store.write(spark.range(n), "t") for n in (1, 2, 3)]
    assert store.read("t").count() == 3 and results[1].count() == 2
    assert len(os.listdir(tmp_path / "t")) == 2


def test_reruns_replace_the_raw_layer_and_the_tables(spark, folder):
    for _ in range(3):
        assert ingest.bronze_load(spark, folder).count() == 8
        assert ingest.file_manifest(spark, folder).count() == 3
        built = {r["table_name"]: r for r in tables.build_layers(spark, folder).collect()}
    assert built["silver_service_lines"]["row_count"] == 8 and built["provider_service_year"]["row_count"] == 3
    assert built["provider_year"]["years_loaded"] == [2022, 2023]
    store = LastingTables.lasting(spark, "tables", folder)
    assert store.read("bronze").count() == 8 and store.read("file_manifest").count() == 3
    root = store.root.removeprefix("file:")
    assert all(len(os.listdir(f"{root}/{name}")) == 2 for name in os.listdir(root))


def test_latest_year_reads_only_its_files(spark, folder):
    lines = Layers.from_folder(spark, folder, materialize=set()).provider_service_year
    assert {r["source_year"] for r in lines.collect()} == {2023}
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(source_file,{file_for(2023)})" in plan or f"In(source_file, [{file_for(2023)}" in plan


def test_lines_arrive_once_their_file_is_catalogued(spark, tmp_path):
    lines = landing(spark, cell(range(5), year=2022) + cell(range(3), year=2023))
    lines.write.parquet(f"{tmp_path}/landing")
    paths = [f"{tmp_path}/{n}" for n in ("out", "progress", "skipped")]
    assert incremental_load(spark, f"{tmp_path}/landing", catalog(spark, [2022]), *paths).count() == 5
    assert spark.read.parquet(paths[2]).first().asDict() == {"source_file": file_for(2023), "skipped_lines": 3}
    for _ in range(2):
        assert incremental_load(spark, f"{tmp_path}/landing", catalog(spark, [2022, 2023]), *paths).count() == 8
    assert spark.read.parquet(paths[2]).isEmpty()


def test_csv_files_of_one_folder_may_order_columns_differently(spark, tmp_path):
    for name, columns in (("one.csv", list(RAW_COLUMNS)), ("two.csv", ["Extra", *reversed(RAW_COLUMNS)])):
        row = ['"Visit, ""long"""' if c == "HCPCS_Desc" else '""' if c == "Place_Of_Srvc" else f" {RAW_COLUMNS.index(c)}" if c in RAW_COLUMNS else "x" for c in columns]
        (tmp_path / name).write_text(",".join(columns) + "\n" + ",".join(row) + "\n")
    rows = read_landing_csv(spark, str(tmp_path)).collect()
    assert {r["source_file"] for r in rows} == {"one.csv", "two.csv"}
    for r in rows:
        assert r["HCPCS_Desc"] == 'Visit, "long"' and r["Place_Of_Srvc"] is None
        assert all(r[c] == f" {i}" for i, c in enumerate(RAW_COLUMNS) if c not in ("HCPCS_Desc", "Place_Of_Srvc"))


def test_text_lines_follow_their_header(spark):
    header = ",".join(f'"{c}"' for c in RAW_COLUMNS)
    data = ",".join(["7", *[""] * (len(RAW_COLUMNS) - 1)])
    rows = [("a.csv", 5, header), ("a.csv", 9, data), ("a.csv", 11, data), ("empty.csv", 1, header)]
    lines = spark.createDataFrame(rows, "file_name string, line_id long, line_text string")
    got = delivered_landing(lines).collect()
    assert [(r["source_file"], r["Rndrng_NPI"], r["HCPCS_Cd"]) for r in got] == [("a.csv", "7", None)] * 2
    with pytest.raises(ValueError):
        delivered_landing(lines.withColumn("line_text", F.replace("line_text", F.lit("HCPCS_Cd"), F.lit("Code"))))


def test_checksum_of_a_file_of_several_chunks(spark, tmp_path):
    data = os.urandom(2 * manifest.CHUNK_BYTES + 5)
    (tmp_path / "big file.csv").write_bytes(data)
    row = manifest.file_checksums(spark, str(tmp_path)).first()
    assert (row["bytes"], row["sha256"]) == (len(data), hashlib.sha256(data).hexdigest())


def test_written_benchmark_leaves_no_intermediate_tables(spark, data_dir, tmp_path):
    run_folders = lambda: set(glob.glob(f"{checkpoint_root(spark)}/claimlens/*"))
    before = run_folders()
    lay = Layers.from_folder(spark, os.path.join(data_dir, "sf0.001"), workspace=Workspace(spark, str(tmp_path)))
    assert lay.provider_benchmark.count() > 0
    assert set(os.listdir(tmp_path)) == {"provider_year", "provider_benchmark"}
    assert run_folders() == before
