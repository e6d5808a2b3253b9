"""Raw-layer loading: CSV binding, reloads and the restartable stream."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimlens.jobs.ingest import incremental_release_load
from claimlens.sources import bronze
from claimlens.sources.landing import read_landing_csv
from claimlens.sources.manifest import file_manifest
from claimlens.sources.schema import RAW_COLUMNS
from claimlens.streaming.incremental import incremental_load
from tests.builders import catalog, cell, file_for, landing


def test_csv_binds_by_name_with_quotes(spark):
    folder = tempfile.mkdtemp(prefix="claimlens-csv-")
    cols = list(RAW_COLUMNS)
    reordered = cols[::-1] + ["Extra_Column"]
    values = {c: f"v_{i}" for i, c in enumerate(cols)}
    values["HCPCS_Desc"] = 'Visit, "extended" care'  # quoted comma and doubled quotes
    values["Rndrng_Prvdr_State_FIPS"] = "6"

    def q(v):
        return '"' + v.replace('"', '""') + '"'

    path = os.path.join(folder, "release_2023.csv")
    with open(path, "w") as f:
        f.write(",".join(reordered) + "\n")
        f.write(",".join(q(values[c]) if c in values else "x" for c in reordered) + "\n")
    row = read_landing_csv(spark, path).first()
    assert row["HCPCS_Desc"] == 'Visit, "extended" care'
    assert row["Rndrng_NPI"] == "v_0" and row["Rndrng_Prvdr_State_FIPS"] == "6"
    assert row["source_file"] == "release_2023.csv"


def test_csv_missing_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="claimlens-csv-")
    path = os.path.join(folder, "short.csv")
    with open(path, "w") as f:
        f.write("Rndrng_NPI,HCPCS_Cd\n1,99213\n")
    with pytest.raises(ValueError):
        read_landing_csv(spark, path)


def _raw(spark):
    lines = landing(spark, cell(range(1, 6), year=2022) + cell(range(1, 4), year=2023, start=100)
                    + [{"Rndrng_NPI": "9", "source_file": "superseded.csv"}])
    return lines, catalog(spark, [2022, 2023])


def test_load_skips_uncatalogued_and_reruns_replace(spark):
    lines, cat = _raw(spark)
    path = tempfile.mkdtemp(prefix="claimlens-raw-") + "/bronze"
    for _ in range(2):
        bronze.write_raw_layer(bronze.catalogued_lines(lines, cat), path)
    counts = {r["source_file"]: (r["source_year"], r["row_count"])
              for r in bronze.file_counts(bronze.read_raw_layer(spark, path)).collect()}
    assert counts == {file_for(2022): (2022, 5), file_for(2023): (2023, 3)}
    loaded = bronze.read_raw_layer(spark, path).first()
    assert loaded["source_vintage"] == file_for(2022)[:-4] or loaded["source_vintage"] == file_for(2023)[:-4]


def test_reload_replaces_one_file_under_new_year(spark):
    lines, cat = _raw(spark)
    path = tempfile.mkdtemp(prefix="claimlens-raw-") + "/bronze"
    bronze.write_raw_layer(bronze.catalogued_lines(lines, cat), path)
    for _ in range(2):
        bronze.replace_file(spark, bronze.relabel(lines, file_for(2023), 2030), path, file_for(2023))
    counts = {r["source_file"]: (r["source_year"], r["row_count"])
              for r in bronze.file_counts(bronze.read_raw_layer(spark, path)).collect()}
    assert counts == {file_for(2022): (2022, 5), file_for(2023): (2030, 3)}


def test_empty_reload_removes_the_file(spark):
    lines, cat = _raw(spark)
    path = tempfile.mkdtemp(prefix="claimlens-raw-") + "/bronze"
    bronze.write_raw_layer(bronze.catalogued_lines(lines, cat), path)
    empty = lines.filter(F.lit(False))
    bronze.replace_file(spark, bronze.relabel(empty, file_for(2023), 2023), path, file_for(2023))
    files = {r["source_file"] for r in bronze.file_counts(bronze.read_raw_layer(spark, path)).collect()}
    assert files == {file_for(2022)}


def test_manifest_lists_delivered_and_missing_files(spark):
    lines, _ = _raw(spark)
    cat = catalog(spark, [2021, 2022, 2023])
    m = {r["source_file"]: r for r in file_manifest(lines, cat).collect()}
    assert m[file_for(2021)]["data_rows"] == 0 and m[file_for(2021)]["in_catalog"]
    assert not m["superseded.csv"]["in_catalog"] and m["superseded.csv"]["source_year"] is None
    assert m[file_for(2022)]["distinct_providers"] == 5


def test_stream_restart_neither_loses_nor_repeats(spark):
    lines, cat = _raw(spark)
    work = tempfile.mkdtemp(prefix="claimlens-stream-")
    land, out, prog, skipped = (f"{work}/{n}" for n in ("landing", "out", "progress", "skipped"))
    parts = [lines.filter(F.col("source_file") == f) for f in (file_for(2022), "superseded.csv", file_for(2023))]
    parts[0].write.parquet(f"{land}/a")
    first = incremental_load(spark, land, cat, out, prog, skipped, max_files_per_trigger=1)
    assert first.count() == 5
    parts[1].write.parquet(f"{land}/b")
    parts[2].write.parquet(f"{land}/c")
    final = incremental_load(spark, land, cat, out, prog, skipped, max_files_per_trigger=1)
    expected = bronze.catalogued_lines(lines, cat).drop("ingested_at")
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0
    skip = spark.read.parquet(skipped).groupBy("source_file").agg(F.sum("skipped_lines").alias("n")).collect()
    assert [(r["source_file"], r["n"]) for r in skip] == [("superseded.csv", 1)]


def test_release_load_resumes_in_its_folder(spark, tmp_path):
    lines, cat = _raw(spark)
    land = f"{tmp_path}/provider_service_raw.parquet"
    cat.write.parquet(f"{tmp_path}/release_catalog.parquet")
    lines.filter(F.col("source_file") == file_for(2022)).write.parquet(land)
    first = incremental_release_load(spark, str(tmp_path))
    assert first.count() == 5
    lines.filter(F.col("source_file") == file_for(2023)).write.mode("append").parquet(land)
    final = incremental_release_load(spark, str(tmp_path))
    expected = bronze.catalogued_lines(lines, cat).drop("ingested_at")
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0
    assert sorted(first.inputFiles()) == sorted(set(first.inputFiles()) & set(final.inputFiles()))


def test_checksums_match_hashlib(spark):
    import hashlib

    from claimlens.sources.manifest import file_checksums

    folder = tempfile.mkdtemp(prefix="claimlens-sum-")
    path = os.path.join(folder, "release.csv")
    data = b"Rndrng_NPI\n1\n2\n"
    with open(path, "wb") as f:
        f.write(data)
    row = file_checksums(spark, folder).first()
    assert row["source_file"] == "release.csv" and row["bytes"] == len(data)
    assert row["sha256"] == hashlib.sha256(data).hexdigest()
