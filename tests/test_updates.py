"""Stored layers that are updated by release file, and the history and cost comparisons built on them."""

from __future__ import annotations

import bisect
import os

import pytest
from pyspark.sql import functions as F

from claimlens.jobs import updates
from claimlens.plans import costs, history, peers
from claimlens.plans.layers import Layers
from claimlens.sources.storage import LastingTables, Workspace
from tests.builders import catalog, cell, file_for, landing

A, B, C = "1000000001", "1000000002", "1000000003"


def make_folder(spark, path, rows, years) -> str:
    landing(spark, rows).write.parquet(f"{path}/provider_service_raw.parquet")
    catalog(spark, years).write.parquet(f"{path}/release_catalog.parquet")
    return str(path)


def test_release_update_loads_only_the_requested_years(spark, tmp_path):
    rows = cell(range(1, 6), year=2021) + cell(range(1, 4), year=2022) + cell(range(1, 3), year=2023)
    folder = make_folder(spark, tmp_path, rows, [2021, 2022, 2023])
    got = {r["table_name"]: r for r in updates.annual_release_update(spark, folder, [2022, 2022, 1999]).collect()}
    assert len(got) == 9
    assert tuple(got["silver_service_lines"])[1:] == (7, 10, [2021, 2023], [2021, 2022, 2023])
    assert tuple(got["provider_service_year"])[1:] == (2, 2, [2023], [2023])
    assert tuple(got["provider_outlier"])[1:] == (0, 0, [], [])


def test_loading_a_year_again_changes_no_other_file(spark, tmp_path):
    lines, files = landing(spark, cell(range(5), year=2022) + cell(range(3), year=2023)), catalog(spark, [2022, 2023])
    store = LastingTables(spark, str(tmp_path))
    stored = lambda year: {f: os.path.getmtime(f"{path}/{f}") for path in [f"{tmp_path}/{updates.RAW_LAYER}/source_file={file_for(year)}"]
                           for f in os.listdir(path)}
    updates.load_years(lines, files, store, [2022])
    first = stored(2022)
    for _ in range(2):
        report = updates.load_years(lines.where(F.col("source_file") != file_for(2022)), files, store, [2023, 2030])
        assert [tuple(r) for r in report.orderBy("source_year").collect()] == [(2023, 1), (2030, 0)]
        built = {r["table_name"]: r["row_count"] for r in updates.rebuild_tables(spark, store).collect()}
        assert built["silver_service_lines"] == 8 and built["provider_service_year"] == 3
    assert stored(2022) == first


def test_arriving_file_gives_the_same_table_as_a_full_rebuild(spark, tmp_path):
    old = {"source_file": "old.csv"}
    rows = [{"Rndrng_NPI": A, "year": 2021}, {"Rndrng_NPI": A, "year": 2022, "Tot_Srvcs": "30"}, {"Rndrng_NPI": A, "Tot_Srvcs": "25", **old},
            {"Rndrng_NPI": B, **old}, {"Rndrng_NPI": C, "year": 2022}, {"Rndrng_NPI": "4", "year": 2022, "HCPCS_Cd": "1"},
            {"Rndrng_NPI": "4", **old, "HCPCS_Cd": "1"}, {"Rndrng_NPI": A, "year": 2023, "HCPCS_Cd": "2"}, {"Rndrng_NPI": A, "year": 2023}]
    folder = make_folder(spark, tmp_path, rows, [2021, 2022, 2023])
    got = updates.incremental_provider_year(spark, folder, file_for(2022), "old.csv")
    full = Layers(spark, landing(spark, rows), catalog(spark, [2021, 2022, 2023])).provider_year
    assert sorted(map(str, got.drop("change").collect())) == sorted(map(str, full.collect()))
    changes = {(r["rendering_npi"], r["source_year"]): r["change"] for r in got.collect()}
    assert changes == {(A, 2021): "unchanged", (A, 2022): "changed", (A, 2023): "changed", (C, 2022): "added", ("4", 2022): "unchanged"}
    with pytest.raises(ValueError):
        updates.incremental_provider_year(spark, folder, "unknown.csv", None)


def test_summaries_stay_within_one_percent_of_the_exact_rank(spark):
    values = [(s, y, float(v * v % 9973), None if v % 3 else 1.0) for s, y, n in (("A", 2022, 6000), ("A", 2023, 9000), ("B", 2023, 29))
              for v in range(n)]
    bench = spark.createDataFrame(values, "provider_specialty string, source_year int, payment_per_beneficiary double, payment_per_service double")
    summaries = Workspace.fresh(spark, "test").write(peers.peer_summaries(bench.repartition(7)), "summaries")
    got = {(r["provider_specialty"], r["source_year"]): r for r in peers.approximate_quantiles(summaries).collect()}
    assert len(got) == 5 and got["B", None]["median_payment_per_beneficiary"] is None and got["B", 2023]["peer_group_size"] == 29
    for year in (2022, 2023, None):
        known = sorted(x for s, y, x, _ in values if s == "A" and year in (y, None))
        row, n = got["A", year], len(known)
        assert row["peer_group_size"] == n and row["p90_payment_per_service"] == 1.0
        for name, p in peers.QUANTILES.items():
            v = row[f"{name}_payment_per_beneficiary"]
            assert bisect.bisect_left(known, v) <= (p + 0.01) * n + 1 and bisect.bisect_right(known, v) >= (p - 0.01) * n - 1


def test_a_move_starts_an_interval_and_a_gap_does_not(spark):
    states = {2018: "CA", 2019: "CA", 2021: "CA", 2022: "NY", 2023: "CA"}
    rows = [{"Rndrng_NPI": A, "year": y, "Rndrng_Prvdr_State_Abrvtn": s} for y, s in states.items()]
    py = Layers(spark, landing(spark, rows), catalog(spark, list(states))).provider_year
    past = history.attribute_history(py)
    found = [(r["valid_from"], r["valid_to"], r["is_current"], r["provider_state"], r["observed_years"], r["total_medicare_payment"])
             for r in past.orderBy("valid_from").collect()]
    assert found == [(2018, 2021, False, "CA", 3, 600.0), (2022, 2022, False, "NY", 1, 200.0), (2023, None, True, "CA", 1, 200.0)]
    facts = py.select("rendering_npi", "source_year", "provider_state")
    assert {(r["source_year"], r["provider_state"]) for r in history.with_attributes(facts, past).collect()} == set(states.items())
    assert [r["provider_state"] for r in history.attributes_in(past, 2020).collect()] == ["CA"]
    assert history.attributes_in(past, 2017).isEmpty()


def test_cost_comparisons_add_up(spark):
    rows = [{"Rndrng_NPI": A, "Tot_Srvcs": "10", "Avg_Mdcr_Pymt_Amt": "30"}, {"Rndrng_NPI": B, "Tot_Srvcs": "30", "Avg_Mdcr_Pymt_Amt": "10"},
            {"Rndrng_NPI": C, "Tot_Srvcs": "0"}]
    silver = Layers(spark, landing(spark, rows), catalog(spark, [2023])).silver
    # 600 dollars for 40 services: 15 each.
    got = {r["rendering_npi"]: tuple(r)[3:] for r in costs.mix_adjusted_cost(silver).collect()}
    assert got == {A: (300.0, 150.0, 2.0), B: (300.0, 450.0, pytest.approx(2 / 3))}

    procedures = spark.createDataFrame(
        [("stays", 2020, 10, 100.0), ("stays", 2022, 20, 300.0), ("ends", 2020, 5, 50.0), ("begins", 2022, None, 7.0)],
        "hcpcs_code string, source_year int, total_services bigint, total_medicare_payment double")
    drivers = {r["hcpcs_code"]: tuple(r)[1:] for r in costs.payment_growth_drivers(procedures).collect()}
    assert drivers == {"stays": (2022, 200.0, 100.0, 100.0, 0.0), "ends": (2022, -50.0, 0.0, 0.0, -50.0), "begins": (2022, 7.0, 0.0, 0.0, 7.0)}


def test_state_indexes_multiply_to_the_relative_cost(spark):
    rows = [{"Rndrng_NPI": A, "Avg_Mdcr_Pymt_Amt": "12", "Avg_Mdcr_Stdzd_Amt": "10"},
            {"Rndrng_NPI": B, "Avg_Mdcr_Pymt_Amt": "9", "Avg_Mdcr_Stdzd_Amt": "11", "Tot_Benes": "40", "Rndrng_Prvdr_State_Abrvtn": "NY"},
            {"Rndrng_NPI": C, "Rndrng_Prvdr_State_Abrvtn": "  "}]
    silver = Layers(spark, landing(spark, rows), catalog(spark, [2023])).silver
    got = {r["provider_state"]: r for r in costs.geographic_cost_drivers(silver).collect()}
    assert set(got) == {"CA", "NY"} and got["CA"]["payment_rate"] == pytest.approx(1.2)
    assert got["CA"]["relative_cost"] == pytest.approx(12 / (420 / 60))
    for r in got.values():
        assert r["relative_cost"] == pytest.approx(r["price_index"] * r["utilization_index"])
