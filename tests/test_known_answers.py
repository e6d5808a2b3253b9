"""Known answers for the semantics that are easy to get wrong."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from claimlens.operators.curves import average_precision, confusion_counts, roc_auc, roc_points
from claimlens.operators.positions import ordered_positions, percent_rank
from claimlens.plans import measures, modeling, reports
from claimlens.plans import star as S
from claimlens.plans.layers import Layers
from claimlens.plans.publish import StarTables
from tests.builders import catalog, cell, landing


def layers(spark, rows, years=(2023,)):
    return Layers(spark, landing(spark, rows), catalog(spark, list(years)))


def bench_rows(spark, values):
    lay = layers(spark, cell(values))
    b = lay.provider_benchmark.orderBy("payment_per_beneficiary").collect()
    o = {r["rendering_npi"]: r for r in lay.provider_outlier.collect()}
    return lay, b, o


def test_cell_just_too_small(spark):
    _, b, o = bench_rows(spark, range(1, 30))
    assert len(b) == 29 and not o
    assert all(not r["benchmark_reliable"] and r["specialty_median_payment_per_beneficiary"] is None
               and r["percentile_rank_payment_per_beneficiary"] is None and r["peer_group_size"] == 29 for r in b)


def test_cell_just_large_enough(spark):
    _, b, o = bench_rows(spark, range(1, 31))
    r = b[0]
    assert r["benchmark_reliable"]
    assert r["specialty_median_payment_per_beneficiary"] == pytest.approx(15.5)
    assert r["specialty_p25_payment_per_beneficiary"] == pytest.approx(8.25)
    assert r["specialty_p75_payment_per_beneficiary"] == pytest.approx(22.75)
    assert r["specialty_p90_payment_per_beneficiary"] == pytest.approx(27.1)
    # MAD 7.5 shows through the z-score of the top row.
    assert b[-1]["robust_z_payment_per_beneficiary"] == pytest.approx(0.6745 * 14.5 / 7.5)
    flagged = sorted(r["payment_per_beneficiary"] for r in o.values())
    assert flagged == [28.0, 29.0, 30.0]
    assert all(r["flag_percentile_method"] and not r["flag_iqr_method"] and not r["flag_robust_z_method"]
               and r["methods_triggered_count"] == 1 for r in o.values())


def test_spike_trips_all_methods(spark):
    _, b, o = bench_rows(spark, list(range(1, 30)) + [1000])
    top = b[-1]
    assert top["robust_z_payment_per_beneficiary"] == pytest.approx(88.54, abs=0.01)
    assert o[top["rendering_npi"]]["methods_triggered_count"] == 3


def test_zero_mad_leaves_z_and_count_null(spark):
    lay, b, o = bench_rows(spark, [10] * 29 + [50])
    top = b[-1]
    row = o[top["rendering_npi"]]
    assert row["flag_percentile_method"] and row["flag_iqr_method"]
    assert row["flag_robust_z_method"] is None and row["methods_triggered_count"] is None
    fact = StarTables(lay).fact_provider_year.filter(F.col("rendering_npi") == top["rendering_npi"]).first()
    assert fact["is_high_cost_outlier"] and fact["outlier_methods_triggered_count"] == 0


def test_tied_top_uses_rank_not_value(spark):
    _, b, o = bench_rows(spark, list(range(1, 26)) + [40] * 5)
    assert b[-1]["specialty_p90_payment_per_beneficiary"] == pytest.approx(40.0)
    assert b[-1]["percentile_rank_payment_per_beneficiary"] == pytest.approx(25 / 29)
    assert not o


def test_zero_payment_leaves_the_cell(spark):
    _, b, _ = bench_rows(spark, range(0, 30))
    assert len(b) == 29 and all(r["peer_group_size"] == 29 and not r["benchmark_reliable"] for r in b)


def test_gap_year_change(spark):
    rows = [{"Rndrng_NPI": "1000000001", "year": 2018, "Avg_Mdcr_Pymt_Amt": "5"},
            {"Rndrng_NPI": "1000000001", "year": 2020, "Avg_Mdcr_Pymt_Amt": "7.5"}]
    lay = layers(spark, rows, years=(2018, 2020))
    py = lay.provider_year.orderBy("source_year").collect()
    assert py[1]["yoy_payment_change"] == pytest.approx(50.0)
    assert py[1]["yoy_payment_pct_change"] == pytest.approx(0.5)
    fact = StarTables(lay).fact_provider_year
    yoy = {r["source_year"]: r for r in measures.calendar_yoy(fact).collect()}
    assert yoy[2020]["yoy_payment_pct_change"] is None


def test_fractional_and_junk_counts(spark):
    rows = [{"Rndrng_NPI": "1", "Tot_Srvcs": "12.5", "Avg_Mdcr_Pymt_Amt": "10.0"},
            {"Rndrng_NPI": "2", "Tot_Srvcs": "*"}, {"Rndrng_NPI": "3", "Tot_Srvcs": ""},
            {"Rndrng_NPI": "4", "Tot_Srvcs": "1,000"}, {"Rndrng_NPI": "5", "Tot_Srvcs": "3000000000"},
            {"Rndrng_NPI": "6", "Tot_Srvcs": " 12e0 "}, {"Rndrng_NPI": "7", "Tot_Srvcs": "-2.5"}]
    lines = {r["rendering_npi"]: r for r in layers(spark, rows).silver.collect()}
    assert lines["1"]["total_services"] == 13 and lines["1"]["est_total_medicare_payment"] == pytest.approx(125.0)
    assert [lines[k]["total_services"] for k in "2345"] == [None] * 4
    assert lines["6"]["total_services"] == 12 and lines["7"]["total_services"] == -3


def test_latest_known_attribute(spark):
    rows = [{"Rndrng_NPI": "1", "year": 2021, "Rndrng_Prvdr_City": "a", "Rndrng_Prvdr_Zip5": "a"},
            {"Rndrng_NPI": "1", "year": 2022, "Rndrng_Prvdr_Zip5": "b"},
            {"Rndrng_NPI": "1", "year": 2023, "Rndrng_Prvdr_Zip5": None}]
    lay = layers(spark, rows, years=(2021, 2022, 2023))
    d = S.dim_provider(lay.provider_year).first()
    assert d["provider_zip5"] == "b" and d["first_observed_year"] == 2021 and d["last_observed_year"] == 2023


def test_null_ranks_last(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 3.0), ("a", None)], "k string, v double")
    ranks = sorted((r["v"] if r["v"] is not None else math.inf, r["pr"]) for r in
                   ordered_positions(df, ["k"], "v").select("v", percent_rank().alias("pr")).collect())
    assert [p for _, p in ranks] == pytest.approx([0.0, 0.0, 2 / 3, 1.0])


def test_lone_row_ranks_zero(spark):
    df = spark.createDataFrame([("a", 5.0)], "k string, v double")
    assert ordered_positions(df, ["k"], "v").select(percent_rank()).first()[0] == 0.0


def test_curves_known_case(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "p double, y int")
    assert roc_auc(df, "p", "y").first()[0] == pytest.approx(0.75)
    assert average_precision(df, "p", "y").first()[0] == pytest.approx(5 / 6)
    pts = roc_points(df, "p", "y").collect()
    assert pts[0]["threshold"] is None and pts[0]["fpr"] == 0.0 and pts[0]["tpr"] == 0.0
    assert len(pts) == 5
    cells = {(r["actual_label"], r["predicted_label"]): r["row_count"] for r in
             confusion_counts(df.withColumn("yhat", (F.col("p") >= 0.5).cast("int")), "y", "yhat").collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 1, (1, 1): 1}


def test_single_year_split_raises(spark):
    lay = layers(spark, cell(range(1, 5)))
    with pytest.raises(ValueError):
        modeling.temporal_split(modeling.payment_features(lay.provider_year, lay.provider_benchmark))


def test_trajectory_counts_runs_of_high_cost_years(spark):
    flags = {2018: True, 2019: True, 2021: True, 2022: False, 2023: True}
    fact = spark.createDataFrame(
        [("1", y, 1.0, 0.5, f) for y, f in flags.items()] + [("2", 2020, 1.0, None, None)],
        "rendering_npi string, source_year int, provider_total_medicare_payment double, "
        "percentile_rank_payment_per_beneficiary double, is_high_cost_outlier boolean")
    got = {(r["rendering_npi"], r["source_year"]): (r["observed_years"], r["high_cost_years"], r["high_cost_run"])
           for r in reports.provider_trajectory(fact).collect()}
    assert got == {("1", 2018): (5, 4, 1), ("1", 2019): (5, 4, 2), ("1", 2021): (5, 4, 3), ("1", 2022): (5, 4, 0),
                   ("1", 2023): (5, 4, 1), ("2", 2020): (1, 0, 0)}
