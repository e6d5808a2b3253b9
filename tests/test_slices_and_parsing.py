"""Every star table through the slicer job, and delivered numbers that aren't plain decimals."""

from __future__ import annotations

import os

from claimlens.functions.numeric import parse_count, parse_double
from claimlens.jobs import star
from claimlens.plans.measures import measure_catalogue
from claimlens.plans.silver import NUMBERS, clean_lines
from claimlens.sources.bronze import catalogued_lines
from tests import builders

MODEL_TABLES = {"fact_model_predictions", "dim_model_metrics"}


def test_only_decimal_text_is_a_number(spark):
    texts = {"12": (12, 12.0), "12\n": (None, None), "1d": (None, None), "2.5F": (None, None), "1e400": (None, None),
             " 12.5 ": (13, 12.5), "1e2": (100, 100.0), "NaN": (None, None), "1,234": (None, None), "-3": (-3, -3.0)}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_count("t"), parse_double("t")).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == texts


def test_each_delivered_number_is_parsed_once(spark):
    # numbers made up for the test
    lines = builders.landing(spark, [{"Rndrng_NPI": " 1 ", "Tot_Benes": " 10.4", "Tot_Srvcs": "2.5", "Avg_Mdcr_Pymt_Amt": "1e400"}])
    cleaned = clean_lines(catalogued_lines(lines, builders.catalog(spark, [2023])))
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == len(NUMBERS)
    row = cleaned.first()
    assert (row["rendering_npi"], row["total_beneficiaries"], row["is_near_suppression_threshold"]) == ("1", 10, True)
    assert (row["total_services"], row["avg_medicare_payment_amt"], row["est_total_medicare_payment"]) == (3, None, None)


def test_every_star_table_can_be_sliced(spark, data_dir):
    catalogue = measure_catalogue()
    for fact in sorted(catalogue.keys() - MODEL_TABLES):
        rows = star.star_slice(spark, os.path.join(data_dir, "sf0.001"), fact).collect()
        assert rows and catalogue[fact].keys() & rows[0].asDict().keys()
