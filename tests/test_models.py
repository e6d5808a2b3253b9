"""Model fitting on invented data with a planted signal (small boosting settings)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.plans import modeling as M


def test_payment_model_beats_a_constant(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        lines = int(rng.integers(1, 40))
        for year in (2021, 2022, 2023):
            pay = float(np.exp(2 + 0.15 * lines + rng.normal(0, 0.1)))
            rows.append((f"{i:010d}", year, "Cardiology" if i % 2 else "Internal Medicine", "CA", "Individual", True,
                         1.0, lines, lines, pay, None, None, 40))
    cols = ("rendering_npi string, source_year int, provider_specialty string, provider_state string, "
            "provider_entity_type string, is_medicare_participating boolean, provider_ruca_code double, "
            "distinct_hcpcs_codes bigint, service_line_count bigint, provider_total_medicare_payment double, "
            "prior_year_payment double, prior_year_service_line_count bigint, peer_group_size bigint")
    df = spark.createDataFrame(rows, cols)
    split = M.temporal_split(df)
    model = M.fit_payment_model(split.train, M.Boosting(trees=15, depth=3, learning_rate=0.3))
    preds = M.score_payment_model(model, split.test)
    assert preds.filter(F.col("predicted_value") < 0).count() == 0
    err = preds.select((F.log1p("actual_value") - F.log1p("predicted_value")).alias("e"), F.log1p("actual_value")
                       .alias("a"))
    sse, var_n = err.agg(F.sum(F.col("e") ** 2), F.var_pop("a") * F.count("a")).first()
    assert 1 - sse / var_n > 0.5


def test_class_weights_balance(spark):
    df = spark.createDataFrame([(0,)] * 9 + [(1,)] * 3, "is_high_cost_p90 int")
    w = M.class_weights(df).first()
    assert (w["negatives"], w["positives"]) == (9, 3) and w["positive_weight"] == pytest.approx(3.0)
    none = M.class_weights(spark.createDataFrame([(0,)] * 4, "is_high_cost_p90 int")).first()
    assert none["positive_weight"] == pytest.approx(4.0)
