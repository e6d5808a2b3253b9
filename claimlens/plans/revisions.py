"""What a corrected release changed against the release it replaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import parse_double, parse_quantity
from claimlens.sources.schema import RAW_COLUMNS

SERVICE_KEY = ("Rndrng_NPI", "HCPCS_Cd", "Place_Of_Srvc")


def revision_diff(landing: DataFrame, old: str, new: str) -> DataFrame:
    """One row per service key, as delivered, whose lines differ between two release files.

    Lines are first counted per distinct line, which compares all columns with NULL equal
    to NULL and repeats included; the counts are then summed up by key.
    """
    per_line = landing.where(F.col("source_file").isin(old, new)).groupBy(*RAW_COLUMNS).agg(
        F.count_if(F.col("source_file") == old).alias("_old"), F.count_if(F.col("source_file") == new).alias("_new"))
    payment = parse_quantity("Tot_Srvcs") * parse_double("Avg_Mdcr_Pymt_Amt")
    keys = per_line.groupBy(*SERVICE_KEY).agg(
        F.sum("_old").alias("old_lines"), F.sum("_new").alias("new_lines"),
        F.sum(F.when(F.col("_old") > 0, payment * F.col("_old"))).alias("old_payment"),
        F.sum(F.when(F.col("_new") > 0, payment * F.col("_new"))).alias("new_payment"),
        F.bool_or(F.col("_old") != F.col("_new")).alias("_differs"))
    change = F.when(F.col("old_lines") == 0, "added").when(F.col("new_lines") == 0, "removed").otherwise("changed")
    return keys.where("_differs").select(*SERVICE_KEY, change.alias("change"), "old_lines", "new_lines",
                                         "old_payment", "new_payment")
