"""Cleaned layer: every raw line typed and cleaned, none dropped or merged.

One ``select`` over the raw layer: text is trimmed, blank optional fields
become NULL, codes are decoded, counts and money are parsed, and two derived
columns are added.  It is a narrow transformation, so it runs in the scan
stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import blank_to_null, decimal_text, decode, finite, rounded_count, strip_spaces

# Lines with fewer beneficiaries than this are suppressed in the public files.
SUPPRESSION_THRESHOLD = 11

ENTITY_LABELS = {"I": "Individual", "O": "Organization"}
PLACE_LABELS = {"F": "Facility", "O": "Non-facility (office)"}

SILVER_COLUMNS: tuple[str, ...] = (
    "rendering_npi", "provider_last_or_org_name", "provider_first_name", "provider_middle_initial",
    "provider_credentials", "provider_entity_type", "provider_address_line1", "provider_address_line2",
    "provider_city", "provider_state", "provider_state_fips", "provider_zip5", "provider_ruca_code",
    "provider_ruca_desc", "provider_country", "provider_specialty", "is_medicare_participating",
    "hcpcs_code", "hcpcs_description", "is_drug_code", "place_of_service", "total_beneficiaries",
    "total_services", "total_bene_day_services", "avg_submitted_charge", "avg_medicare_allowed_amt",
    "avg_medicare_payment_amt", "avg_medicare_standardized_amt", "source_year", "source_file",
    "source_vintage", "ingested_at", "est_total_medicare_payment", "is_near_suppression_threshold",
)


NUMBERS = ("Rndrng_Prvdr_RUCA", "Tot_Benes", "Tot_Srvcs", "Tot_Bene_Day_Srvcs", "Avg_Sbmtd_Chrg", "Avg_Mdcr_Alowd_Amt",
           "Avg_Mdcr_Pymt_Amt", "Avg_Mdcr_Stdzd_Amt")


def clean_lines(raw: DataFrame, suppression_threshold: int = SUPPRESSION_THRESHOLD) -> DataFrame:
    """Type and clean raw-layer lines into the 34-column cleaned layout.

    Numbers are parsed in a step of their own: several columns use each of them, and parsing costs most.
    """
    c = F.col
    benes = rounded_count(finite("Tot_Benes"))
    return raw.withColumns({name: decimal_text(name) for name in NUMBERS}).select(
        strip_spaces("Rndrng_NPI").alias("rendering_npi"),
        strip_spaces("Rndrng_Prvdr_Last_Org_Name").alias("provider_last_or_org_name"),
        blank_to_null("Rndrng_Prvdr_First_Name").alias("provider_first_name"),
        blank_to_null("Rndrng_Prvdr_MI").alias("provider_middle_initial"),
        blank_to_null("Rndrng_Prvdr_Crdntls").alias("provider_credentials"),
        decode("Rndrng_Prvdr_Ent_Cd", ENTITY_LABELS).alias("provider_entity_type"),
        blank_to_null("Rndrng_Prvdr_St1").alias("provider_address_line1"),
        blank_to_null("Rndrng_Prvdr_St2").alias("provider_address_line2"),
        strip_spaces("Rndrng_Prvdr_City").alias("provider_city"),
        F.upper(strip_spaces("Rndrng_Prvdr_State_Abrvtn")).alias("provider_state"),
        strip_spaces("Rndrng_Prvdr_State_FIPS").alias("provider_state_fips"),
        strip_spaces("Rndrng_Prvdr_Zip5").alias("provider_zip5"),
        finite("Rndrng_Prvdr_RUCA").alias("provider_ruca_code"),
        strip_spaces("Rndrng_Prvdr_RUCA_Desc").alias("provider_ruca_desc"),
        strip_spaces("Rndrng_Prvdr_Cntry").alias("provider_country"),
        strip_spaces("Rndrng_Prvdr_Type").alias("provider_specialty"),
        (c("Rndrng_Prvdr_Mdcr_Prtcptg_Ind") == "Y").alias("is_medicare_participating"),
        strip_spaces("HCPCS_Cd").alias("hcpcs_code"),
        strip_spaces("HCPCS_Desc").alias("hcpcs_description"),
        (c("HCPCS_Drug_Ind") == "Y").alias("is_drug_code"),
        decode("Place_Of_Srvc", PLACE_LABELS).alias("place_of_service"),
        benes.alias("total_beneficiaries"),
        rounded_count(finite("Tot_Srvcs")).alias("total_services"),
        rounded_count(finite("Tot_Bene_Day_Srvcs")).alias("total_bene_day_services"),
        finite("Avg_Sbmtd_Chrg").alias("avg_submitted_charge"),
        finite("Avg_Mdcr_Alowd_Amt").alias("avg_medicare_allowed_amt"),
        finite("Avg_Mdcr_Pymt_Amt").alias("avg_medicare_payment_amt"),
        finite("Avg_Mdcr_Stdzd_Amt").alias("avg_medicare_standardized_amt"),
        c("source_year").cast("int").alias("source_year"),
        c("source_file"),
        c("source_vintage"),
        c("ingested_at"),
        # Services enter the payment estimate unrounded (fractional drug units).
        (finite("Tot_Srvcs") * finite("Avg_Mdcr_Pymt_Amt")).alias("est_total_medicare_payment"),
        (benes < F.lit(suppression_threshold)).alias("is_near_suppression_threshold"),
    )


def latest_year_lines(silver: DataFrame) -> DataFrame:
    """Lines of the single largest ``source_year`` in the cleaned layer.

    The year is a scalar subquery, so a year-partitioned cleaned layer is
    pruned to one partition before it is scanned.
    """
    return silver.filter(F.col("source_year") == silver.select(F.max("source_year")).scalar())
