"""Small invented landing tables for known-answer tests.

Every provider number, name and amount here is made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.sources.schema import LANDING_SCHEMA, RAW_COLUMNS

DEFAULTS = {
    "Rndrng_Prvdr_Last_Org_Name": "Testname", "Rndrng_Prvdr_First_Name": "Ann", "Rndrng_Prvdr_Ent_Cd": "I",
    "Rndrng_Prvdr_St1": "1 Test St", "Rndrng_Prvdr_City": "Testville", "Rndrng_Prvdr_State_Abrvtn": "CA",
    "Rndrng_Prvdr_State_FIPS": "06", "Rndrng_Prvdr_Zip5": "90001", "Rndrng_Prvdr_RUCA": "1",
    "Rndrng_Prvdr_RUCA_Desc": "Metro core", "Rndrng_Prvdr_Cntry": "US", "Rndrng_Prvdr_Type": "Cardiology",
    "Rndrng_Prvdr_Mdcr_Prtcptg_Ind": "Y", "HCPCS_Cd": "99213", "HCPCS_Desc": "Office visit",
    "HCPCS_Drug_Ind": "N", "Place_Of_Srvc": "O", "Tot_Benes": "20", "Tot_Srvcs": "20", "Tot_Bene_Day_Srvcs": "20",
    "Avg_Sbmtd_Chrg": "100", "Avg_Mdcr_Alowd_Amt": "80", "Avg_Mdcr_Pymt_Amt": "10", "Avg_Mdcr_Stdzd_Amt": "10",
}


def file_for(year: int) -> str:
    return f"test_svc_{year}.csv"


def landing(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Landing lines from partial dicts; ``year`` picks the file, other keys override defaults."""
    out = []
    for r in rows:
        full = {**DEFAULTS, **{k: v for k, v in r.items() if k != "year"}}
        full["source_file"] = r.get("source_file", file_for(r.get("year", 2023)))
        out.append(tuple(full.get(c) for c in RAW_COLUMNS + ("source_file",)))
    return spark.createDataFrame(out, LANDING_SCHEMA)


def catalog(spark: SparkSession, years: list[int]) -> DataFrame:
    import datetime as dt

    rows = [(file_for(y), y, f"https://example.invalid/{y}", None, dt.datetime(y + 1, 6, 1)) for y in years]
    return spark.createDataFrame(rows, "file_name string, source_year int, download_url string, api_url string, "
                                       "published_at timestamp")


def cell(values: list[float], year: int = 2023, specialty: str = "Cardiology", start: int = 0) -> list[dict]:
    """One line per provider with 20 beneficiaries and 20 services, so both per-unit metrics equal v."""
    return [{"Rndrng_NPI": f"{1000000000 + start + i}", "Avg_Mdcr_Pymt_Amt": repr(float(v)), "year": year,
             "Rndrng_Prvdr_Type": specialty} for i, v in enumerate(values)]
