"""Reference SQL (DuckDB dialect) stating what the layer and report queries return.

Each constant is a complete query over the landing table
``provider_service_raw``, the catalog ``release_catalog`` and the lookup
``state_regions``.  The Spark jobs are tested against these statements on
small inputs; the statements are written for clarity, not for scale.
"""

from __future__ import annotations

_COUNT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def _count(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_COUNT}') "
            f"THEN TRY_CAST(round(TRY_CAST(trim({col}, ' ') AS DOUBLE)) AS INTEGER) END")


def _quantity(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_COUNT}') THEN TRY_CAST(trim({col}, ' ') AS DOUBLE) END"


LAYERS = f"""
WITH bronze AS (
  SELECT r.* EXCLUDE (source_file), CAST(c.source_year AS INTEGER) AS source_year, r.source_file,
         regexp_replace(r.source_file, '\\.csv$', '') AS source_vintage
  FROM provider_service_raw r JOIN release_catalog c ON r.source_file = c.file_name
),
silver AS (
  SELECT
    trim(Rndrng_NPI, ' ') AS rendering_npi,
    trim(Rndrng_Prvdr_Last_Org_Name, ' ') AS provider_last_or_org_name,
    NULLIF(trim(Rndrng_Prvdr_First_Name, ' '), '') AS provider_first_name,
    NULLIF(trim(Rndrng_Prvdr_MI, ' '), '') AS provider_middle_initial,
    NULLIF(trim(Rndrng_Prvdr_Crdntls, ' '), '') AS provider_credentials,
    CASE WHEN Rndrng_Prvdr_Ent_Cd = 'I' THEN 'Individual' WHEN Rndrng_Prvdr_Ent_Cd = 'O' THEN 'Organization'
         ELSE Rndrng_Prvdr_Ent_Cd END AS provider_entity_type,
    NULLIF(trim(Rndrng_Prvdr_St1, ' '), '') AS provider_address_line1,
    NULLIF(trim(Rndrng_Prvdr_St2, ' '), '') AS provider_address_line2,
    trim(Rndrng_Prvdr_City, ' ') AS provider_city,
    upper(trim(Rndrng_Prvdr_State_Abrvtn, ' ')) AS provider_state,
    trim(Rndrng_Prvdr_State_FIPS, ' ') AS provider_state_fips,
    trim(Rndrng_Prvdr_Zip5, ' ') AS provider_zip5,
    TRY_CAST(Rndrng_Prvdr_RUCA AS DOUBLE) AS provider_ruca_code,
    trim(Rndrng_Prvdr_RUCA_Desc, ' ') AS provider_ruca_desc,
    trim(Rndrng_Prvdr_Cntry, ' ') AS provider_country,
    trim(Rndrng_Prvdr_Type, ' ') AS provider_specialty,
    Rndrng_Prvdr_Mdcr_Prtcptg_Ind = 'Y' AS is_medicare_participating,
    trim(HCPCS_Cd, ' ') AS hcpcs_code,
    trim(HCPCS_Desc, ' ') AS hcpcs_description,
    HCPCS_Drug_Ind = 'Y' AS is_drug_code,
    CASE WHEN Place_Of_Srvc = 'F' THEN 'Facility' WHEN Place_Of_Srvc = 'O' THEN 'Non-facility (office)'
         ELSE Place_Of_Srvc END AS place_of_service,
    {_count('Tot_Benes')} AS total_beneficiaries,
    {_count('Tot_Srvcs')} AS total_services,
    {_count('Tot_Bene_Day_Srvcs')} AS total_bene_day_services,
    TRY_CAST(Avg_Sbmtd_Chrg AS DOUBLE) AS avg_submitted_charge,
    TRY_CAST(Avg_Mdcr_Alowd_Amt AS DOUBLE) AS avg_medicare_allowed_amt,
    TRY_CAST(Avg_Mdcr_Pymt_Amt AS DOUBLE) AS avg_medicare_payment_amt,
    TRY_CAST(Avg_Mdcr_Stdzd_Amt AS DOUBLE) AS avg_medicare_standardized_amt,
    source_year, source_file, source_vintage,
    {_quantity('Tot_Srvcs')} * TRY_CAST(Avg_Mdcr_Pymt_Amt AS DOUBLE) AS est_total_medicare_payment,
    {_count('Tot_Benes')} < 11 AS is_near_suppression_threshold
  FROM bronze
),
py_base AS (
  SELECT rendering_npi, source_year,
    min(provider_last_or_org_name) AS provider_name, min(provider_entity_type) AS provider_entity_type,
    min(provider_specialty) AS provider_specialty, min(provider_state) AS provider_state,
    min(provider_zip5) AS provider_zip5, min(provider_ruca_code) AS provider_ruca_code,
    min(provider_ruca_desc) AS provider_ruca_desc, bool_and(is_medicare_participating) AS is_medicare_participating,
    count(DISTINCT hcpcs_code) AS distinct_hcpcs_codes, count(*) AS service_line_count,
    CAST(sum(total_beneficiaries) AS BIGINT) AS provider_total_beneficiaries,
    CAST(sum(total_services) AS BIGINT) AS provider_total_services,
    sum(est_total_medicare_payment) AS provider_total_medicare_payment,
    sum(total_services * avg_submitted_charge) AS provider_total_submitted_charge,
    sum(total_services * avg_medicare_allowed_amt) AS provider_total_allowed_amount,
    avg(avg_medicare_payment_amt) AS provider_avg_payment_per_service_line,
    count(*) FILTER (WHERE is_near_suppression_threshold) AS n_near_suppression_lines
  FROM silver GROUP BY rendering_npi, source_year
),
provider_year AS (
  SELECT rendering_npi, source_year, provider_name, provider_entity_type, provider_specialty, provider_state,
    provider_zip5, provider_ruca_code, provider_ruca_desc, is_medicare_participating, distinct_hcpcs_codes,
    service_line_count, provider_total_beneficiaries, provider_total_services, provider_total_medicare_payment,
    provider_total_submitted_charge, provider_total_allowed_amount, provider_avg_payment_per_service_line,
    provider_total_medicare_payment / NULLIF(provider_total_services, 0) AS payment_per_service,
    provider_total_services / NULLIF(provider_total_beneficiaries, 0) AS services_per_beneficiary,
    provider_total_medicare_payment / NULLIF(provider_total_beneficiaries, 0) AS payment_per_beneficiary,
    provider_total_medicare_payment / NULLIF(provider_total_allowed_amount, 0) AS payment_to_allowed_ratio,
    n_near_suppression_lines,
    provider_total_medicare_payment - lag(provider_total_medicare_payment) OVER w AS yoy_payment_change,
    provider_total_medicare_payment / NULLIF(lag(provider_total_medicare_payment) OVER w, 0) - 1
      AS yoy_payment_pct_change,
    provider_total_services - lag(provider_total_services) OVER w AS yoy_services_change,
    provider_total_services / NULLIF(lag(provider_total_services) OVER w, 0) - 1 AS yoy_services_pct_change
  FROM py_base WINDOW w AS (PARTITION BY rendering_npi ORDER BY source_year)
),
latest_lines AS (
  SELECT * FROM silver WHERE source_year = (SELECT max(source_year) FROM silver)
),
spec_base AS (
  SELECT provider_specialty, source_year, count(DISTINCT rendering_npi) AS provider_count,
    CAST(sum(provider_total_beneficiaries) AS BIGINT) AS specialty_total_beneficiary_lines,
    CAST(sum(provider_total_services) AS BIGINT) AS specialty_total_services,
    sum(provider_total_medicare_payment) AS specialty_total_medicare_payment,
    avg(payment_per_beneficiary) AS specialty_avg_payment_per_beneficiary,
    median(payment_per_beneficiary) AS specialty_median_payment_per_beneficiary,
    median(payment_per_service) AS specialty_median_payment_per_service
  FROM provider_year WHERE provider_specialty IS NOT NULL GROUP BY 1, 2
),
specialty_year AS (
  SELECT *, specialty_total_medicare_payment / provider_count AS payment_per_provider,
    specialty_total_services / provider_count AS services_per_provider,
    specialty_total_medicare_payment / NULLIF(sum(specialty_total_medicare_payment) OVER (PARTITION BY source_year), 0)
      AS specialty_share_of_national_spend,
    specialty_total_medicare_payment - lag(specialty_total_medicare_payment) OVER w AS yoy_payment_change,
    specialty_total_medicare_payment / NULLIF(lag(specialty_total_medicare_payment) OVER w, 0) - 1
      AS yoy_payment_pct_change
  FROM spec_base WINDOW w AS (PARTITION BY provider_specialty ORDER BY source_year)
),
state_base AS (
  SELECT provider_state, source_year, count(DISTINCT rendering_npi) AS provider_count,
    CAST(sum(provider_total_beneficiaries) AS BIGINT) AS state_total_beneficiary_lines,
    CAST(sum(provider_total_services) AS BIGINT) AS state_total_services,
    sum(provider_total_medicare_payment) AS state_total_medicare_payment
  FROM provider_year WHERE provider_state IS NOT NULL AND provider_state <> '' GROUP BY 1, 2
),
state_year AS (
  SELECT *, state_total_medicare_payment / provider_count AS payment_per_provider,
    state_total_medicare_payment / NULLIF(state_total_beneficiary_lines, 0) AS payment_per_beneficiary,
    state_total_medicare_payment / NULLIF(sum(state_total_medicare_payment) OVER (PARTITION BY source_year), 0)
      AS state_share_of_national_spend,
    state_total_medicare_payment - lag(state_total_medicare_payment) OVER w AS yoy_payment_change,
    state_total_medicare_payment / NULLIF(lag(state_total_medicare_payment) OVER w, 0) - 1 AS yoy_payment_pct_change
  FROM state_base WINDOW w AS (PARTITION BY provider_state ORDER BY source_year)
),
proc_base AS (
  SELECT hcpcs_code, min(hcpcs_description) AS hcpcs_description, bool_and(is_drug_code) AS is_drug_code,
    source_year, count(DISTINCT rendering_npi) AS provider_count,
    CAST(sum(total_services) AS BIGINT) AS total_services,
    CAST(sum(total_beneficiaries) AS BIGINT) AS total_beneficiary_lines,
    sum(est_total_medicare_payment) AS total_medicare_payment,
    avg(avg_medicare_payment_amt) AS avg_payment_per_service,
    median(avg_medicare_payment_amt) AS median_payment_per_service
  FROM silver GROUP BY hcpcs_code, source_year
),
procedure_year AS (
  SELECT *, total_medicare_payment - lag(total_medicare_payment) OVER w AS yoy_payment_change,
    total_medicare_payment / NULLIF(lag(total_medicare_payment) OVER w, 0) - 1 AS yoy_payment_pct_change
  FROM proc_base WINDOW w AS (PARTITION BY hcpcs_code ORDER BY source_year)
),
peers AS (
  SELECT *, count(*) OVER (PARTITION BY provider_specialty, source_year) AS peer_group_size
  FROM provider_year WHERE provider_specialty IS NOT NULL AND payment_per_beneficiary > 0
),
cell_stats AS (
  SELECT provider_specialty, source_year,
    quantile_cont(payment_per_beneficiary, 0.25) AS p25_b, quantile_cont(payment_per_beneficiary, 0.5) AS med_b,
    quantile_cont(payment_per_beneficiary, 0.75) AS p75_b, quantile_cont(payment_per_beneficiary, 0.9) AS p90_b,
    quantile_cont(payment_per_service, 0.25) AS p25_s, quantile_cont(payment_per_service, 0.5) AS med_s,
    quantile_cont(payment_per_service, 0.75) AS p75_s, quantile_cont(payment_per_service, 0.9) AS p90_s
  FROM peers GROUP BY 1, 2
),
cell_mad AS (
  SELECT p.provider_specialty, p.source_year,
    median(abs(p.payment_per_beneficiary - s.med_b)) AS mad_b, median(abs(p.payment_per_service - s.med_s)) AS mad_s
  FROM peers p JOIN cell_stats s USING (provider_specialty, source_year) GROUP BY 1, 2
),
ranked AS (
  SELECT p.*, s.* EXCLUDE (provider_specialty, source_year), m.mad_b, m.mad_s,
    percent_rank() OVER (PARTITION BY p.provider_specialty, p.source_year ORDER BY p.payment_per_beneficiary ASC NULLS LAST) AS pr_b,
    percent_rank() OVER (PARTITION BY p.provider_specialty, p.source_year ORDER BY p.payment_per_service ASC NULLS LAST) AS pr_s,
    p.peer_group_size >= 30 AS ok
  FROM peers p JOIN cell_stats s USING (provider_specialty, source_year)
  JOIN cell_mad m USING (provider_specialty, source_year)
),
provider_benchmark AS (
  SELECT rendering_npi, source_year, provider_specialty, provider_state, payment_per_beneficiary, payment_per_service,
    peer_group_size, ok AS benchmark_reliable,
    CASE WHEN ok THEN med_b END AS specialty_median_payment_per_beneficiary,
    CASE WHEN ok THEN p25_b END AS specialty_p25_payment_per_beneficiary,
    CASE WHEN ok THEN p75_b END AS specialty_p75_payment_per_beneficiary,
    CASE WHEN ok THEN p75_b - p25_b END AS specialty_iqr_payment_per_beneficiary,
    CASE WHEN ok THEN p90_b END AS specialty_p90_payment_per_beneficiary,
    CASE WHEN ok THEN pr_b END AS percentile_rank_payment_per_beneficiary,
    CASE WHEN ok AND med_b > 0 THEN payment_per_beneficiary / med_b END AS relative_cost_ratio_beneficiary,
    CASE WHEN ok AND mad_b > 0 THEN 0.6745 * (payment_per_beneficiary - med_b) / mad_b END
      AS robust_z_payment_per_beneficiary,
    CASE WHEN ok THEN med_s END AS specialty_median_payment_per_service,
    CASE WHEN ok THEN p75_s - p25_s END AS specialty_iqr_payment_per_service,
    CASE WHEN ok THEN p90_s END AS specialty_p90_payment_per_service,
    CASE WHEN ok THEN pr_s END AS percentile_rank_payment_per_service,
    CASE WHEN ok AND med_s > 0 THEN payment_per_service / med_s END AS relative_cost_ratio_service,
    CASE WHEN ok AND mad_s > 0 THEN 0.6745 * (payment_per_service - med_s) / mad_s END AS robust_z_payment_per_service
  FROM ranked
),
flags AS (
  SELECT *, percentile_rank_payment_per_beneficiary >= 0.9 AS f_p,
    payment_per_beneficiary > specialty_p75_payment_per_beneficiary + 1.5 * specialty_iqr_payment_per_beneficiary AS f_i,
    robust_z_payment_per_beneficiary > 3.5 AS f_z
  FROM provider_benchmark WHERE benchmark_reliable
),
provider_outlier AS (
  SELECT rendering_npi, source_year, provider_specialty, provider_state, peer_group_size, payment_per_beneficiary,
    specialty_median_payment_per_beneficiary, percentile_rank_payment_per_beneficiary,
    relative_cost_ratio_beneficiary, robust_z_payment_per_beneficiary,
    f_p AS flag_percentile_method, f_i AS flag_iqr_method, f_z AS flag_robust_z_method,
    CAST(f_p AS INTEGER) + CAST(f_i AS INTEGER) + CAST(f_z AS INTEGER) AS methods_triggered_count,
    true AS is_high_cost_outlier,
    'Statistical outliers represent unusual utilization or cost patterns relative to peer providers and do not by themselves indicate fraud, waste, abuse, or improper billing.' AS methodology_disclaimer
  FROM flags WHERE f_p OR f_i OR f_z
),
fact_provider_year AS (
  SELECT p.rendering_npi, p.source_year, p.provider_specialty, p.provider_state, p.distinct_hcpcs_codes,
    p.service_line_count, p.provider_total_beneficiaries, p.provider_total_services,
    p.provider_total_medicare_payment, p.provider_total_submitted_charge, p.provider_total_allowed_amount,
    p.payment_per_service, p.services_per_beneficiary, p.payment_per_beneficiary, p.payment_to_allowed_ratio,
    p.yoy_payment_change, p.yoy_payment_pct_change, p.yoy_services_change, p.yoy_services_pct_change,
    b.peer_group_size, b.benchmark_reliable, b.specialty_median_payment_per_beneficiary,
    b.specialty_p90_payment_per_beneficiary, b.percentile_rank_payment_per_beneficiary,
    b.relative_cost_ratio_beneficiary, b.robust_z_payment_per_beneficiary,
    coalesce(o.is_high_cost_outlier, false) AS is_high_cost_outlier,
    coalesce(o.methods_triggered_count, 0) AS outlier_methods_triggered_count
  FROM provider_year p
  LEFT JOIN provider_benchmark b USING (rendering_npi, source_year)
  LEFT JOIN provider_outlier o USING (rendering_npi, source_year)
),
dim_hcpcs AS (
  SELECT hcpcs_code, arg_max(hcpcs_description, source_year) FILTER (WHERE hcpcs_description IS NOT NULL)
      AS hcpcs_description,
    arg_max(is_drug_code, source_year) FILTER (WHERE is_drug_code IS NOT NULL) AS is_drug_code
  FROM procedure_year GROUP BY hcpcs_code
),
dim_provider AS (
  SELECT rendering_npi,
    arg_max(provider_name, source_year) FILTER (WHERE provider_name IS NOT NULL) AS provider_name,
    arg_max(provider_entity_type, source_year) FILTER (WHERE provider_entity_type IS NOT NULL) AS provider_entity_type,
    arg_max(provider_specialty, source_year) FILTER (WHERE provider_specialty IS NOT NULL) AS provider_specialty,
    arg_max(provider_state, source_year) FILTER (WHERE provider_state IS NOT NULL) AS provider_state,
    arg_max(provider_zip5, source_year) FILTER (WHERE provider_zip5 IS NOT NULL) AS provider_zip5,
    arg_max(provider_ruca_code, source_year) FILTER (WHERE provider_ruca_code IS NOT NULL) AS provider_ruca_code,
    arg_max(provider_ruca_desc, source_year) FILTER (WHERE provider_ruca_desc IS NOT NULL) AS provider_ruca_desc,
    arg_max(is_medicare_participating, source_year) FILTER (WHERE is_medicare_participating IS NOT NULL)
      AS is_medicare_participating_latest,
    min(source_year) AS first_observed_year, max(source_year) AS last_observed_year
  FROM provider_year GROUP BY rendering_npi
)
"""

_SILVER_COLUMNS = ("rendering_npi, provider_last_or_org_name, provider_first_name, provider_middle_initial, "
                   "provider_credentials, provider_entity_type, provider_address_line1, provider_address_line2, "
                   "provider_city, provider_state, provider_state_fips, provider_zip5, provider_ruca_code, "
                   "provider_ruca_desc, provider_country, provider_specialty, is_medicare_participating, "
                   "hcpcs_code, hcpcs_description, is_drug_code, place_of_service, total_beneficiaries, "
                   "total_services, total_bene_day_services, avg_submitted_charge, avg_medicare_allowed_amt, "
                   "avg_medicare_payment_amt, avg_medicare_standardized_amt, source_year, source_file, "
                   "source_vintage, est_total_medicare_payment, is_near_suppression_threshold")

_SERVICE_LINE_COLUMNS = ("rendering_npi, source_year, hcpcs_code, hcpcs_description, is_drug_code, place_of_service, "
                         "total_beneficiaries, total_services, total_bene_day_services, avg_submitted_charge, "
                         "avg_medicare_allowed_amt, avg_medicare_payment_amt, avg_medicare_standardized_amt, "
                         "est_total_medicare_payment, is_near_suppression_threshold")


def _q(body: str) -> str:
    return LAYERS + body


# Cleaned layer without the load timestamp, which differs per run.
SILVER_SERVICE_LINES_SQL = _q(f"SELECT {_SILVER_COLUMNS} FROM silver")
PROVIDER_YEAR_SQL = _q("SELECT * FROM provider_year")
PROVIDER_SERVICE_YEAR_SQL = _q(f"SELECT {_SERVICE_LINE_COLUMNS} FROM latest_lines")
SPECIALTY_YEAR_SQL = _q("SELECT * FROM specialty_year")
STATE_YEAR_SQL = _q("SELECT * FROM state_year")
PROCEDURE_YEAR_SQL = _q("""SELECT hcpcs_code, hcpcs_description, is_drug_code, source_year, provider_count,
  total_services, total_beneficiary_lines, total_medicare_payment, avg_payment_per_service, median_payment_per_service,
  yoy_payment_change, yoy_payment_pct_change FROM procedure_year""")
PROCEDURE_SPECIALTY_MIX_SQL = _q("""SELECT hcpcs_code, provider_specialty, max(source_year) AS source_year,
  count(DISTINCT rendering_npi) AS provider_count, CAST(sum(total_services) AS BIGINT) AS total_services,
  sum(est_total_medicare_payment) AS total_medicare_payment FROM latest_lines GROUP BY 1, 2""")
PROVIDER_BENCHMARK_SQL = _q("SELECT * FROM provider_benchmark")
PROVIDER_OUTLIER_SQL = _q("SELECT * FROM provider_outlier")
BRONZE_LOAD_SQL = _q("SELECT * FROM bronze")
GRAIN_DUPLICATES_SQL = _q("""SELECT rendering_npi, hcpcs_code, place_of_service, source_year, count(*) AS line_count
  FROM silver GROUP BY ALL HAVING count(*) > 1""")
ROWS_BY_YEAR_SQL = _q("""SELECT source_year, count(*) AS bronze_rows, count(*) AS silver_rows,
  count(DISTINCT rendering_npi) AS distinct_providers FROM silver GROUP BY 1""")
MISSINGNESS_SQL = _q("""SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE provider_specialty IS NULL) AS null_specialty,
  count(*) FILTER (WHERE provider_state IS NULL OR provider_state = '') AS null_or_empty_state,
  count(*) FILTER (WHERE total_beneficiaries IS NULL) AS null_beneficiaries,
  count(*) FILTER (WHERE avg_medicare_payment_amt IS NULL) AS null_payment FROM silver""")
SUPPRESSION_RATE_SQL = _q("""SELECT source_year,
  count(*) FILTER (WHERE is_near_suppression_threshold) AS flagged_lines, count(*) AS total_lines,
  CAST(round(100.0 * count(*) FILTER (WHERE is_near_suppression_threshold) / count(*), 2) AS DOUBLE) AS pct_flagged
  FROM silver GROUP BY 1""")
FILE_MANIFEST_SQL = """
SELECT coalesce(f.source_file, c.file_name) AS source_file, coalesce(f.data_rows, 0) AS data_rows,
  coalesce(f.distinct_providers, 0) AS distinct_providers, c.file_name IS NOT NULL AS in_catalog,
  CAST(c.source_year AS INTEGER) AS source_year, c.published_at
FROM (SELECT source_file, count(*) AS data_rows, count(DISTINCT Rndrng_NPI) AS distinct_providers
      FROM provider_service_raw GROUP BY 1) f
FULL OUTER JOIN release_catalog c ON f.source_file = c.file_name"""
CORE_TOTALS_SQL = _q("""SELECT source_year, sum(provider_total_medicare_payment) AS total_medicare_payments,
  count(DISTINCT rendering_npi) AS provider_count, CAST(sum(provider_total_services) AS BIGINT) AS total_services,
  CAST(sum(provider_total_beneficiaries) AS BIGINT) AS total_beneficiary_lines,
  sum(provider_total_submitted_charge) AS total_submitted_charges,
  sum(provider_total_allowed_amount) AS total_allowed_amount FROM fact_provider_year GROUP BY 1""")
CORE_RATIOS_SQL = _q("""SELECT source_year,
  sum(provider_total_medicare_payment) / NULLIF(count(DISTINCT rendering_npi), 0) AS payment_per_provider,
  sum(provider_total_medicare_payment) / NULLIF(sum(provider_total_beneficiaries), 0) AS payment_per_beneficiary,
  sum(provider_total_medicare_payment) / NULLIF(sum(provider_total_services), 0) AS payment_per_service,
  sum(provider_total_medicare_payment) / NULLIF(sum(provider_total_allowed_amount), 0) AS payment_to_allowed_ratio
  FROM fact_provider_year GROUP BY 1""")
CALENDAR_YOY_SQL = _q("""SELECT a.source_year, (a.p - b.p) / NULLIF(b.p, 0) AS yoy_payment_pct_change,
  (a.s - b.s) / NULLIF(b.s, 0) AS yoy_services_pct_change
  FROM (SELECT source_year, sum(provider_total_medicare_payment) p, sum(provider_total_services) s
        FROM fact_provider_year GROUP BY 1) a
  LEFT JOIN (SELECT source_year, sum(provider_total_medicare_payment) p, sum(provider_total_services) s
        FROM fact_provider_year GROUP BY 1) b ON b.source_year = a.source_year - 1""")
BENCHMARK_MEASURES_SQL = _q("""SELECT provider_specialty, source_year,
  avg(specialty_median_payment_per_beneficiary) AS avg_specialty_median_ppb,
  avg(percentile_rank_payment_per_beneficiary) AS avg_percentile_rank,
  avg(relative_cost_ratio_beneficiary) AS avg_relative_cost_ratio,
  avg(robust_z_payment_per_beneficiary) AS avg_robust_z
  FROM fact_provider_year WHERE provider_specialty IS NOT NULL GROUP BY 1, 2""")
OUTLIER_MEASURES_SQL = _q("""SELECT source_year,
  count(DISTINCT rendering_npi) FILTER (WHERE benchmark_reliable) AS benchmarkable_provider_count,
  count(DISTINCT rendering_npi) FILTER (WHERE is_high_cost_outlier) AS high_cost_provider_count,
  count(DISTINCT rendering_npi) FILTER (WHERE is_high_cost_outlier)
    / NULLIF(count(DISTINCT rendering_npi) FILTER (WHERE benchmark_reliable), 0) AS high_cost_provider_rate,
  'Statistical outliers represent unusual utilization or cost patterns relative to peer providers and do not by themselves indicate fraud, waste, abuse, or improper billing.' AS disclaimer
  FROM fact_provider_year GROUP BY 1""")
SPECIALTY_MEASURES_SQL = _q("""SELECT provider_specialty,
  sum(specialty_total_medicare_payment) AS specialty_total_payments,
  CAST(sum(provider_count) AS BIGINT) AS specialty_provider_count,
  avg(specialty_share_of_national_spend) AS share_of_national_spend,
  sum(specialty_total_medicare_payment) / NULLIF(sum(provider_count), 0) AS payment_per_provider
  FROM specialty_year GROUP BY 1""")
STATE_MEASURES_SQL = _q("""SELECT provider_state,
  sum(state_total_medicare_payment) AS state_total_payments,
  CAST(sum(provider_count) AS BIGINT) AS state_provider_count,
  avg(state_share_of_national_spend) AS share_of_national_spend,
  sum(state_total_medicare_payment) / NULLIF(sum(provider_count), 0) AS payment_per_provider
  FROM state_year GROUP BY 1""")
PROCEDURE_MEASURES_SQL = _q("""SELECT hcpcs_code, sum(total_medicare_payment) AS procedure_total_payments,
  CAST(sum(total_services) AS BIGINT) AS procedure_total_services,
  CAST(sum(provider_count) AS BIGINT) AS procedure_provider_count,
  sum(total_medicare_payment) / NULLIF(sum(total_services), 0) AS payment_per_service
  FROM procedure_year GROUP BY 1""")
SERVICE_LINE_MEASURES_SQL = _q("""SELECT sum(est_total_medicare_payment) AS service_line_payments,
  CAST(sum(total_services) AS BIGINT) AS service_line_volume,
  count(DISTINCT hcpcs_code) AS distinct_procedures_billed FROM latest_lines""")
PROCEDURE_MIX_MEASURES_SQL = _q("""SELECT provider_specialty, sum(est_total_medicare_payment)
  AS procedure_specialty_payments FROM latest_lines GROUP BY 1""")
PAYMENT_FEATURES_SQL = _q("""SELECT p.rendering_npi, p.source_year, p.provider_specialty, p.provider_state,
  p.provider_entity_type, p.is_medicare_participating, p.provider_ruca_code, p.distinct_hcpcs_codes,
  p.service_line_count, p.provider_total_medicare_payment,
  lag(p.provider_total_medicare_payment) OVER w AS prior_year_payment,
  lag(p.service_line_count) OVER w AS prior_year_service_line_count, b.peer_group_size
  FROM provider_year p LEFT JOIN provider_benchmark b USING (rendering_npi, source_year)
  WHERE p.provider_total_medicare_payment > 0
  WINDOW w AS (PARTITION BY p.rendering_npi ORDER BY p.source_year)""")
HIGH_COST_FEATURES_SQL = _q("""SELECT b.rendering_npi, b.source_year, b.provider_specialty, b.provider_state,
  p.provider_entity_type, p.is_medicare_participating, p.provider_ruca_code, p.distinct_hcpcs_codes,
  p.service_line_count, p.services_per_beneficiary, b.peer_group_size,
  CAST(b.percentile_rank_payment_per_beneficiary >= 0.9 AS INTEGER) AS is_high_cost_p90
  FROM provider_benchmark b JOIN provider_year p USING (rendering_npi, source_year) WHERE b.benchmark_reliable""")
BENCHMARK_COVERAGE_SQL = _q("""SELECT benchmark_reliable, count(*) AS row_count,
  CAST(100.0 * count(*) / sum(count(*)) OVER () AS DOUBLE) AS pct FROM provider_benchmark GROUP BY 1""")
METHOD_AGREEMENT_SQL = _q("""SELECT methods_triggered_count, count(*) AS row_count FROM provider_outlier GROUP BY 1""")
PAYMENT_TREND_SQL = _q("""
  SELECT 'provider' AS fact, source_year, sum(provider_total_medicare_payment) AS total_payment FROM provider_year GROUP BY 2
  UNION ALL SELECT 'specialty', source_year, sum(specialty_total_medicare_payment) FROM specialty_year GROUP BY 2
  UNION ALL SELECT 'state', source_year, sum(state_total_medicare_payment) FROM state_year GROUP BY 2
  UNION ALL SELECT 'procedure', source_year, sum(total_medicare_payment) FROM procedure_year GROUP BY 2""")
TOP_SPECIALTIES_SQL = _q("""SELECT CAST(row_number() OVER (ORDER BY total_payment DESC, provider_specialty) AS INTEGER)
  AS rank, provider_specialty, total_payment FROM (
  SELECT provider_specialty, sum(provider_total_medicare_payment) AS total_payment FROM provider_year
  WHERE source_year = (SELECT max(source_year) FROM provider_year) AND provider_specialty IS NOT NULL GROUP BY 1)
  QUALIFY rank <= 15""")
TOP_STATES_SQL = _q("""SELECT CAST(row_number() OVER (ORDER BY total_payment DESC, provider_state) AS INTEGER)
  AS rank, provider_state, total_payment FROM (
  SELECT provider_state, sum(provider_total_medicare_payment) AS total_payment FROM provider_year
  WHERE source_year = (SELECT max(source_year) FROM provider_year) AND provider_state IS NOT NULL GROUP BY 1)
  QUALIFY rank <= 15""")
TOP_PROCEDURES_SQL = _q("""SELECT CAST(row_number() OVER (ORDER BY total_payment DESC, hcpcs_description NULLS FIRST)
  AS INTEGER) AS rank, hcpcs_description, total_payment FROM (
  SELECT d.hcpcs_description, sum(p.total_medicare_payment) AS total_payment
  FROM procedure_year p LEFT JOIN dim_hcpcs d USING (hcpcs_code) GROUP BY 1) QUALIFY rank <= 15""")
PROVIDER_PROCEDURE_MIX_SQL = _q("""SELECT rendering_npi, CAST(row_number() OVER (PARTITION BY rendering_npi
  ORDER BY total_payment DESC NULLS LAST, hcpcs_description NULLS FIRST) AS INTEGER) AS rank, hcpcs_description,
  total_payment FROM (SELECT l.rendering_npi, d.hcpcs_description, sum(l.est_total_medicare_payment) AS total_payment
  FROM latest_lines l LEFT JOIN dim_hcpcs d USING (hcpcs_code) GROUP BY 1, 2) QUALIFY rank <= 10""")
PROVIDER_DETAIL_SQL = _q("""SELECT f.rendering_npi, f.source_year, d.provider_name, f.provider_specialty,
  f.provider_state, f.provider_total_medicare_payment AS total_payments, f.provider_total_services AS total_services,
  f.provider_total_beneficiaries AS total_beneficiary_lines,
  f.provider_total_medicare_payment / NULLIF(f.provider_total_services, 0) AS payment_per_service,
  f.provider_total_medicare_payment / NULLIF(f.provider_total_beneficiaries, 0) AS payment_per_beneficiary,
  f.percentile_rank_payment_per_beneficiary AS percentile_rank, f.relative_cost_ratio_beneficiary AS relative_cost_ratio
  FROM fact_provider_year f LEFT JOIN dim_provider d USING (rendering_npi)""")
PEER_COMPARISON_SQL = _q("""SELECT rendering_npi, is_high_cost_outlier,
  sum(provider_total_medicare_payment) / NULLIF(sum(provider_total_beneficiaries), 0) AS payment_per_beneficiary,
  avg(percentile_rank_payment_per_beneficiary) AS avg_percentile_rank,
  avg(relative_cost_ratio_beneficiary) AS avg_relative_cost_ratio FROM fact_provider_year GROUP BY 1, 2""")
OUTLIER_EXPLORER_SQL = _q("""SELECT o.rendering_npi, o.source_year, d.provider_name, o.provider_specialty,
  o.provider_state, o.payment_per_beneficiary, o.specialty_median_payment_per_beneficiary,
  o.relative_cost_ratio_beneficiary, o.percentile_rank_payment_per_beneficiary, o.robust_z_payment_per_beneficiary,
  o.methods_triggered_count FROM provider_outlier o LEFT JOIN dim_provider d USING (rendering_npi)""")
SPECIALTY_RANKING_SQL = _q("""SELECT provider_specialty, source_year, specialty_total_medicare_payment AS total_payments,
  provider_count, specialty_total_services AS total_services, specialty_total_beneficiary_lines AS total_beneficiary_lines,
  specialty_share_of_national_spend AS share_of_national_spend, payment_per_provider,
  specialty_median_payment_per_service AS median_payment_per_service FROM specialty_year""")
STATE_DETAIL_SQL = _q("""SELECT s.provider_state, r.state_name, r.census_region, s.source_year,
  s.state_total_medicare_payment AS total_payments, s.provider_count,
  s.state_share_of_national_spend AS share_of_national_spend, s.payment_per_provider, s.payment_per_beneficiary
  FROM state_year s LEFT JOIN state_regions r ON s.provider_state = r.state_code""")
PROCEDURE_DETAIL_SQL = _q("""SELECT p.hcpcs_code, d.hcpcs_description, sum(p.total_medicare_payment) AS total_payments,
  CAST(sum(p.total_services) AS BIGINT) AS total_services, CAST(sum(p.provider_count) AS BIGINT) AS provider_count,
  sum(p.total_medicare_payment) / NULLIF(sum(p.total_services), 0) AS payment_per_service
  FROM procedure_year p LEFT JOIN dim_hcpcs d USING (hcpcs_code) GROUP BY 1, 2""")
PROCEDURE_BY_STATE_SQL = _q("""SELECT l.hcpcs_code, d.provider_state, r.state_name,
  sum(l.est_total_medicare_payment) AS total_payment FROM latest_lines l
  LEFT JOIN dim_provider d USING (rendering_npi) LEFT JOIN state_regions r ON d.provider_state = r.state_code
  GROUP BY 1, 2, 3""")
PROVIDER_TRAJECTORY_SQL = _q("""SELECT f.rendering_npi, f.source_year, f.provider_total_medicare_payment,
  f.percentile_rank_payment_per_beneficiary, f.is_high_cost_outlier,
  (SELECT count(*) FROM fact_provider_year a WHERE a.rendering_npi = f.rendering_npi) AS observed_years,
  (SELECT count(*) FROM fact_provider_year a WHERE a.rendering_npi = f.rendering_npi AND a.is_high_cost_outlier) AS high_cost_years,
  (SELECT count(*) FROM fact_provider_year a WHERE a.rendering_npi = f.rendering_npi AND a.source_year <= f.source_year
     AND a.source_year > coalesce((SELECT max(b.source_year) FROM fact_provider_year b WHERE b.rendering_npi = f.rendering_npi
       AND b.source_year <= f.source_year AND b.is_high_cost_outlier IS NOT TRUE), 0)) AS high_cost_run
  FROM fact_provider_year f""")
PEER_CELL_SIZES_SQL = _q("""SELECT provider_specialty, source_year, count(*) AS peer_group_size,
  count(*) >= 30 AS benchmark_reliable FROM provider_benchmark GROUP BY 1, 2""")
UNPARSED_VALUES_SQL = _q("SELECT source_year, column_name, raw_value, count(*) AS line_count FROM (" + " UNION ALL ".join(
    f"SELECT source_year, '{c}' AS column_name, {c} AS raw_value, {parse(c)} AS number FROM bronze"
    for parse, columns in ((_count, ("Tot_Benes", "Tot_Srvcs", "Tot_Bene_Day_Srvcs")),
                           (_quantity, ("Rndrng_Prvdr_RUCA", "Avg_Sbmtd_Chrg", "Avg_Mdcr_Alowd_Amt", "Avg_Mdcr_Pymt_Amt",
                                        "Avg_Mdcr_Stdzd_Amt")))
    for c in columns) + ") WHERE raw_value IS NOT NULL AND number IS NULL GROUP BY 1, 2, 3")
DIM_YEAR_SQL = _q("SELECT DISTINCT source_year AS year, CAST(source_year AS VARCHAR) AS year_label FROM provider_year")
DIM_SPECIALTY_SQL = _q("""SELECT DISTINCT provider_specialty AS specialty FROM provider_year
  WHERE provider_specialty IS NOT NULL""")
DIM_GEOGRAPHY_SQL = _q("""SELECT state_code AS state, state_name, census_region, census_division FROM state_regions
  WHERE state_code IN (SELECT provider_state FROM provider_year WHERE provider_state IS NOT NULL)""")
DIM_PROVIDER_SQL = _q("SELECT * FROM dim_provider")
DIM_HCPCS_SQL = _q("SELECT * FROM dim_hcpcs")
DIM_PLACE_OF_SERVICE_SQL = _q("""SELECT DISTINCT place_of_service FROM latest_lines
  WHERE place_of_service IS NOT NULL""")
FACT_PROVIDER_YEAR_SQL = _q("SELECT * FROM fact_provider_year")
GEOGRAPHY_ROLLUP_SQL = _q("""SELECT s.source_year, r.census_region, r.census_division, r.state_name,
  CAST(grouping(r.census_region) + grouping(r.census_division) + grouping(r.state_name) AS INTEGER) AS level,
  sum(s.state_total_medicare_payment) AS total_payment, CAST(sum(s.provider_count) AS BIGINT) AS provider_count
  FROM state_year s LEFT JOIN state_regions r ON s.provider_state = r.state_code
  GROUP BY GROUPING SETS ((s.source_year, r.census_region, r.census_division, r.state_name),
    (s.source_year, r.census_region, r.census_division), (s.source_year, r.census_region), (s.source_year))""")
PAYMENT_HISTOGRAM_SQL = _q("""SELECT * FROM (WITH v AS (SELECT log10(provider_total_medicare_payment) AS v FROM provider_year
  WHERE source_year = (SELECT max(source_year) FROM provider_year) AND provider_total_medicare_payment > 0),
  r AS (SELECT min(v) lo, max(v) hi FROM v),
  b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((v - lo) / (hi - lo) * 60) AS INTEGER), 59) END AS bin
        FROM v, r),
  c AS (SELECT bin, count(*) AS n FROM b GROUP BY 1)
  SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * (hi - lo) / 60 AS bin_lower, lo + (g.bin + 1) * (hi - lo) / 60
    AS bin_upper, coalesce(c.n, 0) AS row_count
  FROM r, range(60) g(bin) LEFT JOIN c ON c.bin = g.bin WHERE lo IS NOT NULL)""")
RELEASE_REVISION_DIFF_SQL = f"""
WITH l AS (SELECT *, {_quantity('Tot_Srvcs')} * TRY_CAST(Avg_Mdcr_Pymt_Amt AS DOUBLE) AS payment,
    source_file = 'phys_svc_2021_rel1.csv' AS is_old
  FROM provider_service_raw WHERE source_file IN ('phys_svc_2021_rel1.csv', 'phys_svc_2021_rel2.csv')),
only_old AS (SELECT * EXCLUDE (source_file, is_old) FROM l WHERE is_old
  EXCEPT ALL SELECT * EXCLUDE (source_file, is_old) FROM l WHERE NOT is_old),
only_new AS (SELECT * EXCLUDE (source_file, is_old) FROM l WHERE NOT is_old
  EXCEPT ALL SELECT * EXCLUDE (source_file, is_old) FROM l WHERE is_old),
differing AS (SELECT Rndrng_NPI, HCPCS_Cd, Place_Of_Srvc FROM only_old
  UNION SELECT Rndrng_NPI, HCPCS_Cd, Place_Of_Srvc FROM only_new)
SELECT l.Rndrng_NPI, l.HCPCS_Cd, l.Place_Of_Srvc,
  CASE WHEN NOT bool_or(is_old) THEN 'added' WHEN bool_and(is_old) THEN 'removed' ELSE 'changed' END AS change,
  count(*) FILTER (is_old) AS old_lines, count(*) FILTER (NOT is_old) AS new_lines,
  sum(payment) FILTER (is_old) AS old_payment, sum(payment) FILTER (NOT is_old) AS new_payment
FROM l JOIN differing d ON l.Rndrng_NPI = d.Rndrng_NPI AND l.HCPCS_Cd = d.HCPCS_Cd
  AND l.Place_Of_Srvc IS NOT DISTINCT FROM d.Place_Of_Srvc
GROUP BY 1, 2, 3"""

MIX_ADJUSTED_COST_SQL = LAYERS + """,
priced AS (
  SELECT * FROM silver WHERE total_services > 0 AND est_total_medicare_payment IS NOT NULL
),
prices AS (
  SELECT hcpcs_code, place_of_service, source_year, sum(est_total_medicare_payment) / sum(total_services) AS price
  FROM priced GROUP BY ALL
),
costs AS (
  SELECT l.rendering_npi, l.source_year, sum(l.est_total_medicare_payment) AS actual_payment, sum(l.total_services * p.price) AS expected_payment
  FROM priced l JOIN prices p ON l.hcpcs_code IS NOT DISTINCT FROM p.hcpcs_code AND l.source_year = p.source_year
    AND l.place_of_service IS NOT DISTINCT FROM p.place_of_service
  GROUP BY ALL
)
SELECT rendering_npi, source_year, provider_specialty, actual_payment, expected_payment,
  actual_payment / NULLIF(expected_payment, 0) AS cost_index
FROM costs JOIN provider_year USING (rendering_npi, source_year)
"""

PAYMENT_GROWTH_DRIVERS_SQL = LAYERS + """,
steps AS (
  SELECT source_year AS y, lag(source_year) OVER (ORDER BY source_year) AS p FROM (SELECT DISTINCT source_year FROM proc_base)
),
pairs AS (
  SELECT DISTINCT hcpcs_code, y, p FROM steps JOIN proc_base ON source_year IN (y, p) WHERE p IS NOT NULL
),
known AS (
  SELECT k.hcpcs_code, k.y, coalesce(a.total_medicare_payment, 0) AS m1, coalesce(a.total_services, 0) AS s1,
    coalesce(b.total_medicare_payment, 0) AS m0, coalesce(b.total_services, 0) AS s0
  FROM pairs k LEFT JOIN proc_base a ON a.hcpcs_code = k.hcpcs_code AND a.source_year = k.y
  LEFT JOIN proc_base b ON b.hcpcs_code = k.hcpcs_code AND b.source_year = k.p
)
SELECT hcpcs_code, y AS source_year, m1 - m0 AS payment_change,
  CASE WHEN s0 > 0 AND s1 > 0 THEN (s1 - s0) * m0 / s0 ELSE 0 END AS volume_effect,
  CASE WHEN s0 > 0 AND s1 > 0 THEN m1 - s1 * m0 / s0 ELSE 0 END AS price_effect,
  CASE WHEN s0 > 0 AND s1 > 0 THEN 0 ELSE m1 - m0 END AS entry_exit_effect
FROM known
"""

GEOGRAPHIC_COST_DRIVERS_SQL = LAYERS + """,
kept AS (
  SELECT p.provider_state, p.source_year, s.total_services * s.avg_medicare_payment_amt AS actual,
    s.total_services * s.avg_medicare_standardized_amt AS standardized, s.total_beneficiaries AS beneficiaries
  FROM silver s JOIN provider_year p USING (rendering_npi, source_year)
  WHERE s.total_services IS NOT NULL AND s.total_beneficiaries IS NOT NULL AND s.avg_medicare_payment_amt IS NOT NULL
    AND s.avg_medicare_standardized_amt IS NOT NULL AND p.provider_state <> ''
),
ratios AS (
  SELECT provider_state, source_year, sum(actual) / NULLIF(sum(beneficiaries), 0) AS per_beneficiary,
    sum(standardized) / NULLIF(sum(beneficiaries), 0) AS standardized, sum(actual) / NULLIF(sum(standardized), 0) AS rate
  FROM kept GROUP BY GROUPING SETS ((provider_state, source_year), (source_year))
)
SELECT s.provider_state, s.source_year, s.per_beneficiary AS payment_per_beneficiary,
  s.standardized AS standardized_payment_per_beneficiary, s.rate AS payment_rate,
  s.per_beneficiary / NULLIF(n.per_beneficiary, 0) AS relative_cost,
  s.standardized / NULLIF(n.standardized, 0) AS utilization_index, s.rate / NULLIF(n.rate, 0) AS price_index
FROM ratios s JOIN ratios n ON s.source_year = n.source_year AND n.provider_state IS NULL WHERE s.provider_state IS NOT NULL
"""

PROVIDER_ATTRIBUTE_HISTORY_SQL = LAYERS + """,
marked AS (
  SELECT *, row(provider_name, provider_entity_type, provider_specialty, provider_state, provider_zip5, provider_ruca_code,
    provider_ruca_desc, is_medicare_participating) AS attributes FROM provider_year
),
changes AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND attributes IS NOT DISTINCT FROM lag(attributes) OVER w THEN 0 ELSE 1 END AS starts
  FROM marked WINDOW w AS (PARTITION BY rendering_npi ORDER BY source_year)
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY rendering_npi ORDER BY source_year) AS run FROM changes
),
intervals AS (
  SELECT rendering_npi, run, min(source_year) AS valid_from, any_value(attributes) AS attributes, count(*) AS observed_years,
    min(provider_name) AS provider_name, min(provider_entity_type) AS provider_entity_type, min(provider_specialty) AS provider_specialty,
    min(provider_state) AS provider_state, min(provider_zip5) AS provider_zip5, min(provider_ruca_code) AS provider_ruca_code,
    min(provider_ruca_desc) AS provider_ruca_desc, bool_and(is_medicare_participating) AS is_medicare_participating,
    sum(provider_total_medicare_payment) AS total_medicare_payment
  FROM runs GROUP BY rendering_npi, run
)
SELECT rendering_npi, valid_from, lead(valid_from) OVER w - 1 AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
  provider_name, provider_entity_type, provider_specialty, provider_state, provider_zip5, provider_ruca_code, provider_ruca_desc,
  is_medicare_participating, observed_years, total_medicare_payment
FROM intervals WINDOW w AS (PARTITION BY rendering_npi ORDER BY valid_from)
"""
