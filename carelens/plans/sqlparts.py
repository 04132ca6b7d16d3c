"""Reference SQL (DuckDB dialect) shared by the jobs' own checks.

Each job module keeps the full reference statement for what it computes next
to its code; these are the common table expressions those statements reuse.
The views are named after the raw tables.
"""

# Raw ZIP text to five digits, as in carelens.functions.keys.zip5_of_text.
ZIP5_OF_TEXT = """CASE
  WHEN regexp_matches(z2, '^[0-9]{1,5}$') THEN lpad(z2, 5, '0')
  WHEN regexp_matches(z2, '^[0-9]{6,9}$') THEN substr(lpad(z2, 9, '0'), 1, 5)
END"""


def zip5_sql(col: str) -> str:
    """Reference-SQL form of the raw ZIP text rule."""
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    z2 = (f"(CASE WHEN regexp_matches({trimmed}, '^[0-9]{{5}}-[0-9]{{4}}$') "
          f"THEN replace({trimmed}, '-', '') ELSE {trimmed} END)")
    return ZIP5_OF_TEXT.replace("z2", z2)


def zip5_of_int_sql(col: str) -> str:
    """Reference-SQL form of the integer ZIP rule."""
    return f"CASE WHEN {col} BETWEEN 0 AND 99999 THEN lpad(CAST({col} AS VARCHAR), 5, '0') END"


CURRENT_CTE = f"""current_py AS (
  SELECT *, {zip5_sql('zip')} AS zip5
  FROM provider_years
  QUALIFY row_number() OVER (PARTITION BY npi, year
                             ORDER BY loaded_at DESC NULLS LAST, source_file DESC NULLS LAST) = 1
)"""

INCOME_CTE = f"""income_means AS (
  SELECT {zip5_of_int_sql('zipcode')} AS zip5, year, avg(a00100) AS avg_income,
         count(*) AS brackets, sum(n1) AS returns
  FROM zip_income GROUP BY 1, 2
)"""

PANEL_MEASURES = """hcpcs_count, services_count, unique_beneficiaries, total_submitted_charges,
  total_allowed_amount, total_payment_amount, hcpcs_drug_count, drug_services_count,
  unique_beneficiaries_drug, drug_submitted_charges, drug_allowed_amount, drug_payment_amount,
  hcpcs_medical_count, medical_services_count, unique_beneficiaries_medical,
  medical_submitted_charges, medical_allowed_amount, medical_payment_amount,
  avg_beneficiary_age, bene_age_lt_65, bene_age_65_74, bene_age_75_84, bene_age_gt_84,
  bene_female, bene_male, bene_race_white, bene_race_black, bene_race_api,
  bene_race_hispanic, bene_race_native, bene_race_other, bene_medicare_only,
  bene_dual_eligible, pct_alzheimers, pct_asthma, pct_atrial_fib, pct_cancer, pct_kidney,
  pct_copd, pct_depression, pct_diabetes, pct_heart_failure, pct_hyperlipidemia,
  pct_hypertension, pct_ischemic_heart, pct_osteoporosis, pct_arthritis, pct_schizophrenia,
  pct_stroke, avg_hcc_risk_score, total_std_payment, drug_std_payment, medical_std_payment"""

PANEL_CTE = f"""panel AS (
  SELECT c.npi, c.year, c.zip5, c.state, c.entity_code, c.provider_type,
         {PANEL_MEASURES.replace(chr(10) + '  ', ' ')}, i.avg_income
  FROM current_py c JOIN income_means i ON i.zip5 = c.zip5 AND i.year = c.year
  WHERE c.country = 'US' AND c.mpi = 'Y'
)"""

# The panel as a WITH clause; a statement appends its own SELECT.
WITH_PANEL = f"WITH {CURRENT_CTE},\n{INCOME_CTE},\n{PANEL_CTE}\n"

COUNTY_MEANS_CTE = """co_county AS (
  SELECT state_name, county_code, CAST(year(date_local) AS INTEGER) AS year, parameter_name,
         avg(arithmetic_mean) AS co_mean, count(arithmetic_mean) AS readings
  FROM (SELECT DISTINCT * FROM co_daily)
  GROUP BY 1, 2, 3, 4
)"""

CO_ZIP_CTE = f"""co_zip AS (
  SELECT {zip5_of_int_sql('z.zip')} AS zip5, m.year, m.state_name, z.county_fips, m.co_mean
  FROM co_county m
  JOIN zip_crosswalk z ON z.state_name = m.state_name AND m.county_code = z.county_fips % 1000
  WHERE m.parameter_name = 'Carbon monoxide' AND m.co_mean IS NOT NULL
    AND z.county_fips IS NOT NULL AND z.zip BETWEEN 0 AND 99999
)"""

PANEL_AIR_CTE = """panel_air AS (
  SELECT p.*, c.co_mean FROM panel p JOIN co_zip c ON c.zip5 = p.zip5 AND c.year = p.year
)"""

WITH_PANEL_AIR = f"WITH {CURRENT_CTE},\n{INCOME_CTE},\n{PANEL_CTE},\n{COUNTY_MEANS_CTE},\n{CO_ZIP_CTE},\n{PANEL_AIR_CTE}\n"
