"""Declared schemas of the five raw inputs.

Reading with these schemas instead of inferring them keeps ZIPs as text,
keeps integer codes integral and avoids a type-inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Person and address fields of a provider delivery, in delivery order.
PROVIDER_IDENTITY = [
    ("npi", "bigint"), ("year", "int"),
    ("last_name", "string"), ("first_name", "string"), ("middle_initial", "string"),
    ("credentials", "string"), ("gender", "string"), ("entity_code", "string"),
    ("street1", "string"), ("street2", "string"), ("city", "string"), ("zip", "string"),
    ("state", "string"), ("country", "string"), ("provider_type", "string"), ("mpi", "string"),
]

# Measure columns of a provider delivery, in delivery order.  The two
# suppress indicators are text flags, not measures.
PROVIDER_MEASURES = [
    ("hcpcs_count", "int"), ("services_count", "double"), ("unique_beneficiaries", "int"),
    ("total_submitted_charges", "double"), ("total_allowed_amount", "double"),
    ("total_payment_amount", "double"),
    ("drug_suppress_indicator", "string"),
    ("hcpcs_drug_count", "int"), ("drug_services_count", "double"),
    ("unique_beneficiaries_drug", "int"), ("drug_submitted_charges", "double"),
    ("drug_allowed_amount", "double"), ("drug_payment_amount", "double"),
    ("medical_suppress_indicator", "string"),
    ("hcpcs_medical_count", "int"), ("medical_services_count", "double"),
    ("unique_beneficiaries_medical", "int"), ("medical_submitted_charges", "double"),
    ("medical_allowed_amount", "double"), ("medical_payment_amount", "double"),
    ("avg_beneficiary_age", "int"),
    ("bene_age_lt_65", "int"), ("bene_age_65_74", "int"), ("bene_age_75_84", "int"),
    ("bene_age_gt_84", "int"), ("bene_female", "int"), ("bene_male", "int"),
    ("bene_race_white", "int"), ("bene_race_black", "int"), ("bene_race_api", "int"),
    ("bene_race_hispanic", "int"), ("bene_race_native", "int"), ("bene_race_other", "int"),
    ("bene_medicare_only", "int"), ("bene_dual_eligible", "int"),
    ("pct_alzheimers", "int"), ("pct_asthma", "int"), ("pct_atrial_fib", "int"),
    ("pct_cancer", "int"), ("pct_kidney", "int"), ("pct_copd", "int"),
    ("pct_depression", "int"), ("pct_diabetes", "int"), ("pct_heart_failure", "int"),
    ("pct_hyperlipidemia", "int"), ("pct_hypertension", "int"), ("pct_ischemic_heart", "int"),
    ("pct_osteoporosis", "int"), ("pct_arthritis", "int"), ("pct_schizophrenia", "int"),
    ("pct_stroke", "int"),
    ("avg_hcc_risk_score", "double"),
]

# Standardized payments: only deliveries from 2014 on carry these.
PROVIDER_STD_PAYMENTS = [
    ("total_std_payment", "double"), ("drug_std_payment", "double"),
    ("medical_std_payment", "double"),
]

# Lineage fields added when a delivery lands.
PROVIDER_LINEAGE = [("source_file", "string"), ("loaded_at", "timestamp_ntz")]

PROVIDER_FIELDS = PROVIDER_IDENTITY + PROVIDER_MEASURES + PROVIDER_STD_PAYMENTS + PROVIDER_LINEAGE

# First year whose deliveries carry the standardized payment columns.
STD_PAYMENT_FIRST_YEAR = 2014

STUDY_YEARS = (2012, 2013, 2014, 2015, 2016)

ZIP_CROSSWALK_FIELDS = [
    ("zip", "int"), ("lat", "double"), ("lng", "double"), ("city", "string"),
    ("state_id", "string"), ("state_name", "string"), ("zcta", "boolean"),
    ("population", "bigint"), ("density", "double"), ("county_fips", "int"),
    ("county_name", "string"), ("county_weights", "string"), ("imprecise", "boolean"),
    ("military", "boolean"), ("timezone", "string"),
]

ZIP_INCOME_FIELDS = [
    ("year", "int"), ("statefips", "int"), ("state", "string"), ("zipcode", "int"),
    ("agi_stub", "int"), ("n1", "double"), ("mars1", "bigint"), ("mars2", "bigint"),
    ("mars4", "bigint"), ("numdep", "bigint"), ("a00100", "double"), ("n00200", "double"),
    ("a00200", "double"), ("n00300", "double"), ("a00300", "double"), ("a02650", "double"),
    ("n18425", "double"), ("a18425", "double"),
]

# Daily monitor summaries; carbon monoxide and hazardous pollutants share it.
AIR_DAILY_FIELDS = [
    ("state_code", "int"), ("county_code", "int"), ("site_num", "int"),
    ("parameter_code", "int"), ("poc", "int"), ("latitude", "double"),
    ("longitude", "double"), ("datum", "string"), ("parameter_name", "string"),
    ("sample_duration", "string"), ("pollutant_standard", "string"), ("date_local", "date"),
    ("units_of_measure", "string"), ("event_type", "string"), ("observation_count", "int"),
    ("observation_percent", "double"), ("arithmetic_mean", "double"),
    ("first_max_value", "double"), ("first_max_hour", "int"), ("aqi", "int"),
    ("method_code", "int"), ("method_name", "string"), ("local_site_name", "string"),
    ("address", "string"), ("state_name", "string"), ("county_name", "string"),
    ("city_name", "string"), ("cbsa_name", "string"), ("date_of_last_change", "date"),
    ("loaded_at", "timestamp_ntz"),
]

# The fields that identify one daily monitor reading.
AIR_MONITOR_KEY = ["state_code", "county_code", "site_num", "parameter_code", "poc",
                   "sample_duration", "date_local"]


def ddl(fields: list[tuple[str, str]]) -> str:
    """Fields as a DDL column list."""
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


def struct(fields: list[tuple[str, str]]) -> StructType:
    """Fields as a StructType."""
    return StructType.fromDDL(ddl(fields))


TABLE_FIELDS = {
    "provider_years": PROVIDER_FIELDS,
    "zip_crosswalk": ZIP_CROSSWALK_FIELDS,
    "zip_income": ZIP_INCOME_FIELDS,
    "co_daily": AIR_DAILY_FIELDS,
    "hap_daily": AIR_DAILY_FIELDS,
    "csv_lines": [("file_name", "string"), ("line_no", "bigint"), ("line", "string")],
}

# Columns that every yearly provider file has, and those wanted of an income file.
PROVIDER_CSV_FIELDS = [f for f in PROVIDER_IDENTITY + PROVIDER_MEASURES if f[0] != "year"]
INCOME_CSV_FIELDS = [f for f in ZIP_INCOME_FIELDS
                     if f[0] in ("statefips", "state", "zipcode", "agi_stub", "n1", "a00100")]


def table_schema(name: str) -> StructType:
    """Declared schema of one raw table."""
    return struct(TABLE_FIELDS[name])


def provider_delivery_fields(year: int) -> list[tuple[str, str]]:
    """Columns of one yearly provider file as delivered (before lineage)."""
    fields = PROVIDER_IDENTITY + PROVIDER_MEASURES
    if year >= STD_PAYMENT_FIRST_YEAR:
        fields = fields + PROVIDER_STD_PAYMENTS
    return fields


def panel_measure_names() -> list[str]:
    """Measure columns carried into the panel (suppress flags excluded)."""
    return [n for n, t in PROVIDER_MEASURES + PROVIDER_STD_PAYMENTS
            if not n.endswith("_suppress_indicator")]
