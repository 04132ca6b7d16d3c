"""Panel profiling, cleaning, risk tiers and descriptive reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.operators import profile as prof
from carelens.operators.joins import join_dimension
from carelens.operators.provider import current_provider_years, in_cohort
from carelens.operators.quantiles import approx_cuts, exact_cuts, tier_of
from carelens.plans.panel_store import load_panel
from carelens.plans.sqlparts import CURRENT_CTE, WITH_PANEL
from carelens.sources.schemas import PROVIDER_MEASURES, PROVIDER_STD_PAYMENTS, panel_measure_names
from carelens.sources.tables import read_table

SCORE = "avg_hcc_risk_score"
TERTILES = [(1, 3), (2, 3)]
APPROX_TIER_ACCURACY = 10_000  # rank error at most n / 10,000, within the 0.001 * n allowed
TIER_NAMES = ["Low", "Medium", "High"]


def panel_for_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written panel, for jobs that read it several times (no lineage to the raw tables)."""
    return load_panel(spark, data_dir)


# Panel columns with their types, for the reference statements below.
_TYPES = dict(PROVIDER_MEASURES + PROVIDER_STD_PAYMENTS)
PANEL_TYPES = ([("npi", "bigint"), ("year", "int"), ("zip5", "string"), ("state", "string"),
                ("entity_code", "string"), ("provider_type", "string")]
               + [(n, _TYPES[n]) for n in panel_measure_names()] + [("avg_income", "double")])


def _missing_sql(name: str, kind: str) -> str:
    test = f"{name} IS NULL" + (f" OR isnan({name})" if kind == "double" else "")
    return f"count(*) FILTER (WHERE {test})"


_MISSING_ROWS = "\n  UNION ALL ".join(
    f"SELECT '{n}' AS column_name, {i + 1} AS position, {_missing_sql(n, k)} AS missing, "
    f"count(*) AS rows FROM panel" for i, (n, k) in enumerate(PANEL_TYPES))
WITH_MISSING = WITH_PANEL + f", missing AS (\n  {_MISSING_ROWS}\n)\n"


def panel_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percent per panel column that has gaps."""
    return prof.missing_profile(load_panel(spark, data_dir))


PANEL_MISSING_PROFILE_SQL = WITH_MISSING + """
SELECT column_name, missing, round_even(100.0 * missing / rows, 1) AS percent
FROM missing WHERE missing > 0 ORDER BY percent DESC, column_name"""


def panel_missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of panel columns, how many have gaps, and the row count."""
    return prof.missing_summary(load_panel(spark, data_dir))


PANEL_MISSING_SUMMARY_SQL = WITH_MISSING + """
SELECT CAST(count(*) AS INTEGER) AS columns, CAST(count(*) FILTER (WHERE missing > 0) AS INTEGER)
       AS with_missing, max(rows) AS rows FROM missing"""


def sparse_columns(spark: SparkSession, data_dir: str, max_missing: float = 0.30) -> DataFrame:
    """Panel columns more than 30% missing: the ones dropped before modelling."""
    return prof.sparse_columns(load_panel(spark, data_dir), max_missing)


SPARSE_COLUMNS_SQL = WITH_MISSING + """
SELECT column_name, missing / rows AS missing_share FROM missing WHERE missing / rows > 0.3"""


def complete_case_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows, and rows with no missing value in any column."""
    return prof.complete_case_count(load_panel(spark, data_dir))


COMPLETE_CASE_COUNT_SQL = WITH_PANEL + "SELECT count(*) AS rows, count(*) FILTER (WHERE NOT (" + \
    " OR ".join(f"({n} IS NULL" + (f" OR isnan({n}))" if k == "double" else ")")
                for n, k in PANEL_TYPES) + ")) AS complete FROM panel"


def panel_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel column as categorical (text) or numeric, in panel order."""
    roles = prof.column_roles(load_panel(spark, data_dir))
    return spark.createDataFrame(roles, "column_name string, position int, role string")


def clean_panel_frame(panel: DataFrame, max_missing: float = 0.30) -> DataFrame:
    """Drop sparse columns, then fill numeric gaps with zero.

    The risk score is the label source, so it is not filled: a missing
    score must not turn into a low score.
    """
    sparse = prof.sparse_column_names(panel, max_missing)
    kept = panel.drop(*sparse)
    fill = [c for c in prof.numeric_columns(kept) if c != SCORE]
    return prof.fill_missing(kept, 0, fill)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table: sparse columns dropped, numeric gaps filled with zero."""
    return clean_panel_frame(panel_for_passes(spark, data_dir))


def risk_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the risk score."""
    return prof.describe_column(load_panel(spark, data_dir), SCORE)


RISK_SCORE_SUMMARY_SQL = WITH_PANEL + f"""
SELECT count({SCORE}) AS count, avg({SCORE}) AS mean, stddev_samp({SCORE}) AS stddev,
       min({SCORE}) AS min, max({SCORE}) AS max FROM panel"""


def risk_score_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the panel's risk score."""
    return prof.histogram(panel_for_passes(spark, data_dir), SCORE, bins)


RISK_SCORE_HISTOGRAM_SQL = WITH_PANEL + f""",
r AS (SELECT min({SCORE}) AS lo, max({SCORE}) AS hi FROM panel),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 1
                  ELSE CAST(least(floor(({SCORE} - r.lo) / ((r.hi - r.lo) / 20)) + 1, 20) AS INTEGER)
             END AS bin, r.lo, r.hi
      FROM panel, r WHERE {SCORE} IS NOT NULL)
SELECT bin, CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * ((hi - lo) / 20) END AS lower,
       CASE WHEN hi = lo THEN hi ELSE lo + bin * ((hi - lo) / 20) END AS upper, count(*) AS rows
FROM b GROUP BY bin, lo, hi"""


def tiered(panel: DataFrame, cut1: float, cut2: float) -> DataFrame:
    """Scored panel rows with their tier under the given cuts."""
    return (panel.where(F.col(SCORE).isNotNull())
            .select("npi", "year", SCORE, tier_of(SCORE, [cut1, cut2]).alias("tier"),
                    F.lit(cut1).cast("double").alias("cut1"),
                    F.lit(cut2).cast("double").alias("cut2")))


def exact_tertiles(panel: DataFrame) -> tuple[float, float]:
    """Exact tertile cuts of the panel's risk score."""
    _, (cut1, cut2) = exact_cuts(panel, SCORE, TERTILES)
    return cut1, cut2


def risk_tiers_frame(panel: DataFrame) -> DataFrame:
    """Scored panel rows with tiers from exact tertiles."""
    cut1, cut2 = exact_tertiles(panel)
    return tiered(panel, cut1, cut2)


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score cut at exact tertiles into tiers 0, 1 and 2 (a score on a cut goes up)."""
    return risk_tiers_frame(panel_for_passes(spark, data_dir))


RISK_TIERS_CTE = f""",
s AS (SELECT npi, year, {SCORE}, count(*) OVER () AS n,
             row_number() OVER (ORDER BY {SCORE}) AS rn
      FROM panel WHERE {SCORE} IS NOT NULL),
c AS (SELECT min({SCORE}) FILTER (WHERE rn * 3 >= n) AS cut1,
             min({SCORE}) FILTER (WHERE rn * 3 >= 2 * n) AS cut2 FROM s),
tiers AS (
  SELECT npi, year, {SCORE},
         CAST(CASE WHEN {SCORE} < cut1 THEN 0 WHEN {SCORE} < cut2 THEN 1 ELSE 2 END AS INTEGER) AS tier,
         cut1, cut2
  FROM s, c)
"""

RISK_TIERS_SQL = WITH_PANEL + RISK_TIERS_CTE + "SELECT * FROM tiers"


def risk_tiers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tertile tiers from approximate quantiles (rank error at most 0.0001 * n)."""
    panel = panel_for_passes(spark, data_dir)
    cut1, cut2 = approx_cuts(panel.where(F.col(SCORE).isNotNull()), SCORE,
                             [1 / 3, 2 / 3], APPROX_TIER_ACCURACY)
    return tiered(panel, cut1, cut2)


def risk_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per year and tier, tiers cut over all years pooled."""
    return (risk_tiers(spark, data_dir).groupBy("year", "tier")
            .agg(F.count(F.lit(1)).alias("rows")))


RISK_TIER_COUNTS_SQL = WITH_PANEL + RISK_TIERS_CTE + \
    "SELECT year, tier, count(*) AS rows FROM tiers GROUP BY year, tier"


def charge_percentiles_approx(spark: SparkSession, data_dir: str,
                              accuracy: int = 1_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total charges per provider type.

    Each group's sketch is built per task and merged, so a provider type
    holding a large share of rows adds no hot task.  Rank error is at most
    rows / accuracy.
    """
    q = F.percentile_approx("total_submitted_charges", [0.5, 0.9, 0.99], accuracy)
    return (load_panel(spark, data_dir).groupBy("provider_type")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("provider_type", "rows", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def distinct_providers_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cohort providers per state and year (HyperLogLog++)."""
    current = current_provider_years(read_table(spark, data_dir, "provider_years"))
    return (current.where(in_cohort()).groupBy("state", "year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("npi", rsd).alias("providers")))


def provider_type_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers, total charges and mean risk score per provider type and year.

    The panel holds one row per (npi, year), so the providers of a
    (type, year) group are its rows: no distinct aggregation is needed.
    """
    return (load_panel(spark, data_dir).groupBy("provider_type", "year")
            .agg(F.count(F.lit(1)).alias("providers"),
                 F.sum("total_submitted_charges").alias("total_charges"),
                 F.avg(SCORE).alias("mean_risk")))


PROVIDER_TYPE_YEAR_SUMMARY_SQL = WITH_PANEL + f"""
SELECT provider_type, year, count(DISTINCT npi) AS providers,
       sum(total_submitted_charges) AS total_charges, avg({SCORE}) AS mean_risk
FROM panel GROUP BY provider_type, year"""


def provider_risk_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in risk score and ratio of charges against the provider's previous year.

    A window over each provider's few years (no self-join); gaps are not
    bridged.
    """
    w = Window.partitionBy("npi").orderBy("year")
    prev = (load_panel(spark, data_dir)
            .select("npi", "year", SCORE, "total_submitted_charges",
                    F.lag("year").over(w).alias("prev_year"),
                    F.lag(SCORE).over(w).alias("prev_score"),
                    F.lag("total_submitted_charges").over(w).alias("prev_charges")))
    return (prev.where(F.col("prev_year") == F.col("year") - 1)
            .select("npi", "year",
                    (F.col(SCORE) - F.col("prev_score")).alias("risk_change"),
                    F.when(F.col("prev_charges") != 0,
                           F.col("total_submitted_charges") / F.col("prev_charges"))
                    .alias("charges_ratio")))


PROVIDER_RISK_TRAJECTORY_SQL = WITH_PANEL + f"""
SELECT p.npi, p.year, p.{SCORE} - q.{SCORE} AS risk_change,
       CASE WHEN q.total_submitted_charges <> 0
            THEN p.total_submitted_charges / q.total_submitted_charges END AS charges_ratio
FROM panel p JOIN panel q ON q.npi = p.npi AND q.year = p.year - 1"""


DISTINCT_PROVIDERS_EXACT_SQL = f"""WITH {CURRENT_CTE}
SELECT state, year, count(*) AS rows, count(DISTINCT npi) AS providers
FROM current_py WHERE country = 'US' AND mpi = 'Y' GROUP BY state, year"""


def provider_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of mean charges and mean risk score per provider type.

    The panel is first reduced to one row per (type, year) by a partial
    aggregation; the lag then runs over at most a handful of years per type.
    Rows appear for a type's years that follow a year it was present in.
    """
    per_year = (load_panel(spark, data_dir).groupBy("provider_type", "year")
                .agg(F.count(F.lit(1)).alias("providers"),
                     F.avg("total_submitted_charges").alias("mean_charges"),
                     F.avg(SCORE).alias("mean_risk")))
    w = Window.partitionBy("provider_type").orderBy("year")
    lagged = per_year.select("*", F.lag("year").over(w).alias("prev_year"),
                             F.lag("mean_charges").over(w).alias("prev_charges"),
                             F.lag("mean_risk").over(w).alias("prev_risk"))
    return (lagged.where(F.col("prev_year") == F.col("year") - 1)
            .select("provider_type", "year", "providers",
                    F.when(F.col("prev_charges") != 0,
                           F.col("mean_charges") / F.col("prev_charges")).alias("charges_ratio"),
                    (F.col("mean_risk") - F.col("prev_risk")).alias("risk_change")))


PROVIDER_TYPE_DRIFT_SQL = WITH_PANEL + f""",
t AS (SELECT provider_type, year, count(*) AS providers,
             avg(total_submitted_charges) AS mean_charges, avg({SCORE}) AS mean_risk
      FROM panel GROUP BY provider_type, year)
SELECT a.provider_type, a.year, a.providers,
       CASE WHEN b.mean_charges <> 0 THEN a.mean_charges / b.mean_charges END AS charges_ratio,
       a.mean_risk - b.mean_risk AS risk_change
FROM t a JOIN t b ON b.provider_type IS NOT DISTINCT FROM a.provider_type AND b.year = a.year - 1"""


def provider_peer_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider-year's charges and risk score as z-scores among its peers.

    Peers share provider type, state and year (null is a group of its own).
    Group means and sample deviations come from a partial aggregation, so a
    large group adds no hot task; the per-group table (one row per type,
    state and year) is joined back after its size is checked.  A z-score is
    null when the value is null or the group has fewer than two values or no
    spread.
    """
    panel = load_panel(spark, data_dir).select(
        "npi", "year", "provider_type", "state", "total_submitted_charges", SCORE)
    keys = ["provider_type", "state", "year"]
    stats = panel.groupBy(*keys).agg(
        F.avg("total_submitted_charges").alias("m_charges"),
        F.stddev_samp("total_submitted_charges").alias("s_charges"),
        F.avg(SCORE).alias("m_risk"), F.stddev_samp(SCORE).alias("s_risk"))
    joined = join_dimension(panel, stats, keys, "inner", null_safe=True)

    def z(value: str, mean: str, sd: str):
        return F.when(F.col(sd) > 0, (F.col(value) - F.col(mean)) / F.col(sd))

    return joined.select("npi", "year", "provider_type", "state",
                         z("total_submitted_charges", "m_charges", "s_charges").alias("charges_z"),
                         z(SCORE, "m_risk", "s_risk").alias("risk_z"))


PROVIDER_PEER_ZSCORES_SQL = WITH_PANEL + f""",
g AS (SELECT provider_type, state, year, avg(total_submitted_charges) AS mc,
             stddev_samp(total_submitted_charges) AS sc, avg({SCORE}) AS mr,
             stddev_samp({SCORE}) AS sr
      FROM panel GROUP BY provider_type, state, year)
SELECT p.npi, p.year, p.provider_type, p.state,
       CASE WHEN g.sc > 0 THEN (p.total_submitted_charges - g.mc) / g.sc END AS charges_z,
       CASE WHEN g.sr > 0 THEN (p.{SCORE} - g.mr) / g.sr END AS risk_z
FROM panel p JOIN g ON g.provider_type IS NOT DISTINCT FROM p.provider_type
                   AND g.state IS NOT DISTINCT FROM p.state AND g.year = p.year"""
