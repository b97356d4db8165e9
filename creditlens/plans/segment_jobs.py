"""Further segment reports on the clean loan book: single attributes, combinations, money
exposure, time cohorts and the statistics a risk team reads next to a default rate.

All are single-pass aggregations over the clean table with map-side partial aggregation;
the long dimension report unpivots each clean row into one narrow row per attribute before
grouping, so one scan serves every attribute.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.bands import (
    credit_to_income_band,
    income_band,
    loan_bracket,
    month_start,
    utc_date,
    whole_years,
)
from creditlens.functions.rates import default_rate, exact_mean, fraction, half_up_percent
from creditlens.operators.cleaning import all_present
from creditlens.operators.segments import exposure_summary, outcome_profile, segment_rate
from creditlens.operators.stats import pearson_by_feature, wilson_interval
from creditlens.plans.cleaning_jobs import (
    LATEST_COMPLETE_ROW_PER_ID_SQL,
    LATEST_ROW_PER_ID_SQL,
    clean_frame,
    dedup_applications,
)
from creditlens.schema import CATEGORY_COLUMNS, NUMERIC_FEATURES, REQUIRED_COLUMNS
from creditlens.sources.tables import read_applications


def _by_stored_key(clean: DataFrame, key: str) -> DataFrame:
    report = segment_rate(clean, [key], rate_name="default_rate")
    return report.orderBy(F.asc_nulls_first(key))


def default_by_income_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per stored income type, null its own row."""
    return _by_stored_key(clean_frame(spark, data_dir), "Client_Income_Type")


def default_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per stored education level, null its own row."""
    return _by_stored_key(clean_frame(spark, data_dir), "Client_Education")


def default_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per occupation."""
    return _by_stored_key(clean_frame(spark, data_dir), "Client_Occupation")


def default_by_city_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per stored city rating, out-of-range ratings kept."""
    return _by_stored_key(clean_frame(spark, data_dir), "Client_City_Rating")


def default_by_housing_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per housing type."""
    return _by_stored_key(clean_frame(spark, data_dir), "Client_Housing_Type")


def default_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per gender."""
    return _by_stored_key(clean_frame(spark, data_dir), "Client_Gender")


def default_by_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per stored number of children, each count its own row."""
    return _by_stored_key(clean_frame(spark, data_dir), "Child_Count")


def default_by_credit_bureau_enquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per number of credit bureau enquiries in the last year."""
    return _by_stored_key(clean_frame(spark, data_dir), "Credit_Bureau")


def default_by_employment_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per whole year of employment; unknown employment is its own row."""
    clean = clean_frame(spark, data_dir).select(
        whole_years("Employed_Days").alias("employment_years"), "IsDefault"
    )
    return _by_stored_key(clean, "employment_years")


def default_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per stored (weekday, hour) cell of the application time."""
    keys = ["Application_Process_Day", "Application_Process_Hour"]
    report = segment_rate(clean_frame(spark, data_dir), keys, rate_name="default_rate")
    return report.orderBy(*[F.asc_nulls_first(k) for k in keys])


ASSET_KEYS = ["Car_Owned", "Bike_Owned", "House_Own", "Active_Loan"]


def default_by_asset_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per combination of car, bike and house ownership and other active loans."""
    report = segment_rate(clean_frame(spark, data_dir), ASSET_KEYS, rate_name="default_rate")
    return report.orderBy(*[F.asc_nulls_first(k) for k in ASSET_KEYS])


def default_by_credit_to_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per band of loan amount relative to yearly income."""
    clean = clean_frame(spark, data_dir).select(
        credit_to_income_band().alias("credit_to_income_band"), "IsDefault"
    )
    return _by_stored_key(clean, "credit_to_income_band")


def npl_by_income_band_and_loan_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk matrix: default rate per income band and loan size bracket."""
    clean = clean_frame(spark, data_dir).select(
        income_band().alias("Income_Band"), loan_bracket().alias("loan_bracket"), "IsDefault"
    )
    return segment_rate(clean, ["Income_Band", "loan_bracket"]).orderBy("Income_Band", "loan_bracket")


def exposure_by_loan_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money-weighted default exposure per loan size bracket."""
    clean = clean_frame(spark, data_dir).select(
        loan_bracket().alias("loan_bracket"), "Credit_Amount", "IsDefault"
    )
    return exposure_summary(clean, ["loan_bracket"]).drop("total_defaults").orderBy("loan_bracket")


def exposure_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money-weighted default exposure per employer organization type."""
    report = exposure_summary(clean_frame(spark, data_dir), ["Type_Organization"]).drop("total_defaults")
    return report.orderBy("Type_Organization")


PROFILE_BY_CONTRACT = [
    "avg_income",
    "avg_loan_amount",
    "avg_monthly_repayment",
    "avg_age_years",
    "avg_years_employed",
    "avg_credit_score_2",
    "avg_credit_bureau_enquiries",
]


def borrower_profile_by_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower feature averages per contract type and outcome."""
    keys = ["Loan_Contract_Type", "IsDefault"]
    report = outcome_profile(clean_frame(spark, data_dir), keys, PROFILE_BY_CONTRACT)
    return report.orderBy(*[F.asc_nulls_first(k) for k in keys])


# Categorical attributes reported in the long dimension table, in output order.
DIMENSIONS = [
    "Accompany_Client",
    "Client_Income_Type",
    "Client_Education",
    "Client_Marital_Status",
    "Client_Gender",
    "Loan_Contract_Type",
    "Client_Housing_Type",
    "Client_Occupation",
    "Type_Organization",
    "Client_Permanent_Match_Tag",
    "Client_Contact_Work_Tag",
    "Client_City_Rating",
]


def npl_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate for every value of every categorical attribute, in one long table.

    Each clean row becomes one (dimension, value) row per attribute; the partial aggregate
    right after the unpivot collapses them to one row per distinct value and map task.
    """
    clean = clean_frame(spark, data_dir)
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in DIMENSIONS]
    )
    long = clean.select(F.inline(pairs), "IsDefault")
    report = segment_rate(long, ["dimension", "value"])
    return report.orderBy("dimension", F.asc_nulls_first("value"))


def default_by_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per combination of missing required fields, to see whether cleaning biases it.

    Looks at the latest row of every application, complete or not.  ``missing_fields`` is empty
    for the rows that cleaning keeps.
    """
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS])
    return (
        dedup_applications(spark, data_dir).groupBy(missing.alias("missing_fields"))
        .agg(
            F.count(F.lit(1)).alias("total_loans"), F.sum("IsDefault").alias("total_defaults"),
            default_rate().alias("default_rate"),
        )
        .orderBy("missing_fields")
    )


def top_organizations_by_npl(spark: SparkSession, data_dir: str, limit: int = 10, min_loans: int = 30) -> DataFrame:
    """The riskiest employer organization types among those with at least ``min_loans`` loans.

    Ranked by the unrounded rate, ties by name; the ranking is a top-k over the (small)
    per-organization aggregate, planned as a per-partition take-ordered and merge.
    """
    per_org = clean_frame(spark, data_dir).groupBy("Type_Organization").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum("IsDefault").cast("bigint").alias("total_defaults"),
        default_rate().alias("npl_rate"),
    )
    raw_rate = fraction("total_defaults", "total_loans")
    top = (
        per_org.where(F.col("total_loans") >= min_loans)
        .withColumn("__rate", raw_rate)
        .orderBy(F.desc_nulls_last("__rate"), F.asc("Type_Organization"))
        .limit(limit)
    )
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.desc_nulls_last("__rate"), F.asc("Type_Organization"))).cast("int"),
    )
    return ranked.select("rank", "Type_Organization", "total_loans", "total_defaults", "npl_rate").orderBy("rank")


def monthly_application_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate and lending volume per UTC calendar month of application."""
    clean = clean_frame(spark, data_dir).select(
        month_start("applied_at").alias("cohort_month"), "IsDefault", "Credit_Amount"
    )
    report = segment_rate(
        clean,
        ["cohort_month"],
        rate_name="default_rate",
        extra_aggs=[
            F.sum("Credit_Amount").cast("double").alias("total_credit"),
            exact_mean("Credit_Amount").alias("avg_credit"),
        ],
    )
    return report.orderBy("cohort_month")


def cumulative_npl_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book-level default rate as it stood at the end of each month since the first loan.

    Monthly counts are aggregated first (one row per month), the calendar of months is
    generated between the first and last month, and running totals are taken over that
    monthly table, whose size is the number of months covered, not the number of loans.
    """
    clean = clean_frame(spark, data_dir).select(month_start("applied_at").alias("as_of_month"), "IsDefault")
    monthly = clean.groupBy("as_of_month").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("IsDefault").alias("defaults")
    )
    calendar = monthly.agg(F.min("as_of_month").alias("lo"), F.max("as_of_month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("as_of_month")
    )
    filled = calendar.join(monthly, "as_of_month", "left")
    running = Window.orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = filled.select(
        "as_of_month",
        F.coalesce(F.sum("loans").over(running), F.lit(0)).cast("bigint").alias("total_loans"),
        F.sum("defaults").over(running).cast("bigint").alias("total_defaults"),
    )
    return totals.withColumn("npl_rate", half_up_percent("total_defaults", "total_loans")).orderBy("as_of_month")


def daily_application_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows, distinct IDs and complete rows per UTC submission date of raw applications."""
    raw = read_applications(spark, data_dir).select(
        utc_date("applied_at").alias("application_date"), "ID", *REQUIRED_COLUMNS
    )
    return (
        raw.groupBy("application_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("ID").alias("distinct_ids"),
            F.count(F.when(all_present(REQUIRED_COLUMNS), F.lit(1))).alias("complete_rows"),
        )
        .orderBy("application_date")
    )


def segment_rate_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per employer type with its 95% Wilson score interval."""
    per_org = clean_frame(spark, data_dir).groupBy("Type_Organization").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.coalesce(F.sum("IsDefault"), F.lit(0)).cast("bigint").alias("total_defaults"),
    )
    lower, upper = wilson_interval(F.col("total_defaults"), F.col("total_loans"))
    return per_org.select(
        "Type_Organization",
        "total_loans",
        "total_defaults",
        fraction("total_defaults", "total_loans").alias("rate"),
        lower.alias("lower"),
        upper.alias("upper"),
    ).orderBy("Type_Organization")


def default_rate_lift_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employer type's default rate relative to the whole clean book.

    The book-wide rate re-aggregates the per-organization rows into one row, which is joined
    back on a constant key; that side is a single row, so broadcasting it is always safe,
    and the per-organization shuffle is reused rather than recomputed.
    """
    per_org = clean_frame(spark, data_dir).groupBy("Type_Organization").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum("IsDefault").cast("bigint").alias("total_defaults"),
    )
    book = per_org.agg(
        fraction(F.sum("total_defaults"), F.sum("total_loans")).alias("overall_rate")
    ).withColumn("__book", F.lit(1))
    joined = per_org.withColumn("__book", F.lit(1)).join(F.broadcast(book), "__book")
    with_rates = joined.select(
        "Type_Organization",
        "total_loans",
        "total_defaults",
        fraction("total_defaults", "total_loans").alias("org_rate"),
        "overall_rate",
    )
    lift = F.when(F.col("overall_rate") != 0, F.col("org_rate") / F.col("overall_rate"))
    return with_rates.withColumn("lift", lift).orderBy("Type_Organization")


def feature_correlation_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric borrower feature with the default outcome."""
    return pearson_by_feature(clean_frame(spark, data_dir), NUMERIC_FEATURES, "IsDefault")


INTERACTION_ATTRIBUTES = [*CATEGORY_COLUMNS, "Client_Permanent_Match_Tag", "Client_Contact_Work_Tag", "Client_City_Rating"]


def risk_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of attribute values and how much riskier they are together than each alone suggests.

    Loans are first combined over all attributes, so only distinct profiles are spread over the
    pairs of attributes.  Every loan has exactly one value pair per pair of attributes, so the
    values' own shares are sums over the finished pairs.
    """
    profiles = (
        clean_frame(spark, data_dir).groupBy(*[F.col(a).cast("string").alias(a) for a in INTERACTION_ATTRIBUTES])
        .agg(F.count(F.lit(1)).alias("loans"), F.coalesce(F.sum("IsDefault"), F.lit(0)).alias("defaults"))
    )
    names = ["first_attribute", "first_value", "second_attribute", "second_value"]
    pairs = [
        F.struct(*[c.alias(n) for c, n in zip((F.lit(a), F.col(a), F.lit(b), F.col(b)), names)])
        for a, b in combinations(INTERACTION_ATTRIBUTES, 2)
    ]
    counted = profiles.select("loans", "defaults", F.inline(F.array(*pairs))).groupBy(*names).agg(
        F.sum("loans").alias("total_loans"), F.sum("defaults").alias("total_defaults")
    )

    def share_within(*keys: str):
        group = Window.partitionBy("first_attribute", "second_attribute", *keys)
        return F.sum("total_defaults").over(group) / F.sum("total_loans").over(group)

    together = F.col("total_defaults") / F.col("total_loans") * share_within()
    return counted.withColumn(
        "interaction", F.try_divide(together, share_within("first_value") * share_within("second_value"))
    )


# Reference SQL (DuckDB dialect) over the raw table registered as ``loan_applications``.
def _pct(num: str, den: str) -> str:
    return (
        f"CASE WHEN ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST((20000 * CAST(({num}) AS HUGEINT) + CAST(({den}) AS HUGEINT)) // (2 * CAST(({den}) AS HUGEINT)) AS DOUBLE)"
        f" / 100.0 END"
    )


_CLEAN = f"({LATEST_COMPLETE_ROW_PER_ID_SQL})"
_RATE = _pct("sum(IsDefault)", "count(*)")
_COUNTS = f"count(*) AS total_loans, CAST(sum(IsDefault) AS BIGINT) AS total_defaults, {_RATE}"


def _by_key_sql(key_expr: str, name: str) -> str:
    return (
        f"SELECT {key_expr} AS {name}, {_COUNTS} AS default_rate FROM {_CLEAN} "
        f"GROUP BY 1 ORDER BY 1 NULLS FIRST"
    )


DEFAULT_BY_INCOME_TYPE_SQL = _by_key_sql("Client_Income_Type", "Client_Income_Type")
DEFAULT_BY_EDUCATION_SQL = _by_key_sql("Client_Education", "Client_Education")
DEFAULT_BY_OCCUPATION_SQL = _by_key_sql("Client_Occupation", "Client_Occupation")
DEFAULT_BY_CITY_RATING_SQL = _by_key_sql("Client_City_Rating", "Client_City_Rating")
DEFAULT_BY_HOUSING_TYPE_SQL = _by_key_sql("Client_Housing_Type", "Client_Housing_Type")
DEFAULT_BY_GENDER_SQL = _by_key_sql("Client_Gender", "Client_Gender")
DEFAULT_BY_CHILDREN_SQL = _by_key_sql("Child_Count", "Child_Count")
DEFAULT_BY_CREDIT_BUREAU_SQL = _by_key_sql("Credit_Bureau", "Credit_Bureau")
DEFAULT_BY_EMPLOYMENT_YEARS_SQL = _by_key_sql("CAST(trunc(Employed_Days / 365.0) AS INTEGER)", "employment_years")
DEFAULT_BY_CREDIT_TO_INCOME_BAND_SQL = _by_key_sql(
    "CASE WHEN Client_Income IS NULL OR Client_Income = 0 OR Credit_Amount IS NULL THEN NULL "
    "WHEN Credit_Amount / Client_Income < 2 THEN '< 2' WHEN Credit_Amount / Client_Income < 4 THEN '2 - 4' "
    "WHEN Credit_Amount / Client_Income < 6 THEN '4 - 6' ELSE '>= 6' END",
    "credit_to_income_band",
)

DEFAULT_BY_WEEKDAY_HOUR_SQL = f"""
SELECT Application_Process_Day, Application_Process_Hour, {_COUNTS} AS default_rate
FROM {_CLEAN} GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

DEFAULT_BY_ASSET_OWNERSHIP_SQL = f"""
SELECT Car_Owned, Bike_Owned, House_Own, Active_Loan, {_COUNTS} AS default_rate
FROM {_CLEAN} GROUP BY 1, 2, 3, 4 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
"""

_BAND = (
    "CASE WHEN Client_Income < 50000 THEN 'Under 50k' WHEN Client_Income < 100000 THEN '50k - 100k' "
    "WHEN Client_Income < 200000 THEN '100k - 200k' ELSE '200k+' END"
)
_BRACKET = (
    "CASE WHEN Credit_Amount < 200000 THEN 'Small (< 200K)' "
    "WHEN Credit_Amount BETWEEN 200000 AND 500000 THEN 'Medium (200K - 500K)' "
    "WHEN Credit_Amount BETWEEN 500001 AND 1000000 THEN 'Large (500K - 1M)' ELSE 'Very Large (> 1M)' END"
)

NPL_BY_INCOME_BAND_AND_LOAN_BRACKET_SQL = f"""
SELECT {_BAND} AS Income_Band, {_BRACKET} AS loan_bracket, {_COUNTS} AS npl_rate
FROM {_CLEAN} GROUP BY 1, 2 ORDER BY 1, 2
"""

_BAD = "sum(CASE WHEN IsDefault = 1 THEN Credit_Amount ELSE 0 END)"
_EXPOSURE = (
    f"count(*) AS total_loans, CAST(sum(Credit_Amount) AS DOUBLE) AS total_loan_amount, "
    f"CAST({_BAD} AS DOUBLE) AS total_loan_amount_defaulted, "
    f"{_pct(f'CAST({_BAD} * 100 AS HUGEINT)', 'CAST(sum(Credit_Amount) * 100 AS HUGEINT)')} AS pct_amount_defaulted"
)

EXPOSURE_BY_LOAN_BRACKET_SQL = f"SELECT {_BRACKET} AS loan_bracket, {_EXPOSURE} FROM {_CLEAN} GROUP BY 1 ORDER BY 1"
EXPOSURE_BY_ORGANIZATION_SQL = (
    f"SELECT Type_Organization, {_EXPOSURE} FROM {_CLEAN} GROUP BY 1 ORDER BY 1"
)


def _mean(col: str) -> str:
    return f"CAST(sum({col}) AS DOUBLE) / count({col})"


BORROWER_PROFILE_BY_CONTRACT_TYPE_SQL = f"""
SELECT Loan_Contract_Type, IsDefault, count(*) AS total_borrowers,
  {_mean("Client_Income")} AS avg_income, {_mean("Credit_Amount")} AS avg_loan_amount,
  {_mean("Loan_Annuity")} AS avg_monthly_repayment, {_mean("Age_Days")} / 365.0 AS avg_age_years,
  {_mean("Employed_Days")} / 365.0 AS avg_years_employed, {_mean("Score_Source_2")} AS avg_credit_score_2,
  {_mean("Credit_Bureau")} AS avg_credit_bureau_enquiries
FROM {_CLEAN} GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

NPL_BY_DIMENSION_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, {_COUNTS} AS npl_rate FROM {_CLEAN} GROUP BY 2"
    for d in DIMENSIONS
)

TOP_ORGANIZATIONS_BY_NPL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY CAST(total_defaults AS DOUBLE) / total_loans DESC NULLS LAST,
                                Type_Organization) AS INTEGER) AS rank,
       Type_Organization, total_loans, total_defaults, npl_rate
FROM (SELECT Type_Organization, {_COUNTS} AS npl_rate FROM {_CLEAN} GROUP BY 1)
WHERE total_loans >= 30
ORDER BY rank LIMIT 10
"""

MONTHLY_APPLICATION_COHORTS_SQL = f"""
SELECT CAST(date_trunc('month', applied_at AT TIME ZONE 'UTC') AS DATE) AS cohort_month, {_COUNTS} AS default_rate,
       CAST(sum(Credit_Amount) AS DOUBLE) AS total_credit, {_mean("Credit_Amount")} AS avg_credit
FROM {_CLEAN} GROUP BY 1 ORDER BY 1
"""

CUMULATIVE_NPL_BY_MONTH_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', applied_at AT TIME ZONE 'UTC') AS DATE) AS mon, count(*) AS loans,
         sum(IsDefault) AS defaults
  FROM {_CLEAN} GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(mon), max(mon), INTERVAL 1 MONTH)) AS DATE) AS as_of_month FROM m
), c AS (
  SELECT as_of_month, CAST((SELECT sum(loans) FROM m WHERE mon <= as_of_month) AS BIGINT) AS total_loans,
         CAST((SELECT sum(defaults) FROM m WHERE mon <= as_of_month) AS BIGINT) AS total_defaults
  FROM cal
)
SELECT as_of_month, total_loans, total_defaults, {_pct("total_defaults", "total_loans")} AS npl_rate
FROM c ORDER BY 1
"""

DAILY_APPLICATION_VOLUME_SQL = """
SELECT CAST(applied_at AT TIME ZONE 'UTC' AS DATE) AS application_date, count(*) AS rows,
       count(DISTINCT ID) AS distinct_ids,
       count(*) FILTER (WHERE Credit_Amount IS NOT NULL AND Loan_Annuity IS NOT NULL
         AND Client_Occupation IS NOT NULL AND Type_Organization IS NOT NULL
         AND Social_Circle_Default IS NOT NULL) AS complete_rows
FROM loan_applications GROUP BY 1 ORDER BY 1
"""

SEGMENT_RATE_CONFIDENCE_INTERVALS_SQL = f"""
WITH g AS (
  SELECT Type_Organization, count(*) AS n, CAST(coalesce(sum(IsDefault), 0) AS BIGINT) AS d FROM {_CLEAN} GROUP BY 1
), r AS (SELECT *, CAST(d AS DOUBLE) / n AS p, 1.959964 * 1.959964 AS z2 FROM g)
SELECT Type_Organization, n AS total_loans, d AS total_defaults, p AS rate,
  greatest(0.0, (p + z2 / (2 * n)) / (1 + z2 / n) - 1.959964 * sqrt(p * (1 - p) / n + z2 / (4.0 * n * n)) / (1 + z2 / n))
    AS lower,
  least(1.0, (p + z2 / (2 * n)) / (1 + z2 / n) + 1.959964 * sqrt(p * (1 - p) / n + z2 / (4.0 * n * n)) / (1 + z2 / n))
    AS upper
FROM r ORDER BY 1
"""

DEFAULT_RATE_LIFT_BY_ORGANIZATION_SQL = f"""
WITH g AS (SELECT Type_Organization, count(*) AS total_loans, CAST(sum(IsDefault) AS BIGINT) AS total_defaults
           FROM {_CLEAN} GROUP BY 1),
o AS (SELECT CAST(sum(IsDefault) AS DOUBLE) / count(*) AS overall_rate FROM {_CLEAN})
SELECT Type_Organization, total_loans, total_defaults, CAST(total_defaults AS DOUBLE) / total_loans AS org_rate,
       overall_rate, CASE WHEN overall_rate <> 0 THEN (CAST(total_defaults AS DOUBLE) / total_loans) / overall_rate END
       AS lift
FROM g, o ORDER BY 1
"""

FEATURE_CORRELATION_WITH_DEFAULT_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, count(*) FILTER (WHERE {f} IS NOT NULL AND IsDefault IS NOT NULL) AS pairs, "
    f"CASE WHEN count(*) FILTER (WHERE {f} IS NOT NULL AND IsDefault IS NOT NULL) >= 2 "
    f"AND var_pop(CAST({f} AS DOUBLE)) FILTER (WHERE IsDefault IS NOT NULL) > 0 "
    f"AND var_pop(CAST(IsDefault AS DOUBLE)) FILTER (WHERE {f} IS NOT NULL) > 0 "
    f"THEN corr(CAST({f} AS DOUBLE), CAST(IsDefault AS DOUBLE)) END AS correlation FROM {_CLEAN}"
    for f in NUMERIC_FEATURES
)

DEFAULT_BY_MISSING_FIELDS_SQL = f"""
SELECT concat_ws(',', CASE WHEN Credit_Amount IS NULL THEN 'Credit_Amount' END, CASE WHEN Loan_Annuity IS NULL THEN 'Loan_Annuity' END,
                 CASE WHEN Client_Occupation IS NULL THEN 'Client_Occupation' END,
                 CASE WHEN Type_Organization IS NULL THEN 'Type_Organization' END,
                 CASE WHEN Social_Circle_Default IS NULL THEN 'Social_Circle_Default' END) AS missing_fields,
       count(*) AS total_loans, CAST(sum(IsDefault) AS BIGINT) AS total_defaults,
       CAST((20000 * sum(IsDefault) + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 AS default_rate
FROM ({LATEST_ROW_PER_ID_SQL}) GROUP BY 1 ORDER BY 1
"""

RISK_INTERACTIONS_SQL = (
    f"WITH c AS MATERIALIZED (SELECT * FROM {_CLEAN}), p AS ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS a, CAST({a} AS VARCHAR) AS x, '{b}' AS b, CAST({b} AS VARCHAR) AS y, count(*) AS n, "
        f"CAST(coalesce(sum(IsDefault), 0) AS BIGINT) AS d FROM c GROUP BY ALL"
        for a, b in combinations(INTERACTION_ATTRIBUTES, 2)
    )
    + "), s AS ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS k, CAST({a} AS VARCHAR) AS v, coalesce(sum(IsDefault), 0) / count(*) AS r FROM c GROUP BY ALL"
        for a in INTERACTION_ATTRIBUTES
    )
    + """)
SELECT a, x, b, y, n, d,
       CASE WHEN f.r * g.r <> 0 THEN d / n * (SELECT sum(IsDefault) / count(*) FROM c) / (f.r * g.r) END AS interaction
FROM p JOIN s f ON a = f.k AND x IS NOT DISTINCT FROM f.v JOIN s g ON b = g.k AND y IS NOT DISTINCT FROM g.v
"""
)
