"""Data-quality jobs over the raw application table: schema checks, missing values, codes
outside their domains, spelling variants of categories and fields that change between
resubmissions of one application.

Column-wise profiles are one global aggregate over a single scan, unpivoted afterwards.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.schema import (
    APPLICATION_COLUMNS,
    APPLICATION_FIELDS,
    APPLIED_AT,
    CATEGORY_COLUMNS,
    DOUBLE_COLUMNS,
    type_name,
)
from creditlens.sources.tables import read_applications, read_table


def _long(pairs: list[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(n).alias(name_col), c.alias(value_col)) for n, c in pairs]))


def schema_check(df: DataFrame) -> DataFrame:
    """One row per expected application column: expected type, found type and whether they agree."""
    spark = df.sparkSession
    found = {f.name: type_name(f.dataType) for f in df.schema.fields}
    rows = [
        (name, type_name(dtype), found.get(name), found.get(name) == type_name(dtype))
        for name, dtype in APPLICATION_FIELDS + [APPLIED_AT]
    ]
    schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("expected_type", T.StringType()),
            T.StructField("found_type", T.StringType()),
            T.StructField("ok", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def validate_application_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected against found type for each of the 41 application columns of the raw table."""
    return schema_check(read_table(spark, data_dir, "loan_applications"))


def application_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per raw application column (empty strings, zeros and NaN are values)."""
    raw = read_applications(spark, data_dir)
    wide = raw.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"__n{i}") for i, c in enumerate(APPLICATION_COLUMNS)],
    )
    long = wide.select(
        "__total",
        _long([(c, F.col(f"__n{i}")) for i, c in enumerate(APPLICATION_COLUMNS)], "column_name", "null_rows"),
    )
    return long.select(
        "column_name",
        F.col("__total").cast("bigint").alias("total_rows"),
        F.col("null_rows").cast("bigint"),
        F.try_divide(F.col("null_rows").cast("double"), F.col("__total").cast("double")).alias("null_share"),
    )


_FLAGS = ["Car_Owned", "Bike_Owned", "Active_Loan", "House_Own", "Mobile_Tag", "Homephone_Tag", "Workphone_Working", "IsDefault"]
_NON_NEGATIVE = [
    "Client_Income",
    "Credit_Amount",
    "Loan_Annuity",
    "Child_Count",
    "Client_Family_Members",
    "Age_Days",
    "Employed_Days",
    "Registration_Days",
    "ID_Days",
    "Own_House_Age",
    "Phone_Change",
    "Credit_Bureau",
]
_UNIT_INTERVAL = ["Score_Source_1", "Score_Source_2", "Score_Source_3", "Social_Circle_Default"]


def domain_rules() -> list[tuple[str, Column]]:
    """Per checked column, a predicate that is true for a non-null value outside its domain."""
    rules: list[tuple[str, Column]] = [(c, ~F.col(c).isin(0, 1)) for c in _FLAGS]
    rules.append(("Application_Process_Day", ~F.col("Application_Process_Day").between(0, 6)))
    rules.append(("Application_Process_Hour", ~F.col("Application_Process_Hour").between(0, 23)))
    rules.append(("Client_City_Rating", ~F.col("Client_City_Rating").between(1, 3)))
    rules.append(("Loan_Contract_Type", ~F.col("Loan_Contract_Type").isin("CL", "RL")))
    rules.append(("Client_Marital_Status", ~F.col("Client_Marital_Status").isin("D", "S", "M", "W")))
    rules.extend(
        (c, F.isnan(F.col(c)) | (F.col(c) < 0) | (F.col(c) > 1)) for c in _UNIT_INTERVAL
    )
    rules.extend((c, F.col(c) < 0) for c in _NON_NEGATIVE)
    return rules


def invalid_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per checked column whose non-null value breaks its documented domain."""
    raw = read_applications(spark, data_dir)
    rules = domain_rules()
    wide = raw.agg(
        *[F.count(F.when(F.col(c).isNotNull() & rule, F.lit(1))).alias(f"__r{i}") for i, (c, rule) in enumerate(rules)]
    )
    return wide.select(
        _long([(c, F.col(f"__r{i}").cast("bigint")) for i, (c, _) in enumerate(rules)], "column_name", "invalid_rows")
    )


def _normal_form(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


normal_form = F.pandas_udf(_normal_form, T.StringType())


def category_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values that differ only by case, surrounding white space or Unicode form.

    Values are first reduced to distinct (column, value) pairs with counts; only those few
    rows pass through the vectorized Unicode normalization.
    """
    raw = read_applications(spark, data_dir)
    long = raw.select(_long([(c, F.col(c)) for c in CATEGORY_COLUMNS], "column_name", "raw_value")).where(
        F.col("raw_value").isNotNull()
    )
    counts = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    normed = counts.withColumn("normalized_value", normal_form("raw_value"))
    shared = (
        normed.groupBy("column_name", "normalized_value")
        .agg(F.count(F.lit(1)).alias("__variants"))
        .where(F.col("__variants") >= 2)
        .drop("__variants")
    )
    return (
        normed.join(shared, ["column_name", "normalized_value"], "left_semi")
        .select("column_name", "raw_value", "normalized_value", F.col("rows").cast("bigint"))
        .orderBy("column_name", "normalized_value", "raw_value")
    )


def _comparable(c: str) -> Column:
    col = F.col(c)
    if c in DOUBLE_COLUMNS:
        # -0.0 and 0.0 are one value; text keeps them apart, so normalise first.
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    if c == "applied_at":
        col = F.unix_micros(col)  # local time as text repeats an hour when clocks go back
    return col.cast("string")


def resubmission_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application ID delivered in differing versions, the fields whose values differ.

    Exact copies are collapsed first by grouping on the whole row (map-side), so a
    resubmission repeated many times costs one row per version.  Only IDs with at least two
    versions are unpivoted to (field, value) pairs.
    """
    raw = read_applications(spark, data_dir)
    versions = raw.groupBy(*APPLICATION_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    multi = versions.groupBy("ID").agg(F.count(F.lit(1)).alias("__versions")).where(F.col("__versions") > 1)
    changed = versions.join(multi.select("ID"), "ID", "left_semi")
    fields = [c for c in APPLICATION_COLUMNS if c != "ID"]
    long = changed.select("ID", _long([(c, _comparable(c)) for c in fields], "column_name", "value"))
    per_value = long.groupBy("ID", "column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_value.groupBy("ID", "column_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
        .where(F.col("versions") > 1)
        .orderBy("ID", "column_name")
    )


# Reference SQL (DuckDB dialect) over the raw table registered as ``loan_applications``.
APPLICATION_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows, "
    f"CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS DOUBLE) / count(*) END AS null_share "
    f"FROM loan_applications"
    for c in APPLICATION_COLUMNS
)

_RULES_SQL = (
    [(c, f"{c} NOT IN (0, 1)") for c in _FLAGS]
    + [
        ("Application_Process_Day", "Application_Process_Day NOT BETWEEN 0 AND 6"),
        ("Application_Process_Hour", "Application_Process_Hour NOT BETWEEN 0 AND 23"),
        ("Client_City_Rating", "Client_City_Rating NOT BETWEEN 1 AND 3"),
        ("Loan_Contract_Type", "Loan_Contract_Type NOT IN ('CL', 'RL')"),
        ("Client_Marital_Status", "Client_Marital_Status NOT IN ('D', 'S', 'M', 'W')"),
    ]
    + [(c, f"(isnan({c}) OR {c} < 0 OR {c} > 1)") for c in _UNIT_INTERVAL]
    + [(c, f"{c} < 0") for c in _NON_NEGATIVE]
)

INVALID_CODE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND {rule}) AS invalid_rows "
    f"FROM loan_applications"
    for c, rule in _RULES_SQL
)

CATEGORY_VARIANT_AUDIT_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS raw_value, count(*) AS rows FROM loan_applications "
        f"WHERE {c} IS NOT NULL GROUP BY 2"
        for c in CATEGORY_COLUMNS
    )
    + "), n AS (SELECT *, lower(trim(nfc_normalize(raw_value))) AS normalized_value FROM v) "
    "SELECT column_name, raw_value, normalized_value, rows FROM n "
    "WHERE (column_name, normalized_value) IN "
    "(SELECT (column_name, normalized_value) FROM n GROUP BY column_name, normalized_value HAVING count(*) >= 2) "
    "ORDER BY column_name, normalized_value, raw_value"
)

_FIELDS = [c for c in APPLICATION_COLUMNS if c != "ID"]

RESUBMISSION_FIELD_CHANGES_SQL = (
    "WITH multi AS (SELECT ID FROM (SELECT DISTINCT * FROM loan_applications) GROUP BY ID HAVING count(*) > 1), "
    "r AS (SELECT " + ", ".join(["ID"] + [f"CAST({c} AS VARCHAR) AS {c}" for c in _FIELDS]) + " FROM loan_applications "
    "WHERE ID IN (SELECT ID FROM multi)), "
    "u AS (SELECT * FROM r UNPIVOT INCLUDE NULLS (value FOR column_name IN (" + ", ".join(_FIELDS) + "))) "
    "SELECT ID, column_name, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS versions "
    "FROM u GROUP BY 1, 2 HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1 "
    "ORDER BY 1, 2"
)
