"""The loan application data model.

A loan application row carries 40 documented attributes plus the submission time
``applied_at``.  Money is ``DECIMAL(18,2)`` so sums are exact; flags, counts, day counts
and codes are ``INT``; scores and ratios are ``DOUBLE``; categories are ``STRING``.
Every column is nullable because intake data is dirty.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The 40 documented application columns in file order, then the submission time.
APPLICATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("ID", T.LongType()),
    ("Client_Income", MONEY),
    ("Car_Owned", T.IntegerType()),
    ("Bike_Owned", T.IntegerType()),
    ("Active_Loan", T.IntegerType()),
    ("House_Own", T.IntegerType()),
    ("Child_Count", T.IntegerType()),
    ("Credit_Amount", MONEY),
    ("Loan_Annuity", MONEY),
    ("Accompany_Client", T.StringType()),
    ("Client_Income_Type", T.StringType()),
    ("Client_Education", T.StringType()),
    ("Client_Marital_Status", T.StringType()),
    ("Client_Gender", T.StringType()),
    ("Loan_Contract_Type", T.StringType()),
    ("Client_Housing_Type", T.StringType()),
    ("Population_Region_Relative", T.DoubleType()),
    ("Age_Days", T.IntegerType()),
    ("Employed_Days", T.IntegerType()),
    ("Registration_Days", T.IntegerType()),
    ("ID_Days", T.IntegerType()),
    ("Own_House_Age", T.IntegerType()),
    ("Mobile_Tag", T.IntegerType()),
    ("Homephone_Tag", T.IntegerType()),
    ("Workphone_Working", T.IntegerType()),
    ("Client_Occupation", T.StringType()),
    ("Client_Family_Members", T.IntegerType()),
    ("Client_City_Rating", T.IntegerType()),
    ("Application_Process_Day", T.IntegerType()),
    ("Application_Process_Hour", T.IntegerType()),
    ("Client_Permanent_Match_Tag", T.StringType()),
    ("Client_Contact_Work_Tag", T.StringType()),
    ("Type_Organization", T.StringType()),
    ("Score_Source_1", T.DoubleType()),
    ("Score_Source_2", T.DoubleType()),
    ("Score_Source_3", T.DoubleType()),
    ("Social_Circle_Default", T.DoubleType()),
    ("Phone_Change", T.IntegerType()),
    ("Credit_Bureau", T.IntegerType()),
    ("IsDefault", T.IntegerType()),
]

APPLIED_AT: tuple[str, T.DataType] = ("applied_at", T.TimestampType())

ATTRIBUTE_COLUMNS: list[str] = [name for name, _ in APPLICATION_FIELDS]
APPLICATION_COLUMNS: list[str] = ATTRIBUTE_COLUMNS + [APPLIED_AT[0]]

APPLICATION_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in APPLICATION_FIELDS + [APPLIED_AT]]
)

# Cleaning keeps a row only when all of these are non-null, checked in this order.
REQUIRED_COLUMNS: list[str] = [
    "Credit_Amount",
    "Loan_Annuity",
    "Client_Occupation",
    "Type_Organization",
    "Social_Circle_Default",
]

MONEY_COLUMNS = [n for n, t in APPLICATION_FIELDS if isinstance(t, T.DecimalType)]
INT_COLUMNS = [n for n, t in APPLICATION_FIELDS if isinstance(t, T.IntegerType)]
DOUBLE_COLUMNS = [n for n, t in APPLICATION_FIELDS if isinstance(t, T.DoubleType)]
STRING_COLUMNS = [n for n, t in APPLICATION_FIELDS if isinstance(t, T.StringType)]

# Categorical attributes of a borrower, used by the long dimension report and the audits.
CATEGORY_COLUMNS: list[str] = [
    "Accompany_Client",
    "Client_Income_Type",
    "Client_Education",
    "Client_Marital_Status",
    "Client_Gender",
    "Loan_Contract_Type",
    "Client_Housing_Type",
    "Client_Occupation",
    "Type_Organization",
]

# Numeric borrower features used by correlation, information value and the models.
NUMERIC_FEATURES: list[str] = [
    "Client_Income",
    "Credit_Amount",
    "Loan_Annuity",
    "Population_Region_Relative",
    "Age_Days",
    "Employed_Days",
    "Registration_Days",
    "ID_Days",
    "Child_Count",
    "Client_Family_Members",
    "Score_Source_1",
    "Score_Source_2",
    "Score_Source_3",
    "Social_Circle_Default",
    "Phone_Change",
    "Credit_Bureau",
]

DEFAULT_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType(), True),
        T.StructField("ID", T.LongType(), True),
        T.StructField("IsDefault", T.IntegerType(), True),
        T.StructField("observed_at", T.TimestampType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)

INTAKE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def type_name(dtype: T.DataType) -> str:
    """Spark SQL name of a type, as ``simpleString`` prints it (``decimal(18,2)``, ``int``)."""
    return dtype.simpleString()
