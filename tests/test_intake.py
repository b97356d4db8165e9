"""CSV intake parsing on small made-up files with the usual defects."""

from __future__ import annotations

from decimal import Decimal

import pytest

from creditlens.schema import ATTRIBUTE_COLUMNS
from creditlens.sources import intake

BOM = "﻿"


def _row(values: dict, header: list[str]) -> str:
    return ",".join(values.get(c, "") for c in header)


@pytest.fixture(scope="module")
def made_up_lines(spark):
    # Made-up intake files for the test; the values are invented.
    header = list(ATTRIBUTE_COLUMNS[:-1]) + ["Default"]
    header2 = list(ATTRIBUTE_COLUMNS)  # second file names the outcome IsDefault
    good = {c: "1" for c in header}
    good.update(
        {
            "ID": "101",
            "Client_Income": '"$12,345.50"',
            "Credit_Amount": "12345.5",
            "Loan_Annuity": "NULL",
            "Child_Count": "2.0",
            "Score_Source_1": "NaN",
            "Score_Source_2": "0.25",
            "Age_Days": "1.5",
            "Client_Occupation": '"Driver, long haul"',
            "Type_Organization": '"The ""Best"" Co"',
            "Accompany_Client": "",
            "Default": "0",
        }
    )
    f1 = "intake/a.csv"
    f2 = "intake/b.csv"
    rows = [
        (f1, 1, BOM + ",".join(header)),
        (f1, 2, _row(good, header)),
        (f1, 3, ""),
        (f1, 4, _row(dict(good, ID="abc"), header)),
        (f1, 5, ",".join(header)),
        (f1, 6, _row(good, header) + ",extra"),
        (f1, 7, ",".join(_row(good, header).split(",")[:10])),
        (f2, 1, ",".join(header2) + "\r"),
        (f2, 2, _row(dict(good, ID="202.0", IsDefault="1", Credit_Amount="$"), header2) + "\r"),
        (f2, 3, "   \r"),
        (f2, 4, _row(dict(good, ID="202.0", IsDefault="1", Credit_Amount="$"), header2) + "\r"),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_kinds_and_reasons(made_up_lines):
    parsed = {(r["file_name"], r["line_no"]): r for r in intake.parse_intake(made_up_lines).collect()}
    kinds = {k: (v["kind"], v["reason"]) for k, v in parsed.items()}
    assert kinds[("intake/a.csv", 1)] == ("header", None)
    assert kinds[("intake/a.csv", 2)] == ("data", None)
    assert kinds[("intake/a.csv", 3)] == ("blank", None)
    assert kinds[("intake/a.csv", 4)] == ("data", "id_not_whole_number")
    assert kinds[("intake/a.csv", 5)] == ("header", None)
    assert kinds[("intake/a.csv", 6)] == ("data", "field_count")
    assert kinds[("intake/a.csv", 7)] == ("data", "field_count")
    assert kinds[("intake/b.csv", 3)] == ("blank", None)
    assert parsed[("intake/b.csv", 1)]["has_cr"]


def test_typed_values(made_up_lines):
    rows = {(r["file_name"], r["line_no"]): r for r in intake.parsed_rows(intake.parse_intake(made_up_lines)).collect()}
    assert set(rows) == {("intake/a.csv", 2), ("intake/b.csv", 2), ("intake/b.csv", 4)}
    a = rows[("intake/a.csv", 2)]
    assert a["ID"] == 101
    assert a["Client_Income"] == Decimal("12345.50")
    assert a["Credit_Amount"] == Decimal("12345.50")
    assert a["Loan_Annuity"] is None
    assert a["Child_Count"] == 2
    assert a["Age_Days"] is None
    assert a["Score_Source_1"] is None
    assert a["Score_Source_2"] == 0.25
    assert a["Client_Occupation"] == "Driver, long haul"
    assert a["Type_Organization"] == 'The "Best" Co'
    assert a["Accompany_Client"] is None
    assert a["IsDefault"] == 0
    b = rows[("intake/b.csv", 2)]
    assert b["ID"] == 202 and b["IsDefault"] == 1 and b["Credit_Amount"] is None
    assert rows[("intake/b.csv", 4)]["ID"] == 202


def test_lines_split_across_batches_use_their_files_header(spark, made_up_lines):
    headers = intake.file_headers(intake.classify_lines(made_up_lines))
    only_data = made_up_lines.where("line_no = 2")
    rows = intake.parsed_rows(intake.parse_intake(only_data, headers)).collect()
    assert sorted(r["ID"] for r in rows) == [101, 202]


def test_quotes_never_closed_or_by_the_thousand(spark):
    # Made-up lines; the expected fields are cut by hand, one character after the other.
    def cut(line: str) -> list[str]:
        fields, inside = [""], False
        for c in line:
            inside ^= c == '"'
            if c == "," and not inside:
                fields.append("")
            else:
                fields[-1] += c
        return fields

    lines = ['1,"a,b",c', '1,"a,b,c', 'a"b,c"d,e', '"', ',', '""","', 'x,"y""z,",', '"",' * 50_000, '"' * 100_001 + ",a", "a,b" * 1000]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [r[0] for r in df.select(intake.split_fields(df.line)).collect()] == [cut(line) for line in lines]


def test_quoted_header_and_doubled_carriage_return(spark):
    rows = [("a", 1, f'{BOM}"ID","Client_Gender","Default"\r'), ("a", 2, "7,Male\r,1\r"), ("a", 3, "8,Male,1\r\r"), ("a", 4, "9,Female\r\r")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    texts = [r["text"] for r in intake.classify_lines(lines).orderBy("line_no").collect()]
    assert texts[1:] == ["7,Male\r,1", "8,Male,1\r", "9,Female\r"]
    parsed = {r["line_no"]: r for r in intake.parse_intake(lines).collect()}
    assert parsed[1]["kind"] == "header" and parsed[4]["reason"] == "field_count"
    assert (parsed[2]["ID"], parsed[2]["Client_Gender"], parsed[2]["IsDefault"]) == (7, "Male\r", 1)


def test_every_line_is_accounted_for(spark, small_dir):
    from creditlens.plans import intake_jobs

    summary = intake_jobs.intake_file_summary(spark, small_dir).collect()
    total = spark.read.parquet(f"{small_dir}/application_files.parquet").count()
    assert sum(r["lines"] for r in summary) == total
    for r in summary:
        assert r["lines"] == r["header_lines"] + r["blank_lines"] + r["parsed_lines"] + r["malformed_lines"]
        assert r["outcome_header"] in ("Default", "IsDefault")
