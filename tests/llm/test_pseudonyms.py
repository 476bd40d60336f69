"""Pseudonyms: one-to-one within a format, linked across texts, and nothing else changed.

All personal data here is made up for the test.
"""

import re

from pyspark.sql import functions as F

from ledgerline.llm.pseudonyms import _date, permuted_text, with_pseudonyms

SCHEMA = "doc_id long, text string, found_values int, Replaced string"


def luhn(digits):
    doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))]
    return sum(doubled) % 10 == 0


def test_each_format_is_permuted_one_to_one(spark):
    for width in (1, 2, 3):
        values = spark.range(10**width).select(F.lpad(F.col("id").cast("string"), width, "0").alias("v"))
        got = [r[0] for r in values.select(permuted_text(F.col("v"), "k")).collect()]
        assert len(set(got)) == 10**width and all(re.fullmatch(rf"\d{{{width}}}", g) for g in got)
    days = spark.range(0, 146_097, 7).select(F.expr("date_format(date_add(date'1800-01-01', int(id)), 'dd/MM/yyyy')").alias("v"))
    got = [r[0] for r in days.select(_date(F.col("v"), "k")).collect()]
    assert len(set(got)) == len(got) == days.count() and all(re.fullmatch(r"\d\d/\d\d/\d{4}", g) for g in got)


def test_values_are_replaced_and_all_else_stays(spark):
    texts = [
        "Card 4417744280351547, call +1 (017) 555-7713!! or 126.40.69.100. né 1987-02-28 x",
        "4417-7442-8035-1547%%% joe.x34@mail7.example.com\nborn 28/02/1987 token = \"2abc3ff2ca8fb1e4c565a0eb63815530a948bdde\" end",
        "not a card 4417744280351548, nor 1.2.3, 999.1.1.1, 2026-13-45, v1.2.3.4.5, a1234567812345670b, costs 12 555-1234 @ 3",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    got = with_pseudonyms(docs, "key", count_name="n")
    assert got.columns == [*docs.columns, "n"]
    rows = {r["doc_id"]: r for r in got.collect()}
    assert [rows[i]["n"] for i in range(5)] == [4, 4, 0, 0, 0]
    assert [rows[i]["text"] for i in (2, 3, 4)] == texts[2:]
    first = re.fullmatch(r"Card (\d{16}), call (\+1 \(\d{3}\) \d{3}-\d{4})!! or ([\d.]+)\. né (\d{4}-\d\d-\d\d) x", rows[0]["text"])
    second = re.fullmatch(
        r'(\d{4}-\d{4}-\d{4}-\d{4})%%% ([a-z]{3}\.[a-z]\d\d)@mail7.example.com\nborn (\d\d/\d\d/\d{4}) token = "([0-9a-f]{40})" end',
        rows[1]["text"],
    )
    assert first and second and luhn(first[1])
    # The same card and date in other forms get the same pseudonyms in those forms.
    assert second[1].replace("-", "") == first[1] != "4417744280351547"
    assert "-".join(reversed(second[3].split("/"))) == first[4] != "1987-02-28"
    assert all(int(part) < 256 for part in first[3].split("."))
    other = with_pseudonyms(docs, "another key").where("doc_id = 0").first()["text"]
    assert other != rows[0]["text"]
    assert with_pseudonyms(docs.limit(0), "key").count() == 0


def test_other_usual_formats_are_replaced_in_their_form(spark):
    values = [
        "+44 20 7946 0958", "+33 1 23 45 67 89", "+49 30 123456", "+44 (0)20 7946 0958", "+493012345678", "+1 (017) 555-7713",
        "31.12.1990", "12/31/1990", "3782 822463 10005", "3782-822463-10005",
    ]
    docs = spark.createDataFrame([(i, f"a {v}, b", 1, "x") for i, v in enumerate(values)], SCHEMA)
    got = [r["text"][2:-3] for r in with_pseudonyms(docs, "key", count_name="n").orderBy("doc_id").collect()]
    for value, new in zip(values, got):
        assert new != value and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", value)
    assert [new[:3] for new in got[:4]] == ["+44", "+33", "+49", "+44"]
    assert int(got[7][:2]) <= 12 < int(got[7][3:5])
    assert luhn(got[8].replace(" ", "")) and got[8].replace(" ", "-") == got[9]


def test_month_first_dates_are_permuted_one_to_one(spark):
    days = spark.range(0, 146_091, 29).selectExpr("date_add(date'1800-01-01', int(id)) AS d").where("day(d) > 12")
    got = [r[0] for r in days.select(_date(F.date_format("d", "MM/dd/yyyy"), "k")).collect()]
    assert len(set(got)) == len(got) > 2000 and all(int(g[3:5]) > 12 for g in got)
