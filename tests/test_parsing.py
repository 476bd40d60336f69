"""Text parsing and money at their edges, with made-up values."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.functions import parsing


def test_text_that_ends_in_a_newline_is_rejected(spark):
    row = spark.createDataFrame([("12\n", "1.5\n", "03/04/2026\n")], "i string, p string, d string").select(
        parsing.parse_integer("i"), F.col("p").rlike(parsing.DECIMAL_TEXT), parsing.parse_mixed_date("d")
    )
    assert tuple(row.first()) == (None, False, None)


def test_sums_keep_fractions_of_cents_and_survive_absurd_amounts(spark):
    df = spark.createDataFrame([(0.125,), (0.125,), (1e17,), (1e30,)], "amount double")
    assert float(df.where("amount < 1").agg(parsing.money_sum("amount")).first()[0]) == 0.25
    assert float(df.agg(parsing.money_sum("amount")).first()[0]) == 1e17 + 0.25
