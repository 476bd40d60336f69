"""Quality scores: rules read from trees, the compiled expression, and accuracy on held-out documents."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.quality import (
    STATISTICS,
    RuleModel,
    fit_quality,
    held_out,
    keep_good,
    rules_of_trees,
    statistics_of,
    with_quality,
)
from ledgerline.sources.tables import read_table

FOREST = """RandomForestClassificationModel: uid=x, numTrees=2, numClasses=2, numFeatures=9
  Tree 0 (weight 1.0):
    If (feature 6 <= 0.5)
     If (feature 1 <= 2.0E-4)
      Predict: 1.0
     Else (feature 1 > 2.0E-4)
      Predict: 0.0
    Else (feature 6 > 0.5)
     Predict: 0.0
  Tree 1 (weight 1.0):
    Predict: 1.0
"""


def test_paths_become_rules():
    a, b = (6, False, 0.5), (1, False, 2e-4)
    assert rules_of_trees(FOREST) == [(a,), (b, a), ((1, True, 2e-4), a), ((6, True, 0.5),)]


def test_statistics_of_plain_texts():
    got = dict(zip(STATISTICS, statistics_of("Ab ab ab | 1é".encode())))
    assert got["log_words"] == pytest.approx(math.log(6))
    assert (got["short_words"], got["distinct_words"], got["repeated_words"]) == (0.2, 0.8, 0.2)
    assert got["upper_case"] == pytest.approx(1 / 6) and got["digits"] == pytest.approx(1 / 14)
    assert got["symbols"] == pytest.approx(1 / 14) and got["beyond_ascii"] == pytest.approx(2 / 14)
    assert set(statistics_of(None)) == set(statistics_of(b" \n")) == {0.0}


def test_score_is_the_logistic_of_rules_that_hold(spark):
    model = RuleModel(0.5, ((((2, True, 0.5), (0, False, 1.0)), -2.0), (((1, True, 3.0),), 1.0)))
    docs = spark.createDataFrame([(1, "a", 1), (2, "long words here", 1), (3, None, 1)], "doc_id long, text string, Text_Statistics int")
    got = {r["doc_id"]: r["score"] for r in with_quality(docs, model).collect()}
    logistic = lambda x: 1 / (1 + math.exp(-x))
    assert got == pytest.approx({1: logistic(-1.5), 2: logistic(1.5), 3: logistic(0.5)})


def test_held_out_documents_are_scored_well(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(docs, labels)
    assert 0 < len(model.rules) < 80
    scored = with_quality(docs, model).where(held_out(F.col("doc_id"))).join(labels, "doc_id")
    right = {r[0]: r[1] for r in scored.groupBy("quality").agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).collect()}
    assert right[1] > 0.98 and right[0] > 0.9, right


def test_missing_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (None, None, "x")], "doc_id long, text string, quality_score string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bad = spark.createDataFrame([(i, 0, None) for i in (1, 2, 3, None)], none.schema)
    assert keep_good(docs, none).columns == docs.columns
    assert keep_good(docs, none).count() == 2
    assert keep_good(docs, bad).count() in (0, 2)
    assert keep_good(docs.limit(0), bad).count() == 0


def test_columns_named_like_those_of_the_fit_do_no_harm(spark):
    # Made-up texts: good ones are words, bad ones symbols.
    rows = [(i, "plain words in a row " * (2 + i % 5) if i % 2 else "# | $ % & * " * (1 + i % 7), "x", 0.5, None) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, statistics double, labelled_id int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(1, 60, 2))
