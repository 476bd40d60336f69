"""Jobs without an SQL statement of their result, checked against brute force in pandas."""

from __future__ import annotations

import math
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import graphs, scoring
from ledgerline.plans.analytics import product_pairs
from ledgerline.plans.model import SalesModel


@pytest.fixture(scope="module")
def fact_pd(spark, sf_small):
    return SalesModel.from_dir(spark, sf_small).fact_sales.toPandas()


def _ym(fact):
    return fact.assign(year=fact.date_id // 10000, month=(fact.date_id // 100) % 100)


def test_distinct_customer_estimates_within_five_percent(spark, sf_small, fact_pd):
    got = jobs.approx_distinct_customers_by_month(spark, sf_small).toPandas()
    exact = _ym(fact_pd[fact_pd.customer_id != -1]).groupby(["year", "month"]).customer_id.nunique()
    assert len(got) == len(exact)
    for r in got.itertuples():
        assert abs(r.customers - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]


def test_basket_quantile_estimates_within_one_percent_of_rank(spark, sf_small, fact_pd):
    got = jobs.approx_basket_quantiles_by_country(spark, sf_small).toPandas()
    baskets = fact_pd.assign(a=fact_pd.line_amount.round(2)).groupby(["country", "invoiceno"]).a.sum().round(2)
    for r in got.itertuples():
        totals = np.sort(baskets[r.country].to_numpy())
        assert r.baskets == len(totals)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * len(totals))
            ranks = np.nonzero(np.isclose(totals, est, atol=1e-6))[0] + 1
            assert len(ranks) > 0
            assert min(abs(ranks - exact_rank)) <= max(1, 0.01 * len(totals))


def test_heavy_hitters_meet_their_bounds(spark, sf_small, fact_pd):
    got = jobs.approx_top_products_by_units(spark, sf_small).toPandas().set_index("product_id").units
    sold = fact_pd[(fact_pd.product_id != -1) & (fact_pd.quantity > 0)]
    exact = sold.groupby("product_id").quantity.sum()
    total = exact.sum()
    assert set(exact[exact >= 0.01 * total].index) <= set(got.index)
    assert all(exact[p] >= 0.005 * total for p in got.index)
    assert all(abs(got[p] - exact[p]) <= 0.001 * total for p in got.index)


def _components(users: pd.DataFrame) -> dict[int, int]:
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for uid in users.id:
        find(("i", uid))
    for keyname, norm in (("email", lambda s: s.strip(" \t\r\n").lower()), ("phone", lambda s: s)):
        for uid, value in zip(users.id, users[keyname]):
            if value is None or (isinstance(value, float) and math.isnan(value)):
                continue
            key = norm(value)
            if key == "":
                continue
            union(("i", uid), (keyname, key))
    groups: dict = {}
    for uid in set(users.id):
        groups.setdefault(find(("i", uid)), set()).add(uid)
    return {uid: min(members) for members in groups.values() for uid in members}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_identity_clusters_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    users = spark.read.parquet(f"{data_dir}/users_raw.parquet")
    got = graphs.customer_identity_clusters(users).toPandas().set_index("customer_id")
    expected = _components(users.select("id", "email", "phone").toPandas())
    assert set(got.index) == set(expected)
    for uid, root in expected.items():
        assert got.cluster_id[uid] == root
    sizes = pd.Series(expected).value_counts()
    assert all(got.cluster_size[uid] == sizes[root] for uid, root in expected.items())


def test_identity_links_are_transitive(spark):
    # Made-up records: 1 and 2 share an e-mail (after trimming and case), 2 and 3 a phone.
    users = spark.createDataFrame(
        [(1, " A@X.org", None), (2, "a@x.org\v", "555"), (3, None, "555"), (4, "", ""), (5, None, None)],
        "id bigint, email string, phone string",
    )
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in graphs.customer_identity_clusters(users).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_a_long_chain_of_shared_contacts_is_one_cluster(spark):
    # Made-up customers: each shares an e-mail with the one before and a phone with the next.
    users = spark.range(1, 1001).select(
        "id",
        F.concat(F.floor(F.col("id") / 2).cast("string"), F.lit("@a.example")).alias("email"),
        F.floor((F.col("id") + 1) / 2).cast("string").alias("phone"),
    )
    got = graphs.customer_identity_clusters(users).select("cluster_id", "cluster_size").distinct().collect()
    assert [tuple(r) for r in got] == [(1, 1000)]


def test_co_purchase_groups_separate_two_baskets_of_habits(spark):
    # Made-up invoices: products 1-3 are bought together, products 7-9 together, once 3 with 7.
    rows = []
    for i in range(20):
        rows += [(f"A{i}", p) for p in (1, 2, 3)]
        rows += [(f"B{i}", p) for p in (7, 8, 9)]
    rows.append(("X", 3))
    rows.append(("X", 7))
    fact = spark.createDataFrame(rows, "invoiceno string, product_id int").withColumn("is_return", F.lit(False))
    got = {r.product_id: r.group_id for r in graphs.product_co_purchase_groups(fact).collect()}
    assert got[1] == got[2] == got[3]
    assert got[7] == got[8] == got[9]
    assert got[1] != got[7]


def test_pairs_of_a_bulk_invoice_meet_once_in_blocks(spark):
    # Made-up invoices: one with 60 products, and small ones, one of them repeated line by line.
    baskets = {"BULK": range(60), "A": [1, 2], "B": [2, 2, 3, 59, 3], "C": [7], "D": [-1, 5]}
    rows = [(invoice, product) for invoice, products in baskets.items() for product in products] + [(None, 1), (None, 2)]
    fact = spark.createDataFrame(rows, "invoiceno string, product_id int").withColumn("is_return", F.lit(False))
    held = [set(products) - {-1} for products in baskets.values()]
    together = Counter(pair for products in held for pair in permutations(products, 2))
    for block_products in (7, 500):
        got = product_pairs(fact, block_products).collect()
        assert {(r.product_id, r.related_id): r.together for r in got} == together and len(got) == len(together)


def test_products_are_shuffled_by_invoice_only(spark):
    fact = spark.createDataFrame([], "invoiceno string, product_id int, is_return boolean")
    plan = product_pairs(fact)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line.split("plan_id")[0] for line in plan.splitlines() if "Exchange hashpartitioning(invoiceno" in line]
    assert shuffles and not any("product_id" in line for line in shuffles)


def test_co_purchase_groups_are_several(spark, sf_medium):
    got = jobs.product_co_purchase_groups(spark, sf_medium).toPandas()
    assert got.product_id.is_unique and got.group_id.nunique() > 1
    assert (got.groupby("group_id").product_id.transform("size") == got.group_size).all()


def _cut_points(values: pd.Series) -> list[float]:
    ordered = np.sort(values.to_numpy())
    return [ordered[max(0, math.ceil(q * len(ordered)) - 1)] for q in scoring.QUINTILES]


def test_value_segments_match_brute_force(spark, sf_small, fact_pd):
    got = jobs.customer_value_segments(spark, sf_small).toPandas().set_index("customer_id")
    known = fact_pd[fact_pd.customer_id != -1]
    last = known.groupby("customer_id").date_id.max()
    reference = pd.to_datetime(str(fact_pd.date_id.max())) + pd.Timedelta(days=1)
    recency = (reference - pd.to_datetime(last.astype(str))).dt.days
    frequency = known.groupby("customer_id").invoiceno.nunique()
    monetary = known.assign(a=known.line_amount.round(2)).groupby("customer_id").a.sum().round(2)
    r_cuts, f_cuts, m_cuts = _cut_points(recency), _cut_points(frequency), _cut_points(monetary)
    for cid in got.index:
        assert got.recency_days[cid] == recency[cid]
        assert got.frequency[cid] == frequency[cid]
        assert got.r_score[cid] == 6 - (1 + sum(recency[cid] > c for c in r_cuts))
        assert got.f_score[cid] == 1 + sum(frequency[cid] > c for c in f_cuts)
        assert got.m_score[cid] == 1 + sum(monetary[cid] > c for c in m_cuts)
    assert set(got.segment) <= {name for name, _ in scoring.SEGMENT_RULES} | {scoring.DEFAULT_SEGMENT}


def test_return_scores_match_brute_force(spark, sf_small, fact_pd):
    got = jobs.return_likelihood_scoring(spark, sf_small).toPandas()
    df = fact_pd.assign(y=fact_pd.is_return.astype(float), price_band=np.floor(np.log2(fact_pd.unit_price.abs() + 1)).astype(int))
    prior = (df.y.sum() - df.y) / (len(df) - 1)

    def logit(p):
        p = np.clip(p, 1e-6, 1 - 1e-6)
        return np.log(p / (1 - p))

    z = logit(prior)
    for feature in ("product_id", "country", "price_band"):
        others = df.groupby(feature).y.agg(["sum", "count"]).loc[df[feature]].reset_index(drop=True)
        rate = (others["sum"] - df.y + 20.0 * prior) / (others["count"] - 1 + 20.0)
        z = z + logit(rate) - logit(prior)
    df["expected"] = 1 / (1 + np.exp(-z))
    key = ["invoiceno", "date_id", "product_id", "customer_id", "country", "quantity", "unit_price", "is_return"]
    merged = got.merge(df[key + ["expected"]], on=key)
    assert len(merged) == len(got) == len(df)
    assert np.allclose(merged.return_score, merged.expected, rtol=1e-9, atol=1e-12)


def test_return_scores_rank_later_lines(spark):
    # Made-up lines: product 1 comes back half of the time, product 2 each twentieth time.
    line = lambda i: (1 + i % 2, "FR", 10.0, (i // 2) % (2 if i % 2 == 0 else 20) == 0)
    schema = "product_id int, country string, unit_price double, is_return boolean"
    earlier, later = (spark.createDataFrame([line(i) for i in ids], schema) for ids in (range(400), range(400, 600)))
    scores = scoring.score_lines(scoring.fit_return_model(earlier), later).groupBy("is_return").agg(F.avg("return_score")).collect()
    assert dict(map(tuple, scores))[True] > dict(map(tuple, scores))[False] + 0.1


def test_own_label_does_not_change_a_score(spark):
    # Made-up lines that differ in the label of the last one only.
    schema = "invoiceno string, date_id int, customer_id int, quantity int, product_id int, country string, unit_price double, is_return boolean"
    lines = lambda last: spark.createDataFrame([(str(i), 1, 1, 1, i % 3, "FR", 5.0, last if i == 9 else i % 4 == 0) for i in range(10)], schema)
    score = lambda last: scoring.return_likelihood_scoring(lines(last)).where("invoiceno = '9'").first().return_score
    assert score(True) == pytest.approx(score(False), rel=1e-12)
