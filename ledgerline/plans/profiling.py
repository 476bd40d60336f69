"""Profiling of the raw inputs: where the dirt is, how much, and what cleaning does to it.

All profiles read the raw tables (landed lines only, repeats counted) through
the same parsing as the silver build, so their figures explain the silver and
gold counts exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import (
    as_double,
    country_lookup_key,
    date_format_label,
    money_sum,
    parse_decimal,
    parse_integer,
    parse_mixed_date,
    percent,
    round_half_up,
)
from ledgerline.operators import broadcast_if_bounded, flag_key_present, key_set
from ledgerline.plans.silver import REJECT_REASONS, normalize_country, reject_reason, silver_columns, typed_order_lines, validity_condition
from ledgerline.schemas import BATCH_COLUMN, ORDER_TEXT_COLUMNS, SILVER_ORDER_COLUMNS, UNKNOWN_KEY
from ledgerline.sources.workspace import materialize


def landed(orders_raw: DataFrame) -> DataFrame:
    """Raw lines that belong to a batch."""
    return orders_raw.where(F.col(BATCH_COLUMN).isNotNull())


def _rows(pairs: list[tuple[str, dict[str, Column]]], label: str) -> Column:
    """An array of structs, one per labelled group of figures, to be exploded with ``inline``."""
    return F.array(*[F.struct(F.lit(name).alias(label), *[c.alias(k) for k, c in cols.items()]) for name, cols in pairs])


def invoice_date_parse_audit(orders_raw: DataFrame) -> DataFrame:
    """Each distinct raw invoice-date text with the date the silver rule derives and its line count."""
    return (
        landed(orders_raw)
        .where(F.col("invoicedate").isNotNull())
        .groupBy(F.col("invoicedate").alias("raw_text"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("raw_text", parse_mixed_date("raw_text").alias("parsed_date"), "lines")
    )


# How each raw column is parsed in silver; a null parser means the column is text.
COLUMN_PARSERS = {
    "invoiceno": None,
    "productid": parse_integer,
    "quantity": parse_integer,
    "invoicedate": parse_mixed_date,
    "unitprice": parse_decimal,
    "customerid": parse_integer,
    "country": None,
}


def profile_columns(orders_raw: DataFrame) -> DataFrame:
    """Per raw order column: missing, unparseable and distinct values.

    Lines are first counted per column and value, so each distinct value is shuffled and parsed once.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in ORDER_TEXT_COLUMNS])
    values = landed(orders_raw).select(F.inline(cells)).groupBy("name", "value").agg(F.count(F.lit(1)).alias("lines"))
    value = F.col("value")
    missing = value.isNull() | (F.btrim(value, F.lit(" ")) == "")
    lines_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0)).cast("bigint")
    figures = {}
    for name, parser in COLUMN_PARSERS.items():
        own = F.col("name") == name
        figures[name] = F.struct(
            F.lit(name).alias("column_name"),
            lines_where(own & missing).alias("missing"),
            (F.lit(0).cast("bigint") if parser is None else lines_where(own & ~missing & parser("value").isNull())).alias("unparseable"),
            F.count(F.when(own, value)).alias("distinct_values"),
        )
    return values.agg(*[c.alias(name) for name, c in figures.items()]).select(F.inline(F.array(*figures)))


# What may become of a raw order line, in the order of the steps.
LINE_FATES = (*REJECT_REASONS, "copy_in_batch", "resent", "same_when_cleaned", "same_when_matched", "in_fact")


# Tasks among which the steps below deal the lines; each step keeps its share of them in memory.
FATE_TASKS = 1024


def order_line_fates(orders_raw: DataFrame, aliases: DataFrame, product_keys: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Every raw order line by its fate: rejected and why, merged as which kind of repeat, or kept in the fact.

    Lines are merged step by step as the builds do, and each step counts what it merged.
    Equal lines have equal amounts and keys, so one line stands for all of its group.
    Lines that any step merges share their invoice number, so they are shuffled once, by
    that; those without a number by their quantity and date, which they share as well.
    """
    blank = F.coalesce(F.btrim("invoiceno"), F.lit("")) == ""
    part = F.when(blank, F.xxhash64(parse_integer("quantity"), parse_mixed_date("invoicedate"))).otherwise(F.lit(0))
    gathered = orders_raw.select(*ORDER_TEXT_COLUMNS, BATCH_COLUMN, part.alias("part")).repartition(FATE_TASKS, "invoiceno", "part")
    known = ["product_known", "customer_known"]
    others = F.count(F.lit(1)) - 1
    total = lambda *names: [F.sum(name).alias(name) for name in names]

    exact = gathered.groupBy(*gathered.columns).agg(others.alias("copy_in_batch"))
    # Of lines with equal text, those without a batch stay apart from the others.
    texts = exact.groupBy(*ORDER_TEXT_COLUMNS, "part", F.isnull(BATCH_COLUMN)).agg(
        F.min(BATCH_COLUMN).alias(BATCH_COLUMN), *total("copy_in_batch"), others.alias("resent")
    )
    typed = typed_order_lines(texts, aliases).withColumn("reason", reject_reason())
    typed = flag_key_present(typed, "product_id", product_keys, "product_known")
    typed = flag_key_present(typed, "customer_id", customer_keys, "customer_known")
    cleaned = [*SILVER_ORDER_COLUMNS, *known, "reason", "part"]
    steps = silver_columns(typed, *known, "reason", "part", "copy_in_batch", "resent")
    steps = steps.groupBy(*cleaned).agg(*total("copy_in_batch", "resent"), others.alias("same_when_cleaned"))
    for key, flag in (("product_id", "product_known"), ("customer_id", "customer_known")):
        steps = steps.withColumn(key, F.when(F.col(flag), F.col(key)).otherwise(UNKNOWN_KEY))
    steps = steps.groupBy(*cleaned).agg(
        *total("copy_in_batch", "resent", "same_when_cleaned"), others.alias("same_when_matched"), F.lit(1).cast("bigint").alias("in_fact")
    )
    merges = LINE_FATES[len(REJECT_REASONS) :]
    fate = lambda name, lines: F.struct(name.alias("fate"), lines.alias("lines"))
    valid = F.array(*[fate(F.lit(name), F.col(name)) for name in merges])
    rejected = F.array(fate(F.col("reason"), sum((F.col(name) for name in merges[1:]), F.col(merges[0]))))
    fates = steps.select("line_amount", *known, F.inline(F.when(F.col("reason").isNull(), valid).otherwise(rejected)))
    counted = fates.groupBy("fate").agg(
        F.sum("lines").alias("lines"),
        money_sum(F.col("line_amount") * F.col("lines")).alias("amount"),
        F.sum(F.when(~F.col("product_known"), F.col("lines"))).alias("unknown_product_lines"),
        F.sum(F.when(~F.col("customer_known"), F.col("lines"))).alias("unknown_customer_lines"),
    )
    zero = lambda column: F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias(column)
    every = orders_raw.sparkSession.createDataFrame([(name,) for name in LINE_FATES], "fate string")
    return every.join(counted, "fate", "left").select(
        "fate", zero("lines"), F.coalesce(as_double("amount"), F.lit(0.0)).alias("amount"),
        zero("unknown_product_lines"), zero("unknown_customer_lines"),
    )


def _rule_conditions() -> dict[str, Column]:
    """Each validation rule tested alone, over typed lines."""
    price, qty = F.col("unit_price"), F.col("quantity_value")
    return {
        "zero_price": price == 0,
        "null_price": price.isNull(),
        "negative_price_positive_qty": (price < 0) & (qty > 0),
        "negative_price_negative_qty": (price < 0) & (qty < 0),
        "null_quantity": qty.isNull(),
        "zero_quantity": qty == 0,
        "null_date": F.col("invoice_date").isNull(),
    }


def profile_rule_violations(orders_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per validation rule: lines hit, distinct invoices hit and the quantity range among them.

    Each line is expanded only into the rules it meets, so the distinct
    invoice counts are computed over the (few) violating lines alone.  Rules
    no line meets are kept with zero lines.
    """
    rules = _rule_conditions()
    typed = typed_order_lines(landed(orders_raw), aliases)
    hits = typed.select(
        "invoiceno",
        "quantity_value",
        F.explode(F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in rules.items()]), lambda r: r.isNotNull())).alias("rule"),
    )
    per_rule = hits.groupBy("rule").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoiceno").alias("invoices"),
        F.min("quantity_value").alias("min_quantity"),
        F.max("quantity_value").alias("max_quantity"),
    )
    all_rules = orders_raw.sparkSession.range(1).select(F.explode(F.array(*[F.lit(r) for r in rules])).alias("rule"))
    return all_rules.join(per_rule, "rule", "left").select(
        "rule",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
        F.col("min_quantity").cast("int"),
        F.col("max_quantity").cast("int"),
    )


def profile_date_formats(orders_raw: DataFrame) -> DataFrame:
    """Landed lines by invoice-date format: blank, day-first, ISO or invalid."""
    return landed(orders_raw).groupBy(date_format_label("invoicedate").alias("format")).agg(F.count(F.lit(1)).alias("lines"))


def profile_duplicates(orders_raw: DataFrame) -> DataFrame:
    """Exact copies of raw lines, and (invoice, product) pairs shared by different lines.

    The batch label is ignored, so a line re-sent in a later batch is a copy.
    """
    groups = landed(orders_raw).groupBy(*ORDER_TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    copies = groups.agg((F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("lines")).select(
        F.lit("exact_copies").alias("kind"), F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )
    shared_pairs = (
        groups.groupBy("invoiceno", "productid")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") >= 2).cast("bigint").alias("lines"))
        .select(F.lit("same_invoice_product").alias("kind"), "lines")
    )
    return copies.unionByName(shared_pairs)


def profile_country_spellings(orders_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each raw country spelling with its line count and the code silver assigns to it.

    Lines are counted first, so the alias lookup runs once per spelling.
    """
    spellings = landed(orders_raw).groupBy(F.col("country").alias("spelling")).agg(F.count(F.lit(1)).alias("lines"))
    return normalize_country(spellings, aliases, source="spelling").orderBy(F.col("lines").desc())


def profile_missing_brand_by_category(products_raw: DataFrame) -> DataFrame:
    """Catalogue rows and missing (null) brands per category, with the missing share."""
    return (
        products_raw.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count_if(F.col("brand").isNull()).cast("bigint").alias("missing_brand"),
        )
        .withColumn("missing_pct", percent("missing_brand", "products", 1))
    )


def profile_catalog_sanity(products_raw: DataFrame) -> DataFrame:
    """Catalogue sanity figures: prices, discounts and repeated or conflicting ids."""
    row = products_raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price") <= 0).alias("non_positive_price"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if((F.col("discountPercentage") < 0) | (F.col("discountPercentage") > 100)).alias("discount_out_of_range"),
        F.count_if(F.col("discountPercentage").isNull()).alias("null_discount"),
    )
    repeated = (
        products_raw.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("repeated_ids"))
    )
    conflicting = (
        products_raw.distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"))
        .agg(F.count_if(F.col("versions") > 1).alias("conflicting_ids"))
    )
    metrics = ["rows", "non_positive_price", "null_price", "discount_out_of_range", "null_discount"]
    figures = row.select(*[F.col(m).cast("bigint") for m in metrics]).unpivot([], metrics, "metric", "value")
    return figures.unionByName(
        repeated.select(F.lit("repeated_ids").alias("metric"), F.col("repeated_ids").cast("bigint").alias("value"))
    ).unionByName(
        conflicting.select(F.lit("conflicting_ids").alias("metric"), F.col("conflicting_ids").cast("bigint").alias("value"))
    )


def raw_orphan_flags(orders_raw: DataFrame, aliases: DataFrame, products_raw: DataFrame, users_raw: DataFrame) -> DataFrame:
    """Landed typed lines flagged as product or customer orphans of the raw catalogues."""
    product_ids = broadcast_if_bounded(key_set(products_raw, "id"), bound_by=products_raw)
    customer_ids = broadcast_if_bounded(key_set(users_raw, "id"), bound_by=users_raw)
    typed = typed_order_lines(landed(orders_raw), aliases)
    flagged = flag_key_present(typed, "product_id", product_ids, "product_known")
    flagged = flag_key_present(flagged, "customer_id", customer_ids, "customer_known")
    return flagged.withColumns(
        {"product_orphan": ~F.col("product_known"), "customer_orphan": ~F.col("customer_known")}
    )


def profile_raw_orphans(orders_raw: DataFrame, aliases: DataFrame, products_raw: DataFrame, users_raw: DataFrame) -> DataFrame:
    """Raw lines whose product or customer is absent from the catalogues, with their amount."""
    flags = raw_orphan_flags(orders_raw, aliases, products_raw, users_raw)
    amount = F.col("line_amount")
    row = flags.agg(
        F.count_if("product_orphan").cast("bigint").alias("p_lines"),
        money_sum(F.when(F.col("product_orphan"), amount)).alias("p_amount"),
        F.count_if("customer_orphan").cast("bigint").alias("c_lines"),
        money_sum(F.when(F.col("customer_orphan"), amount)).alias("c_amount"),
    )
    return row.select(
        F.inline(
            _rows(
                [
                    ("product", {"lines": F.col("p_lines"), "amount": round_half_up("p_amount", 2)}),
                    ("customer", {"lines": F.col("c_lines"), "amount": round_half_up("c_amount", 2)}),
                ],
                "orphan_type",
            )
        )
    )


def profile_rule_orphan_overlap(
    orders_raw: DataFrame, aliases: DataFrame, products_raw: DataFrame, users_raw: DataFrame
) -> DataFrame:
    """How many raw orphan lines each exclusion rule also removes, and how many are kept."""
    price, qty = F.col("unit_price"), F.col("quantity_value")
    rules = {
        "bad_quantity": qty.isNull(),
        "bad_price": price.isNull() | (price == 0),
        "bad_date": F.col("invoice_date").isNull(),
        "negative_price": (price < 0) & (qty > 0),
        "kept": validity_condition(),
    }
    flags = raw_orphan_flags(orders_raw, aliases, products_raw, users_raw)
    figures = {
        f"{kind}__{rule}": F.count_if(F.col(f"{kind}_orphan") & F.coalesce(cond, F.lit(False))).cast("bigint")
        for kind in ("product", "customer")
        for rule, cond in rules.items()
    }
    row = flags.agg(*[c.alias(k) for k, c in figures.items()])
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(kind).alias("orphan_type"), F.lit(rule).alias("rule"), F.col(f"{kind}__{rule}").alias("lines"))
                    for kind in ("product", "customer")
                    for rule in rules
                ]
            )
        )
    )


def orphan_products_list(silver_orders: DataFrame, product_keys: DataFrame) -> DataFrame:
    """Product ids of silver lines that match no catalogue product, with lines, units and amount."""
    flagged = flag_key_present(silver_orders.where(F.col("product_id").isNotNull()), "product_id", product_keys, "known")
    return (
        flagged.where(~F.col("known"))
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            as_double(money_sum("line_amount")).alias("amount"),
        )
    )


def orphan_customers_list(silver_orders: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Customer ids of silver lines that match no known customer, with lines, invoices and amount."""
    flagged = flag_key_present(silver_orders.where(F.col("customer_id").isNotNull()), "customer_id", customer_keys, "known")
    return (
        flagged.where(~F.col("known"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("invoiceno").alias("invoices"),
            as_double(money_sum("line_amount")).alias("amount"),
        )
    )


def resent_lines_across_batches(orders_raw: DataFrame) -> DataFrame:
    """Raw lines landed in two or more batches, with their first and last batch and copy count."""
    return (
        landed(orders_raw)
        .groupBy(*ORDER_TEXT_COLUMNS)
        .agg(
            F.count_distinct(BATCH_COLUMN).alias("batches"),
            F.min(BATCH_COLUMN).alias("first_batch"),
            F.max(BATCH_COLUMN).alias("last_batch"),
            F.count(F.lit(1)).alias("copies"),
        )
        .where(F.col("batches") >= 2)
    )


def late_arrival_profile(valid_lines: DataFrame) -> DataFrame:
    """Valid lines (repeats counted) by days between invoice date and landing batch."""
    delay = F.datediff(F.try_to_date(F.col(BATCH_COLUMN), "yyyy-MM-dd"), F.col("invoice_date"))
    return valid_lines.groupBy(delay.cast("int").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("lines"), as_double(money_sum("line_amount")).alias("amount")
    )


def _with_deletions(text: Column, times: int) -> Column:
    """``text`` and everything left of it after deleting up to ``times`` characters."""
    variants = F.array(text)
    for _ in range(times):
        shorter = lambda v: F.transform(
            F.sequence(F.lit(1), F.char_length(v)), lambda i: F.concat(F.substring(v, F.lit(1), i - 1), F.substring(v, i + 1, F.char_length(v)))
        )
        variants = F.array_distinct(F.concat(variants, F.flatten(F.transform(variants, shorter))))
    return variants


def country_alias_suggestions(orders_raw: DataFrame, aliases: DataFrame, max_distance: int = 2) -> DataFrame:
    """Country spellings of valid lines that no alias covers, with their amount and the alias they may be a typo of.

    Two texts within ``max_distance`` edits become equal after deleting at most as
    many characters from each, so candidates are found by an equality join on such
    shortened texts and only those are measured.
    """
    valid = typed_order_lines(orders_raw, aliases).where(validity_condition())
    known = aliases.select("alias").distinct()
    unknown = (
        valid.select(country_lookup_key("country").alias("spelling"), "line_amount")
        .where(F.col("spelling") != "")
        .groupBy("spelling")
        .agg(F.count(F.lit(1)).alias("lines"), as_double(money_sum("line_amount")).alias("amount"))
        .join(known, F.col("spelling") == F.col("alias"), "left_anti")
    )
    unknown = materialize(unknown, "unknown-spellings")
    longest = aliases.select(F.max(F.char_length("alias"))).scalar() + max_distance
    shortened = unknown.where(F.char_length("spelling") <= longest).select(
        "spelling", F.explode(_with_deletions(F.col("spelling"), max_distance)).alias("part")
    )
    parts = aliases.select("alias", "country_code", F.explode(_with_deletions(F.col("alias"), max_distance)).alias("part"))
    distance = F.levenshtein("spelling", "alias")
    nearest = (
        shortened.join(parts, "part")
        .select("spelling", F.struct(distance.alias("distance"), "alias", "country_code").alias("match"))
        .where(F.col("match.distance") <= max_distance)
        .groupBy("spelling")
        .agg(F.min("match").alias("match"))
    )
    return unknown.join(nearest, "spelling", "left").select(
        "spelling",
        "lines",
        "amount",
        F.col("match.alias").alias("nearest_alias"),
        F.col("match.distance").alias("distance"),
        F.col("match.country_code").alias("country_code"),
    )


def batch_volume_profile(orders_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per landed batch: raw lines, valid lines, their net amount and rejected lines."""
    typed = typed_order_lines(landed(orders_raw), aliases).withColumn("valid", validity_condition())
    return (
        typed.groupBy(BATCH_COLUMN)
        .agg(
            F.count(F.lit(1)).alias("raw_lines"),
            F.count_if("valid").cast("bigint").alias("valid_lines"),
            money_sum(F.when(F.col("valid"), F.col("line_amount"))).alias("valid_amount"),
        )
        .select(
            BATCH_COLUMN,
            "raw_lines",
            "valid_lines",
            as_double("valid_amount").alias("valid_amount"),
            (F.col("raw_lines") - F.col("valid_lines")).alias("rejected_lines"),
        )
    )


# DuckDB restatements over the lake tables of ``lake_sql``.

_LANDED = "(SELECT * FROM typed_order_lines WHERE ingestion_date IS NOT NULL)"

INVOICE_DATE_PARSE_AUDIT_SQL = f"""
SELECT invoicedate AS raw_text, any_value(invoice_date) AS parsed_date, COUNT(*) AS lines
FROM {_LANDED} WHERE invoicedate IS NOT NULL GROUP BY invoicedate
"""


def _profile_column_sql(name: str, parsed: str | None) -> str:
    missing = f"({name} IS NULL OR trim({name}) = '')"
    unparseable = "0" if parsed is None else f"COUNT(*) FILTER (WHERE NOT {missing} AND {parsed} IS NULL)"
    return (
        f"SELECT '{name}' AS column_name, COUNT(*) FILTER (WHERE {missing}) AS missing, "
        f"CAST({unparseable} AS BIGINT) AS unparseable, COUNT(DISTINCT {name}) AS distinct_values FROM {_LANDED}"
    )


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    _profile_column_sql(name, parsed)
    for name, parsed in [
        ("invoiceno", None),
        ("productid", "product_id"),
        ("quantity", "quantity_value"),
        ("invoicedate", "invoice_date"),
        ("unitprice", "unit_price"),
        ("customerid", "customer_id"),
        ("country", None),
    ]
)

PROFILE_RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, COUNT(*) AS lines, COUNT(DISTINCT invoiceno) AS invoices, "
    f"MIN(quantity_value) AS min_quantity, MAX(quantity_value) AS max_quantity FROM {_LANDED} WHERE {cond}"
    for rule, cond in [
        ("zero_price", "unit_price = 0"),
        ("null_price", "unit_price IS NULL"),
        ("negative_price_positive_qty", "unit_price < 0 AND quantity_value > 0"),
        ("negative_price_negative_qty", "unit_price < 0 AND quantity_value < 0"),
        ("null_quantity", "quantity_value IS NULL"),
        ("zero_quantity", "quantity_value = 0"),
        ("null_date", "invoice_date IS NULL"),
    ]
)

PROFILE_DATE_FORMATS_SQL = f"""
SELECT CASE WHEN invoicedate IS NULL OR invoicedate = '' THEN 'blank'
            WHEN invoicedate LIKE '%/%' AND invoice_date IS NOT NULL THEN 'day_first'
            WHEN invoicedate NOT LIKE '%/%' AND invoice_date IS NOT NULL THEN 'iso'
            ELSE 'invalid' END AS format, COUNT(*) AS lines
FROM {_LANDED} GROUP BY 1
"""

PROFILE_DUPLICATES_SQL = """
WITH l AS (SELECT invoiceno, productid, quantity, invoicedate, unitprice, customerid, country
           FROM orders_raw WHERE ingestion_date IS NOT NULL),
d AS (SELECT DISTINCT * FROM l)
SELECT 'exact_copies' AS kind, (SELECT COUNT(*) FROM l) - (SELECT COUNT(*) FROM d) AS lines
UNION ALL
SELECT 'same_invoice_product', COUNT(*) FROM (
  SELECT invoiceno, productid FROM d GROUP BY invoiceno, productid HAVING COUNT(*) >= 2)
"""

PROFILE_COUNTRY_SPELLINGS_SQL = f"""
SELECT country AS spelling, COUNT(*) AS lines, any_value(country_code) AS country_code
FROM {_LANDED} GROUP BY country
"""

PROFILE_MISSING_BRAND_BY_CATEGORY_SQL = """
SELECT category, COUNT(*) AS products, COUNT(*) FILTER (WHERE brand IS NULL) AS missing_brand,
       CAST(round(CAST(100.0 * COUNT(*) FILTER (WHERE brand IS NULL) / COUNT(*) AS DECIMAL(38,12)), 1) AS DOUBLE) AS missing_pct
FROM products_raw GROUP BY category
"""

PROFILE_CATALOG_SANITY_SQL = """
SELECT 'rows' AS metric, COUNT(*) AS value FROM products_raw
UNION ALL SELECT 'non_positive_price', COUNT(*) FILTER (WHERE price <= 0) FROM products_raw
UNION ALL SELECT 'null_price', COUNT(*) FILTER (WHERE price IS NULL) FROM products_raw
UNION ALL SELECT 'discount_out_of_range', COUNT(*) FILTER (WHERE discountPercentage < 0 OR discountPercentage > 100) FROM products_raw
UNION ALL SELECT 'null_discount', COUNT(*) FILTER (WHERE discountPercentage IS NULL) FROM products_raw
UNION ALL SELECT 'repeated_ids', COUNT(*) FROM (SELECT id FROM products_raw GROUP BY id HAVING COUNT(*) > 1)
UNION ALL SELECT 'conflicting_ids', COUNT(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM products_raw) GROUP BY id HAVING COUNT(*) > 1)
"""

_RAW_ORPHANS = f"""
(SELECT t.*,
   (t.product_id IS NULL OR t.product_id NOT IN (SELECT id FROM products_raw WHERE id IS NOT NULL)) AS product_orphan,
   (t.customer_id IS NULL OR t.customer_id NOT IN (SELECT id FROM users_raw WHERE id IS NOT NULL)) AS customer_orphan
 FROM {_LANDED} t)
"""

PROFILE_RAW_ORPHANS_SQL = f"""
SELECT 'product' AS orphan_type, COUNT(*) FILTER (WHERE product_orphan) AS lines,
       CAST(round(SUM(CAST(quantity_value * unit_price AS DECIMAL(18,2))) FILTER (WHERE product_orphan), 2) AS DOUBLE) AS amount
FROM {_RAW_ORPHANS}
UNION ALL
SELECT 'customer', COUNT(*) FILTER (WHERE customer_orphan),
       CAST(round(SUM(CAST(quantity_value * unit_price AS DECIMAL(18,2))) FILTER (WHERE customer_orphan), 2) AS DOUBLE)
FROM {_RAW_ORPHANS}
"""

PROFILE_RULE_ORPHAN_OVERLAP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{kind}' AS orphan_type, '{rule}' AS rule, COUNT(*) FILTER (WHERE {kind}_orphan AND ({cond})) AS lines "
    f"FROM {_RAW_ORPHANS}"
    for kind in ("product", "customer")
    for rule, cond in [
        ("bad_quantity", "quantity_value IS NULL"),
        ("bad_price", "unit_price IS NULL OR unit_price = 0"),
        ("bad_date", "invoice_date IS NULL"),
        ("negative_price", "unit_price < 0 AND quantity_value > 0"),
        (
            "kept",
            "quantity_value IS NOT NULL AND unit_price IS NOT NULL AND unit_price <> 0 AND invoice_date IS NOT NULL "
            "AND NOT (unit_price < 0 AND quantity_value > 0)",
        ),
    ]
)

ORPHAN_PRODUCTS_LIST_SQL = """
SELECT product_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS amount
FROM silver_orders s
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = s.product_id)
GROUP BY product_id
"""

ORPHAN_CUSTOMERS_LIST_SQL = """
SELECT customer_id, COUNT(*) AS lines, COUNT(DISTINCT invoiceno) AS invoices,
       CAST(SUM(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS amount
FROM silver_orders s
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_users u WHERE u.customer_id = s.customer_id)
GROUP BY customer_id
"""

RESENT_LINES_ACROSS_BATCHES_SQL = """
SELECT invoiceno, productid, quantity, invoicedate, unitprice, customerid, country,
       COUNT(DISTINCT ingestion_date) AS batches, MIN(ingestion_date) AS first_batch,
       MAX(ingestion_date) AS last_batch, COUNT(*) AS copies
FROM orders_raw WHERE ingestion_date IS NOT NULL
GROUP BY invoiceno, productid, quantity, invoicedate, unitprice, customerid, country
HAVING COUNT(DISTINCT ingestion_date) >= 2
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(date_diff('day', invoice_date, TRY_CAST(ingestion_date AS DATE)) AS INTEGER) AS delay_days,
       COUNT(*) AS lines, CAST(SUM(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS amount
FROM valid_order_lines GROUP BY 1
"""

BATCH_VOLUME_PROFILE_SQL = f"""
WITH t AS (
  SELECT *, (quantity_value IS NOT NULL AND unit_price IS NOT NULL AND unit_price <> 0 AND invoice_date IS NOT NULL
             AND NOT (unit_price < 0 AND quantity_value > 0)) AS valid
  FROM {_LANDED})
SELECT ingestion_date, COUNT(*) AS raw_lines, COUNT(*) FILTER (WHERE valid) AS valid_lines,
       CAST(SUM(CAST(quantity_value * unit_price AS DECIMAL(18,2))) FILTER (WHERE valid) AS DOUBLE) AS valid_amount,
       COUNT(*) - COUNT(*) FILTER (WHERE valid) AS rejected_lines
FROM t GROUP BY ingestion_date
"""

# Each step's lines are those before it less those after it.
ORDER_LINE_FATES_SQL = """
WITH typed AS (
  SELECT t.*, quantity_value * unit_price AS amount,
         CAST(product_id IS NULL OR product_id NOT IN (SELECT product_id FROM silver_products) AS INTEGER) AS no_product,
         CAST(customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM silver_users) AS INTEGER) AS no_customer,
         CASE WHEN ingestion_date IS NULL THEN 'no_batch'
              WHEN quantity_value IS NULL THEN 'bad_quantity'
              WHEN unit_price IS NULL OR unit_price = 0 THEN 'bad_price'
              WHEN invoice_date IS NULL THEN 'bad_date'
              WHEN unit_price < 0 AND quantity_value > 0 THEN 'negative_price' END AS reason
  FROM typed_order_lines t),
valid AS (SELECT * FROM typed WHERE reason IS NULL),
levels AS (
  SELECT 0 AS level, amount, no_product, no_customer FROM valid
  UNION ALL SELECT 1, amount, no_product, no_customer FROM (SELECT DISTINCT * FROM valid)
  UNION ALL SELECT 2, amount, no_product, no_customer FROM (SELECT DISTINCT * EXCLUDE (ingestion_date) FROM valid)
  UNION ALL SELECT 3, line_amount,
         CAST(product_id IS NULL OR product_id NOT IN (SELECT product_id FROM silver_products) AS INTEGER),
         CAST(customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM silver_users) AS INTEGER) FROM silver_orders
  UNION ALL SELECT 4, line_amount, CAST(product_id = -1 AS INTEGER), CAST(customer_id = -1 AS INTEGER) FROM fact_sales
  UNION ALL SELECT 5, 0, 0, 0 FROM range(0)),
sums AS (
  SELECT l.level, COUNT(amount) AS lines, COALESCE(SUM(CAST(amount AS DECIMAL(18,2))), 0) AS amount,
         COALESCE(SUM(no_product), 0) AS p, COALESCE(SUM(no_customer), 0) AS c
  FROM range(6) r(level) LEFT JOIN levels l USING (level) GROUP BY l.level),
every AS (SELECT r.level, COALESCE(lines, 0) AS lines, COALESCE(amount, 0) AS amount, COALESCE(p, 0) AS p, COALESCE(c, 0) AS c
          FROM range(6) r(level) LEFT JOIN sums USING (level))
SELECT f.fate, a.lines - b.lines AS lines, CAST(a.amount - b.amount AS DOUBLE) AS amount,
       CAST(a.p - b.p AS BIGINT) AS unknown_product_lines, CAST(a.c - b.c AS BIGINT) AS unknown_customer_lines
FROM (VALUES (0, 'copy_in_batch'), (1, 'resent'), (2, 'same_when_cleaned'), (3, 'same_when_matched'), (4, 'in_fact')) f(level, fate)
JOIN every a ON a.level = f.level JOIN every b ON b.level = f.level + 1
UNION ALL
SELECT f.fate, COUNT(t.invoiceno), CAST(COALESCE(SUM(CAST(t.amount AS DECIMAL(18,2))), 0) AS DOUBLE),
       CAST(COALESCE(SUM(no_product), 0) AS BIGINT), CAST(COALESCE(SUM(no_customer), 0) AS BIGINT)
FROM (VALUES ('no_batch'), ('bad_quantity'), ('bad_price'), ('bad_date'), ('negative_price')) f(fate)
LEFT JOIN typed t ON t.reason = f.fate GROUP BY f.fate
"""
