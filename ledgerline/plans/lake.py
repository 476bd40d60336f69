"""Building, refreshing and registering the lake as files.

The lake has a raw zone (order text batches, product and customer JSON Lines)
and seven Parquet tables: three silver and four gold.  :func:`build_lake`
writes the tables in dependency order, each layer reading the layer written
before it, and replaces earlier output, so a rerun (also after a build that
stopped part-way) leaves identical tables.  :func:`refresh_lake` merges newly
landed batches into a built lake without rebuilding it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions import as_double, money_sum, parse_integer
from ledgerline.operators import broadcast_if_bounded, flag_key_present, labelled_rows
from ledgerline.plans import gold, quality, reports, silver
from ledgerline.plans.lake_sql import table_counts_sql
from ledgerline.schemas import BATCH_COLUMN, FACT_COLUMNS, ORDER_TEXT_COLUMNS, SILVER_ORDER_COLUMNS, UNKNOWN_KEY, USER_FEED_SCHEMA
from ledgerline.sources.files import (
    ORDER_TEXT_OPTIONS,
    export_csv,
    replace_order_batch,
    scan_json_lines,
    scan_order_batches,
    write_json_lines,
    write_order_batches,
)
from ledgerline.sources.workspace import materialize

SILVER_TABLES = ("silver_orders", "silver_products", "silver_users")
GOLD_TABLES = ("dim_date", "dim_product", "dim_customer", "fact_sales")
LAKE_TABLES = SILVER_TABLES + GOLD_TABLES

# Folder column (``yyyymm``) of the tables stored by calendar month, and the SQL that gives a row's month.
MONTH_COLUMN = "invoice_month"
MONTH_OF_ROW = {
    "silver_orders": "year(invoice_date) * 100 + month(invoice_date)",
    "fact_sales": "date_id div 100",
    "daily_revenue": "date_id div 100",
    "monthly_orders": "month",
}

# The quarantine and the index of months have a folder for each batch.  Any text may name a batch, so the folder is named by its hash.
BATCH_FOLDER = "batch_folder"
FOLDER_OF_BATCH = f"hex(xxhash64({BATCH_COLUMN}))"

FOLDERS = {name: (MONTH_COLUMN, f"CAST({month} AS INT)") for name, month in MONTH_OF_ROW.items()}
FOLDERS["rejected_order_lines"] = FOLDERS["batch_months"] = (BATCH_FOLDER, FOLDER_OF_BATCH)

# Order of the rows within a month: rows of one day and invoice have much in common and take less room side by side.
ORDER_WITHIN_MONTH = {"silver_orders": ("invoice_date", "invoiceno"), "fact_sales": ("date_id", "invoiceno")}

# Parts into which the rows of a folder without an invoice number are dealt, so that no task holds a whole month of them.
FOLDER_PARTS = 32

# Tables that refreshes and erasures write aside before they change the lake.
STAGED_TABLES = (
    "sifted_order_lines",
    "silver_candidates",
    "silver_orders",
    "rejected_order_lines",
    "dim_date",
    "fact_sales",
    "orders_raw",
    "users_raw",
)


def table_path(lake_root: str, name: str) -> str:
    return f"{lake_root.rstrip('/')}/{name}"


def by_folder(df: DataFrame, name: str) -> DataFrame:
    """Rows of a table stored by folder with their folder column, gathered by it unless ``df`` has it and so lies by folder already."""
    column, folder = FOLDERS[name]
    if column in df.columns:
        return df
    # Files of even size: small folders get one, large ones are split.
    return df.withColumn(column, F.expr(folder)).hint("rebalance", column)


def distinct_by_folder(df: DataFrame, name: str) -> DataFrame:
    """The distinct rows of ``df``, which have an ``invoiceno``, with their folder column.

    Repeats lie in one folder and invoice, so the shuffle that gathers folders also brings
    repeats together, and the rows are written without another one.  The lines of an
    invoice have much in common: side by side they take less room, in the shuffle and in files.
    """
    column, folder = FOLDERS[name]
    blank = F.coalesce(F.btrim("invoiceno"), F.lit("")) == ""
    part = F.when(blank, F.pmod(F.xxhash64(*df.columns), F.lit(FOLDER_PARTS))).otherwise(F.lit(0))
    return df.withColumns({column: F.expr(folder), "part": part}).repartition(column, "invoiceno", "part").distinct().drop("part")


def distinct_silver_lines(lines: DataFrame) -> DataFrame:
    """The distinct silver order lines of ``lines`` with their month; columns that follow from others are not shuffled."""
    given = distinct_by_folder(lines.select(*silver.GIVEN_ORDER_COLUMNS), "silver_orders")
    return silver.with_derived_columns(given, MONTH_COLUMN)


def _write(df: DataFrame, lake_root: str, name: str, mode: str, replaced: str = "static") -> dict[str, object]:
    """Write rows of one lake table; returns the check figures of the rows written, if the table has any."""
    if name in FOLDERS:
        df = by_folder(df, name)
    figures = None
    if name in quality.WRITTEN_FIGURES:
        # Observed behind the last shuffle, so a repeated task counts once.
        figures = Observation(name)
        df = df.observe(figures, *quality.named(quality.WRITTEN_FIGURES[name]()))
    if name in ORDER_WITHIN_MONTH:
        df = df.sortWithinPartitions(MONTH_COLUMN, *ORDER_WITHIN_MONTH[name])
    writer = df.write.partitionBy(FOLDERS[name][0]) if name in FOLDERS else df.write
    writer = writer.option("compression", "zstd").option("partitionOverwriteMode", replaced)
    writer.mode(mode).parquet(table_path(lake_root, name))
    return figures.get if figures else {}


def write_table(df: DataFrame, lake_root: str, name: str) -> dict[str, object]:
    """Replace one lake table with ``df`` (Zstandard Parquet) and return its check figures, see :func:`build_tables`.

    Orders and sales get a folder per month, rejected lines one per batch.
    """
    return _write(df, lake_root, name, "overwrite")


def append_rows(df: DataFrame, lake_root: str, name: str) -> None:
    """Add the rows of ``df`` to one lake table."""
    _write(df, lake_root, name, "append")


def replace_folders(df: DataFrame, lake_root: str, name: str, folders: Iterable[object]) -> None:
    """Replace the given folders of a table with the rows of ``df``, also folders for which it has none."""
    column, _ = FOLDERS[name]
    written = Observation()
    rows = by_folder(df, name).observe(written, F.collect_set(column).alias("folders"))
    _write(rows, lake_root, name, "overwrite", replaced="dynamic")
    none = df.sparkSession.createDataFrame([], df.drop(column).schema)
    for emptied in set(folders) - set(written.get["folders"]):
        none.write.mode("overwrite").parquet(f"{table_path(lake_root, name)}/{column}={emptied}")


def replace_months(df: DataFrame, lake_root: str, name: str, months: Iterable[int]) -> None:
    """Replace the given months of a monthly table with the rows of ``df``, also months for which it has none."""
    replace_folders(df, lake_root, name, months)


def replace_batches(df: DataFrame, lake_root: str, name: str, batches: Iterable[str]) -> None:
    """Replace what a table stored by batch holds of the given batches; the other batches' folders are not touched."""
    labels = df.sparkSession.createDataFrame([(batch,) for batch in batches], f"{BATCH_COLUMN} string")
    folders = [row.folder for row in labels.select(F.expr(FOLDER_OF_BATCH).alias("folder")).collect()]
    replace_folders(df, lake_root, name, folders)


def batch_months(sifted: DataFrame) -> DataFrame:
    """``ingestion_date`` and ``month`` (``yyyymm``): the months in which each batch has accepted lines."""
    month = F.expr(MONTH_OF_ROW["silver_orders"]).cast("int").alias("month")
    return sifted.where("reason is null").select(BATCH_COLUMN, month).distinct()


def scan_batches_of_months(spark: SparkSession, raw_zone: str, lake_root: str, months: Iterable[int]) -> DataFrame:
    """The landed batches that have lines in the given months, by the lake's index; all batches if it has none.

    Batches landed since the last build or refresh are not in the index: they join the lake
    with their refresh.
    """
    landed = scan_order_batches(spark, raw_zone)
    try:
        index = spark.read.schema(f"{BATCH_COLUMN} string, month int").parquet(table_path(lake_root, "batch_months"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return landed
    batches = [row[BATCH_COLUMN] for row in index.where(F.col("month").isin(list(months))).select(BATCH_COLUMN).distinct().collect()]
    # Lines landed under an empty label read back without one.
    return landed.where(F.col(BATCH_COLUMN).isin([batch for batch in batches if batch is not None]) | F.col(BATCH_COLUMN).isNull())


def read_table(spark: SparkSession, lake_root: str, name: str, months: Iterable[int] | None = None) -> DataFrame:
    """One lake table; with ``months`` (``yyyymm``) only the folders of those months are opened."""
    table = spark.read.parquet(table_path(lake_root, name))
    if months is not None:
        table = table.where(F.col(MONTH_COLUMN).isin(list(months)))
    return table.drop(*[column for column, _ in FOLDERS.values()])


def monthly_figures(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows and revenue of each month of the two monthly tables, read back from their folders."""
    frames = [
        spark.read.parquet(table_path(lake_root, name))
        .groupBy(MONTH_COLUMN)
        .agg(F.count(F.lit(1)).alias("row_count"), as_double(money_sum("line_amount")).alias("revenue"))
        .select(
            F.lit(name).alias("table_name"),
            F.floor(F.col(MONTH_COLUMN) / 100).cast("int").alias("year"),
            (F.col(MONTH_COLUMN) % 100).cast("int").alias("month"),
            "row_count",
            "revenue",
        )
        for name in ("silver_orders", "fact_sales")
    ]
    return labelled_rows(frames)


def build_lake(
    orders_raw: DataFrame,
    products_raw: DataFrame,
    users_raw: DataFrame,
    aliases: DataFrame,
    lake_root: str,
    tables: Iterable[str] = LAKE_TABLES,
) -> dict[str, dict[str, object]]:
    """Write the lake's tables (all seven by default) under ``lake_root``; returns their check figures.

    The raw orders are parsed once: sifted lines are written aside and feed the silver
    table and the quarantine, see :func:`build_tables`.
    """
    spark = orders_raw.sparkSession
    sifted = None
    if "silver_orders" in set(tables):
        sifted = _stage(spark, silver.sifted_order_lines(orders_raw, aliases), lake_root, "sifted_order_lines")
    figures = build_tables(spark, sifted, products_raw, users_raw, lake_root, tables)
    if sifted is not None:
        _clear_stage(spark, lake_root, "sifted_order_lines")
    return figures


def build_tables(
    spark: SparkSession,
    sifted: DataFrame | None,
    products_raw: DataFrame,
    users_raw: DataFrame,
    lake_root: str,
    tables: Iterable[str] = LAKE_TABLES,
) -> dict[str, dict[str, object]]:
    """Write the lake's tables from written :func:`silver.sifted_order_lines`.

    Silver tables come first; each dimension reads its written silver table;
    the fact is written last and reads the written silver orders and
    dimensions.  Every table replaces its previous output.  The result maps
    ``silver_orders`` and ``fact_sales`` to the figures that the quality checks
    report on them, gathered while they were written.
    """
    builds = {
        "silver_orders": lambda: distinct_silver_lines(silver.accepted_lines(sifted)),
        "silver_products": lambda: silver.silver_products(products_raw),
        "silver_users": lambda: silver.silver_users(users_raw),
        "dim_date": lambda: gold.dim_date(read_table(spark, lake_root, "silver_orders")),
        "dim_product": lambda: gold.dim_product(read_table(spark, lake_root, "silver_products")),
        "dim_customer": lambda: gold.dim_customer(read_table(spark, lake_root, "silver_users")),
        "fact_sales": lambda: build_fact(spark, lake_root, read_table(spark, lake_root, "silver_orders")),
    }
    wanted = set(tables)
    figures = {}
    for name, build in builds.items():
        if name in wanted:
            figures[name] = write_table(build(), lake_root, name)
        if name == "silver_orders" and name in wanted:
            write_table(silver.rejected(sifted), lake_root, "rejected_order_lines")
            write_table(batch_months(sifted), lake_root, "batch_months")
    return {name: found for name, found in figures.items() if found}


def build_fact(spark: SparkSession, lake_root: str, silver_lines: DataFrame) -> DataFrame:
    """Fact rows, with their month, for distinct ``silver_lines`` that lie by month, against the written dimensions.

    Distinct lines only become equal where a key is unknown.  Just those are
    shuffled to drop repeats; all others stay where they are.
    """
    dim_product = read_table(spark, lake_root, "dim_product")
    dim_customer = read_table(spark, lake_root, "dim_customer")
    lines = gold.fact_sales(silver_lines, dim_product, dim_customer, dedupe=False)
    unknown = (F.col("product_id") == UNKNOWN_KEY) | (F.col("customer_id") == UNKNOWN_KEY)
    column, month = FOLDERS["fact_sales"]
    known = lines.where(~unknown).withColumn(column, F.expr(month))
    return known.unionByName(distinct_by_folder(lines.where(unknown), "fact_sales"))


def table_counts(spark: SparkSession, lake_root: str, tables: Iterable[str] = LAKE_TABLES) -> DataFrame:
    """``(table_name, row_count)`` of each written table, read back from its files."""
    frames = [
        read_table(spark, lake_root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def rows_lacking(new: DataFrame, existing: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``new`` with no equal row (nulls equal) in ``existing``.

    Both sides are first compared by hash, which moves eight bytes of each row;
    whole rows are only compared where their hash is on both sides.
    """
    name = F.xxhash64(*columns)
    shared = existing.select(name.alias("shared")).join(new.select(name.alias("name")), F.col("shared") == F.col("name"), "left_semi")
    shared = broadcast_if_bounded(materialize(shared.distinct(), "shared-rows"))
    alike, known = (side.join(shared, name == shared["shared"], "left_semi") for side in (new, existing))
    cond = None
    for c in columns:
        term = alike[c].eqNullSafe(known[c])
        cond = term if cond is None else cond & term
    return new.join(shared, name == shared["shared"], "left_anti").unionByName(alike.join(known, cond, "left_anti"))


def refresh_lake(
    spark: SparkSession,
    raw_zone: str,
    lake_root: str,
    aliases: DataFrame,
    new_batches: Column,
    tables: Iterable[str] = ("silver_orders", "rejected_order_lines", "dim_date", "fact_sales"),
) -> list[int]:
    """Merge newly landed batches into a built lake so it equals a full rebuild.

    ``new_batches`` is a condition on ``ingestion_date`` selecting the new
    batch folders; only those are scanned.  Their distinct silver lines that the
    silver table lacks are appended to it; their new dates are appended to the
    calendar; their resolved fact rows that the fact lacks are appended to the
    fact.  Only the months that the new lines belong to are read.  Each table is
    compared with all lines of the new batches, so a refresh that stopped between
    two tables can be run again.  The new batches' rejected lines take the place of
    those that the quarantine holds of the same batches.  Products and customers are unchanged, so the other
    tables stay.  Lines re-sent from earlier batches find their copy and are not
    added twice.  Returns the months (``yyyymm``) in which the fact gained rows.
    """
    wanted = set(tables)
    new_raw = scan_order_batches(spark, raw_zone).where(new_batches)
    sifted = _stage(spark, silver.sifted_order_lines(new_raw, aliases), lake_root, "sifted_order_lines")
    candidates = distinct_silver_lines(silver.accepted_lines(sifted))
    candidates = _stage(spark, candidates, lake_root, "silver_candidates", MONTH_COLUMN)
    changed = []
    months = [row[MONTH_COLUMN] for row in candidates.select(MONTH_COLUMN).distinct().collect()]
    batches = [row[BATCH_COLUMN] for row in sifted.select(BATCH_COLUMN).distinct().collect()]
    if "silver_orders" in wanted:
        replace_batches(batch_months(sifted), lake_root, "batch_months", batches)
        existing = read_table(spark, lake_root, "silver_orders", months)
        increment = rows_lacking(candidates, existing, SILVER_ORDER_COLUMNS)
        append_rows(_stage(spark, increment, lake_root, "silver_orders", MONTH_COLUMN), lake_root, "silver_orders")
    if "rejected_order_lines" in wanted:
        replace_batches(silver.rejected(sifted), lake_root, "rejected_order_lines", batches)
    if "dim_date" in wanted:
        new_dates = rows_lacking(gold.dim_date(candidates), read_table(spark, lake_root, "dim_date"), ["date_id"])
        append_rows(_stage(spark, new_dates, lake_root, "dim_date"), lake_root, "dim_date")
    if "fact_sales" in wanted:
        new_facts = rows_lacking(build_fact(spark, lake_root, candidates), read_table(spark, lake_root, "fact_sales", months), FACT_COLUMNS)
        new_facts = _stage(spark, new_facts, lake_root, "fact_sales", MONTH_COLUMN)
        changed = [row[MONTH_COLUMN] for row in new_facts.select(MONTH_COLUMN).distinct().collect()]
        append_rows(new_facts, lake_root, "fact_sales")
    return sorted(changed)


def refresh_catalog(spark: SparkSession, products_raw: DataFrame, users_raw: DataFrame, lake_root: str) -> None:
    """Replace the product and customer feeds of a built lake and match all sales with them anew.

    The fact is derived from the written silver orders, so no raw order text is read.
    Lines that the fact had merged, as they differed in unmatched keys only, are apart
    in the silver table and come back when their keys match.
    """
    write_table(silver.silver_products(products_raw), lake_root, "silver_products")
    write_table(silver.silver_users(users_raw), lake_root, "silver_users")
    write_table(gold.dim_product(read_table(spark, lake_root, "silver_products")), lake_root, "dim_product")
    write_table(gold.dim_customer(read_table(spark, lake_root, "silver_users")), lake_root, "dim_customer")
    write_table(build_fact(spark, lake_root, read_table(spark, lake_root, "silver_orders")), lake_root, "fact_sales")


def _stage(spark: SparkSession, rows: DataFrame, lake_root: str, name: str, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a staging folder of the lake, with a folder for each value of ``folder``, and read them back.

    Staging fixes an increment before the table it was compared with changes,
    cuts its lineage, and lets later steps reuse it without recomputing.
    """
    staged = f"{lake_root.rstrip('/')}/_increments/{name}"
    rows.write.mode("overwrite").option("compression", "zstd").parquet(staged, partitionBy=folder)
    return spark.read.schema(rows.schema).parquet(staged)


def _clear_stage(spark: SparkSession, lake_root: str, name: str) -> None:
    """Leave an empty table in place of staged rows."""
    _stage(spark, spark.createDataFrame([], "customer_id int"), lake_root, name)


def rebuild_order_tables(
    spark: SparkSession,
    raw_zone: str,
    lake_root: str,
    aliases: DataFrame,
    months: Iterable[int] | None = None,
    batches: Iterable[str] = (),
    silver_lines: DataFrame | None = None,
) -> None:
    """Recompute the tables fed by orders (silver orders, rejected lines, calendar, fact) from the landed batches.

    Used after landed lines changed: what only their old version produced must
    leave every table, which an append cannot express.  With ``months``
    (``yyyymm``) only these months of the silver orders and the fact, and the
    rejected lines of ``batches``, are computed and replaced, from the batches that have
    lines in these months; if the distinct ``silver_lines`` of the months are given, with their month,
    no batch is read for them.  Product and customer tables are left as they are.
    """
    if months is None:
        raw = scan_order_batches(spark, raw_zone)
        sifted = _stage(spark, silver.sifted_order_lines(raw, aliases), lake_root, "sifted_order_lines")
        write_table(distinct_silver_lines(silver.accepted_lines(sifted)), lake_root, "silver_orders")
        write_table(silver.rejected(sifted), lake_root, "rejected_order_lines")
        write_table(batch_months(sifted), lake_root, "batch_months")
        _clear_stage(spark, lake_root, "sifted_order_lines")
    else:
        months, batches = list(months), list(batches)
        if silver_lines is None:
            lines = silver.valid_order_lines(scan_batches_of_months(spark, raw_zone, lake_root, months), aliases)
            silver_lines = distinct_silver_lines(lines.where(F.expr(MONTH_OF_ROW["silver_orders"]).isin(months)).drop(BATCH_COLUMN))
        replace_months(silver_lines, lake_root, "silver_orders", months)
        if batches:
            # Lines that were never landed (no batch) leave the quarantine, as in a full rebuild.
            landed = scan_order_batches(spark, raw_zone, [batch for batch in batches if batch is not None])
            landed = silver.sifted_order_lines(landed, aliases)
            replace_batches(silver.rejected(landed), lake_root, "rejected_order_lines", batches)
    write_table(gold.dim_date(read_table(spark, lake_root, "silver_orders")), lake_root, "dim_date")
    fact = build_fact(spark, lake_root, read_table(spark, lake_root, "silver_orders", months))
    if months is None:
        write_table(fact, lake_root, "fact_sales")
    else:
        replace_months(fact, lake_root, "fact_sales", months)


def replace_batch(
    spark: SparkSession, lines: DataFrame, raw_zone: str, lake_root: str, aliases: DataFrame, batch: str
) -> None:
    """Land ``batch`` again with its lines in ``lines`` and correct the months that its old or new lines belong to.

    The months of the old lines are noted before the batch is landed, so a
    replacement that stopped can be run again.
    """

    def months() -> set[int]:
        landed = silver.valid_order_lines(scan_order_batches(spark, raw_zone, [batch]), aliases)
        return {row.month for row in landed.select(F.expr(MONTH_OF_ROW["silver_orders"]).alias("month")).distinct().collect()}

    before = months() | _noted_months(spark, lake_root)
    _stage(spark, spark.createDataFrame([(month,) for month in before], "month int"), lake_root, "replaced_months")
    replace_order_batch(lines, raw_zone, batch)
    after = months()
    index = spark.createDataFrame([(batch, month) for month in after], f"{BATCH_COLUMN} string, month int")
    replace_batches(index, lake_root, "batch_months", [batch])
    rebuild_order_tables(spark, raw_zone, lake_root, aliases, before | after, [batch])
    _stage(spark, spark.createDataFrame([], "month int"), lake_root, "replaced_months")


def _noted_months(spark: SparkSession, lake_root: str) -> set[int]:
    """Months that a stopped batch replacement still has to correct."""
    try:
        noted = spark.read.schema("month int").parquet(f"{lake_root.rstrip('/')}/_increments/replaced_months")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {row.month for row in noted.collect()}


def _months(spark: SparkSession, lake_root: str, name: str) -> set[int]:
    """Months (``yyyymm``) of which a monthly table holds rows."""
    return {row[MONTH_COLUMN] for row in spark.read.parquet(table_path(lake_root, name)).select(MONTH_COLUMN).distinct().collect()}


def silver_lines_without_customers(spark: SparkSession, lake_root: str, ids: DataFrame, months: Iterable[int]) -> DataFrame:
    """The stored silver lines of the given months, with their month and without the customers in ``ids``.

    Only lines without a customer can become equal, so no others are shuffled.
    """
    lines = spark.read.parquet(table_path(lake_root, "silver_orders")).where(F.col(MONTH_COLUMN).isin(list(months)))
    lines = flag_key_present(lines, "customer_id", ids, "erased")
    lines = lines.withColumn("customer_id", F.when(~F.col("erased"), F.col("customer_id"))).drop("erased")
    return lines.where("customer_id is not null").unionByName(
        distinct_silver_lines(lines.where("customer_id is null").drop(MONTH_COLUMN))
    )


def erase_customers(
    spark: SparkSession, orders_zone: str, users_zone: str, lake_root: str, aliases: DataFrame, ids: DataFrame
) -> None:
    """Remove the customers in the one column of ``ids`` from a lake and its raw zone; their sales stay, without a customer.

    Landed lines of these customers get a blank customer, in the batches that hold
    any; their records leave the customer feed.  The customer tables are rebuilt, and
    of the silver orders and the fact the months that still name one of them, so an
    erasure that stopped can be run again.  Silver lines lose their customer where they are
    stored; landed text is only parsed again for months that a stopped write has lost.  Changed raw files are written aside first
    and are whole there until they are in place.  ``ids`` must not be read from the lake.
    """
    ids = ids.select(F.col(ids.columns[0]).alias("erased_id")).where("erased_id is not null").distinct()
    ids = broadcast_if_bounded(ids)

    orders = scan_order_batches(spark, orders_zone).withColumn("customer", parse_integer("customerid"))
    orders = flag_key_present(orders, "customer", ids, "erased")
    batches = [row[BATCH_COLUMN] for row in orders.where("erased").select(BATCH_COLUMN).distinct().collect()]
    if batches:
        blanked = orders.where(F.col(BATCH_COLUMN).isin(batches)).withColumn(
            "customerid", F.when(F.col("erased"), F.lit("")).otherwise(F.col("customerid"))
        )
        staged = _stage(spark, blanked.select(*ORDER_TEXT_COLUMNS, BATCH_COLUMN), lake_root, "orders_raw")
        write_order_batches(staged, orders_zone, by_batch=True)

    quarantine = read_table(spark, lake_root, "rejected_order_lines").withColumn("customer", parse_integer("customerid"))
    quarantine = flag_key_present(quarantine, "customer", ids, "erased").withColumn(BATCH_FOLDER, F.expr(FOLDER_OF_BATCH))
    folders = [row[BATCH_FOLDER] for row in quarantine.where("erased").select(BATCH_FOLDER).distinct().collect()]
    if folders:
        # Lines that were never landed (no batch) leave the quarantine, as in a full rebuild.
        kept = quarantine.where(F.col(BATCH_FOLDER).isin(folders) & F.col(BATCH_COLUMN).isNotNull())
        kept = kept.withColumn("customerid", F.when(F.col("erased"), F.lit("")).otherwise(F.col("customerid")))
        replace_folders(kept.drop("customer", "erased"), lake_root, "rejected_order_lines", folders)

    users = scan_json_lines(spark, users_zone, USER_FEED_SCHEMA)
    if not users.join(ids, users["id"] == ids["erased_id"], "left_semi").isEmpty():
        kept = users.join(ids, users["id"] == ids["erased_id"], "left_anti")
        write_json_lines(_stage(spark, kept, lake_root, "users_raw"), users_zone)
    write_table(silver.silver_users(scan_json_lines(spark, users_zone, USER_FEED_SCHEMA)), lake_root, "silver_users")
    write_table(gold.dim_customer(read_table(spark, lake_root, "silver_users")), lake_root, "dim_customer")

    months = set()
    for name in ("silver_orders", "fact_sales"):
        month, table = MONTH_OF_ROW[name], read_table(spark, lake_root, name)
        named = table.join(ids, table["customer_id"] == ids["erased_id"], "left_semi")
        months |= {row.month for row in named.select(F.expr(month).alias("month")).distinct().collect()}
    lost = _months(spark, lake_root, "fact_sales") - _months(spark, lake_root, "silver_orders")
    silver_lines = None if lost else silver_lines_without_customers(spark, lake_root, ids, months)
    rebuild_order_tables(spark, orders_zone, lake_root, aliases, months | lost, (), silver_lines)
    for name in STAGED_TABLES:
        _clear_stage(spark, lake_root, name)


def land_batches(orders_raw: DataFrame, raw_zone: str, batches: Iterable[str] | None = None) -> None:
    """Land all batches of ``orders_raw``, or only the given ingestion dates."""
    lines = orders_raw if batches is None else orders_raw.where(F.col(BATCH_COLUMN).isin(list(batches)))
    write_order_batches(lines, raw_zone)


def register_catalog(
    spark: SparkSession, database: str, locations: dict[str, tuple[str, str, StructType | None]], home: str
) -> None:
    """Register each table over its existing folder in ``database``, whose own folder is ``home`` if it is new.

    ``locations`` maps a table name to ``(format, path, schema)``; text and JSON
    tables get their declared schema, Parquet tables the schema stored in
    their files.  Tables are external: dropping a registration keeps the
    files, and re-registering replaces the definition.  The raw order table is
    partitioned by ``ingestion_date`` and its batch folders are discovered; it
    shows the landed text, in which commas and line breaks within values are codes.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{home}'")
    for name, (fmt, path, schema) in locations.items():
        qualified = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        if name == "orders_raw":
            columns = ", ".join(f"{c} STRING" for c in (*ORDER_TEXT_COLUMNS, BATCH_COLUMN))
            options = ", ".join(f"'{k}' '{v}'" for k, v in ORDER_TEXT_OPTIONS.items())
            spark.sql(
                f"CREATE TABLE {qualified} ({columns}) USING csv OPTIONS ({options}) "
                f"PARTITIONED BY ({BATCH_COLUMN}) LOCATION '{path}'"
            )
            spark.catalog.recoverPartitions(qualified)
        elif schema is not None:
            spark.catalog.createTable(qualified, path=path, source=fmt, schema=schema)
        else:
            spark.catalog.createTable(qualified, path=path, source=fmt)
            if name in FOLDERS:
                spark.catalog.recoverPartitions(qualified)


def export_reports(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame, out_root: str) -> dict[str, str]:
    """Write the six business reports as CSV, one folder each; returns report name to folder."""
    produced = {
        "revenue_by_country_trailing": reports.revenue_by_country_trailing(fact),
        "top_products_revenue_vs_units": reports.top_products_revenue_vs_units(fact, dim_product),
        "monthly_revenue_trend": reports.monthly_revenue_trend(fact),
        "average_basket_by_country": reports.average_basket_by_country(fact),
        "top_customers_by_revenue": reports.top_customers_by_revenue(fact, dim_customer),
        "orphan_key_impact": reports.orphan_key_impact(fact, dim_customer, dim_product),
    }
    folders = {}
    for name, df in produced.items():
        folders[name] = f"{out_root.rstrip('/')}/{name}"
        export_csv(df, folders[name])
    return folders


__all__ = [
    "GOLD_TABLES",
    "LAKE_TABLES",
    "SILVER_TABLES",
    "append_rows",
    "build_lake",
    "build_tables",
    "by_folder",
    "distinct_by_folder",
    "distinct_silver_lines",
    "erase_customers",
    "export_reports",
    "land_batches",
    "monthly_figures",
    "read_table",
    "rebuild_order_tables",
    "refresh_catalog",
    "refresh_lake",
    "register_catalog",
    "replace_batch",
    "replace_batches",
    "replace_folders",
    "replace_months",
    "table_counts",
    "write_table",
]


# DuckDB restatements of what the file jobs read back, over the raw tables
# (see ``lake_sql.with_lake_views``).

LANDED_ORDER_LINES_SQL = """
SELECT COALESCE(invoiceno, '') AS invoiceno, COALESCE(productid, '') AS productid, COALESCE(quantity, '') AS quantity,
       COALESCE(invoicedate, '') AS invoicedate, COALESCE(unitprice, '') AS unitprice,
       COALESCE(customerid, '') AS customerid, COALESCE(country, '') AS country, ingestion_date
FROM orders_raw WHERE ingestion_date IS NOT NULL
"""

# Exported lines cut at every comma.
EXPORTED_ORDER_LINES_SQL = f"""
SELECT {", ".join(f"COALESCE(fields[{i}], '') AS {c}" for i, c in enumerate(ORDER_TEXT_COLUMNS, 1))}, ingestion_date
FROM (SELECT string_split(translate({" || ',' || ".join(f"COALESCE({c}, '')" for c in ORDER_TEXT_COLUMNS)}, chr(13) || chr(10), '  '), ',') AS fields,
             ingestion_date
      FROM orders_raw WHERE ingestion_date IS NOT NULL)
"""

PRODUCT_FEED_SQL = "SELECT * FROM products_raw"

USER_FEED_SQL = "SELECT * FROM users_raw"

LAKE_TABLE_COUNTS_SQL = table_counts_sql(list(LAKE_TABLES))

CATALOG_TABLE_COUNTS_SQL = (
    "SELECT 'orders_raw' AS table_name, COUNT(*) AS row_count FROM orders_raw WHERE ingestion_date IS NOT NULL\n"
    "UNION ALL SELECT 'products_raw', COUNT(*) FROM products_raw\n"
    "UNION ALL SELECT 'users_raw', COUNT(*) FROM users_raw\nUNION ALL\n" + table_counts_sql(list(LAKE_TABLES))
)

# The batch holding the most lines, and the orders with its blank-customer lines removed.
CORRECTED_ORDERS_PRELUDE = {
    "largest_batch": """
SELECT ingestion_date FROM orders_raw WHERE ingestion_date IS NOT NULL
GROUP BY ingestion_date ORDER BY COUNT(*) DESC, ingestion_date LIMIT 1""",
    "orders_corrected": """
SELECT * FROM orders_raw
WHERE ingestion_date IS NOT NULL
  AND NOT (ingestion_date = (SELECT ingestion_date FROM largest_batch)
           AND (customerid IS NULL OR trim(customerid) = ''))""",
}

# The raw tables after the erasure of all moderators, and what the lake then holds of customers.
ERASED_CUSTOMERS_PRELUDE = {
    "erased": "SELECT DISTINCT id FROM main.users_raw WHERE role = 'moderator'",
    "users_raw": "SELECT * FROM main.users_raw WHERE id NOT IN (SELECT id FROM erased)",
    "orders_raw": """
SELECT * REPLACE (CASE WHEN regexp_full_match(customerid, ' *[+-]?[0-9]+ *')
                        AND TRY_CAST(trim(customerid) AS INTEGER) IN (SELECT id FROM erased)
                       THEN '' ELSE customerid END AS customerid)
FROM main.orders_raw WHERE ingestion_date IS NOT NULL""",
}

CUSTOMERS_LEFT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, COUNT(*) AS row_count, {customers} AS customers FROM {source}"
    for table, source, customers in (
        ("orders_raw", "typed_order_lines", "COUNT(DISTINCT customer_id) FILTER (customer_id <> -1)"),
        ("products_raw", "products_raw", "CAST(NULL AS BIGINT)"),
        ("users_raw", "users_raw", "COUNT(DISTINCT id) FILTER (id <> -1)"),
        ("silver_orders", "silver_orders", "COUNT(DISTINCT customer_id) FILTER (customer_id <> -1)"),
        ("silver_products", "silver_products", "CAST(NULL AS BIGINT)"),
        ("silver_users", "silver_users", "COUNT(DISTINCT customer_id) FILTER (customer_id <> -1)"),
        ("dim_date", "dim_date", "CAST(NULL AS BIGINT)"),
        ("dim_product", "dim_product", "CAST(NULL AS BIGINT)"),
        ("dim_customer", "dim_customer", "COUNT(DISTINCT customer_id) FILTER (customer_id <> -1)"),
        ("fact_sales", "fact_sales", "COUNT(DISTINCT customer_id) FILTER (customer_id <> -1)"),
    )
)

# Row counts of the six exported reports.
EXPORTED_REPORT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, COUNT(*) AS row_count FROM ({sql.strip()})"
    for name, sql in (
        ("revenue_by_country_trailing", reports.REVENUE_BY_COUNTRY_TRAILING_SQL),
        ("top_products_revenue_vs_units", reports.TOP_PRODUCTS_REVENUE_VS_UNITS_SQL),
        ("monthly_revenue_trend", reports.MONTHLY_REVENUE_TREND_SQL),
        ("average_basket_by_country", reports.AVERAGE_BASKET_BY_COUNTRY_SQL),
        ("top_customers_by_revenue", reports.TOP_CUSTOMERS_BY_REVENUE_SQL),
        ("orphan_key_impact", reports.ORPHAN_KEY_IMPACT_SQL),
    )
)
