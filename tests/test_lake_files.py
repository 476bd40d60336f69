"""Lake builds, refreshes and file round trips compared row for row with direct computation."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import lake
from ledgerline.plans.model import SalesModel
from ledgerline.schemas import LANDED_ORDER_SCHEMA, ORDER_TEXT_COLUMNS
from ledgerline.sources import files
from ledgerline.sources.tables import load_inputs


def _same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def inputs(spark, sf_small):
    return load_inputs(spark, sf_small)


def test_build_twice_gives_identical_tables(spark, inputs, scratch):
    root = f"{scratch}/lake"
    lake.build_lake(inputs.orders_raw, inputs.products_raw, inputs.users_raw, inputs.country_aliases, root)
    first = {name: lake.read_table(spark, root, name).collect() for name in lake.LAKE_TABLES}
    lake.build_lake(inputs.orders_raw, inputs.products_raw, inputs.users_raw, inputs.country_aliases, root)
    model = SalesModel(inputs)
    for name in lake.LAKE_TABLES:
        again = lake.read_table(spark, root, name)
        assert sorted(map(tuple, first[name]), key=repr) == sorted(map(tuple, again.collect()), key=repr)
        assert _same(again, getattr(model, name)), name


def test_refresh_with_new_batches_equals_full_build(spark, inputs, scratch):
    raw_zone, root, full = f"{scratch}/raw", f"{scratch}/lake", f"{scratch}/full"
    cutoff = "2026-03-31"
    batch = F.col("ingestion_date")
    files.write_order_batches(inputs.orders_raw.where(batch <= cutoff), raw_zone)
    lake.build_lake(files.scan_order_batches(spark, raw_zone), inputs.products_raw, inputs.users_raw, inputs.country_aliases, root)
    files.write_order_batches(inputs.orders_raw.where(batch > cutoff), raw_zone)
    lake.refresh_lake(spark, raw_zone, root, inputs.country_aliases, batch > cutoff)
    lake.build_lake(inputs.orders_raw, inputs.products_raw, inputs.users_raw, inputs.country_aliases, full)
    for name in lake.LAKE_TABLES:
        assert _same(lake.read_table(spark, root, name), lake.read_table(spark, full, name)), name
    rejected = [
        lake.read_table(spark, r, "rejected_order_lines").where("ingestion_date is not null").na.fill("") for r in (root, full)
    ]
    assert _same(*rejected)


@pytest.mark.parametrize("stopped_at", ["dim_date", "build_fact"])
def test_refresh_can_be_repeated_after_a_stop(spark, inputs, scratch, monkeypatch, stopped_at):
    raw_zone, root, full = f"{scratch}/raw", f"{scratch}/lake", f"{scratch}/full"
    batch, cutoff = F.col("ingestion_date"), "2026-03-31"
    raw = (inputs.products_raw, inputs.users_raw, inputs.country_aliases)
    files.write_order_batches(inputs.orders_raw, raw_zone)
    lake.build_lake(inputs.orders_raw.where(batch <= cutoff), *raw, root)

    def stop(*_):
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(lake.gold if stopped_at == "dim_date" else lake, stopped_at, stop)
        with pytest.raises(InterruptedError):
            lake.refresh_lake(spark, raw_zone, root, inputs.country_aliases, batch > cutoff)
    lake.refresh_lake(spark, raw_zone, root, inputs.country_aliases, batch > cutoff)
    lake.build_lake(inputs.orders_raw, *raw, full)
    for name in lake.LAKE_TABLES:
        assert _same(lake.read_table(spark, root, name), lake.read_table(spark, full, name)), name


def test_landing_twice_changes_nothing(spark, inputs, scratch):
    raw_zone = f"{scratch}/raw"
    files.write_order_batches(inputs.orders_raw, raw_zone)
    once = files.scan_order_batches(spark, raw_zone).collect()
    files.write_order_batches(inputs.orders_raw, raw_zone)
    twice = files.scan_order_batches(spark, raw_zone)
    assert sorted(map(tuple, once), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    expected = inputs.orders_raw.where(F.col("ingestion_date").isNotNull()).na.fill("", ORDER_TEXT_COLUMNS)
    assert _same(twice, expected.select(*twice.columns))


def test_relanding_a_date_replaces_only_that_batch(spark, scratch):
    raw_zone = f"{scratch}/raw"
    rows = [("1", "1", "1", "2026-01-01", "1.00", "1", "FR", "2026-01-02"), ("2", "2", "2", "2026-01-02", "2.00", "2", "FR", "2026-01-03")]
    files.write_order_batches(spark.createDataFrame(rows, LANDED_ORDER_SCHEMA), raw_zone)
    files.write_order_batches(spark.createDataFrame([("3",) + rows[1][1:]], LANDED_ORDER_SCHEMA), raw_zone)
    got = sorted(r.invoiceno for r in files.scan_order_batches(spark, raw_zone).collect())
    assert got == ["1", "3"]


def test_order_text_round_trips_awkward_values(spark, scratch):
    # Made-up lines holding a comma, quotes, a tab, padding, blanks and nulls.
    rows = [
        ("C10", " 7 ", "2,5", "03/04/2026 10:00", '"n/a"', "", "\tFrance ", "2026-04-05"),
        ("11", None, "", None, "1.5", None, None, "2026-04-05"),
    ]
    df = spark.createDataFrame(rows, LANDED_ORDER_SCHEMA)
    files.write_order_batches(df, f"{scratch}/raw")
    back = {r.invoiceno: r for r in files.scan_order_batches(spark, f"{scratch}/raw").collect()}
    assert tuple(back["C10"]) == rows[0]
    assert tuple(back["11"]) == ("11", "", "", "", "1.5", "", "", "2026-04-05")


def test_report_export_is_quoted_with_empty_nulls(spark, scratch):
    df = spark.createDataFrame([(None, 1.5), ('say "hi"', None)], "country string, revenue double")
    files.export_csv(df, f"{scratch}/out")
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{scratch}/out/part-*")))
    assert text.splitlines() == ['"country","revenue"', ',"1.5"', '"say ""hi""",']


def test_report_export_starts_with_its_header_and_keeps_row_order(spark, scratch):
    df = spark.range(500).repartition(7).select((500 - F.col("id")).alias("place")).orderBy("place")
    files.export_csv(df, f"{scratch}/out")
    [part] = glob.glob(f"{scratch}/out/part-*")
    assert open(part).read().splitlines() == ['"place"', *(f'"{i}"' for i in range(1, 501))]


def test_unquoted_export_keeps_its_columns_around_a_quote(spark, scratch):
    # Made-up export lines, one with a stray quote.
    with open(f"{scratch}/export.csv", "w") as out:
        out.write('invoiceno,productid,quantity,invoicedate,unitprice,customerid,country\n1,"7,2,2026-01-01,1.5,3,FR\n2,8,1,2026-01-02,2.5,4,US\n')
    rows = [tuple(r) for r in files.scan_order_export(spark, f"{scratch}/export.csv").collect()]
    assert rows == [("1", '"7', "2", "2026-01-01", "1.5", "3", "FR"), ("2", "8", "1", "2026-01-02", "2.5", "4", "US")]


def test_json_feed_round_trip_keeps_nested_values(spark, inputs, scratch):
    files.write_json_lines(inputs.users_raw, f"{scratch}/users")
    from ledgerline.schemas import USER_FEED_SCHEMA

    back = files.scan_json_lines(spark, f"{scratch}/users", USER_FEED_SCHEMA)
    assert _same(back, inputs.users_raw.select(*back.columns))


def test_malformed_json_line_stops_the_strict_scan(spark, scratch):
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part.json", "w") as out:
        out.write('{"id": 1, "title": "ok"}\n{"id": 2, "title": \n')
    from ledgerline.schemas import PRODUCT_FEED_SCHEMA

    with pytest.raises(Exception):
        files.scan_json_lines(spark, f"{scratch}/bad", PRODUCT_FEED_SCHEMA).collect()
    tolerant = files.scan_json_lines(spark, f"{scratch}/bad", PRODUCT_FEED_SCHEMA, mode="PERMISSIVE")
    assert tolerant.count() == 2


def test_tolerant_json_reader_ignores_key_case(spark, scratch):
    from ledgerline.schemas import USER_FEED_SCHEMA

    os.makedirs(f"{scratch}/feed")
    # Made-up customer records with keys spelled in other cases and a number written as text.
    with open(f"{scratch}/feed/part.json", "w") as out:
        out.write('{"ID": 1, "firstName": "Ada", "Address": {"City": "Lune", "Coordinates": {"Lat": 1.5, "lng": 2}}}\n')
        out.write('{"id": "2", "FIRSTNAME": "Bo", "company": null, "age": "41"}\n')
        out.write('{"id": 3, "firstname": \n')
    rows = files.scan_json_lines_tolerant(spark, f"{scratch}/feed", USER_FEED_SCHEMA).collect()
    assert [(r.id, r.firstname, r._malformed) for r in rows] == [(1, "Ada", False), (2, "Bo", False), (None, None, True)]
    assert rows[0].address.city == "Lune" and rows[0].address.coordinates.lat == 1.5
    assert rows[0].address.coordinates.lng == 2.0
    assert rows[1].age == 41 and rows[1].company is None


def test_replacing_a_batch_with_no_lines_empties_it(spark, scratch):
    raw_zone = f"{scratch}/raw"
    rows = [("1", "1", "1", "2026-01-01", "1.00", "", "FR", "2026-01-02"), ("2", "2", "2", "2026-01-02", "2.00", "2", "FR", "2026-01-03")]
    lines = spark.createDataFrame(rows, LANDED_ORDER_SCHEMA)
    files.write_order_batches(lines, raw_zone)
    files.replace_order_batch(lines.where(F.col("customerid") != ""), raw_zone, "2026-01-02")
    assert [r.invoiceno for r in files.scan_order_batches(spark, raw_zone).collect()] == ["2"]
    files.replace_order_batch(lines, raw_zone, "2026-01-02")
    assert sorted(r.invoiceno for r in files.scan_order_batches(spark, raw_zone).collect()) == ["1", "2"]


def test_replacing_a_batch_corrects_its_months_and_empties_those_without_lines(spark, inputs, scratch):
    raw_zone, root, full = f"{scratch}/raw", f"{scratch}/lake", f"{scratch}/full"
    raw = (inputs.products_raw, inputs.users_raw, inputs.country_aliases)
    # A made-up line is the only one of its month.
    lone = spark.createDataFrame([("77", "1", "2", "2031-05-06", "3.00", "7", "FR", "2026-01-02")], LANDED_ORDER_SCHEMA)
    files.write_order_batches(inputs.orders_raw.unionByName(lone), raw_zone)
    lake.build_lake(files.scan_order_batches(spark, raw_zone), *raw, root)
    corrected = inputs.orders_raw.where("productid != '1'")
    lake.replace_batch(spark, corrected, raw_zone, root, inputs.country_aliases, "2026-01-02")
    lake.build_lake(files.scan_order_batches(spark, raw_zone), *raw, full)
    assert lake.read_table(spark, root, "silver_orders", [203105]).isEmpty()
    for name in (*lake.LAKE_TABLES, "rejected_order_lines"):
        assert _same(lake.read_table(spark, root, name), lake.read_table(spark, full, name)), name


def test_a_correction_reads_only_batches_with_lines_in_its_months(spark, inputs, scratch, monkeypatch):
    raw_zone, root, full = f"{scratch}/raw", f"{scratch}/lake", f"{scratch}/full"
    raw = (inputs.products_raw, inputs.users_raw, inputs.country_aliases)
    # Made-up lines: the month that the second batch loses is shared with the first, no month with the third.
    days = [("b1", "2026-01-05"), ("b2", "2026-01-06"), ("b2", "2026-02-06"), ("b3", "2026-03-07"), ("b4", "2026-02-08")]
    rows = [(str(n), "1", "2", day, "3.00", "7", "FR", batch) for n, (batch, day) in enumerate(days)]
    rows.append(("rejected", "1", "2", "2026-03-07", "0", "7", "FR", "b3"))
    orders = spark.createDataFrame(rows, LANDED_ORDER_SCHEMA)
    files.write_order_batches(orders.where("ingestion_date != 'b4'"), raw_zone)
    lake.build_lake(files.scan_order_batches(spark, raw_zone), *raw, root)
    files.write_order_batches(orders.where("ingestion_date = 'b4'"), raw_zone)
    lake.refresh_lake(spark, raw_zone, root, inputs.country_aliases, F.col("ingestion_date") == "b4")
    read, scan = [], lake.scan_batches_of_months
    monkeypatch.setattr(lake, "scan_batches_of_months", lambda *args: read.append(scan(*args)) or read[-1])
    lake.replace_batch(spark, orders.where("invoiceno != '1'"), raw_zone, root, inputs.country_aliases, "b2")
    assert {r[0] for r in read.pop().select("ingestion_date").distinct().collect()} == {"b1", "b2", "b4"}
    # Once more: the batch has no line in January any longer.
    lake.replace_batch(spark, orders.where("invoiceno != '1'"), raw_zone, root, inputs.country_aliases, "b2")
    assert {r[0] for r in read.pop().select("ingestion_date").distinct().collect()} == {"b2", "b4"}
    lake.build_lake(files.scan_order_batches(spark, raw_zone), *raw, full)
    for name in (*lake.LAKE_TABLES, "rejected_order_lines", "batch_months"):
        assert _same(lake.read_table(spark, root, name), lake.read_table(spark, full, name)), name


@pytest.mark.parametrize("stopped", [False, True])
def test_erased_customers_leave_all_files_but_their_sales_stay(spark, inputs, scratch, monkeypatch, stopped):
    orders, users, root, full = (f"{scratch}/{name}" for name in ("orders", "users", "lake", "full"))
    files.write_order_batches(inputs.orders_raw, orders)
    files.write_json_lines(inputs.users_raw, users)
    lake.build_lake(inputs.orders_raw, inputs.products_raw, inputs.users_raw, inputs.country_aliases, root)
    ids = spark.createDataFrame([(7,), (12,)], "id long")
    erase = lambda: lake.erase_customers(spark, orders, users, root, inputs.country_aliases, ids)
    if stopped:
        with monkeypatch.context() as patched:
            patched.setattr(lake, "rebuild_order_tables", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                erase()
    erase()
    theirs = F.trim("customerid").isin("7", "12")
    blanked = inputs.orders_raw.withColumn("customerid", F.when(theirs, "").otherwise(F.col("customerid")))
    lake.build_lake(blanked, inputs.products_raw, inputs.users_raw.where("id not in (7, 12)"), inputs.country_aliases, full)
    for name in lake.LAKE_TABLES:
        assert _same(lake.read_table(spark, root, name), lake.read_table(spark, full, name)), name
    assert files.scan_order_batches(spark, orders).where(theirs).isEmpty()
    for folder in glob.glob(f"{root}/*") + glob.glob(f"{root}/_increments/*"):
        if "_increments" not in os.path.basename(folder):
            table = spark.read.parquet(folder)
            held = {"customer_id", "customerid"} & set(table.columns)
            assert all(table.where(F.trim(F.col(c).cast("string")).isin("7", "12")).isEmpty() for c in held), folder


def test_lines_of_an_invoice_are_landed_side_by_side(spark, scratch):
    rows = [(invoice, str(product), "1", "2026-01-01", "1.00", "1", "FR", "2026-01-02") for product in range(3) for invoice in ("8", "9")]
    files.write_order_batches(spark.createDataFrame(rows, LANDED_ORDER_SCHEMA).coalesce(1), f"{scratch}/raw")
    landed = spark.read.text(f"{scratch}/raw/ingestion_date=2026-01-02").where("value not like 'invoiceno%'")
    assert [row.value[0] for row in landed.collect()] == list("888999")
