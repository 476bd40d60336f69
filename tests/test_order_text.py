"""Order text written and read by position: exports as they come, landed batches character for character."""

from __future__ import annotations

import glob

from ledgerline.schemas import LANDED_ORDER_SCHEMA
from ledgerline.sources import files

DAY = "2026-04-05"

# Made-up lines with all that could break a line of text.
AWKWARD = [
    ("C10", " 7 ", "2,5", "03/04/2026 10:00", '"n/a"', "", "\tFrance ", DAY),
    ("11", None, "", None, "1.5", None, None, DAY),
    ("12", "a\\nb", "a\nb", "a\\\nb", "\\", "\r\n", "\\c,\\b", DAY),
    ("", "", "", "", "", "", "", DAY),
    ('"13', "x\x00y", " ", "#", ",", '",', "é日本", DAY),
    ("14", "1", "2", "3", "4", "5", "6", "not a date"),
]


def test_each_export_line_is_plain_text_and_every_comma_delimits(spark, scratch):
    files.write_order_exports(spark.createDataFrame(AWKWARD, LANDED_ORDER_SCHEMA), f"{scratch}/exports")
    [path] = glob.glob(f"{scratch}/exports/ingestion_date=2026-04-05/part-*")
    header, *lines = open(path, newline="").read().split("\n")[:-1]
    assert header == "invoiceno,productid,quantity,invoicedate,unitprice,customerid,country"
    assert sorted(lines) == sorted(
        ",".join((v or "").replace("\n", " ").replace("\r", " ") for v in row[:7]) for row in AWKWARD[:5]
    )
    rows = {r.invoiceno: tuple(r) for r in files.scan_order_exports(spark, f"{scratch}/exports").collect()}
    assert len(rows) == len(AWKWARD)
    assert rows["C10"] == ("C10", " 7 ", "2", "5", "03/04/2026 10:00", '"n/a"', "", DAY)
    assert rows["11"] == ("11", "", "", "", "1.5", "", "", DAY)
    assert rows['"13'] == ('"13', "x\x00y", " ", "#", "", "", '"', DAY)
    assert rows["12"] == ("12", "a\\nb", "a b", "a\\ b", "\\", "  ", "\\c", DAY)
