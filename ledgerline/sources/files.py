"""Files in and out of the lake: order exports, landed batches, JSON feeds, report exports.

Order text is plain: a header line, then one line for each order line, with its
values joined by commas.  No value is ever quoted or trimmed, so files split at any
line unless they are compressed.  Both nulls and blanks read back as empty strings.

* Exports come from other systems and are taken as they are: every comma delimits.
* Landed batches are the lake's own copy and give back every character, so commas,
  line breaks and backslashes within values are written as two-character codes.
  They are compressed, in files of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from ledgerline.schemas import BATCH_COLUMN, LANDED_ORDER_SCHEMA, ORDER_LINE_SCHEMA, ORDER_TEXT_COLUMNS

# Quotes mean nothing in order text.  The reader and the writer need some quote character:
# a line feed never occurs within a line.
NO_QUOTES = {"quote": "\n", "escape": "\n"}

# Options for reading order text by position.
ORDER_TEXT_OPTIONS = NO_QUOTES | {
    "header": "true",
    "enforceSchema": "true",
    "sep": ",",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# How characters that would break a landed line are written.  A backslash is always followed
# by one of these letters, so the codes are read back in this order without any mix-up.
LANDED_CODES = {"\n": "\\n", "\r": "\\r", ",": "\\c", "\\": "\\b"}


def _landed_text(column: str) -> Column:
    """A value as it stands in a landed batch."""
    text = F.coalesce(F.col(column), F.lit(""))
    for character, code in reversed(LANDED_CODES.items()):
        text = F.replace(text, F.lit(character), F.lit(code))
    return text


def _original_text(column: str) -> Column:
    """The value that :func:`_landed_text` was given; null counts as empty."""
    text = F.coalesce(F.col(column), F.lit(""))
    original = text
    for character, code in LANDED_CODES.items():
        original = F.replace(original, F.lit(code), F.lit(character))
    return F.when(F.contains(text, F.lit("\\")), original).otherwise(text)


def _exported_text(column: str) -> Column:
    """A value as other systems export it: line breaks within it are spaces."""
    return F.translate(F.coalesce(F.col(column), F.lit("")), "\r\n", "  ")


def _write_lines(
    lines: DataFrame, path: str, text_of: Callable[[str], Column], by_batch: bool = True, gather: bool = True, compression: str = "none"
) -> None:
    """Write order text, one folder per batch, each of which replaces an earlier one; or all of it into ``path``."""
    header = ",".join(ORDER_TEXT_COLUMNS)
    line = F.concat_ws(",", *[text_of(c) for c in ORDER_TEXT_COLUMNS]).alias(header)
    if by_batch:
        batches = lines.where(F.col(BATCH_COLUMN).isNotNull()).select(line, BATCH_COLUMN)
        if gather:
            # Files of even size: small batches get one, large ones are split.
            batches = batches.hint("rebalance", BATCH_COLUMN)
        # Lines of an invoice are much alike: side by side they compress better.
        batches = batches.sortWithinPartitions(BATCH_COLUMN, header)
        writer = batches.write.partitionBy(BATCH_COLUMN).option("partitionOverwriteMode", "dynamic")
    else:
        writer = lines.select(line).write
    # The whole line is the one value of a row, so the delimiter must be a character that no line has.
    writer.options(**ORDER_TEXT_OPTIONS | {"sep": "\r"}).mode("overwrite").csv(path, compression=compression)


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Order text by position: surplus fields are dropped, missing ones null, batch folders discovered."""
    return spark.read.schema(LANDED_ORDER_SCHEMA).options(**ORDER_TEXT_OPTIONS).option("basePath", path).csv(path)


def write_order_exports(lines: DataFrame, exports: str) -> None:
    """Write order lines as other systems export them, one folder per ``ingestion_date``; lines without one are left out."""
    _write_lines(lines, exports, _exported_text)


def scan_order_exports(spark: SparkSession, exports: str) -> DataFrame:
    """Read exported order lines from their batch folders by position with the declared all-text schema.

    Every comma delimits: a value with one, such as a quantity ``2,5``, moves all later
    fields one column right, and what lies past the last column is dropped.
    """
    return _scan_lines(spark, exports).na.fill("", ORDER_TEXT_COLUMNS)


def scan_order_export(spark: SparkSession, path: str, schema: StructType = ORDER_LINE_SCHEMA) -> DataFrame:
    """Read one unpartitioned order export (header skipped) by position with ``schema``."""
    return spark.read.schema(schema).options(**ORDER_TEXT_OPTIONS).csv(path).na.fill("", schema.fieldNames())


def write_order_batches(lines: DataFrame, raw_zone: str, by_batch: bool = False) -> None:
    """Land order lines as one folder of gzipped text per ``ingestion_date`` under ``raw_zone``.

    Lines without a batch are not landed.  Landing a date that already exists
    replaces that batch only (dynamic partition overwrite); other dates
    accumulate, so landing the same batches twice changes nothing.  Lines that lie
    ``by_batch`` already, as those read from landed batches do, are not shuffled.
    """
    _write_lines(lines, raw_zone, _landed_text, gather=not by_batch, compression="gzip")


def replace_order_batch(lines: DataFrame, raw_zone: str, batch: str) -> None:
    """Replace the landed batch ``batch`` with ``lines`` (its own lines only), even when none remain.

    The batch folder is overwritten as a whole, so an emptied batch reads back
    with no lines instead of keeping its old ones.
    """
    folder = f"{raw_zone.rstrip('/')}/{BATCH_COLUMN}={batch}"
    _write_lines(lines.where(F.col(BATCH_COLUMN) == batch), folder, _landed_text, by_batch=False, compression="gzip")


def original_lines(landed: DataFrame) -> DataFrame:
    """Landed order text, read by position, with every value as it was before landing."""
    return landed.withColumns({c: _original_text(c) for c in ORDER_TEXT_COLUMNS})


def scan_order_batches(spark: SparkSession, raw_zone: str, batches: Iterable[str] | None = None) -> DataFrame:
    """Read landed order lines by position with the declared schema; never infer it.

    Every ``ingestion_date=`` folder is discovered and exposed as a text column;
    ``batches`` restricts the scan to some dates, which prunes the other
    folders unread.  Values read back character for character, nulls as empty strings.
    """
    df = _scan_lines(spark, raw_zone)
    if batches is not None:
        df = df.where(F.col(BATCH_COLUMN).isin(list(batches)))
    return original_lines(df)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row (gzipped), nested values as objects and arrays, nulls as null."""
    df.write.option("ignoreNullFields", "false").mode("overwrite").json(path, compression="gzip")


def scan_json_lines(spark: SparkSession, path: str, schema: StructType, mode: str = "FAILFAST") -> DataFrame:
    """Read JSON Lines with a declared (nested) schema; never infer it.

    ``FAILFAST`` stops on a malformed line instead of turning it into an
    all-null row.  Field names match case-sensitively, so the schema must use
    the feed's own spelling.
    """
    return spark.read.schema(schema).option("mode", mode).json(path)


def _tolerant_value(text: Column, dtype: DataType) -> Column:
    """Typed value of one JSON text fragment, matching object keys without regard to case."""
    if isinstance(dtype, StructType):
        fields = F.transform_keys(F.from_json(text, "map<string,string>"), lambda k, v: F.lower(k))
        return F.when(
            fields.isNotNull(),
            F.struct(*[_tolerant_value(fields[f.name.lower()], f.dataType).alias(f.name) for f in dtype.fields]),
        )
    if isinstance(dtype, ArrayType):
        return F.transform(F.from_json(text, "array<string>"), lambda item: _tolerant_value(item, dtype.elementType))
    if isinstance(dtype, StringType):
        return text
    return text.try_cast(dtype)


def scan_json_lines_tolerant(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines into ``schema`` whatever the case of the keys (``firstName`` fills ``firstname``).

    Values written as text (``"2"`` for a number) are converted when they parse.
    A malformed line gives a row of nulls with ``_malformed`` set, instead of
    failing the scan.  Keys that differ only in case within one object are
    ambiguous and make the scan fail.
    """
    lines = spark.read.text(path)
    record = _tolerant_value(F.col("value"), schema)
    return lines.select(record.alias("r"), F.from_json("value", "map<string,string>").isNull().alias("_malformed")).select(
        *[F.col("r")[f.name].alias(f.name) for f in schema.fields], "_malformed"
    )


def _csv_field(c) -> F.Column:
    """One value as a quoted CSV field, doubling inner quotes; null becomes an empty field."""
    text = F.col(c).cast("string")
    return F.when(text.isNull(), F.lit("")).otherwise(F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')))


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as one CSV file: a header line, every value quoted, null as an empty field.

    Rows are numbered in the order of ``df`` and sorted by number behind the
    header, since neither a union nor a coalesced partition keeps an order.
    Meant for reports, whose size is bounded by their grouping.
    """
    header = df.sparkSession.range(1).select(
        F.lit(-1).cast("long").alias("number"), F.lit(",".join(f'"{c}"' for c in df.columns)).alias("value")
    )
    body = df.select(
        F.monotonically_increasing_id().alias("number"), F.concat_ws(",", *[_csv_field(c) for c in df.columns]).alias("value")
    )
    lines = header.unionByName(body).repartition(1).sortWithinPartitions("number")
    lines.select("value").write.mode("overwrite").text(path)
