"""Format-preserving pseudonyms for personal numbers and dates in texts.

A value is a row of symbols, each with a number of possible values: ten for a
digit, 256 for a part of an IPv4 address.  A keyed Feistel network permutes all
rows of the same form.  So a pseudonym has its value's format, different values
never get the same one, and equal values stay linked across documents.  Without the key the
permutation can't be undone.

Only valid values are replaced: card numbers with a right check digit (their
pseudonyms have one too), phone numbers with a country code, IPv4 addresses and
dates that exist.  The local part of e-mail addresses and quoted hexadecimal
secrets are permuted character by character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import unused_name

ROUNDS = 8

CARD = r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5}"
# Groups of 3, 3 and 4 digits end a number; other groupings go on for up to 15 digits.
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)|\+\d(?:[ \u00A0./-]?\(?\d(?:\)[ ]?(?=\d))?){7,14}"
ADDRESS = r"(?<!\d\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.\d)"
DATE = r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}"
EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
SECRET = r'"[0-9a-f]{32,}+"|"[0-9A-F]{32,}+"'

# Values stand alone: not within a longer word or number.
PERSONAL = rf"(?<![\w@])(?:{CARD}|{PHONE}|{ADDRESS}|{DATE}|{EMAIL})(?![\w@])|{SECRET}"

# Country codes, which stay: those of one and two digits, all others have three.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

# Dates are permuted within the 400 years from here on, whose days are 627 times 233.
FIRST_DAY, DAYS = "1800-01-01", (627, 233)


def permuted(symbols: Column, key: str) -> Column:
    """A keyed permutation of an array of structs ``value``, ``radix`` (longs): each value stays below its radix."""
    half = F.floor(F.size(symbols) / 2).cast("int")

    def noise(other: Column, turn: Column, i: Column) -> Column:
        seen = F.array_join(F.transform(other, lambda s: s["value"].cast("string")), ",")
        digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), i.cast("string"), seen), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turned(sides: Column, turn: Column) -> Column:
        shifted = F.transform(
            sides["left"],
            lambda s, i: F.struct(
                F.pmod(s["value"] + noise(sides["right"], turn, i), s["radix"]).alias("value"), s["radix"].alias("radix")
            ),
        )
        return F.struct(sides["right"].alias("left"), shifted.alias("right"))

    start = F.struct(
        F.slice(symbols, F.lit(1), half).alias("left"), F.slice(symbols, half + 1, F.size(symbols) - half).alias("right")
    )
    join = lambda sides: F.concat(sides["left"], sides["right"])
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turned, join)


def _symbol(value: Column, radix: Column | int) -> Column:
    radix = F.lit(radix) if isinstance(radix, int) else radix
    return F.struct(value.cast("long").alias("value"), radix.cast("long").alias("radix"))


def permuted_text(text: Column, key: str, letters: int = 26) -> Column:
    """Digits stay digits and the first ``letters`` letters of either case stay such; other characters don't change."""
    characters = F.filter(F.split(text, ""), lambda c: c != "")
    base = lambda c: F.when(c.between("0", "9"), 48).when(c.between("a", "z"), 97).when(c.between("A", "Z"), 65)
    radix = lambda c: F.when(c.between("0", "9"), 10).when(c.rlike("[A-Za-z]"), letters).otherwise(1)
    symbols = F.transform(characters, lambda c: _symbol(F.coalesce(F.ascii(c) - base(c), F.lit(0)), radix(c)))
    written = F.zip_with(
        characters, permuted(symbols, key), lambda c, s: F.coalesce(F.chr(base(c) + s["value"]), c)
    )
    return F.array_join(written, "")


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits`` in order."""
    place = lambda i: F.length(digits_of(F.substring(form, F.lit(1), i + 1)))
    characters = F.filter(F.split(form, ""), lambda c: c != "")
    return F.array_join(
        F.transform(characters, lambda c, i: F.when(c.between("0", "9"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), ""
    )


def check_digit(digits: Column) -> Column:
    """The digit that completes ``digits`` to a number with a right Luhn sum."""
    doubled = lambda d: d * 2 - F.when(d > 4, 9).otherwise(0)
    each = F.transform(
        F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""),
        lambda c, i: F.when(i % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int")),
    )
    return F.pmod(-F.aggregate(each, F.lit(0), lambda total, d: total + d), F.lit(10)).cast("string")


def _card(value: Column, key: str) -> Column:
    digits = digits_of(value)
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new = permuted_text(payload, key)
    valid = F.concat(payload, check_digit(payload)) == digits
    return F.when(valid, refilled(value, F.concat(new, check_digit(new)))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    digits = digits_of(value)
    country = F.regexp_extract(digits, COUNTRY, 0)
    return refilled(value, F.concat(country, permuted_text(F.right(digits, F.length(digits) - F.length(country)), key)))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: _symbol(p.cast("long"), 256))
    return F.array_join(F.transform(permuted(parts, key), lambda s: s["value"].cast("string")), ".")


def _date(value: Column, key: str) -> Column:
    """Dates with slashes are read day first, or month first where only that is a date.

    The latter are permuted among themselves, so that no other date gets the same pseudonym.
    """
    day_first = F.regexp_replace(value, r"(\d\d)[/.](\d\d)[/.](\d{4})", "$3-$2-$1").try_cast("date")
    month_first = F.regexp_replace(value, r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2").try_cast("date")
    day = F.datediff(F.coalesce(day_first, month_first), F.lit(FIRST_DAY).cast("date")).cast("long")
    date_of = lambda number: F.date_add(F.lit(FIRST_DAY).cast("date"), number.cast("int"))

    def turned(number: Column) -> Column:
        new = permuted(F.array(_symbol(F.floor(number / DAYS[1]), DAYS[0]), _symbol(number % DAYS[1], DAYS[1])), key)
        return new[0]["value"] * DAYS[1] + new[1]["value"]

    # Permuted again until the day can't be a month; two of five days can, so 64 turns always suffice.
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(64)),
        turned(day),
        lambda number, _: F.when(F.dayofmonth(date_of(number)) > 12, number).otherwise(turned(number)),
    )
    written = (
        F.when(day_first.isNull(), F.date_format(date_of(walked), "MM/dd/yyyy"))
        .when(value.contains("/"), F.date_format(date_of(turned(day)), "dd/MM/yyyy"))
        .when(value.contains("."), F.date_format(date_of(turned(day)), "dd.MM.yyyy"))
        .otherwise(F.date_format(date_of(turned(day)), "yyyy-MM-dd"))
    )
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), written).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``PERSONAL`` matches; an invalid value is returned as it is."""
    is_a = lambda pattern: value.rlike(rf"^(?:{pattern})$")
    email = F.concat(permuted_text(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1))
    return (
        F.when(value.startswith('"'), permuted_text(value, key, letters=6))
        .when(value.contains("@"), email)
        .when(is_a(PHONE), _phone(value, key))
        .when(is_a(ADDRESS), _address(value, key))
        .when(is_a(DATE), _date(value, key))
        .otherwise(_card(value, key))
    )


def with_pseudonyms(df: DataFrame, key: str, text_col: str = "text", count_name: str = "replaced") -> DataFrame:
    """``df`` with all valid personal values of ``text_col`` replaced, and how many in column ``count_name``.

    All else in a text stays as it is; null stays null, with a count of 0.  Columns keep their order and names.
    """
    found, new = unused_name(df, "found_values"), unused_name(df, "new_values")
    text = F.col(text_col)
    between = F.split(text, PERSONAL, -1)
    written = F.array_join(F.zip_with(between, new, lambda part, value: F.concat(part, F.coalesce(value, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with(found, new, lambda old, value: old != value), lambda different: different))
    return (
        df.withColumn(found, F.coalesce(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), F.array().cast("array<string>")))
        .withColumn(new, F.transform(found, lambda value: pseudonym(value, key)))
        .withColumn(text_col, F.when(F.size(found) > 0, written).otherwise(text))
        .withColumn(count_name, changed)
        .drop(found, new)
    )
