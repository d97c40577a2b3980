"""Replace personal numbers, dates and addresses by keyed pseudonyms.

A pseudonym has the format of what it replaces: digits stay digits, letters
stay letters, separators stay in place, card numbers keep a right check
digit, network addresses and dates stay valid.  Replacement is a permutation
of all values of a format, made by a Feistel network whose round function is
a keyed SHA-256.  So one value gets the same pseudonym in every document,
different values get different ones, and rows stay linked without a lookup
table.  Only DataFrame functions are used; no data moves between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What is looked for, in order of preference where spans begin together.
PATTERNS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "date": r"(?<![\d-])(?:19|20)\d\d-\d\d-\d\d(?![\d-])",
    "phone": r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}
#: Dates move within spans of this many days (28 years), from 1970 on and back.
DATE_SPAN = (21, 487)
ROUNDS = 8


def _number(key: str, *parts: Column) -> Column:
    """A keyed 60-bit number for the parts."""
    told = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(told, 256), 1, 15), 16, 10).cast("bigint")


def permuted_pair(left: Column, right: Column, sizes: tuple[int, int], key: str) -> Column:
    """A permutation of the pairs below ``sizes``, as a struct ``a``, ``b``."""
    def turn(s: Column, i: Column) -> Column:
        a = F.when(i % 2 == 0, F.pmod(s.a + _number(key, i, s.b), F.lit(sizes[0]))).otherwise(s.a)
        b = F.when(i % 2 == 1, F.pmod(s.b + _number(key, i, s.a), F.lit(sizes[1]))).otherwise(s.b)
        return F.struct(a.alias("a"), b.alias("b"))

    start = F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _shifted(text: Column, told: Column) -> Column:
    """Move each digit and letter on within its kind, by a keystream."""
    def one(i: Column) -> Column:
        char = F.substr(text, i + 1, F.lit(1))
        by = F.ascii(F.substr(told, F.pmod(i, F.lit(63)) + 1, F.lit(1))) * 16 + F.ascii(F.substr(told, F.pmod(i, F.lit(63)) + 2, F.lit(1))) + i
        within = lambda first, n: F.chr(F.pmod(F.ascii(char) - ord(first) + by, F.lit(n)) + ord(first))
        return F.when(char.between("0", "9"), within("0", 10)).when(char.between("a", "z"), within("a", 26)).when(char.between("A", "Z"), within("A", 26)).otherwise(char)

    places = F.sequence(F.lit(0), F.greatest(F.length(text), F.lit(1)) - 1)
    return F.array_join(F.transform(places, one), "")


def permuted_text(text: Column, key: str) -> Column:
    """A permutation of the strings with ``text``'s pattern of digits,
    capital and small letters and other characters."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1).alias("b"))
    turn = lambda s, i: F.struct(s.b.alias("a"), _shifted(s.a, F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), s.b), 256)).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s.a, s.b))


def check_sum(digits: Column) -> Column:
    """Luhn sum of a string of digits: a number is valid at a multiple of 10."""
    reverse = F.reverse(digits)
    def one(i: Column) -> Column:
        digit = F.substr(reverse, i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda s, i: s + one(i))


def _into(shape: Column, digits: Column) -> Column:
    """Write digits over the digits of ``shape``, keeping its separators."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    def one(s: Column, i: Column) -> Column:
        char = F.substr(shape, i, F.lit(1))
        is_digit = char.between("0", "9")
        return F.struct(F.concat(s.out, F.when(is_digit, F.substr(digits, s.at, F.lit(1))).otherwise(char)).alias("out"), (s.at + is_digit.cast("int")).alias("at"))

    return F.aggregate(F.sequence(F.lit(1), F.length(shape)), start, one, lambda s: s.out)


def _card(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, r"\D", "")
    body = permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    checked = F.transform(F.array(body), lambda b: F.concat(b, F.pmod(-check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))[0]
    new = F.transform(F.array(checked), lambda d: _into(found, d))[0]
    return F.when(check_sum(digits) % 10 == 0, new).otherwise(found)


def _address(found: Column, key: str) -> Column:
    part = F.transform(F.split(found, r"\."), lambda x: x.cast("int"))
    def write(p: Column) -> Column:
        return F.concat_ws(".", *[x.cast("string") for x in (F.shiftright(p.a, 8), p.a % 256, F.shiftright(p.b, 8), p.b % 256)])

    new = F.transform(F.array(permuted_pair(part[0] * 256 + part[1], part[2] * 256 + part[3], (1 << 16, 1 << 16), key)), write)[0]
    return F.when(F.array_max(part) < 256, new).otherwise(found)


def _date(found: Column, key: str) -> Column:
    span = DATE_SPAN[0] * DATE_SPAN[1]
    day = F.unix_date(F.try_to_timestamp(found, F.lit("yyyy-MM-dd")).cast("date"))
    within = F.pmod(day, F.lit(span))
    pair = permuted_pair(F.floor(within / DATE_SPAN[1]), within % DATE_SPAN[1], DATE_SPAN, key)
    new = F.transform(F.array(pair), lambda p: F.date_from_unix_date((F.floor(day / span) * span + p.a * DATE_SPAN[1] + p.b).cast("int")).cast("string"))[0]
    return F.coalesce(new, found)


def _email(found: Column, key: str) -> Column:
    name = F.substring_index(found, "@", 1)
    return F.concat(permuted_text(name, key), F.lit("@"), F.substring_index(found, "@", -1))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one found span; spans that only look like a valid
    number or date stay as they are."""
    is_kind = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    return (
        F.when(is_kind("email"), _email(found, key))
        .when(is_kind("address"), _address(found, key))
        .when(is_kind("date"), _date(found, key))
        .when(is_kind("phone"), permuted_text(found, key))
        .when(is_kind("social"), permuted_text(found, key))
        .otherwise(_card(found, key))
    )


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with e-mail names, network addresses, dates, international
    phone numbers, social security numbers and valid card numbers in
    ``text`` replaced by pseudonyms under ``key``.

    All rows and columns stay; a null text stays null.  Adds ``n_replaced``,
    replacing a column of that name.
    """
    anything = "|".join(f"(?:{p})" for p in PATTERNS.values())
    found = F.regexp_extract_all("text", F.lit(anything), F.lit(0))
    new = F.transform(found, lambda x: F.struct(x.alias("old"), pseudonym(x, key).alias("new")))
    out = docs.drop("n_replaced")
    others = {c: f"column_{i}" for i, c in enumerate(out.columns) if c != "text"}
    packed = out.select(*[F.col(c).alias(name) for c, name in others.items()], "text")
    packed = packed.select("*", F.inline(F.array(F.struct(F.when(F.col("text").rlike("[0-9@]"), new).alias("spans")))))
    between = F.split("text", anything, -1)
    text = F.array_join(F.zip_with(between, F.transform("spans", lambda s: s.new), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.coalesce(F.size(F.filter("spans", lambda s: s.old != s.new)), F.lit(0))
    changed = F.when(F.col("spans").isNull(), 0).otherwise(changed)
    text = F.when(changed > 0, text).otherwise(F.col("text"))
    result = packed.select(*[F.col(name).alias(c) for c, name in others.items()], text.alias("text"), changed.cast("int").alias("n_replaced"))
    return result.select(*out.columns, "n_replaced")


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data."""
    return replace_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"), key="documents-v1")
