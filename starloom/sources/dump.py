r"""Load a plain-text dump of a PostgreSQL database without a database.

For each table, such a dump has a line ``COPY public.<name> (<columns>) FROM
stdin;``, one line per row with tab-separated values, and a line ``\.``.  A
dump may be one file or several whose names are in order, as ``split`` makes
them; a table may begin in one file and end in another.

Spark reads text files in splits, so a line alone doesn't tell its table.
Lines are therefore stored once with their place: file, start of the split, and
number within it.  The few lines where tables begin and end are then looked up,
and each table is the range of places between two of them.  As places ascend in
storage, a table's scan skips the blocks of the others.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.parquet import land_raw
from starloom.sources.schemas import RAW_SCHEMAS
from starloom.sources.storage import materialize

#: Tables that the database names otherwise than the raw zone.
DATABASE_NAMES = {"orders": "order_headers", "orderdetails": "order_details", "productlines": "product_lines"}
ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}

_BEGIN = re.compile(r"COPY (?:\S+\.)?\"?(\w+)\"? \((.*)\) FROM stdin;")
_PLACE = ("file", "split", "line")


class Section(NamedTuple):
    """Where a table's rows lie in a dump, both ends excluded."""

    table: str
    columns: list[str]
    begin: tuple
    end: tuple


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of a dump with their place, stored."""
    lines = spark.read.option("lineSep", "\n").text(path)
    placed = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    return materialize(placed, "dump-lines")


def find_sections(lines: DataFrame) -> list[Section]:
    """The tables of a dump, in order.  A table without an end was cut off,
    which is an error."""
    edge = F.col("value").startswith("COPY ") | (F.col("value") == "\\.")
    found: list[Section] = []
    begun = None
    for row in sorted(lines.where(edge).collect(), key=lambda r: r[:3]):  # two lines per table, and rare rows that look like one
        place = tuple(row[:3])
        if begun is None:
            head = _BEGIN.fullmatch(row.value)
            begun = head and (head[1], [c.strip().strip('"') for c in head[2].split(",")], place)
        elif row.value == "\\.":
            found.append(Section(*begun, place))
            begun = None
    if begun:
        raise ValueError(f"the dump ends within table {begun[0]}")
    return found


def unescaped(field: Column) -> Column:
    r"""A field's text: ``\N`` is NULL, and a backslash begins an escape."""
    def plain(part: Column) -> Column:
        for letter, char in ESCAPES.items():
            part = F.replace(part, F.lit(f"\\{letter}"), F.lit(char))
        return part

    # Escaped backslashes are cut out first, as what follows one is no escape.
    text = F.array_join(F.transform(F.split(field, r"\\\\", -1), plain), "\\")
    return F.when(field == "\\N", None).when(field.contains("\\"), text).otherwise(field)


def typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.BinaryType):
        return F.unhex(F.substr(text, F.lit(3)))  # after \x
    return text if isinstance(kind, T.StringType) else text.cast(kind)


def section_rows(lines: DataFrame, section: Section, schema: T.StructType) -> DataFrame:
    """A table's rows with the columns and types of ``schema``.  A value that
    its type can't hold is an error; a column that the dump lacks is NULL."""
    place = F.struct(*_PLACE)
    at = lambda values: F.struct(*[F.lit(v).cast(lines.schema[c].dataType).alias(c) for c, v in zip(_PLACE, values)])
    rows = lines.where(F.col("file").between(section.begin[0], section.end[0]))
    if section.begin[0] == section.end[0]:
        rows = rows.where(F.col("split").between(section.begin[1], section.end[1]))
    fields = rows.where((place > at(section.begin)) & (place < at(section.end))).select(F.split("value", "\t", -1).alias("fields"))
    where = {name: i for i, name in enumerate(section.columns)}
    value = lambda f: typed(unescaped(F.col("fields")[where[f.name]]), f.dataType) if f.name in where else F.lit(None).cast(f.dataType)
    return fields.select(*[value(f).alias(f.name) for f in schema.fields])


def load_dump(
    spark: SparkSession,
    path: str,
    raw_root: str,
    schemas: Mapping[str, T.StructType] = RAW_SCHEMAS,
    names: Mapping[str, str] = DATABASE_NAMES,
) -> dict[str, str]:
    """Land the tables of a dump that ``schemas`` declares in the raw zone,
    replacing earlier copies.  Returns the folder of each.  If one of them is
    missing from the dump, nothing is landed."""
    lines = read_lines(spark, path)
    sections = {names.get(s.table, s.table): s for s in find_sections(lines)}
    missing = sorted(set(schemas) - set(sections))
    if missing:
        raise ValueError(f"the dump lacks {', '.join(missing)}")
    return {t: land_raw(section_rows(lines, sections[t], schema), raw_root, t) for t, schema in schemas.items()}


def all_rows(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Rows of several tables in one: ``table_name`` and every column of any."""
    rows = None
    for table, folder in folders.items():
        part = spark.read.parquet(folder).select(F.lit(table).alias("table_name"), "*")
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows
