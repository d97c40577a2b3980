"""A database dump reads back with every value as it was."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starloom.sources.dump import find_sections, load_dump, read_lines, section_rows
from starloom.sources.schemas import parse_schema

NOTES = parse_schema("id bigint, note string, price double, day date, image binary, extra string")

# Made up for the test: rows with every escape, and text that looks like a dump's own lines.
DUMP = r"""-- a comment
SET search_path = public;

COPY public.other (a) FROM stdin;
COPY public.notes (id) FROM stdin;
\.

COPY public.notes (note, id, day, price, image) FROM stdin;
plain	1	2024-02-29	0.1	\\x00ff
tab\tline\nreturn\rback\\slash \\n \\\n \\\\t	2	\N	1e-05	\N
\N	\N	\N	NaN	\N
	3	0001-01-01	-Infinity	\\x
\\N	4	2024-01-01	12345678.901234567	\N
COPY public.notes (id) FROM stdin;	5	2024-01-01	1	\N
 Größe	6	2024-01-01	1	\N
\.

COPY public."empty" (a) FROM stdin;
\.
"""


def _dump(folder: str, pieces: int) -> str:
    lines = DUMP.splitlines(keepends=True)
    path = os.path.join(folder, f"dump-{pieces}")
    os.mkdir(path)
    step = -(-len(lines) // pieces)
    for i in range(pieces):
        with open(os.path.join(path, f"part-{i:03d}.sql"), "w", newline="") as f:
            f.writelines(lines[i * step : (i + 1) * step])
    return path


@pytest.mark.parametrize("pieces, split", [(1, "128m"), (1, "40b"), (5, "128m"), (20, "25b")])
def test_rows(spark, scratch, pieces, split):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        lines = read_lines(spark, _dump(scratch, pieces))
        if split != "128m":
            assert lines.select("file", "split").distinct().count() > 10
        sections = find_sections(lines)
        assert [s.table for s in sections] == ["other", "notes", "empty"]
        got = [tuple(r) for r in section_rows(lines, sections[1], NOTES).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    day = dt.date(2024, 1, 1)
    want = [
        (1, "plain", 0.1, dt.date(2024, 2, 29), b"\x00\xff", None),
        (2, "tab\tline\nreturn\rback\\slash \\n \\\n \\\\t", 1e-05, None, None, None),
        (None, None, float("nan"), None, None, None),
        (3, "", float("-inf"), dt.date(1, 1, 1), b"", None),
        (4, "\\N", 12345678.901234567, day, None, None),
        (5, "COPY public.notes (id) FROM stdin;", 1.0, day, None, None),
        (6, " Größe", 1.0, day, None, None),
    ]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_landing_replaces_earlier_copies(spark, scratch):
    path = _dump(scratch, 2)
    for _ in range(2):
        folders = load_dump(spark, path, f"{scratch}/zone", {"remarks": NOTES}, {"notes": "remarks"})
    assert spark.read.parquet(folders["remarks"]).count() == 7
    with pytest.raises(ValueError, match="lacks payments"):
        load_dump(spark, path, f"{scratch}/zone", {"payments": NOTES})
    with open(f"{path}/part-001.sql", "w") as f:
        f.write("1\n")
    with pytest.raises(ValueError, match="ends within"):
        load_dump(spark, path, f"{scratch}/zone", {"notes": NOTES})
