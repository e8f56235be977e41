"""String expressions: area-name cleaning, null-aware labels and batch keys."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridership.functions.columns import as_column

# Characters stripped from both ends of a cleaned name: blank, tab, carriage return, newline.
TRIM_CHARACTERS = " \t\r\n"


def clean_area_name(name: Column | str, prefixes: tuple[str, ...]) -> Column:
    """Removes every occurrence of each prefix, anywhere in the text, in one left-to-right
    pass, then strips blanks, tabs and line breaks from both ends."""
    pattern = "|".join(re.escape(p) for p in prefixes)
    removed = F.regexp_replace(as_column(name), pattern, "")
    return F.btrim(removed, F.lit(TRIM_CHARACTERS))


def paste(sep: str, *parts: Column | str) -> Column:
    """Joins parts with ``sep``, printing a missing part as 'NA' rather than skipping it."""
    return F.concat_ws(sep, *[F.coalesce(as_column(p).cast("string"), F.lit("NA")) for p in parts])


def batch_of(source_file: Column | str, length: int = 10) -> Column:
    """Delivery batch of an extract file: the first ``length`` characters of its name."""
    return F.substring(as_column(source_file), 1, length)


def clean_column_name(name: str) -> str:
    """Lower-case snake_case header: runs of other characters become one underscore."""
    s = re.sub(r"([a-z])([A-Z])", r"\1_\2", name.strip())
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_").lower()
    return s or "x"


def clean_column_names(names: list[str]) -> list[str]:
    """Cleans headers and makes them unique by numbering repeats: a, a_2, a_3. A number that
    another header already has is skipped."""
    cleaned = [clean_column_name(n) for n in names]
    taken: set[str] = set()
    out = []
    for name in cleaned:
        k, free = 1, name
        while free in taken or (k > 1 and free in cleaned):
            k += 1
            free = f"{name}_{k}"
        taken.add(free)
        out.append(free)
    return out
