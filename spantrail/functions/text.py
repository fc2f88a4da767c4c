"""String functions used by trace reports, as native Column expressions (no Python UDFs)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_to_regex(pattern: str) -> str:
    """Anchored Java regex for a case-sensitive whole-string glob with ``*``, ``?`` and ``[...]``."""
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j == -1:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?s)^" + "".join(out) + "$"


def glob(col: Column | str, pattern: str) -> Column:
    """``col GLOB pattern``: null input gives null (a failed match in filters)."""
    c = F.col(col) if isinstance(col, str) else col
    if "*" not in pattern and "?" not in pattern and "[" not in pattern:
        return c == F.lit(pattern)
    return c.rlike(glob_to_regex(pattern))


def normalize_name(col: Column | str, min_len: int = 3) -> Column:
    """Replace numeric and hex ids with ``<num>``.

    Scanning left to right, a run starts at a decimal digit or right after ``0x`` and extends
    over the following hex characters; runs of at least ``min_len`` characters are replaced.
    """
    c = F.col(col) if isinstance(col, str) else col
    rest = max(min_len - 1, 0)
    pattern = f"(?<=0x)[0-9a-fA-F]{{{max(min_len, 1)},}}|[0-9][0-9a-fA-F]{{{rest},}}"
    return F.regexp_replace(c, pattern, "<num>")


def str_split(col: Column | str, delim: str, index: int) -> Column:
    """Zero-based ``index``-th field of ``col`` split on the literal ``delim``; null when out of range."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(F.split(c, re.escape(delim)), index)
