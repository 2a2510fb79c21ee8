"""Label matching for trip categories and purposes, and text folding.

The production summary matches labels exactly: case, accents, surrounding
spaces and Unicode normal form all matter, so ``reunião`` is *not* a meeting.
The clean variants fold text first (NFD, drop combining marks, trim, lower).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Production labels of the trip log, as the daily table defines them.
BUSINESS = "Negocio"
PERSONAL = "Pessoal"
MEETING = "Reunião"  # "Reunião" in NFC

# Folded forms used by the label-tolerant summaries.
FOLDED_BUSINESS = ("negocio", "negocios")
FOLDED_PERSONAL = ("pessoal",)
FOLDED_MEETING = ("reuniao",)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_flag(value: Column | str, label: str) -> Column:
    """1 when ``value`` equals ``label`` exactly, else 0 (NULL gives 0)."""
    v = _as_col(value)
    return F.when(v == F.lit(label), 1).otherwise(0)


def other_label_flag(value: Column | str, label: str) -> Column:
    """1 when ``value`` is present and differs from ``label``, else 0."""
    v = _as_col(value)
    return F.when(v.isNotNull() & (v != F.lit(label)), 1).otherwise(0)


# Letters with a stroke have no decomposition, but stripAccents replaces them; they are hidden from it.
_STROKED = "ĐđĦħƗɨŁłɫŦŧɄʉƵƶᵻᵾ"
_HIDDEN = "".join(chr(0xE000 + i) for i in range(len(_STROKED)))


def fold_text(value: Column | str) -> Column:
    """Case-, accent-, form- and outer-space-insensitive key of a text.

    Decomposes to NFD and removes the combining marks (Apache Commons
    ``StringUtils.stripAccents``, which ships with Spark), then trims white
    space and lower-cases. Runs in the JVM; no Python round trip.
    """
    v = _as_col(value)
    stripped = F.call_function(
        "reflect", F.lit("org.apache.commons.lang3.StringUtils"), F.lit("stripAccents"),
        F.translate(v, _STROKED, _HIDDEN),
    )
    # stripAccents removes only the basic combining block; drop any other mark too.
    no_marks = F.regexp_replace(F.translate(stripped, _HIDDEN, _STROKED), r"\p{M}+", "")
    trimmed = F.regexp_replace(no_marks, r"(?U)^\s+|\s+$", "")
    return F.when(v.isNotNull(), F.lower(trimmed))
