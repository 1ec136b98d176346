"""City and country name normalization.

Names arrive in any case and with stray spaces. The normal form trims the
name, collapses inner white-space runs to one space, and title-cases each
space-separated word: first character upper case, the rest lower case.
Hyphens and apostrophes do not start a word (``Saint-morien``, ``O'neil``).
Grouping and joining always happen on the normal form, so ``LONDON`` and
`` london `` are one city.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name_sql(ref: str) -> str:
    """SQL expression normalizing the string expression ``ref``."""
    return rf"initcap(trim(regexp_replace({ref}, '\\s+', ' ')))"


def normalize_name(col: Column | str) -> Column:
    """Column form of :func:`normalize_name_sql`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.initcap(F.trim(F.regexp_replace(c, r"\s+", " ")))
