"""Header-name normalisation.

In order: delete every character that is not an ASCII letter, ASCII digit or white
space; replace each space by an underscore; lower-case. Nothing is trimmed or
collapsed, so ``Walking + Running Distance (km)`` becomes
``walking__running_distance_km``. Existing underscores are deleted too, so the step is
not idempotent and is applied once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_DROP = re.compile(r"[^A-Za-z0-9\s]")


def normalize_header(name: str) -> str:
    """Normalise one header name (driver-side, for DataFrame column names)."""
    return _DROP.sub("", name).replace(" ", "_").lower()


def normalize_header_col(name: Column) -> Column:
    """The same normalisation as a Spark expression over header text."""
    kept = F.regexp_replace(name, r"(?U)[^A-Za-z0-9\s]", "")
    return F.lower(F.regexp_replace(kept, " ", "_"))
