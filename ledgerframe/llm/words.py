"""Words as runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Stands for a missing id where ids are compared: it sorts after every real one.
LAST_ID = 2**63 - 1


def words(text: Column) -> Column:
    """The words of a text as an array; a NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")
