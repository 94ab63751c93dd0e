"""Column expressions for cleaning dimension attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and inner spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def round_coordinate(c) -> Column:
    """A coordinate as ``decimal(9,6)``, rounded half away from zero."""
    return _col(c).cast("decimal(9,6)")
