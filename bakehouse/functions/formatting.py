"""Display text for money and percentages.

The shop writes money as ``R$ 1,234.50``: the real sign, US thousands separators and a point
before two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: Column | str) -> Column:
    """``R$ 1,234.50``; the value is rounded half away from zero to cents first."""
    return F.concat(F.lit("R$ "), F.format_number(F.round(_col(c).cast("decimal(38,4)"), 2), 2))


def percent_text(c: Column | str) -> Column:
    """``12.34%``; rounded half away from zero to two decimals."""
    return F.concat(F.format_number(F.round(_col(c), 2), 2), F.lit("%"))


def format_measures(df: DataFrame, money: list[str] = (), percent: list[str] = ()) -> DataFrame:
    """Add ``<name>_text`` display columns for money and percentage columns."""
    cols = {f"{m}_text": money_text(m) for m in money}
    cols.update({f"{p}_text": percent_text(p) for p in percent})
    return df.withColumns(cols)
