"""Calendar attributes of a date column, in English and in the shop's Portuguese labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weekday labels used by the shop's reports, Monday first, without accents.
WEEKDAY_LABELS = (
    "Segunda-feira",
    "Terca-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sabado",
    "Domingo",
)

# Month labels used by the seasonality matrix; the number prefix makes them sort by month.
MONTH_LABELS = (
    "01-Jan",
    "02-Fev",
    "03-Mar",
    "04-Abr",
    "05-Mai",
    "06-Jun",
    "07-Jul",
    "08-Ago",
    "09-Set",
    "10-Out",
    "11-Nov",
    "12-Dez",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_weekday(c: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(c)) + F.lit(1)).cast("int")


def is_weekend(c: Column | str) -> Column:
    return F.weekday(_col(c)) >= 5


def weekday_label(weekday: Column | str) -> Column:
    """Portuguese label of an ISO weekday number (null stays null)."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return F.try_element_at(labels, _col(weekday).cast("int"))


def month_label(month: Column | str) -> Column:
    labels = F.array(*[F.lit(x) for x in MONTH_LABELS])
    return F.try_element_at(labels, _col(month).cast("int"))


def with_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Add day, month, year, quarter, English month and weekday names and a weekend flag."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "day": F.dayofmonth(d),
            "month": F.month(d),
            "year": F.year(d),
            "month_name": F.date_format(d, "MMMM"),
            "weekday_name": F.date_format(d, "EEEE"),
            "quarter": F.quarter(d),
            "is_weekend": is_weekend(d),
        }
    )


def with_calendar_labels(df: DataFrame, date_col: str) -> DataFrame:
    """Add the Portuguese weekday and month labels of a date."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "weekday_label": weekday_label(iso_weekday(d)),
            "month_label": month_label(F.month(d)),
        }
    )
