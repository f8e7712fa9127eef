"""Column expressions of the demand panel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast import schema as S


def clip0(c: str | Column) -> Column:
    """Negative values become 0; null stays null (greatest() would skip the null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < 0, F.lit(0)).otherwise(c)


def season_of(month: str | Column) -> Column:
    """Season name of a month number: Dec-Feb winter, Mar-May spring, Jun-Aug summer, Sep-Nov autumn."""
    m = F.col(month) if isinstance(month, str) else month
    return (
        F.when(m.isin(12, 1, 2), F.lit(S.WINTER))
        .when(m.isin(3, 4, 5), F.lit(S.SPRING))
        .when(m.isin(6, 7, 8), F.lit(S.SUMMER))
        .when(m.isin(9, 10, 11), F.lit(S.AUTUMN))
    )


def in_season(season_class: str | Column, month: str | Column) -> Column:
    """True when the pair has a dominant season and the month falls in it."""
    sc = F.col(season_class) if isinstance(season_class, str) else season_class
    return F.coalesce((sc != F.lit(S.NON_SEASONAL)) & (sc == season_of(month)), F.lit(False))


def weekday_mon0(d: str | Column) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6 (dayofweek() would give Sunday = 1)."""
    d = F.col(d) if isinstance(d, str) else d
    return F.weekday(d)


def is_deficit(sold: str | Column = "sold_qty", stock: str | Column = "stock_qty") -> Column:
    """Stock-out row: nothing sold and nothing on the shelf (both clipped at 0)."""
    return (clip0(sold) == 0) & (clip0(stock) == 0)


def is_lost(sold: str | Column = "sold_qty", stock: str | Column = "stock_qty",
            received: str | Column = "received_qty") -> Column:
    """Lost-sales row: a stock-out day on which nothing was received either."""
    r = F.col(received) if isinstance(received, str) else received
    return is_deficit(sold, stock) & (r == 0)


def round_half_even_int(c: str | Column) -> Column:
    """Round half to even and cast to int (2.5 -> 2, 3.5 -> 4)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c, 0).cast("int")


_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DOTTED = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"


def parse_feed_date(text: str | Column) -> Column:
    """Date of a landed line: yyyy-MM-dd, else dd.MM.yyyy; anything that is not a real calendar date gives null."""
    t = F.col(text) if isinstance(text, str) else text
    iso = F.when(t.rlike(_ISO), F.try_to_date(t, "yyyy-MM-dd"))
    dotted = F.when(t.rlike(_DOTTED), F.try_to_date(t, "dd.MM.yyyy"))
    return F.coalesce(iso, dotted)
