"""Column expressions shared by the jobs. Everything here stays JVM-side (no Python UDFs)."""

from shelfcast.functions.columns import (
    clip0,
    in_season,
    is_deficit,
    is_lost,
    parse_feed_date,
    round_half_even_int,
    season_of,
    weekday_mon0,
)

__all__ = ["clip0", "in_season", "is_deficit", "is_lost", "parse_feed_date", "round_half_even_int", "season_of",
           "weekday_mon0"]
