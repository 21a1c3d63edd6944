"""Analysis parameters."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Model dates and thresholds. No model reads the system clock, so runs are reproducible.

    Attributes:
        as_of: Analysis date. Ages are computed as of its year; only events before it are counted.
        significant_capital: Minimum capital for a company to count as well funded.
        min_score: Minimum score for a company to be assigned a sales segment.
        min_market_size: Minimum number of companies required to profile a city's sector.
        min_qualified: Minimum number of small and large companies required to rank a market.
        kpi_since: The dashboard covers companies started on or after this date.
        new_since_year: The dashboard counts companies started in or after this year as new.
    """

    as_of: date = date(2026, 1, 1)
    significant_capital: int = 10_000
    min_score: int = 30
    min_market_size: int = 10
    min_qualified: int = 10
    kpi_since: date = date(2015, 1, 1)
    new_since_year: int = 2020


DEFAULT_SETTINGS = Settings()
