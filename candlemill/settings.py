"""Default market conventions and thresholds, with per-job overrides through :class:`Settings`."""

from dataclasses import dataclass

# The feed's exchange suffix, the exchange's time zone and each run's lookback window.
TICKER_SUFFIX = ".VN"
EXCHANGE_ZONE = "Asia/Ho_Chi_Minh"
LOOKBACK_MONTHS = 3

# A batch with a missing close rate above this percentage indicates a faulty feed.
MISSING_CLOSE_WARN_PCT = 5


@dataclass(frozen=True)
class Settings:
    """Deployment-specific settings for the daily jobs.

    ``sorted_backup`` sorts the CSV backup globally across its files, at the cost of a shuffle.
    """

    ticker_suffix: str = TICKER_SUFFIX
    exchange_zone: str = EXCHANGE_ZONE
    lookback_months: int = LOOKBACK_MONTHS
    missing_close_warn_pct: float = MISSING_CLOSE_WARN_PCT
    sorted_backup: bool = False


DEFAULTS = Settings()
