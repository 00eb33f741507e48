"""Configurable parameters for a planning run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from statistics import NormalDist

# Number of days in the supported sale date range. It bounds every per-day group: a SKU's daily
# series never exceeds this many rows, regardless of its number of order lines.
MAX_CALENDAR_DAYS = (date(2261, 12, 31) - date(1678, 1, 1)).days + 1


@dataclass(frozen=True)
class Settings:
    """Forecasting and ordering parameters.

    Attributes:
        horizon_days: Number of days to forecast and order for.
        safety_buffer: Fraction added to each ingredient's demand as safety stock.
        min_history: Minimum days with sales to fit a model; SKUs with fewer fall back to their mean.
        seed: Seed for steps that use random initialization. Forecasts are deterministic.
        changepoint_prior: Scale of the prior on slope changes; larger values make the trend more flexible.
        yearly_min_span: Minimum series span in days to enable yearly seasonality. By default it is enabled
            for every model, although seasonality fitted to a partial year can extrapolate poorly.
        interval_width: Target coverage probability of a prediction interval.
        holdout_days: Days at the end of each series that are held out to score its model.
        extend_stale: Forecast the full horizon for modelled SKUs with no recent sales. By default
            a model forecasts only ``horizon_days`` past its SKU's last sale.
        fill_gaps: Treat days without sales as zero demand. By default they are treated as missing.
    """

    horizon_days: int = 7
    safety_buffer: float = 0.10
    min_history: int = 20
    seed: int = 42
    changepoint_prior: float = 0.1
    yearly_min_span: int = 0
    interval_width: float = 0.90
    holdout_days: int = 7
    extend_stale: bool = False
    fill_gaps: bool = False

    def __post_init__(self) -> None:
        for name in (
            "horizon_days",
            "min_history",
            "holdout_days",
            "changepoint_prior",
        ):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be above 0, got {getattr(self, name)}")
        if not self.safety_buffer >= 0:
            raise ValueError(
                f"safety_buffer must be at least 0, got {self.safety_buffer}"
            )
        if not 0 < self.interval_width < 1:
            raise ValueError(
                f"interval_width must be between 0 and 1, got {self.interval_width}"
            )

    @property
    def buffer_factor(self) -> float:
        """Multiplier applied to demand to get the order quantity."""
        return 1 + self.safety_buffer

    @property
    def interval_deviations(self) -> float:
        """Half-width of a prediction interval in standard deviations (the z-score)."""
        return NormalDist().inv_cdf((1 + self.interval_width) / 2)

    @property
    def fits_models(self) -> bool:
        """Whether any series can be long enough to fit a model."""
        return self.min_history <= MAX_CALENDAR_DAYS


DEFAULT_SETTINGS = Settings()
MEAN_ONLY_SETTINGS = Settings(min_history=MAX_CALENDAR_DAYS + 1)
