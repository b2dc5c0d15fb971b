"""Feature engineering and portfolio selection settings, with their production defaults."""

from dataclasses import dataclass

LOOKBACK_DAYS = 365


@dataclass(frozen=True)
class Factor:
    """A weighted component of the composite score. ``sign`` is 1 if higher is better and -1 if lower is better."""

    name: str
    column: str
    sign: int
    weight: float


@dataclass(frozen=True)
class ScoreConfig:
    """Factors of a composite score. Scoring requires at least ``min_core`` of the ``core`` columns to exist."""

    factors: tuple[Factor, ...]
    core: tuple[str, ...] = ()
    min_core: int = 0

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(factor.column for factor in self.factors)


# The production score: momentum, low volatility, liquidity and size, with a small value tilt.
DEFAULT_SCORE_CONFIG = ScoreConfig(
    factors=(
        Factor("mom", "ret_60d", 1, 0.30),
        Factor("lvol", "volatility_20d", -1, 0.25),
        Factor("liq", "value_traded", 1, 0.20),
        Factor("size", "log_mcap", 1, 0.15),
        Factor("val_per", "per", -1, 0.05),
        Factor("val_pbr", "pbr", -1, 0.05),
    ),
    core=("ret_60d", "volatility_20d", "value_traded", "log_mcap"),
    min_core=3,
)


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for building the feature panel from bars.

    Attributes:
        min_bars: minimum number of bars for a symbol to be included in the panel.
        tail: fraction of each factor's values to winsorize in each tail.
        fill_gaps: whether to forward-fill missing closes when computing returns.
    """

    min_bars: int = 120
    tail: float = 0.01
    fill_gaps: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.tail <= 0.5:
            raise ValueError(f"tail must lie between 0 and 0.5, not {self.tail}")


@dataclass(frozen=True)
class SelectionSettings:
    """Settings for selecting a portfolio from a cross-section.

    Each of the first four settings also accepts a column name, so a single query plan can evaluate
    multiple configurations.

    Attributes:
        size: number of holdings. Screens are skipped when at most this many rows remain.
        sector_quota: number of top-ranked symbols per sector that take priority.
        use_index: keep only index constituents, if there are enough of them.
        exclude_konex: exclude symbols listed on KONEX, the start-up market.
        size_quantile: market capitalization below this quantile is screened out.
        liquidity_quantile: liquidity below this quantile is screened out.
        sector_cap: maximum number of holdings per sector, or None for no limit.
        method: weighting method, one of ``equal``, ``inv_vol`` or ``inv_vol_liq``.
        weight_cap: threshold at which weights are clipped in a single pass; 0 or None disables clipping.
        recipe: factor configuration for the composite score.
    """

    size: int | str = 50
    sector_quota: int | str = 5
    use_index: bool | str = True
    exclude_konex: bool | str = True
    size_quantile: float = 0.5
    liquidity_quantile: float = 0.2
    sector_cap: int | None = None
    method: str = "inv_vol_liq"
    weight_cap: float | None = 0.05
    recipe: ScoreConfig = DEFAULT_SCORE_CONFIG


DEFAULT_FEATURES = FeatureSettings()
DEFAULT_SELECTION = SelectionSettings()
