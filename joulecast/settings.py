"""Job parameters and their defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any, Literal, get_args

TableFormat = Literal["parquet", "delta"]


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class GoldSettings:
    """Window duration, storage format and partitioning of a gold table."""

    window: str = "5 minutes"
    table_format: TableFormat = "parquet"
    partition_by: tuple[str, ...] = ("date",)

    def __post_init__(self) -> None:
        formats = get_args(TableFormat)
        _require(
            self.table_format in formats, f"The table format must be one of {formats}."
        )


@dataclass(frozen=True)
class FeatureSettings:
    """Lookback of the lag and rolling features, in rows; 0 disables that feature type."""

    max_lag: int = 12
    rolling: int = 12


@dataclass(frozen=True)
class SplitSettings:
    """Train and validation fractions of each series; the remainder is the test set."""

    train: float = 0.7
    val: float = 0.1

    def __post_init__(self) -> None:
        _require(
            self.train > 0 and self.val >= 0 and self.train + self.val <= 1,
            "The train share must be positive, and train and val together at most 1.",
        )


@dataclass(frozen=True)
class ArimaOrder:
    """ARIMA(p, d, q) order, with an optional seasonal component of ``period`` steps."""

    p: int = 1
    d: int = 0
    q: int = 1
    seasonal_p: int = 0
    seasonal_d: int = 0
    seasonal_q: int = 0
    period: int = 1

    def __post_init__(self) -> None:
        terms = (
            self.p,
            self.d,
            self.q,
            self.seasonal_p,
            self.seasonal_d,
            self.seasonal_q,
        )
        _require(
            min(terms) >= 0 and self.period >= 1, "An ARIMA order cannot be negative."
        )


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted trees with squared-error loss."""

    n_trees: int = 400
    max_depth: int = 6
    learning_rate: float = 0.05
    row_sample: float = 0.9
    column_sample: float = 0.9
    min_leaf_rows: int = 5
    max_bins: int = 64
    seed: int = 0


@dataclass(frozen=True)
class LstmSettings:
    """Architecture and training hyperparameters for a stacked LSTM."""

    seq_len: int = 24
    hidden_size: int = 64
    n_layers: int = 2
    epochs: int = 20
    batch_size: int = 64
    learning_rate: float = 0.001
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.seq_len,
            self.hidden_size,
            self.n_layers,
            self.epochs,
            self.batch_size,
        )
        _require(min(sizes) >= 1, "All LSTM sizes must be at least 1.")


@dataclass(frozen=True)
class WorkflowSettings:
    """Settings for all pipeline stages, from raw events to the error summary."""

    gold: GoldSettings = GoldSettings()
    features: FeatureSettings = FeatureSettings()
    split: SplitSettings = SplitSettings()
    arima: ArimaOrder = ArimaOrder()
    trees: TreeSettings = TreeSettings()
    lstm: LstmSettings = LstmSettings()


def apply_overrides(settings: Any, overrides: Mapping[str, Any]) -> Any:
    """Return a copy of ``settings`` with ``overrides`` (e.g. parsed YAML) applied recursively."""
    unknown_keys = set(overrides) - {field.name for field in fields(settings)}
    _require(
        not unknown_keys,
        f"Unknown {type(settings).__name__} parameters: {sorted(unknown_keys)}",
    )
    changes = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        changes[name] = (
            apply_overrides(current, value)
            if is_dataclass(current)
            else type(current)(value)
        )
    return replace(settings, **changes)
