"""Business rules and model settings, with the defaults used by the jobs."""

import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace

from rooftally.schema import AREA, BEDROOMS, FLOORS, PRICE, STREET

# Inclusive (lower, upper) bounds. None means unbounded on that side.
Bounds = tuple[float | None, float | None]


@dataclass(frozen=True)
class GroupFence:
    """Settings for per-group outlier detection based on the interquartile range (IQR)."""

    iqr_multiple: float = 3.0
    min_rows: int = 5
    tolerance: float = 1e-9


@dataclass(frozen=True)
class TableFence:
    """Table-wide outlier bounds: a quantile range padded on each side by `margin` times its width."""

    low: float = 0.05
    high: float = 0.95
    margin: float = 0.5


@dataclass(frozen=True)
class CleaningRules:
    """Valid listing ranges, price outlier settings and the default for a missing legal status."""

    area: Bounds = (10, 1000)
    price: Bounds = (5, 1000)
    floors: Bounds = (None, 15)
    price_fence: GroupFence = GroupFence()
    unknown_legal_paper: str = "Chưa rõ"

    @property
    def ranges(self) -> dict[str, Bounds]:
        return {AREA: self.area, PRICE: self.price, FLOORS: self.floors}


# Random forest weight in the blended log price; the gradient-boosted trees get the remainder.
FOREST_WEIGHT = 0.6


@dataclass(frozen=True)
class TrainingSettings:
    """Outlier filtering, train/test split and encoding settings, plus model hyperparameters."""

    fence: TableFence = TableFence()
    train_percent: int = 80
    random_split: bool = False
    seed: int = 42
    smoothing: float = 10.0
    feature_bins: int = 32
    forest_trees: int = 50
    forest_depth: int = 10
    boosting_rounds: int = 100
    boosting_depth: int = 8
    boosting_step: float = 0.1


@dataclass(frozen=True)
class FormRules:
    """Defaults for missing quote form fields, and the minimum accepted area and floor count."""

    street: str = "Unknown"
    floors: int = 3
    bedrooms: int = 3
    area: float = 50.0
    min_area: float = 10.0
    min_floors: int = 1

    @property
    def defaults(self) -> dict[str, str | float]:
        return {
            STREET: self.street,
            FLOORS: self.floors,
            BEDROOMS: self.bedrooms,
            AREA: self.area,
        }


_SECTIONS = {"cleaning": CleaningRules, "training": TrainingSettings, "form": FormRules}


def read_settings(path: str) -> dict[type, object]:
    """Read settings from a TOML file, keyed by class. Omitted settings keep their defaults.

    [cleaning]
    area = [15, 500]
    price_fence.iqr_multiple = 1.5

    [training]
    boosting_rounds = 50
    """
    with open(path, "rb") as file:
        sections = tomllib.load(file)
    _validate_setting_names(sections, set(_SECTIONS))
    return {
        cls: _apply_overrides(cls(), sections.get(name, {}))
        for name, cls in _SECTIONS.items()
    }


def _validate_setting_names(settings: dict, valid_names: set[str]) -> None:
    if unknown := sorted(set(settings) - valid_names):
        raise ValueError(
            f"Unknown settings {unknown}; the known ones are {sorted(valid_names)}."
        )


def _apply_overrides(default: object, override: object) -> object:
    if not is_dataclass(default):
        return tuple(override) if isinstance(override, list) else override
    _validate_setting_names(override, {field.name for field in fields(default)})
    values = {
        name: _apply_overrides(getattr(default, name), value)
        for name, value in override.items()
    }
    return replace(default, **values)
