"""Job configuration: default settings and TOML overrides."""

import tomllib
from dataclasses import dataclass, replace

SEED = 42
FOLDS = 4
VECTOR_SIZE = 100
SHORTLIST_SIZE = 5
THRESHOLD = 0.5
CANDIDATES_PER_WAVE = 100_000_000


@dataclass(frozen=True)
class SplitConfig:
    """Train/test split settings: the minimum bid count and holdout fraction per supplier."""

    min_bids: int = 5
    test_share: float = 0.2
    seed: int = SEED

    def __post_init__(self):
        if (
            not 0 < self.test_share < 1
            or self.min_bids * (1 - self.test_share) < 1 - 1e-9
        ):
            raise ValueError(
                "the split must leave every kept supplier with bids on both sides"
            )


@dataclass(frozen=True)
class SearchSettings:
    """Trial count, fold count and seed for a cross-validated random search."""

    trials: int
    folds: int = FOLDS
    seed: int = SEED

    def __post_init__(self):
        if self.trials < 1 or self.folds < 2:
            raise ValueError("a search needs at least one trial and two folds")


@dataclass(frozen=True)
class WinSearchSettings(SearchSettings):
    """Search settings with early stopping.

    Each fit stops at the first tree whose relative loss improvement is at most ``stop_gain``.
    """

    stop_gain: float = 0.0


DEFAULT_SPLIT = SplitConfig()
RECOMMENDER_SEARCH = SearchSettings(trials=20)
WIN_SEARCH = WinSearchSettings(trials=10)


@dataclass(frozen=True)
class Config:
    """Input paths, output path and dataset preparation settings.

    ``input_format`` is 'parquet' for loaded tables or 'csv' for folders of raw files. Without
    ``word_forms``, text vectorization is skipped; the win predictor does not need it. Recommenders
    are committed in batches of about ``candidates_per_wave`` training candidates: an interrupted
    run loses at most one batch, but each batch rereads the datasets.
    """

    purchases: str
    participations: str
    output: str
    word_forms: str | None = None
    input_format: str = "parquet"
    sample_share: float = 1.0
    vector_size: int = VECTOR_SIZE
    candidates_per_wave: int = CANDIDATES_PER_WAVE
    split: SplitConfig = DEFAULT_SPLIT
    recommender_search: SearchSettings = RECOMMENDER_SEARCH
    win_search: WinSearchSettings = WIN_SEARCH

    def __post_init__(self):
        if self.input_format not in ("parquet", "csv"):
            raise ValueError(f"unknown input_format {self.input_format!r}")
        if not 0 < self.sample_share <= 1:
            raise ValueError("sample_share must be above 0 and at most 1")
        if min(self.vector_size, self.candidates_per_wave) < 1:
            raise ValueError("vector_size and candidates_per_wave must be positive")


def load_config(path: str) -> Config:
    """Read a TOML file whose keys and sections are the fields of ``Config``."""
    with open(path, "rb") as file:
        values = tomllib.load(file)
    section_defaults = {
        "split": DEFAULT_SPLIT,
        "recommender_search": RECOMMENDER_SEARCH,
        "win_search": WIN_SEARCH,
    }
    for name, default in section_defaults.items():
        values[name] = replace(default, **values.get(name, {}))
    return Config(**values)
