"""Tests for stored tables and the model registry across repeated, reordered and interrupted runs."""

import datetime

import pytest
from bidwright.models.registry import SAVE, ModelRegistry
from bidwright.models.win import BoostSettings
from bidwright.queries import features
from bidwright.sources.tables import small_table


def raise_interrupted(*_):
    raise InterruptedError


def test_registry_loads_valid_settings_and_falls_back_to_defaults(spark, tmp_path):
    params = (
        "cat_features:\n- supplier\nmax_depth: 7\nlearning_rate: 4.4\nn_estimators: 2.5"
    )
    registry_entry = ("win_main", None, 1, datetime.datetime(2999, 1, 1), params)
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.win_settings("win_main") == BoostSettings()
    registry.upsert(small_table(spark, [registry_entry], SAVE))
    assert registry.win_settings("win_main") == BoostSettings(depth=7)

    tuned_settings = BoostSettings(n_estimators=9, subsample=0.5, min_leaf_rows=3)
    registry.save_win_settings("win_main", tuned_settings)
    assert registry.win_settings("win_main") == tuned_settings
    assert registry.load_win_model("win_main") is None
