"""Interrupted model jobs resume without repeating completed work. Model quality is not tested, so trees are stumps."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from axlecast.jobs import training
from axlecast.jobs.features import scoring_table, training_table
from axlecast.models import boosting, early_stopping
from axlecast.operators.counters import DecreasingCounter
from axlecast.queries import modelling
from axlecast.sources.replay import as_exports
from axlecast.sources.schemas import FLEET_SOURCES, LABELS, READINGS, REQUESTS
from axlecast.sources.snapshot import read_table
from axlecast.sources.tables import Table


@pytest.fixture
def fitted_settings(monkeypatch):
    recorded_settings = []

    def fit_stumps(examples, settings, rounds):
        recorded_settings.append(settings)
        return boosting.fit(examples, replace(settings, depth=1), rounds)

    monkeypatch.setattr(early_stopping, "fit", fit_stumps)
    return recorded_settings


def test_training_and_first_monthly_run_compute_features_once(
    spark, odd_tables, fitted_settings, monkeypatch
):
    """The run is interrupted just before the first exports are generated."""
    calls, fill_days = [], DecreasingCounter.fill_days
    monkeypatch.setattr(
        DecreasingCounter,
        "fill_days",
        lambda *args, **kwargs: calls.append(args) or fill_days(*args, **kwargs),
    )
    monkeypatch.setattr(modelling, "as_exports", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        modelling.roll_forecast_forward(spark, odd_tables)
    assert len(calls) == 1
