"""Test that size limits are derived from per-building row counts."""

from wattloom.plans.features import training_size_limits
from wattloom.plans.repair import Timeline
from wattloom.plans.sizes import SizeLimits
from wattloom.sources.inputs import Inputs


def test_size_limits_are_computed_without_weather_join(spark, odd_folder, monkeypatch):
    timeline = Timeline.of(*Inputs(spark, odd_folder).training)
    expected = SizeLimits.fit(timeline.repaired())
    monkeypatch.delattr(Timeline, "in_context")
    assert training_size_limits(timeline) == expected
