"""Registry of the streaming jobs that depend only on input tables, keyed by name."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from wattloom.schema import INPUT_SCHEMAS
from wattloom.sources.inputs import Inputs
from wattloom.streaming.corrections import upsert_updates
from wattloom.streaming.deduplication import deduplicate_readings
from wattloom.streaming.feeds import StreamJob, file_feed
from wattloom.streaming.forward_fill import forward_fill
from wattloom.streaming.ingest import ingest_reading_lines
from wattloom.streaming.monitors import daily_quality, series_state, daily_missing_hours
from wattloom.streaming.weather_match import join_weather


class StreamSpec(NamedTuple):
    """A job factory and the names of its streaming (`followed`) and static input tables."""

    define: Callable[..., StreamJob]
    followed: Sequence[str]
    static: Sequence[str] = ()

    def on(
        self, inputs: Inputs, output: str, files_per_batch: int | None = None
    ) -> StreamJob:
        """Build the job from `inputs`, reading each streaming input directory as a file source."""
        streams = (
            file_feed(
                inputs.spark, inputs.paths[name], INPUT_SCHEMAS[name], files_per_batch
            )
            for name in self.followed
        )
        return self.define(*streams, *inputs.tables(*self.static), output)


STREAMS = {
    "ingest_files": StreamSpec(ingest_reading_lines, ["reading_lines"]),
    "distinct_readings": StreamSpec(deduplicate_readings, ["readings"]),
    "weather_match": StreamSpec(join_weather, ["readings", "weather"], ["buildings"]),
    "forward_fill": StreamSpec(forward_fill, ["readings"]),
    "upsert_updates": StreamSpec(upsert_updates, ["reading_updates"]),
    "series_state": StreamSpec(series_state, ["readings"]),
    "silent_hours": StreamSpec(
        daily_missing_hours, ["readings"], ["weather", "buildings"]
    ),
    "daily_quality": StreamSpec(daily_quality, ["readings"], ["buildings"]),
}
