"""Persist models along with the metadata that downstream scoring jobs need."""

import posixpath
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from functools import partial
from json import JSONDecodeError
from uuid import uuid4

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from wattloom.concurrency import map_concurrently
from wattloom.models.inputs import InputSpec
from wattloom.models.model import Forecaster, Forecasters, Member, MeterModel
from wattloom.models.poisson import PoissonEnsemble, PoissonModel
from wattloom.plans.sizes import SizeLimits
from wattloom.sources import filesystem
from wattloom.sources.meter_folders import get_meter_partition_path


@dataclass(frozen=True)
class ModelStore:
    """Versioned store of per-meter models, with a numbered commit log of the serving versions.

    Each version is a new folder with the model and its input spec. Only the latest complete commit
    applies, and it is written last, so an interrupted save leaves the previous models serving.
    """

    spark: SparkSession
    path: str

    def save(
        self,
        models: Forecasters,
        member_paths: Mapping[int, Sequence[str]] | None = None,
    ) -> None:
        """Replace all serving models. Meters absent from `models` are no longer served.

        `member_paths` maps each meter to the folders of its saved members; see `write_model`.
        """
        self._record(self._add_versions(models, member_paths))

    def promote(self, models: Forecasters) -> None:
        """Promote these models to serving, leaving other meters unchanged."""
        self._record(self.serving() | self._add_versions(models))

    def serving(self) -> dict[int, str]:
        """Return the serving version for each meter."""
        for name in sorted(self._record_names(), reverse=True):
            with suppress(JSONDecodeError):
                return dict(
                    filesystem.read_json(self.spark, f"{self.path}/serving/{name}")
                )
        return {}

    def load(self, meters: Iterable[int] | None = None) -> Forecasters:
        """Load the serving models for `meters` (all by default), failing if any is missing."""
        folders = self._serving_folders(meters)
        read = partial(read_model, self.spark)
        return dict(zip(folders, map_concurrently(self.spark, read, folders.values())))

    def inputs(self, meter: int) -> InputSpec:
        """Read the input spec of a meter's serving model without loading its trees."""
        folder = self._serving_folders([meter])[meter]
        return _parse_input_spec(
            filesystem.read_json(self.spark, f"{folder}/manifest.json")
        )

    def _serving_folders(self, meters: Iterable[int] | None) -> dict[int, str]:
        versions = self.serving()
        meters = list(versions if meters is None else meters)
        if missing_meters := [meter for meter in meters if meter not in versions]:
            raise LookupError(f"no model for meter {missing_meters[0]} in {self.path}")
        return {meter: self._folder(meter, versions[meter]) for meter in meters}

    def _record_names(self) -> list[str]:
        return filesystem.list_names(self.spark, f"{self.path}/serving")

    def _record(self, versions: Mapping[int, str]) -> None:
        last_commit = max(
            (int(name.partition(".")[0]) for name in self._record_names()), default=0
        )
        commit_path = f"{self.path}/serving/{last_commit + 1:08d}.json"
        filesystem.write_json(self.spark, commit_path, sorted(versions.items()))

    def _folder(self, meter: int, version: str) -> str:
        return f"{get_meter_partition_path(self.path, meter)}/{version}"

    def _add_versions(
        self,
        models: Forecasters,
        member_paths: Mapping[int, Sequence[str]] | None = None,
    ) -> dict[int, str]:
        version = uuid4().hex

        def write_version(meter: int) -> None:
            folder = self._folder(meter, version)
            write_model(
                self.spark,
                models[meter],
                folder,
                member_paths[meter] if member_paths else (),
            )

        map_concurrently(self.spark, write_version, models)
        return dict.fromkeys(models, version)


def write_model(
    spark: SparkSession,
    model: Forecaster,
    folder: str,
    member_paths: Sequence[str] = (),
) -> None:
    """Write a model and its input spec to a new folder.

    `member_paths` lists, for each member, a folder where it is already saved as a standalone model.
    Those trees are referenced by relative path instead of being written again.
    """
    manifest = {"input_names": model.inputs.names, **asdict(model.inputs)}
    if isinstance(model, PoissonModel):
        manifest["poisson"] = model.description()
    elif isinstance(model, PoissonEnsemble):
        manifest["poisson_members"] = [member.description() for member in model.members]
    else:
        rel_paths = [
            f"{posixpath.relpath(path, folder)}/member-0" for path in member_paths
        ]
        if not member_paths:
            rel_paths = [f"member-{index}" for index in range(len(model.members))]
            writers = {
                p: m.trees.write().session(spark)
                for p, m in zip(rel_paths, model.members)
            }
            map_concurrently(
                spark, lambda path: writers[path].save(f"{folder}/{path}"), rel_paths
            )
        manifest |= {
            "members": rel_paths,
            "fitted_rows": [member.rows for member in model.members],
        }
    filesystem.write_json(spark, f"{folder}/manifest.json", manifest)


def read_model(spark: SparkSession, folder: str) -> Forecaster:
    """Load a model saved by `write_model`."""
    manifest = filesystem.read_json(spark, f"{folder}/manifest.json")
    if "poisson" in manifest:
        return PoissonModel.described_by(
            manifest["poisson"], _parse_input_spec(manifest)
        )
    if "poisson_members" in manifest:
        deserialize = partial(
            PoissonModel.described_by, inputs=_parse_input_spec(manifest)
        )
        return PoissonEnsemble(list(map(deserialize, manifest["poisson_members"])))
    row_counts = manifest["fitted_rows"]
    rel_paths = manifest.get(
        "members", [f"member-{index}" for index in range(len(row_counts))]
    )

    def read_trees(rel_path: str) -> GBTRegressionModel:
        return GBTRegressionModel.read().session(spark).load(f"{folder}/{rel_path}")

    trees = map_concurrently(spark, read_trees, rel_paths)
    return MeterModel(_parse_input_spec(manifest), list(map(Member, trees, row_counts)))


def _parse_input_spec(manifest: Mapping) -> InputSpec:
    limits = SizeLimits(**manifest["size_limits"])
    return InputSpec(manifest["levels"], limits, tuple(manifest["numeric"]))
