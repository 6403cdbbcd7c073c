"""Versioned Parquet tables with atomic, crash-safe batch commits.

Each commit writes a new versioned directory and a manifest of the directories that make up each
partition. It becomes visible only once its commit marker exists. Committed data is never
overwritten, so an interrupted write loses no rows and is safe to retry.

Reads list and scan only the requested partitions. When a partition accumulates too many layers in
one tier, they are compacted into a single layer in the next tier. Both the layer count and the
write amplification therefore grow logarithmically with the number of batches.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.functions.sql import quote_identifier
from wattloom.operators.bloom import split_by_bloom_filter
from wattloom.operators.frames import collect_bounded, empty_frame, summarize, union_all
from wattloom.operators.joins import lookup
from wattloom.sources import filesystem
from wattloom.sources.workspace import no_statistics_options

# Exceeds the number of days in the years 1 to 9999.
MAX_PARTITIONS = 4_000_000

_PART, _WHOLE_TABLE = "part", "all"
_SNAPSHOT_TIER = 1_000


class _Layer(NamedTuple):
    """A data directory of a partition and its compaction tier. Names sort in commit order."""

    folder: str
    tier: int


# Maps each partition to its layers, oldest first.
_Manifest = Mapping[str, Sequence[_Layer]]


class _LayeredTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Column | None = None,
        max_changes: int = 8,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.max_changes = max_changes
        self._is_partitioned = partition_by is not None
        partition_value = (
            partition_by.cast("string") if self._is_partitioned else F.lit(_WHOLE_TABLE)
        )
        self._partition = F.coalesce(partition_value, F.lit("none")).alias(_PART)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is already committed. Batch IDs increase monotonically."""
        return filesystem.exists(self.spark, f"{self.path}/_committed/{batch_id:08d}")

    def read(
        self, before: int | None = None, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read all or selected partitions, at the latest version or just before batch `before`."""
        manifest = self._manifest(before)
        selected_partitions = (
            manifest if partitions is None else set(partitions) & manifest.keys()
        )
        return self._combined(
            {partition: manifest[partition] for partition in selected_partitions}
        )

    def summary(
        self, name: str, compute: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return a small summary that `compute` derives from the table, materialized alongside it.

        The summary is cached per table version, so it is never stale: the first call after a commit
        recomputes it.
        """
        summary_path = f"{self.path}/_summaries/{name}-{self._next_number():08d}"
        if not filesystem.exists(self.spark, f"{summary_path}.complete"):
            compute(self.read()).write.parquet(summary_path, "overwrite")
            filesystem.write_text(self.spark, f"{summary_path}.complete")
        return self.spark.read.schema(compute(self._scan([])).schema).parquet(
            summary_path
        )

    def partitions(self, before: int | None = None) -> list[str]:
        """List the partitions that contain rows."""
        return list(self._manifest(before))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`."""
        partitions_df = rows.select(self._partition).distinct()
        return [
            value
            for (value,) in collect_bounded(partitions_df, MAX_PARTITIONS, "partitions")
        ]

    def superseded_folders(self) -> list[str]:
        """List data directories no longer in the manifest, which can be archived or deleted."""
        active_dirs = {
            layer.folder for layers in self._manifest().values() for layer in layers
        }
        names = sorted(set(filesystem.list_names(self.spark, self.path)) - active_dirs)
        return [
            f"{self.path}/{name}"
            for name in names
            if name < f"{self._next_number():08d}"
        ]

    def _combined(self, manifest: _Manifest) -> DataFrame:
        """Combine the layers in `manifest` into one DataFrame."""
        return self._scan(
            (partition, layer)
            for partition, layers in manifest.items()
            for layer in layers
        )

    def _scan(self, layers: Iterable[tuple[str, _Layer]]) -> DataFrame:
        paths = [
            f"{self.path}/{layer.folder}/{_PART}={partition}"
            for partition, layer in layers
        ]
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _next_number(self, max_version: int | None = None) -> int:
        if max_version is not None and (
            max_version == 0 or self.has_batch(max_version - 1)
        ):
            return max_version
        versions = map(
            int, filesystem.list_names(self.spark, f"{self.path}/_committed")
        )
        return (
            max(
                (v for v in versions if max_version is None or v < max_version),
                default=-1,
            )
            + 1
        )

    def _manifest(self, before: int | None = None) -> dict[str, list[_Layer]]:
        if (latest_version := self._next_number(before) - 1) < 0:
            return {}
        raw_manifest = filesystem.read_json(
            self.spark, f"{self.path}/_manifests/{latest_version:08d}.json"
        )
        return {
            partition: list(map(_Layer._make, layers))
            for partition, layers in raw_manifest.items()
        }

    def _commit(self, rows: DataFrame, version: int, is_snapshot: bool = False) -> None:
        manifest = {} if is_snapshot else self._manifest(version)
        new_layer = _Layer(
            f"{version:08d}-changes", _SNAPSHOT_TIER if is_snapshot else 0
        )
        compacted_dir = f"{version:08d}-merged"
        layers_to_compact = {}
        self._write(
            rows.select(*self.schema.names, self._partition),
            new_layer.folder,
            is_snapshot,
        )
        for partition in self._partitions_in(new_layer.folder):
            layers = [*manifest.get(partition, []), new_layer]
            num_retained, tier = self._plan_merge(layers)
            if num_retained < len(layers):
                layers_to_compact[partition] = layers[num_retained:]
                layers[num_retained:] = [_Layer(compacted_dir, tier)]
            manifest[partition] = layers
        if layers_to_compact:
            compacted_df = self._combined(layers_to_compact).select(
                *self.schema.names, self._partition
            )
            self._write(compacted_df.hint("rebalance", _PART), compacted_dir)
        filesystem.write_json(
            self.spark, f"{self.path}/_manifests/{version:08d}.json", manifest
        )
        filesystem.write_text(self.spark, f"{self.path}/_committed/{version:08d}")

    def _plan_merge(self, layers: Sequence[_Layer]) -> tuple[int, int]:
        """Return the number of layers to retain and the tier to compact the rest into.

        Compaction cascades when the next tier is also full.
        """
        num_retained, tier = len(layers) - 1, 0
        while (
            sum(layer.tier == tier for layer in layers[:num_retained])
            >= self.max_changes
        ):
            num_retained, tier = sum(layer.tier > tier for layer in layers), tier + 1
        return (num_retained if tier else len(layers)), tier

    def _write(
        self, rows: DataFrame, layer_dir: str, is_snapshot: bool = False
    ) -> None:
        path = f"{self.path}/{layer_dir}"
        if self._is_partitioned:
            rows.write.option("partitionOverwriteMode", "static").parquet(
                path, "overwrite", _PART
            )
        else:
            rows.drop(_PART).write.parquet(
                f"{path}/{_PART}={_WHOLE_TABLE}", "overwrite"
            )

    def _partitions_in(self, layer_dir: str) -> list[str]:
        names = filesystem.list_names(self.spark, f"{self.path}/{layer_dir}")
        return [
            name.removeprefix(f"{_PART}=")
            for name in names
            if name.startswith(f"{_PART}=")
        ]


class AppendTable(_LayeredTable):
    """An append-only table. `partition_by` must evaluate to a date or an integer."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently: an already committed `batch_id` is skipped."""
        if not self.has_batch(batch_id):
            self._commit(rows, batch_id)

    def batch_partitions(self, batch_id: int) -> list[str]:
        """List the partitions that a committed batch appended rows to."""
        return self._partitions_in(f"{batch_id:08d}-changes")

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by a committed batch."""
        layer = _Layer(f"{batch_id:08d}-changes", 0)
        return self._scan(
            (partition, layer) for partition in self.batch_partitions(batch_id)
        )


class KeyedTable(_LayeredTable):
    """A merge-on-read table in which new rows replace all earlier rows with the same keys.

    An upsert writes only its own rows, which are merged with earlier layers at read time. Snapshots
    are never rewritten. `partition_by` must be derived from the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_by: Column | None = None,
        max_changes: int = 8,
    ):
        super().__init__(spark, path, schema, partition_by, max_changes)
        self.keys = list(keys)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents by committing `rows` as a new snapshot."""
        self._commit(rows, self._next_number(), is_snapshot=True)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `rows` by key. An already committed `batch_id` is skipped."""
        version = self._next_number() if batch_id is None else batch_id
        if not self.has_batch(version):
            self._commit(rows, version)

    def _combined(self, manifest: _Manifest) -> DataFrame:
        def scan_at_depth(depth: int) -> DataFrame:
            partitions = (
                partition for partition in manifest if depth < len(manifest[partition])
            )
            return self._scan(
                (partition, manifest[partition][depth]) for partition in partitions
            )

        change_dfs = list(
            map(scan_at_depth, range(1, max(map(len, manifest.values()), default=0)))
        )
        if not change_dfs:
            return scan_at_depth(0)
        latest_df = self._latest(change_dfs).select(*self.schema.names)
        change_layers = (
            (partition, layer)
            for partition in manifest
            for layer in manifest[partition][1:]
        )
        return self._unreplaced(
            scan_at_depth(0), self._keys_in(change_layers)
        ).unionByName(latest_df)

    def _unreplaced(self, rows: DataFrame, updated_keys_df: DataFrame) -> DataFrame:
        return lookup(rows, updated_keys_df.distinct(), self.keys, "left_anti")

    def _keys_in(self, layers: Iterable[tuple[str, _Layer]]) -> DataFrame:
        return self._scan(layers).select(*self.keys)

    def _latest(self, change_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(change_dfs) == 1:
            return change_dfs[0]
        rows = union_all(
            df.withColumn("_depth", F.lit(depth)) for depth, df in enumerate(change_dfs)
        )
        max_depth_df = summarize(rows, self.keys, _depth="max(_depth)")
        return lookup(rows, max_depth_df, [*self.keys, "_depth"], "left_semi")


class PrefilteredKeyedTable(KeyedTable):
    """A keyed table for updates that affect a small fraction of keys, but too many to broadcast.

    Reads use a Bloom filter to shuffle only the rows that may have been replaced, at the cost of a
    second scan.
    """

    def _unreplaced(self, rows: DataFrame, updated_keys_df: DataFrame) -> DataFrame:
        candidates_df, unmatched_df = split_by_bloom_filter(
            rows, updated_keys_df, self.keys
        )
        return unmatched_df.unionByName(
            super()._unreplaced(candidates_df, updated_keys_df)
        )


class SubpartitionedKeyedTable(KeyedTable):
    """A keyed table subpartitioned by `split_by`, which need not be derived from the key columns.

    A filter on that column scans only the matching subpartitions. An upsert can move a key out of
    a subpartition without writing to it, so the upserted keys are stored separately from the rows.

    The `unordered` columns are never used for data skipping, so Parquet statistics are disabled
    for them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        split_by: str,
        max_changes: int = 8,
        unordered: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, keys, None, max_changes)
        self.split_by = split_by
        self.unordered = unordered

    def _scan(self, layers: Iterable[tuple[str, _Layer]]) -> DataFrame:
        return (
            super()._scan(layers).selectExpr(*map(quote_identifier, self.schema.names))
        )

    def _keys_in(self, layers: Iterable[tuple[str, _Layer]]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([self.schema[key] for key in self.keys])
        )
        return reader.parquet(
            *(f"{self.path}/{layer.folder}/keys" for _, layer in layers)
        )

    def _write(
        self, rows: DataFrame, layer_dir: str, is_snapshot: bool = False
    ) -> None:
        writer = rows.drop(_PART).write.option("partitionOverwriteMode", "static")
        writer = writer.options(**no_statistics_options(self.unordered))
        writer.parquet(
            f"{self.path}/{layer_dir}/{_PART}={_WHOLE_TABLE}",
            "overwrite",
            self.split_by,
        )
        if not is_snapshot:
            keys = super()._keys_in([(_WHOLE_TABLE, _Layer(layer_dir, 0))]).distinct()
            keys.write.parquet(f"{self.path}/{layer_dir}/keys", "overwrite")
