"""A Parquet table partitioned by meter, so each meter can be read or overwritten independently."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.operators.frames import empty_frame
from wattloom.sources import filesystem
from wattloom.sources.workspace import no_statistics_options, write_table

_PARTITION_PREFIX = "meter="


def get_meter_partition_path(base_path: str, meter: int) -> str:
    """Return the path of a meter's partition directory."""
    return f"{base_path}/{_PARTITION_PREFIX}{meter}"


def list_meter_partitions(spark: SparkSession, base_path: str) -> list[int]:
    """List the meters that have a partition under `base_path`."""
    names = filesystem.list_names(spark, base_path)
    return sorted(
        int(name.removeprefix(_PARTITION_PREFIX))
        for name in names
        if name.startswith(_PARTITION_PREFIX)
    )


@dataclass(frozen=True)
class MeterPartitionedTable:
    """A table stored as PATH/meter=N partitions. `schema` includes the `meter` partition column.

    The `unordered` columns are never used for data skipping, so Parquet statistics are disabled
    for them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    unordered: Sequence[str] = ()

    def write(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping the partitions of meters that are not in `df`."""
        filesystem.require_safe_overwrite(self.spark, self.path)
        writer = df.select(*self.schema.names).write.option(
            "partitionOverwriteMode", "static"
        )
        writer = writer.options(**no_statistics_options(self.unordered))
        writer.mode("overwrite").partitionBy("meter").parquet(self.path)

    def write_meter(self, df: DataFrame, meter: int) -> None:
        """Overwrite one meter's partition with that meter's rows from `df`."""
        meter_df = (
            df.filter(F.col("meter") == meter).select(*self.schema.names).drop("meter")
        )
        write_table(
            meter_df,
            get_meter_partition_path(self.path, meter),
            **no_statistics_options(self.unordered),
        )

    def read(self) -> DataFrame:
        """Read all partitions."""
        return self._scan(self.path)

    def read_meter(self, meter: int) -> DataFrame:
        """Read one meter's partition without listing or scanning the others."""
        if not filesystem.exists(
            self.spark, get_meter_partition_path(self.path, meter)
        ):
            return empty_frame(self.spark, self.schema)
        return self._scan(get_meter_partition_path(self.path, meter))

    def meters(self) -> list[int]:
        """List the meters that have a partition."""
        return list_meter_partitions(self.spark, self.path)

    def _scan(self, directory: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(directory).select(*self.schema.names)
