"""Load job input tables and validate them against their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattloom.concurrency import map_concurrently
from wattloom.schema import INPUT_SCHEMAS, KEY_COLUMNS
from wattloom.sources.csv_files import CsvFormat, read_csv
from wattloom.sources.workspace import materialize

FILE_FORMATS = ("parquet", "csv")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema`, failing on a missing column or a type mismatch."""
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    schema_errors = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if schema_errors:
        raise ValueError(f"{path}: {'; '.join(schema_errors)}")
    return df.select(*schema.names)


def load_csv(
    spark: SparkSession, path: str, schema: StructType, declared: CsvFormat
) -> DataFrame:
    """Parse and materialize a CSV table, so invalid values fail fast and later scans are cheap."""
    return materialize(
        read_csv(spark, path, schema, KEY_COLUMNS, declared), "parsed-csv"
    )


class Inputs:
    """The input tables in a directory, each a file or subdirectory named NAME.parquet or NAME.csv.

    `paths` overrides the default locations of individual tables.
    `declared` holds the CSV format options for each table, such as its timestamp format.
    Tables are loaded lazily, so a job requires only the tables it reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        file_format: str = "parquet",
        paths: Mapping[str, str] | None = None,
        declared: Mapping[str, CsvFormat] | None = None,
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"the format must be one of {FILE_FORMATS}, not {file_format}"
            )
        self.spark = spark
        self.paths = {
            name: f"{input_dir}/{name}.{file_format}" for name in INPUT_SCHEMAS
        }
        self.paths.update(paths or {})
        self.file_format = file_format
        self.declared = dict(declared or {})
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def tables(self, *names: str) -> list[DataFrame]:
        """Load the named tables concurrently."""
        return map_concurrently(self.spark, self.__getitem__, names)

    @property
    def training(self) -> list[DataFrame]:
        """The training inputs: readings, weather and building metadata."""
        return self.tables("readings", "weather", "buildings")

    @property
    def scoring(self) -> list[DataFrame]:
        """The scoring inputs: forecast requests, weather and building metadata."""
        return self.tables("requests", "weather_scoring", "buildings")

    def _open(self, name: str) -> DataFrame:
        read_args = self.spark, self.paths[name], INPUT_SCHEMAS[name]
        if self.file_format == "csv":
            return load_csv(*read_args, self.declared.get(name, CsvFormat()))
        return read_parquet(*read_args)
