"""Reader for the Parquet input tables, each a ``<name>.parquet`` file or directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tapledger.schemas import INPUT_SCHEMAS, conform_to_schema

Tables = Mapping[str, DataFrame]


class ParquetTables(dict):
    """Input tables by name, loaded lazily so that a job requires only the tables it reads.

    Each table is conformed to its declared schema. A missing column raises an error, because
    reading it as null would silently produce empty reports.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        super().__init__()
        self._spark, self._folder = spark, input_dir

    def __missing__(self, name: str) -> DataFrame:
        raw_df = self._spark.read.parquet(f"{self._folder}/{name}.parquet")
        self[name] = conform_to_schema(raw_df, INPUT_SCHEMAS[name], name)
        return self[name]
