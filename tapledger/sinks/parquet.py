"""Output tables as plain Parquet, which any engine can read."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tapledger.functions.times import distinct_days_sql, to_date
from tapledger.schemas import empty_table
from tapledger.workspace import (
    HIGH_COMPRESSION_CODEC,
    write_with_metrics,
    new_scratch_path,
)

# Values in these columns rarely repeat, so dictionary encoding only slows down writes.
_HIGH_CARDINALITY_COLUMNS = (
    "line_no",
    "uuid",
    "row_id",
    "waktu_transaksi",
    "insert_on_dtm",
    "transcode_txt",
)


def make_table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer for a persistent table, where an overwrite replaces all partitions."""
    dictionary_options = {
        f"parquet.enable.dictionary#{column}": False
        for column in _HIGH_CARDINALITY_COLUMNS
    }
    return df.write.format("parquet").options(
        partitionOverwriteMode="static", **dictionary_options
    )


@dataclass(frozen=True)
class ParquetStore:
    """Parquet tables stored in subdirectories of ``root``.

    If ``catalog_database`` is set, whole-table writes also register the table there for SQL access.
    ``names`` overrides the directory and catalog names of individual tables.
    """

    spark: SparkSession
    root: str
    catalog_database: str | None = None
    names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "ParquetStore":
        """Return a store in ``output_dir``, defaulting to an application-scoped scratch directory."""
        return cls(spark, output_dir or new_scratch_path(spark, "output"))

    def name(self, table: str) -> str:
        """Return the name under which a table is stored."""
        return self.names.get(table, table)

    def path(self, table: str) -> str:
        """Return the table's directory."""
        return f"{self.root}/{self.name(table)}"

    def section(self, name: str) -> "ParquetStore":
        """Return a store in a subdirectory, for tables with the same names but a different layout."""
        return ParquetStore(self.spark, self.path(name))

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table with its columns in schema order."""
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .selectExpr(*schema.names)
        )

    def reset(self, table: str, schema: StructType) -> None:
        """Recreate a table with the given schema and no rows."""
        self.replace(table, empty_table(self.spark, schema))

    def append(self, table: str, df: DataFrame) -> int:
        """Append rows to a table and return the number of rows written."""
        return self._save(table, df, "append")

    def replace(self, table: str, df: DataFrame) -> int:
        """Overwrite a table's schema and data, and return the number of rows written."""
        return self._save(table, df, "overwrite")

    def replace_days(
        self, table: str, df: DataFrame, days: Collection[int] = ()
    ) -> None:
        """Overwrite the ``tanggal`` partitions present in ``df``.

        Partitions for day numbers in ``days`` that have no rows in ``df`` are emptied. All other
        partitions are left unchanged.
        """

        def overwrite_partitions(observed_df: DataFrame) -> None:
            writer = observed_df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path(table), mode="overwrite", partitionBy="tanggal")

        num_partitions = self.spark.sparkContext.defaultParallelism
        partitioned_df = df.repartition(num_partitions, "tanggal")
        written_days = write_with_metrics(
            partitioned_df, overwrite_partitions, days=distinct_days_sql("tanggal")
        )["days"]
        for day in set(days).difference(written_days):
            empty_df = df.drop("tanggal").limit(0)
            empty_df.write.parquet(
                f"{self.path(table)}/tanggal={to_date(day)}", mode="overwrite"
            )

    def replace_split(
        self, table: str, df: DataFrame, *partition_columns: str
    ) -> DataFrame:
        """Overwrite a table, partitioned by ``partition_columns``, and read it back.

        This writes accepted and rejected rows to separate directories in a single pass.
        """
        make_table_writer(df).save(
            self.path(table), mode="overwrite", partitionBy=list(partition_columns)
        )
        return self.read(table, df.schema)

    def _save(self, table: str, df: DataFrame, mode: str) -> int:
        def write_table(observed_df: DataFrame) -> None:
            options = {"path": self.path(table), "compression": HIGH_COMPRESSION_CODEC}
            writer = make_table_writer(observed_df).mode(mode).options(**options)
            if self.catalog_database:
                writer.saveAsTable(f"{self.catalog_database}.{self.name(table)}")
            else:
                writer.save()

        return write_with_metrics(df, write_table, written="count(*)")["written"]
