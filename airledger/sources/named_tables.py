"""Warehouse tables read and written by name through any table format that Spark knows.

Options go to the format as they are, with ``{table}`` replaced by the table's name, so one set of options
serves all tables: ``path=/warehouse/{table}`` for file formats, ``table=flights.{table}`` for a connector.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


@dataclass
class NamedTables:
    spark: SparkSession
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def _filled(self, name: str) -> dict[str, str]:
        return {k: v.replace("{table}", name) for k, v in self.options.items()}

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format(self.format).options(**self._filled(name)).load()

    def holds(self, name: str) -> bool:
        try:
            self.read(name)
        except AnalysisException:
            return False
        return True

    def write(self, df: DataFrame, name: str) -> int:
        """Replace the table and return how many rows it now holds."""
        df.write.format(self.format).options(**self._filled(name)).mode("overwrite").save()
        return self.read(name).count()
