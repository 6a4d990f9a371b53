"""The bronze, silver and gold layers, and the checkpoint directory for their flows."""

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from furrowlake.session import new_scratch_path
from furrowlake.storage.tables import Namespace, TableKind


@dataclass
class Lakehouse:
    """Schemas ``<prefix>bronze``, ``<prefix>silver`` and ``<prefix>gold``, stored under ``root``.

    Bronze tables are external, so that storage lifecycle policies can move old partitions to a cold tier. Silver and
    gold tables are managed.
    """

    spark: SparkSession
    root: str
    prefix: str
    catalog: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the cluster's shared storage for a one-off run."""
        return cls(spark, new_scratch_path(spark), f"run{uuid.uuid4().hex[:12]}_")

    @property
    def meta(self) -> str:
        return f"{self.root}/meta"

    @property
    def schema_pattern(self) -> str:
        """A SQL ``LIKE`` pattern matching schema names that start with the prefix."""
        return self.prefix.lower().replace("_", r"\_") + "%"

    @cached_property
    def bronze(self) -> Namespace:
        return self._layer("bronze", external_root=f"{self.root}/bronze")

    @cached_property
    def silver(self) -> Namespace:
        return self._layer("silver")

    @cached_property
    def gold(self) -> Namespace:
        return self._layer("gold")

    def refresh_view(self, name: str, df: DataFrame) -> DataFrame:
        """Create or refresh a materialized view in the gold layer and return its stored rows."""
        return self.gold.table(name, TableKind.MATERIALIZED).refresh(df)

    def _layer(self, layer: str, external_root: str | None = None) -> Namespace:
        return Namespace(
            self.spark,
            self.prefix + layer,
            self.catalog,
            external_root=external_root,
            managed_root=f"{self.root}/managed/{layer}",
        )
