"""Tables bucketed identically on a shared join key, so they can be joined without a shuffle."""

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklens.operators.hot_keys import HotKeys
from clicklens.sources.folders import Folder
from clicklens.sources.tables import quoted, read_folders


def _sql_string_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


class ColocatedTables:
    """Append-only bucketed and sorted tables under ``folder``, one per entry in ``schemas``.

    Each batch (a delivery) writes its rows for all tables to a new directory and then commits a small manifest.
    Existing rows are never rewritten, and a batch is atomic across all tables even if a run is interrupted. The
    manifests are the source of truth: any session can use them to register the tables in its catalog as
    ``<prefix>_<table>``, partitioned by ``delivery`` and ``crowded``. Concurrent writers are not supported.

    Each bucket is read by a single task, so rows whose keys were hot in their batch are stored in separate
    files, which ``per_key`` reads in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, StructType],
        keys: Sequence[str],
        buckets: int,
        prefix: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schemas = dict(schemas)
        self._keys, self._buckets = list(keys), buckets
        self._prefix = (
            prefix or f"colocated_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        )
        self._published = Folder(spark, f"{folder}/deliveries")
        self._records: dict[str, dict] = {}
        for manifest in self._deliveries():
            if (manifest["keys"], manifest["buckets"]) != (self._keys, buckets):
                raise ValueError(
                    f"{folder} is arranged in {manifest['buckets']} buckets of {', '.join(manifest['keys'])}"
                )

    def _deliveries(self) -> list[dict]:
        for name in self._published.names():
            if name not in self._records:
                self._records[name] = json.loads(self._published.read(name))
        return list(self._records.values())

    def labels(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return [manifest["label"] for manifest in self._deliveries()]

    def _write(self, df: DataFrame, path: str, hot_keys: HotKeys) -> None:
        """Write one file per bucket, unless a bucket is large enough for Spark to split it across tasks."""
        bucket = F.pmod(F.hash(*self._keys), F.lit(self._buckets))
        tagged = df.withColumns(
            {"crowded": hot_keys.contains(self._keys), "_bucket": bucket}
        )
        writer = (
            tagged.hint("rebalance", "crowded", "_bucket")
            .drop("_bucket")
            .write.partitionBy("crowded")
        )
        # Spark only supports bucketed writes to tables. This one is external, so dropping it keeps the files.
        staging_table = f"{self._prefix}_draft_{uuid.uuid4().hex}"
        writer.bucketBy(self._buckets, *self._keys).sortBy(*self._keys).saveAsTable(
            staging_table, "parquet", path=path
        )
        self._spark.sql(f"DROP TABLE {staging_table}")

    def append(self, label: str, **dfs: DataFrame) -> None:
        """Append each DataFrame to the table named by its keyword. Idempotent per ``label``."""
        if label in self.labels():
            return
        conformed_dfs = {name: df.to(self._schemas[name]) for name, df in dfs.items()}
        hot_keys = HotKeys(
            {
                key: n
                for df in conformed_dfs.values()
                for key, n in HotKeys.of(df, self._keys).pieces.items()
            }
        )
        batch_dir = f"data/w{uuid.uuid4().hex}"
        for name, df in conformed_dfs.items():
            self._write(df, self._location(f"{batch_dir}/{name}"), hot_keys)
        folders = Folder(self._spark, self._folder).matching(f"{batch_dir}/*/crowded=*")
        manifest = {
            "label": label,
            "keys": self._keys,
            "buckets": self._buckets,
            "folders": folders,
            "hot": hot_keys.pieces,
        }
        self._published.publish(f"{len(self._records):010d}.json", json.dumps(manifest))

    def _location(self, path: str) -> str:
        return Folder(self._spark, f"{self._folder}/{path}").absolute()

    def _partitions(self, name: str) -> list[tuple[str, str]]:
        """Return the batch label and path of each of a table's partitions."""
        all_partitions = (
            (manifest["label"], folder)
            for manifest in self._deliveries()
            for folder in manifest["folders"]
        )
        return [
            (label, self._location(folder))
            for label, folder in all_partitions
            if folder.split("/")[-2] == name
        ]

    def register(self, name: str) -> str:
        """Register a table and any missing partitions in the session catalog, and return its catalog name."""
        table = f"{self._prefix}_{name}"
        keys = ", ".join(map(quoted, self._keys))
        self._spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table} ({self._schemas[name].toDDL()}, delivery string, crowded boolean)
            USING parquet PARTITIONED BY (delivery, crowded)
            CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self._buckets} BUCKETS
            LOCATION {_sql_string_literal(self._location(name))}
        """)
        if partitions := self._partitions(name):
            partition_specs = " ".join(
                f"PARTITION (delivery = {_sql_string_literal(label)}, {path.rpartition('/')[2]}) LOCATION {_sql_string_literal(path)}"
                for label, path in partitions
            )
            self._spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")
        return table

    def table(self, name: str) -> DataFrame:
        """Return all rows of a table. Joins and aggregations on the bucket keys need no shuffle."""
        return self._spark.table(self.register(name)).select(*self._schemas[name].names)

    def per_key(self, transform: Callable[..., DataFrame]) -> DataFrame:
        """Apply ``transform`` with skew handling. It must take the tables by name and process each key independently.

        Regular keys are processed bucket by bucket, without a shuffle. Keys that were hot in any batch are
        handled in a second call, using non-bucketed scans that Spark splits by size and pre-aggregates.
        """
        hot_keys = HotKeys(
            {
                int(key): n
                for manifest in self._deliveries()
                for key, n in manifest["hot"].items()
            }
        )
        is_hot = hot_keys.contains(self._keys)
        regular_dfs = {}
        hot_dfs = {}
        for name, schema in self._schemas.items():
            bucketed = self._spark.table(self.register(name))
            regular_dfs[name] = bucketed.filter(~F.col("crowded") & ~is_hot).select(
                *schema.names
            )
            if hot_keys:
                folders = [path for _, path in self._partitions(name)]
                hot_dfs[name] = read_folders(self._spark, folders, schema).filter(
                    is_hot
                )
        return (
            transform(**regular_dfs).unionByName(transform(**hot_dfs))
            if hot_keys
            else transform(**regular_dfs)
        )
