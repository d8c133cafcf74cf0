"""A partitioned Parquet table with atomic, idempotent commits.

Plain Parquet directories cannot be overwritten while being read, and a failed job leaves them
partially written. Here a commit only adds files, under ``data/write=<id>/<column>=<value>/``, and
then publishes a small manifest of the table's parts: whole directories, or the remaining files of
a directory from which some were dropped. Each commit has a label, such as a delivery or micro-batch ID,
that acts as its idempotency key. Each table supports only one writer at a time.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklens.sources.folders import Folder, StorageUsage
from clicklens.sources.tables import read_folders

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
INITIAL_LOAD = "initial"
MAX_WRITES_PER_PARTITION = 100
DATA_FILE = "data_file"

_DELIVERIES_PREFIX = "deliveries-"


@dataclass(frozen=True)
class TableWrite:
    """A staged or published set of files in a table's data directory."""

    id: str
    partitions: tuple[str, ...]


def partition_name(column: str) -> Column:
    """Return an expression for each row's partition name."""
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))


def collect_partition_names(rows: DataFrame, partition_col: Column | str) -> set[str]:
    """Collect the distinct partition names. ``partition_col`` is a date or flag, so its cardinality is low."""
    partition_col = (
        F.col(partition_col) if isinstance(partition_col, str) else partition_col
    )
    names_df = (
        rows.select(partition_col.alias("value"))
        .distinct()
        .select(F.col("value").cast("string"))
    )
    return {name or NULL_PARTITION for (name,) in names_df.collect()}


def _parse_part_and_partition(path: str) -> tuple[str, str]:
    """Parse a directory or file path, relative to the data directory, into ``(part, partition)``."""
    write_dir, partition_dir, *file_segments = path.split("/")
    return (
        "/".join([write_dir.split("=", 1)[1], *file_segments]),
        partition_dir.split("=", 1)[1],
    )


def _get_write_id(part: str) -> str:
    return part.partition("/")[0]


def partition_of(file: str) -> str:
    return _parse_part_and_partition(file)[1]


class VersionedTable:
    """A versioned table partitioned by a date or flag column. Small tables can omit it to use a single partition.

    With ``sort_by``, each write is range-partitioned and sorted by those columns, so that filters on
    them can skip most of the data. ``write_options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        write_options: Mapping[str, str] | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by or "part"
        self._write_options = dict(write_options or {})
        self._sort_by = tuple(sort_by)
        self._data = f"{path}/data"
        self._commits = Folder(spark, f"{path}/commits")
        self._staged: set[str] = set()
        self._published: set[TableWrite] = set()

    def _commit_names(self) -> dict[str, str]:
        """Map each commit label to its file name, oldest first."""
        return {
            name.removesuffix(".json").split("-", 1)[1]: name
            for name in self._commits.names()
        }

    def _contents(self, version: int | None = None) -> dict[str, list[str]]:
        """Load the manifest for ``version``, or the latest one by default.

        It maps each partition to its parts, each either ``<write id>`` or ``<write id>/<file name>``.
        """
        commit_files = self._commits.names()[:version]
        return (
            json.loads(self._commits.read(commit_files[-1]))["contents"]
            if commit_files
            else {}
        )

    def _path_of(self, part: str, partition: str) -> str:
        write_id, separator, file_name = part.partition("/")
        return f"write={write_id}/{self.partition_by}={partition}{separator}{file_name}"

    def _scan(self, entries: Iterable[tuple[str, str]]) -> DataFrame:
        paths = [f"{self._data}/{self._path_of(*entry)}" for entry in entries]
        return read_folders(self.spark, paths, self.schema, basePath=self._data)

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first."""
        return list(self._commit_names())

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return len(self._commits.names())

    def changed_since(self, version: int) -> set[str]:
        """Return the partitions with files added or removed since ``version``."""
        previous = self._contents(version)
        current = self._contents()
        return {
            name
            for name in previous.keys() | current.keys()
            if previous.get(name) != current.get(name)
        }

    def usage(self) -> dict[str, StorageUsage]:
        """Return the count and total size of the live data files in each partition."""
        data_dir = Folder(self.spark, self._data)

        def get_partition_usage(name: str, parts: list[str]) -> StorageUsage:
            usages = [data_dir.usage(self._path_of(part, name)) for part in parts]
            return StorageUsage(
                sum(usage.files for usage in usages),
                sum(usage.bytes for usage in usages),
            )

        return {
            name: get_partition_usage(name, parts)
            for name, parts in self._contents().items()
        }

    def written_by(self, label: str) -> TableWrite:
        commit = json.loads(self._commits.read(self._commit_names()[label]))
        return TableWrite(commit["write"], tuple(commit["partitions"]))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions``. Later commits do not affect the result."""
        selected = {
            name: parts
            for name, parts in self._contents().items()
            if partitions is None or name in partitions
        }
        return self._scan(
            [
                (part, partition)
                for partition, parts in selected.items()
                for part in parts
            ]
        )

    def files(self, partitions: Collection[str] | None = None) -> set[str]:
        """Return the paths of the live data files, relative to the data directory."""
        return {
            "/".join(path.split("/")[-3:])
            for path in self.read(partitions).inputFiles()
        }

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read the given ``files``, adding each row's source path as ``data_file``. No other file is opened."""
        source_file = (
            F.substring_index("_metadata.file_path", "/", -3)
            if files
            else F.lit(None).cast("string")
        )
        return self._scan(map(_parse_part_and_partition, sorted(files))).withColumn(
            DATA_FILE, source_file
        )

    def stored_schema(self) -> StructType:
        """Return the declared schema plus any extra stored columns, for jobs that must copy complete rows."""
        contents = self._contents()
        if not contents:
            return self.schema
        partition, parts = next(iter(contents.items()))
        file_schema = self.spark.read.parquet(
            f"{self._data}/{self._path_of(parts[0], partition)}"
        ).schema
        return StructType(
            [
                *self.schema,
                *(
                    field
                    for field in file_schema
                    if field.name not in self.schema.names
                ),
            ]
        )

    def rows_of(self, write: TableWrite) -> DataFrame:
        return self._scan([(write.id, partition) for partition in write.partitions])

    def _typed(self, rows: DataFrame, *extra_cols: Column) -> DataFrame:
        df = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema),
            *extra_cols,
        )
        return (
            df
            if self.partition_by in df.columns
            else df.withColumn(self.partition_by, F.lit("all"))
        )

    def _writer(self, rows: DataFrame, *folders: str) -> DataFrameWriter:
        return rows.write.options(**self._write_options).partitionBy(
            *folders, self.partition_by
        )

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        if not self._sort_by:
            return rows.hint("rebalance", self.partition_by)
        sort_cols = [self.partition_by, *self._sort_by]
        return rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)

    def _staged_writes(self, pattern: str) -> list[TableWrite]:
        """Register and return the newly staged writes whose IDs match ``pattern``, using a single listing."""
        partitions = defaultdict(list)
        for write_id, partition in map(
            _parse_part_and_partition,
            Folder(self.spark, self._data).matching(f"write={pattern}/*"),
        ):
            partitions[write_id].append(partition)
        self._staged.update(partitions)
        return [
            TableWrite(write_id, tuple(names)) for write_id, names in partitions.items()
        ]

    def stage(self, rows: DataFrame, rebalance: bool = True) -> TableWrite:
        """Write rows that stay invisible to readers until ``publish``. ``rebalance=False`` skips the shuffle."""
        write_id = f"w{uuid.uuid4().hex}"
        typed_df = self._typed(rows)
        self._writer(self._rebalanced(typed_df) if rebalance else typed_df).parquet(
            f"{self._data}/write={write_id}"
        )
        return next(iter(self._staged_writes(write_id)), TableWrite(write_id, ()))

    def _appended_deliveries(self) -> list[str]:
        names = [
            name
            for label, name in self._commit_names().items()
            if label.startswith(_DELIVERIES_PREFIX)
        ]
        return [
            write_id.split("-")[1]
            for name in names
            for write_id in json.loads(self._commits.read(name))["writes"]
        ]

    def append_deliveries(self, rows: DataFrame, delivery: str) -> None:
        """Idempotently append each delivery, identified by the ``delivery`` column, as separate files.

        All deliveries are written by one job and published in one commit. Each is tracked by the hash
        of its name, so the name may be any string.
        """
        job_id = f"w{uuid.uuid4().hex}"
        digest = F.sha2(F.to_json(F.array(delivery)), 256)
        new_rows = rows.filter(
            ~digest.isin(self.labels() + self._appended_deliveries())
        )
        pending = self._typed(
            new_rows, F.concat(F.lit(f"{job_id}-"), digest).alias("write")
        )
        self._writer(
            pending.hint("rebalance", "write", self.partition_by), "write"
        ).mode("append").parquet(self._data)
        if writes := self._staged_writes(f"{job_id}-*"):
            self.publish(writes, f"{_DELIVERIES_PREFIX}{job_id}")

    def _without_files(
        self, contents: dict[str, list[str]], files: Collection[str]
    ) -> dict[str, list[str]]:
        dropped_entries = set(map(_parse_part_and_partition, files))
        data_dir = Folder(self.spark, self._data)
        affected_dirs = {
            (_get_write_id(part), partition) for part, partition in dropped_entries
        }

        def prune_part(part: str, partition: str) -> list[str]:
            entries = [(part, partition)]
            if (part, partition) in affected_dirs:
                entries = map(
                    _parse_part_and_partition,
                    data_dir.matching(f"{self._path_of(part, partition)}/*"),
                )
            return [entry[0] for entry in entries if entry not in dropped_entries]

        pruned = {
            name: [live for part in parts for live in prune_part(part, name)]
            for name, parts in contents.items()
        }
        return {name: parts for name, parts in pruned.items() if parts}

    def publish(
        self,
        staged: TableWrite | Sequence[TableWrite],
        label: str,
        replacing: Collection[str] = (),
        dropping: Collection[str] = (),
    ) -> None:
        """Atomically drop the partitions in ``replacing`` and the files in ``dropping``, and add the staged writes."""
        if not label or "/" in label or ":" in label:
            raise ValueError(f"a label must be usable as a file name, not {label!r}")
        writes = [staged] if isinstance(staged, TableWrite) else staged
        contents = {
            name: parts
            for name, parts in self._contents().items()
            if name not in replacing
        }
        if dropping:
            contents = self._without_files(contents, dropping)
        for write in writes:
            for partition in write.partitions:
                contents.setdefault(partition, []).append(write.id)
        first = writes[0]
        write_ids = [write.id for write in writes]
        commit = {
            "write": first.id,
            "partitions": first.partitions,
            "writes": write_ids,
            "contents": contents,
        }
        self._commits.publish(f"{self.version():010d}-{label}.json", json.dumps(commit))
        self._published.update(writes)

    def commit(
        self,
        rows: DataFrame,
        label: str,
        replacing: Collection[str] = (),
        dropping: Collection[str] = (),
    ) -> TableWrite:
        """Stage and publish ``rows`` unless ``label`` is already committed, and return the label's write."""
        if label in self.labels():
            return self.written_by(label)
        write = self.stage(rows)
        self.publish(write, label, replacing, dropping)
        return write

    def replace(self, rows: DataFrame, label: str) -> TableWrite:
        """Overwrite the entire table with ``rows``."""
        return self.commit(rows, label, replacing=self._contents())

    def fragmented(self) -> set[str]:
        """Return the partitions that span more than ``MAX_WRITES_PER_PARTITION`` writes."""
        write_ids_by_partition = {
            name: set(map(_get_write_id, parts))
            for name, parts in self._contents().items()
        }
        return {
            name
            for name, write_ids in write_ids_by_partition.items()
            if len(write_ids) > MAX_WRITES_PER_PARTITION
        }

    def compact(
        self, label: str, merge_fn: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Rewrite the ``fragmented`` partitions, applying ``merge_fn`` to their rows."""
        if fragmented := self.fragmented():
            self.commit(merge_fn(self.read(fragmented)), label, replacing=fragmented)

    def _unused(self, folders: Iterable[str]) -> list[str]:
        """Return the ``folders`` that the current manifest does not reference, plus dropped files in the others."""
        data_dir = Folder(self.spark, self._data)
        live_entries = {
            (part, partition)
            for partition, parts in self._contents().items()
            for part in parts
        }
        partial_dirs = {
            (_get_write_id(part), partition) for part, partition in live_entries
        } - live_entries
        path_groups = (
            (
                data_dir.matching(f"{folder}/*")
                if _parse_part_and_partition(folder) in partial_dirs
                else [folder]
            )
            for folder in folders
        )
        return [
            path
            for paths in path_groups
            for path in paths
            if _parse_part_and_partition(path) not in live_entries
        ]

    def superseded_folders(self) -> list[str]:
        """List superseded directories and files, and orphaned write directories, for a retention job to delete."""
        return [
            f"{self._data}/{path}"
            for path in self._unused(
                Folder(self.spark, self._data).matching("write=*/*")
            )
        ]

    def expire(self) -> int:
        """Delete the superseded directories and files written by this instance, and return their count.

        Call this only when no reader still uses an older version. Live data and staged but unpublished writes
        are kept, as is anything written by another run: ``superseded_folders`` lists that for a retention job.
        """
        own_writes = (write for write in self._published if write.id in self._staged)
        unused_paths = self._unused(
            self._path_of(write.id, name)
            for write in own_writes
            for name in write.partitions
        )
        return sum(map(Folder(self.spark, self._data).remove, unused_paths))
