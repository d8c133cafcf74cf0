"""A data-skipping index that finds the files that may contain an id, using a compressed Bloom filter per file.

A file with n ids gets a filter of at least n * 2**26 bits and a single hash function, giving a false positive rate
of at most 1 in 67 million. Only the sorted positions of the set bits are stored, and Parquet's delta encoding packs
each into about 30 bits. A standard Bloom filter of that size would have 35 times as many false positives. It would
also have to be probed for every id, file by file, whereas with one hash function a lookup is an equi-join.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from clicklens.functions.aggregates import row_count
from clicklens.operators.joins import size_aware_join
from clicklens.sources.schemas import build_schema
from clicklens.sources.scratch import materialize, release
from clicklens.sources.versioned import DATA_FILE, VersionedTable, partition_of

_SPARSENESS_BITS = 26
# A position is a prefix of the id's hash. Every filter uses at least this many bits, so they form the join key.
_SHARED_BITS = 36
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#position": "false",
}


def collect_file_paths(rows: DataFrame) -> set[str]:
    """Collect the distinct data file paths in ``rows``, at most as many as the driver lists for a table scan."""
    return {file for (file,) in rows.select(DATA_FILE).distinct().collect()}


def _bloom_position() -> tuple[Column, Column]:
    """Return the Bloom filter word index (one of 2**20) and the two-bit mask for a ``prefix``."""
    return F.expr("prefix >>> 16").alias("word"), F.expr(
        "(1L << int(prefix & 63)) | (1L << int((prefix >>> 6) & 63))"
    )


def _apply_bloom_filter(entries: DataFrame, lookup_ids: DataFrame) -> DataFrame:
    """Drop most ``entries`` with no match in ``lookup_ids`` during the scan, to avoid shuffling them.

    The Bloom filter over the lookup prefixes has at most 2**20 words, regardless of the number of ids.
    """
    word, mask = _bloom_position()
    bloom_filter = lookup_ids.groupBy(word).agg(F.bit_or(mask).alias("sieve"))
    filtered = (
        entries.select("*", word)
        .join(F.broadcast(bloom_filter), "word")
        .filter(F.col("sieve").bitwiseAND(mask) == mask)
    )
    return filtered.select(*entries.columns)


class IdIndex:
    """An index on ``column`` of a partitioned ``table``, stored at ``path``. Nulls are never indexed or matched.

    Every lookup refreshes the index first, so no row is missed after a write that bypassed the index or
    a failure between a write and its indexing.
    """

    def __init__(self, table: VersionedTable, path: str, column: str):
        self._table = table
        self._id = column
        self._partition = table.partition_by
        columns = {
            DATA_FILE: StringType(),
            "width": IntegerType(),
            "position": LongType(),
        }
        schema = build_schema(table.schema[self._partition], **columns)
        self.entries = VersionedTable(
            table.spark, path, schema, self._partition, _DELTA_ENCODING_OPTIONS
        )

    def _entries_of(self, files: Collection[str]) -> DataFrame:
        """Build index entries for ``files``, plus one null-position marker per file, used to list indexed files."""
        if not files:
            return self.entries.read(())
        hash_array = F.array(F.when(F.isnotnull(self._id), F.xxhash64(self._id)))
        with_marker = F.when(
            F.col("_metadata.row_index") == 0, F.array_append(hash_array, F.lit(None))
        ).otherwise(hash_array)
        ids = self._table.read_files(files).select(
            self._partition, DATA_FILE, F.explode(with_marker).alias("hash")
        )
        ids = ids.repartition(DATA_FILE).distinct()
        required_bits = (
            F.ceil(F.log2(row_count().over(Window.partitionBy(DATA_FILE))))
            + _SPARSENESS_BITS
        )
        with_width = ids.withColumn(
            "width", F.greatest(required_bits, F.lit(_SHARED_BITS)).cast("int")
        )
        return with_width.withColumn("position", F.expr("hash >>> (64 - width)")).drop(
            "hash"
        )

    def refresh(self) -> None:
        """Index newly added data files and drop the entries of removed ones. No other data file is read."""
        version = self._table.version()
        labels = self.entries.labels()
        changed_partitions = self._table.changed_since(int(labels[-1]) if labels else 0)
        if not changed_partitions:
            return
        current_files = self._table.files(changed_partitions)
        indexed_files = (
            collect_file_paths(
                self.entries.read(changed_partitions).filter(F.isnull("position"))
            )
            if labels
            else set()
        )
        partitions_to_rewrite = (
            set(map(partition_of, indexed_files - current_files))
            | self.entries.fragmented()
        )
        retained = (
            self.entries.read(partitions_to_rewrite)
            .filter(~F.col(DATA_FILE).isin(indexed_files - current_files))
            .repartition(DATA_FILE)
        )
        entries = self._entries_of(current_files - indexed_files).unionByName(retained)
        sorted_entries = entries.sortWithinPartitions(
            self._partition, DATA_FILE, "position"
        )
        staged_write = self.entries.stage(sorted_entries, rebalance=False)
        self.entries.publish(
            staged_write, str(version), replacing=partitions_to_rewrite
        )

    def candidates(self, ids: DataFrame) -> DataFrame:
        """Return each distinct id with every candidate ``data_file`` and its partition, using only the index."""
        self.refresh()
        cast_ids = ids.select(
            F.col(self._id).try_cast(self._table.schema[self._id].dataType)
        )
        distinct_ids = materialize(cast_ids.dropna().distinct(), "sought-ids")
        id_hash = F.xxhash64(self._id)
        lookup_ids = distinct_ids.withColumns(
            {
                "hash": id_hash,
                "prefix": F.shiftrightunsigned(id_hash, 64 - _SHARED_BITS),
            }
        )
        # A large batch can saturate the Bloom filter, so shuffle a hash of the file path instead of the path itself.
        entries = self.entries.read().withColumn("file_key", F.xxhash64(DATA_FILE))
        positions = entries.selectExpr(
            "file_key",
            "width",
            "position",
            f"position >>> (width - {_SHARED_BITS}) AS prefix",
        )
        matches = (
            _apply_bloom_filter(positions, lookup_ids)
            .join(lookup_ids, "prefix")
            .filter("position = hash >>> (64 - width)")
        )
        with_paths = matches.select(self._id, "file_key").join(
            entries.filter(F.isnull("position")), "file_key"
        )
        candidate_files = materialize(
            with_paths.select(self._id, self._partition, DATA_FILE).distinct(),
            "candidates",
        )
        release(distinct_ids)
        return candidate_files

    def _rows_of(self, candidates: DataFrame) -> DataFrame:
        rows = self._table.read_files(collect_file_paths(candidates))
        return size_aware_join(
            rows, candidates.select(self._id).distinct(), [self._id], "left_semi"
        )

    def rows_with(self, ids: DataFrame) -> DataFrame:
        """Return the stored rows matching ``ids``, each with its ``data_file``. Only candidate files are read."""
        return self._rows_of(self.candidates(ids))

    def holders(self, ids: DataFrame) -> DataFrame:
        """Return each id with every ``data_file`` that actually contains it and its ``stored_rows`` in that file."""
        counts = (
            self.rows_with(ids)
            .groupBy(self._id, DATA_FILE)
            .agg(row_count().alias("stored_rows"))
        )
        return materialize(counts, "holders")

    def locate(self, ids: DataFrame) -> DataFrame:
        """Count the ``stored_rows`` of each id in every candidate partition; 0 indicates a false positive."""
        candidates = self.candidates(ids)
        keys = [self._id, self._partition]
        combined = self._rows_of(candidates).select(
            *keys, F.lit(True).alias("is_stored")
        )
        combined = combined.unionByName(
            candidates.select(*keys), allowMissingColumns=True
        )
        return combined.groupBy(*keys).agg(F.count("is_stored").alias("stored_rows"))

    def replace(self, id_locations: DataFrame, rows: DataFrame, label: str) -> None:
        """Replace the stored rows in ``id_locations`` (from ``holders``) with ``rows``, rewriting only their files."""
        files = collect_file_paths(id_locations)
        existing = self._table.read_files(files).drop(DATA_FILE)
        retained = size_aware_join(
            existing, id_locations.select(self._id), [self._id], "left_anti"
        )
        self._table.commit(retained.unionByName(rows), label, dropping=files)
