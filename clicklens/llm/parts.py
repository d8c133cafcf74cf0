"""Store arrays once in partitions of bounded size and serve requests without shuffling the arrays."""

import io
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators.hot_keys import shuffle_partitions
from clicklens.sources.scratch import materialize_bucketed

Arrays = Mapping[str, np.ndarray]

_PARTS_PER_BUCKET = 64
_MAX_BUCKETS = 100_000
_REQUEST_BYTES_PER_BATCH = 2**22


@dataclass(frozen=True)
class StoredParts:
    """A table with one row of serialised ``arrays`` per ``part``. It is bucketed, so only requests are shuffled."""

    rows: DataFrame
    count: int
    buckets: int

    @classmethod
    def of(
        cls, df: DataFrame, num_parts: int, to_arrays: Callable[[pa.Table], Arrays]
    ) -> "StoredParts":
        """Group by the long column ``part`` (about ``num_parts`` values) and store ``to_arrays`` of each group."""

        def serialize_part(table: pa.Table) -> pa.Table:
            buffer = io.BytesIO()
            np.savez(buffer, **to_arrays(table))
            return pa.table({"part": table["part"][:1], "arrays": [buffer.getvalue()]})

        num_buckets = max(
            1,
            min(num_parts, shuffle_partitions(df.sparkSession)),
            math.ceil(num_parts / _PARTS_PER_BUCKET),
        )
        num_buckets = min(num_buckets, _MAX_BUCKETS)
        parts = (
            df.repartition(num_buckets, "part")
            .groupBy("part")
            .applyInArrow(serialize_part, "part long, arrays binary")
        )
        return cls(
            materialize_bucketed(parts, "parts", "part", num_buckets),
            num_parts,
            num_buckets,
        )

    def serve(
        self,
        requests: DataFrame,
        request_bytes: Column,
        handler: Callable[[Arrays, pa.RecordBatch], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Call ``handler`` with each part's arrays and the requests for that ``part``, in batches of bounded size."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for serialized, part_requests in zip(
                    batch["arrays"], batch["requests"], strict=True
                ):
                    arrays = dict(np.load(io.BytesIO(serialized.as_py())))
                    yield from handler(
                        arrays, pa.RecordBatch.from_struct_array(part_requests.values)
                    )

        sized = requests.select(
            "part", F.struct("*").alias("request"), request_bytes.alias("bytes")
        )
        window = (
            Window.partitionBy("part")
            .orderBy("bytes")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_bytes = F.sum("bytes").over(window)
        batched = sized.repartition(self.buckets, "part").withColumn(
            "turn", F.floor(running_bytes / _REQUEST_BYTES_PER_BATCH)
        )
        request_batches = batched.groupBy("part", "turn").agg(
            F.collect_list("request").alias("requests")
        )
        return self.rows.join(request_batches.hint("merge"), "part").mapInArrow(
            process_batches, schema
        )
