"""Shuffle large volumes of 64-bit pairs as one binary payload per batch and destination.

This avoids the overhead of a Spark row per pair. Payloads are byte-transposed (the first byte of every value, then
the second, and so on) so that shuffle compression can remove the low-entropy bytes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quotelake.llm.batches import map_groups, find_run_offsets

PACKED_PAIRS_SCHEMA = "bucket long, parcel binary"

# Maximum fan-out per batch. Any higher and each payload would hold only a row or two.
MOST_DESTINATIONS = 2**15


@dataclass(frozen=True)
class Route:
    """Partitions pairs of numbers into buckets by their unsigned ``key`` modulo ``bucket_count``.

    Large bucket counts use a multi-stage shuffle: payloads first go to an intermediate bucket in the target range,
    where they are merged and repartitioned within that range.
    """

    bucket_count: int
    key: Callable[[np.ndarray, np.ndarray], np.ndarray]
    # Number of consecutive buckets per destination at each shuffle stage.
    widths: tuple[int, ...]

    @classmethod
    def to(
        cls, bucket_count: int, key: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> "Route":
        widths = (1,)
        while widths[0] * MOST_DESTINATIONS < bucket_count:
            widths = (widths[0] * MOST_DESTINATIONS, *widths)
        return cls(bucket_count, key, widths)

    def pack(self, first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
        """Pack pairs into payloads for the first shuffle stage. Must be called inside a Spark task."""
        width = self.widths[0]
        destinations = self.key(first, second) % self.bucket_count // width
        destinations = destinations.astype(
            np.min_scalar_type(self.bucket_count // width)
        )
        order = np.argsort(destinations, kind="stable")
        rows = np.stack(
            [column.view(np.int64)[order] for column in (first, second)], axis=1
        ).view(np.uint8)
        bounds = find_run_offsets(destinations[order])
        payloads = pa.array(
            [rows[start:end].T.tobytes() for start, end in pairwise(bounds.tolist())],
            pa.binary(),
        )
        buckets = (
            destinations[order[bounds[:-1]]].astype(np.int64) * width
            + TaskContext.get().partitionId() % width
        )
        return pa.record_batch({"bucket": buckets, "parcel": payloads})

    def deliver(self, payloads: DataFrame) -> DataFrame:
        """Run every shuffle stage except the last, leaving each payload keyed by its final bucket."""
        if len(self.widths) == 1:
            return payloads
        next_route = Route(self.bucket_count, self.key, self.widths[1:])

        def repack(bucket: pa.Table) -> pa.Table:
            return pa.table(next_route.pack(*unpack_pairs(bucket)))

        return next_route.deliver(
            map_groups(payloads, "bucket", repack, PACKED_PAIRS_SCHEMA)
        )


def unpack_pairs(payloads: pa.Table) -> list[np.ndarray]:
    """Decode the packed pairs into two signed 64-bit arrays."""
    byte_planes = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(2, 8, -1)
        for payload in payloads["parcel"]
    ]
    combined = np.concatenate([np.empty((2, 8, 0), np.uint8), *byte_planes], axis=2)
    return [np.stack(column, axis=1).view(np.int64).ravel() for column in combined]
