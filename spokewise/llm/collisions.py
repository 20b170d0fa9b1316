"""Filter out the many band hashes that occur only once, without sorting or grouping their rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokewise.llm.arrays import from_binary, run_starts, to_binary
from spokewise.operators.sizing import estimated_bytes
from spokewise.storage.scratch import materialize

# Stored input bytes per bucket, equivalent to about 600,000 bands.
_BUCKET_BYTES = 1 << 23


def find_colliding_bands(
    df: DataFrame, columns: Sequence[str], extract_bands: Callable[..., np.ndarray]
) -> DataFrame:
    """Return each ``band`` that occurs more than once.

    ``extract_bands`` returns the bands for a batch's ``columns``. Most bands are unique, so they
    are bucketed by range and shuffled as packed arrays. Each batch emits a band at most twice.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(parallelism, estimated_bytes(df) // _BUCKET_BYTES)

    def pack_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = np.sort(extract_bands(*batch.columns))
            bands = np.append(bands[:2], bands[2:][bands[2:] != bands[:-2]])
            bucket_ids = (bands >> 33) * n_buckets >> 31
            bucket_starts = run_starts(bucket_ids)
            packed = to_binary(bands, np.append(bucket_starts, len(bands)))
            yield pa.record_batch(
                {"bucket": bucket_ids[bucket_starts], "bands": packed}
            )

    def find_duplicates(packed: pa.Table) -> pa.Table:
        bands = np.sort(from_binary(packed["bands"], np.int64)[0])
        duplicates = bands[1:][bands[1:] == bands[:-1]]
        return pa.table({"band": duplicates[run_starts(duplicates)]})

    bucketed_df = df.select(*columns).mapInArrow(
        pack_bands, "bucket long, bands binary"
    )
    return bucketed_df.groupBy("bucket").applyInArrow(find_duplicates, "band long")


def hash_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` to a narrow lookup table that is unique on ``key``.

    ``df`` is the streamed side of a shuffle hash join, so a hot key needs no extra memory.
    ``lookup_df`` is materialized first so adaptive query execution can split skewed partitions.
    """
    return df.join(materialize(lookup_df).hint("shuffle_hash"), key)
