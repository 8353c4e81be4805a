"""Map-side deduplication to prevent skew from heavily duplicated rows."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    On a stream, `dropDuplicates` shuffles every duplicate to the task that holds its state, without the
    map-side aggregation it performs in a batch query. This function adds that step.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(drop_duplicates, stream.schema)
