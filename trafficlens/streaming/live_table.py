"""A table that is incrementally updated from a streaming aggregation."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trafficlens.functions.columns import create_empty_df
from trafficlens.sinks.batch_table import BatchTable
from trafficlens.streaming.runner import StreamConfig


class LiveTable:
    """Upsert the results of the streaming aggregation ``aggregated_df`` into the table at ``path``.

    Each micro-batch writes only updated rows. ``transform`` is applied first, e.g. to join static tables.
    """

    def __init__(
        self,
        aggregated_df: DataFrame,
        key: Sequence[str],
        path: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        spark = aggregated_df.sparkSession
        self._totals = aggregated_df
        self._finish = transform
        self.table = BatchTable(
            spark,
            path,
            key,
            transform(create_empty_df(spark, aggregated_df.schema)).schema,
        )

    def start(self, config: StreamConfig) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""

        def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
            # Spark commits state only if the entire micro-batch is consumed. A replayed upsert reads
            # nothing, so force a full read with a noop write.
            try:
                batch_df.persist().write.format("noop").mode("append").save()
                self.table.upsert(self._finish(batch_df), batch_name)
            finally:
                batch_df.unpersist()
            if len(self.table.batches()) >= config.consolidate_after:
                self.table.consolidate()

        return config.for_each_batch(self._totals, upsert_batch, "update")

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self.table.read()
