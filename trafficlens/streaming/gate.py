"""Buffer rows from one stream until a matching key arrives on a signal stream.

Without a watermark, Spark's stream-stream join would keep every row in state indefinitely. This module
buffers only unmatched rows, and only until their signal arrives. Signals are compacted and clustered
by key, so each micro-batch lists a bounded number of directories and reads only its own key range.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trafficlens.functions.columns import create_empty_df
from trafficlens.operators.skew import lookup_join
from trafficlens.sinks.batch_table import BatchTable
from trafficlens.streaming.runner import StreamConfig


class SignalGate:
    """Append each row of ``stream`` to the table at ``path`` once its ``key`` appears in ``signals``.

    A signal may arrive before or after its row; if it is duplicated, only the first is used.
    ``transform`` is applied to the released rows joined to their signals. ``work_dir`` stores the
    received signals and the buffered rows.
    """

    def __init__(
        self,
        stream: DataFrame,
        signals: DataFrame,
        key: str,
        path: str,
        work_dir: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        spark = stream.sparkSession
        self._key, self._finish = key, transform
        self._signals = BatchTable(spark, f"{work_dir}/signals", schema=signals.schema)
        self._held = BatchTable(spark, f"{work_dir}/held", schema=stream.schema)
        empty_joined_df = create_empty_df(
            spark, StructType([*stream.schema, *signals.drop(key).schema])
        )
        self.table = BatchTable(spark, path, schema=transform(empty_joined_df).schema)
        self._stream = stream.select(key, struct("*").alias("row")).unionByName(
            signals.select(key, struct("*").alias("signal")), allowMissingColumns=True
        )

    def start(self, config: StreamConfig) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""

        def process_batch(batch_df: DataFrame, batch_name: str) -> None:
            if not self._held.has(batch_name):
                try:
                    self._pass(batch_df.persist(), batch_name)
                finally:
                    batch_df.unpersist()
            if len(self._held.batches()) >= config.consolidate_after:
                self._held.replace(self.waiting())
            self._signals.compact(config.consolidate_after, cluster_by=[self._key])
            self.table.compact(config.consolidate_after)

        return config.for_each_batch(self._stream, process_batch)

    def read(self) -> DataFrame:
        """Read the rows released so far."""
        return self.table.read()

    def waiting(self) -> DataFrame:
        """Return the buffered rows that have no matching signal yet."""
        buffered_df = self._held.read()
        return lookup_join(
            buffered_df,
            self._signals.read().filter(self._range_of(buffered_df)),
            self._key,
            "left_anti",
        )

    def _range_of(self, df: DataFrame) -> Column:
        """Return a predicate for the key range of ``df``, so files can be skipped using min/max statistics."""
        return col(self._key).between(
            *df.agg(F.min(self._key), F.max(self._key)).first()
        )

    def _pass(self, batch_df: DataFrame, batch_name: str) -> None:
        """Store new signals, write matched rows, then buffer unmatched rows. A replay skips completed steps."""
        key = self._key
        in_range = self._range_of(batch_df)
        incoming_rows = batch_df.filter(col("row").isNotNull()).select("row.*")
        incoming_signals = batch_df.filter(col("signal").isNotNull()).select("signal.*")

        existing_signals = self._signals.rows_of(
            [batch for batch in self._signals.batches() if batch.name != batch_name]
        ).filter(in_range)
        self._signals.append(
            incoming_signals.dropDuplicates([key]).join(
                existing_signals, key, "left_anti"
            ),
            batch_name,
        )
        new_signals = self._signals.rows_of(self._signals.batches()[-1:])
        signals = existing_signals.unionByName(new_signals)

        buffered_matches = lookup_join(
            self._held.read().filter(in_range), new_signals, key
        )
        self.table.append(
            self._finish(
                lookup_join(incoming_rows, signals, key).unionByName(buffered_matches)
            ),
            batch_name,
        )
        self._held.append(
            lookup_join(incoming_rows, signals, key, "left_anti"), batch_name
        )
