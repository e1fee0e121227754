"""Starting, finishing and restarting streaming queries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

log = logging.getLogger(__name__)


def run_until_caught_up(writer: DataStreamWriter, *, every: str | None = None) -> StreamingQuery:
    """Run a query until it has processed all input available now, then stop it.

    Without ``every`` the query uses ``availableNow`` and ends by itself.  With
    ``every`` (for example ``"1 second"``) it runs micro-batches on that
    processing-time schedule, checkpointing after each, and is stopped once
    all available input has been committed.
    """
    if every is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        q = writer.trigger(processingTime=every).start()
        q.processAllAvailable()
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q


def with_restarts(run: Callable[[], StreamingQuery], attempts: int = 3, delay_s: float = 10.0) -> StreamingQuery:
    """Run ``run`` again on failure, up to ``attempts`` restarts ``delay_s`` apart.

    ``run`` must start the query on the same checkpoint folder each time, so a
    restart resumes from the last committed batch.
    """
    failures = 0
    while True:
        try:
            return run()
        except Exception:
            failures += 1
            if failures > attempts:
                raise
            log.warning("streaming query failed; restart %d of %d in %.0f s", failures, attempts, delay_s)
            time.sleep(delay_s)


def file_sink(df: DataFrame, path: str, checkpoint: str, mode: str = "append") -> DataStreamWriter:
    """A Parquet file sink; its metadata log makes the output exactly-once."""
    return df.writeStream.format("parquet").outputMode(mode).option("path", path).option("checkpointLocation", checkpoint)
