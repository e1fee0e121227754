"""The checkpointed word count as a stream.

Lines (``seq, value``) arrive in ``seq`` order.  Poison lines (exactly
``pk``) are written to a quarantine sink and never counted; the other lines
are cut into tokens and every token occurrence gets its running count, going
on from the counts kept with the batches' outputs.  The query checkpoints on a
processing-time schedule (every second by default) and is restarted on
failure up to three times, ten seconds apart, each time resuming from the
checkpointed counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import stateless as st
from eventlens.streaming.keyed import RunningTotals
from eventlens.streaming.runs import file_sink, run_until_caught_up, with_restarts

COUNT_SCHEMA = "seq long, pos int, token string, running_count long"
QUARANTINE_SCHEMA = "seq long, value string, reason string"


def resumable_word_count(
    spark: SparkSession,
    lines: DataFrame,
    *,
    sink: str,
    quarantine: str,
    checkpoint: str,
    every: str = "1 second",
    attempts: int = 3,
    delay_s: float = 10.0,
) -> DataFrame:
    """Run the word count over the line stream until caught up; return all emitted counts."""
    tokens = st.comma_tokenize(st.poison_guard(lines)).withColumn("times", F.lit(1))
    counts = RunningTotals(spark, sink, key="token", amount="times", out="running_count", order=("seq", "pos"))
    rejects = st.poison_rejects(lines).select("seq", "value", "reason")

    def run_counts():
        writer = tokens.writeStream.foreachBatch(counts).option("checkpointLocation", f"{checkpoint}/counts")
        return run_until_caught_up(writer, every=every)

    def run_rejects():
        return run_until_caught_up(file_sink(rejects, quarantine, f"{checkpoint}/quarantine"), every=every)

    with_restarts(run_rejects, attempts, delay_s)
    with_restarts(run_counts, attempts, delay_s)
    return counts.rows(COUNT_SCHEMA)
