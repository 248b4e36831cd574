"""Reconciliation kept current while migrated rows arrive as a stream.

The checks read the target only through row counts per (key, value) of the
checked columns (:class:`~sluice.plans.reconciliation.TargetCounts`).  Each
micro-batch of migrated rows stores its own counts; the findings merge the
partial counts (they add) and join them with the fixed source table, so no
batch re-reads the target rows that came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans import reconciliation as R
from sluice.streaming.common import read_batch_outputs, read_file_stream, run_to_end, write_batch_output

CHECKED = (R.AMOUNT, R.CATEGORY, R.SIGNED, R.FLAG)


def _counts_root(state_root: str, column: str) -> str:
    return f"{state_root}/counts_{column}"


def merged_counts(spark: SparkSession, state_root: str, types: dict[str, str], key: str = R.KEY) -> R.TargetCounts:
    by_column = {}
    for c in CHECKED:
        parts = read_batch_outputs(spark, _counts_root(state_root, c), f"{key} bigint, v {types[c]}, cb bigint")
        by_column[c] = parts.groupBy(key, "v").agg(F.sum("cb").alias("cb"))
    return R.TargetCounts(by_column, key)


def run_recon_stream(spark: SparkSession, source: DataFrame, target_folder: str, target_schema: str,
                     checkpoint: str, state_root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Fold each batch of migrated rows into the stored counts; return the
    findings over everything received so far."""
    types = dict(spark.createDataFrame([], target_schema).dtypes)

    def process(batch: DataFrame, batch_id: int) -> None:
        for c in CHECKED:
            write_batch_output(R.value_counts(batch, c, R.KEY, "cb"), _counts_root(state_root, c), batch_id)

    stream = read_file_stream(spark, target_folder, target_schema, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(process), checkpoint)
    return R.findings(source, merged_counts(spark, state_root, types))
