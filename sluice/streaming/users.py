"""User-API responses as a stream, upserted into the users table by id.

The stored state keeps, beside the 19 user columns, the ordering of the row's
source occurrence (``fetched_at``, ``response_id``, position).  Each
micro-batch is merged by keeping, per id, the greater of the stored row and
the batch's latest occurrence, so the table does not depend on how responses
are split into batches or in which order the batches come, and re-applying a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.latest import latest_per_key
from sluice.plans.users import ATTRIBUTE_COLUMNS, USER_COLUMNS, triage, user_occurrences
from sluice.sinks import tables as T
from sluice.streaming.common import read_file_stream, run_to_end, write_batch_output

PAGES_SCHEMA = "response_id bigint, request_url string, fetched_at timestamp, http_status int, body string"
ORDER = ("fetched_at", "response_id", "position")


def merge_occurrences(state: DataFrame | None, occurrences: DataFrame) -> DataFrame:
    """Latest occurrence per id over the stored state and new occurrences."""
    fresh = occurrences.where(F.col("id").isNotNull()).select(*ORDER, *USER_COLUMNS)
    both = fresh if state is None else state.select(*ORDER, *USER_COLUMNS).unionByName(fresh)
    return latest_per_key(both, ["id"], list(ORDER), [*ORDER, *ATTRIBUTE_COLUMNS]).select(*ORDER, *USER_COLUMNS)


def run_user_pages_stream(spark: SparkSession, inbox: str, checkpoint: str, state_root: str,
                          quarantine_root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Upsert each micro-batch of responses; return the current users table."""
    def process(batch: DataFrame, batch_id: int) -> None:
        tri = triage(batch)
        write_batch_output(tri.where(~F.col("accepted")).select("response_id", "fetched_at", "http_status",
                                                                  "reason"), quarantine_root, batch_id)
        state = T.read_current(spark, state_root) if T.table_exists(spark, state_root) else None
        T.replace_table(merge_occurrences(state, user_occurrences(batch)), state_root)

    stream = read_file_stream(spark, inbox, PAGES_SCHEMA, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(process), checkpoint)
    return T.read_current(spark, state_root).select(*USER_COLUMNS)
