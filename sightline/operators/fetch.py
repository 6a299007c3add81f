"""Fetch payloads for a table of request keys.

Two ways to answer the calls:

* ``fetch_from_replies`` looks each key up in a table of recorded service
  replies (a join), for replaying a service or running without network.
* ``fetch_with_client`` calls a Python client per key inside Arrow batches
  (``mapInPandas``), for a live service.  Side effects in tasks are
  at-least-once, so callers must store the result once (write it) before any
  further use and turn speculation off.

Both return ``(keys..., status, body)``; a key with no answer (a timeout) has
a NULL status.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightline.worker import ship_with_tasks

ship_with_tasks(__name__)


def fetch_from_replies(requests: DataFrame, replies: DataFrame, keys: list[str]) -> DataFrame:
    """Answer each request from the recorded replies; one reply per key at most.

    The replies are first cut down to the requested keys (a semi join against
    the small request table), so only those are deduplicated and joined.
    """
    wanted = replies.select(*keys, "status", "latency_ms", "body").join(requests.select(*keys), keys, "left_semi")
    return requests.join(wanted.dropDuplicates(keys), keys, "left")


def fetch_with_client(
    requests: DataFrame,
    client: Callable[[dict], tuple[int | None, str | None]],
    partitions: int,
    keys: list[str],
) -> DataFrame:
    """Call ``client(row_dict) -> (status, body)`` once per request row.

    A call that raises counts as unanswered, so that it neither fails the run nor
    repeats the calls made before it.  ``partitions`` bounds the number of concurrent
    callers (the service's concurrency limit).  ``client`` must be picklable; it runs on executors.
    """
    out_schema = T.StructType(
        requests.schema.fields + [T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType())]
    )

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies = [], []
            for row in pdf.to_dict("records"):
                try:
                    status, body = client(row)
                except Exception:
                    status, body = None, None
                statuses.append(status)
                bodies.append(body)
            yield pdf.assign(status=pd.array(statuses, dtype="Int32"), body=bodies)

    return requests.repartition(partitions, *keys).mapInPandas(call, out_schema)


def replies_to_cache_rows(fetched: DataFrame, keys: list[str], as_of_date) -> DataFrame:
    """Stored form of replies: 200 keeps the body, any other status stores NULL
    (a failure cached for good), and a timeout (NULL status) stores nothing."""
    return fetched.where(F.col("status").isNotNull()).select(
        *keys,
        F.lit(as_of_date).cast("date").alias("date_pulled"),
        F.when(F.col("status") == 200, F.col("body")).alias("data"),
    )
