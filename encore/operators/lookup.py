"""Resolving keys through outside lookups.

``lookup_batches`` asks a function of the caller inside Spark tasks. ``recorded_lookup`` answers from
a table of recorded replies with one join. Both give one row per key: found with a payload, missing,
or failed. Failed keys stay pending for a later run.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKUP_SCHEMA = "key string, payload string, status string, attempts int, error string"
FOUND, MISSING, FAILED = "found", "missing", "failed"
# A reply that settles a request; any other status is a failure worth another attempt.
OK, NOT_FOUND = 200, 404


def _resolve(fetch, batch_size: int, attempts: int, backoff_seconds: float, retry_on: tuple):
    import pandas as pd

    def run(frames):
        for pdf in frames:
            keys = [k for k in pdf["key"].tolist() if k is not None]
            out = []
            for start in range(0, len(keys), batch_size):
                chunk = keys[start:start + batch_size]
                reply, used, error = None, 0, None
                for used in range(1, attempts + 1):
                    try:
                        reply = fetch(chunk) or {}
                        break
                    except retry_on as failure:
                        error = f"{type(failure).__name__}: {failure}"
                        if backoff_seconds:
                            time.sleep(backoff_seconds * used)
                for k in chunk:
                    if reply is None:
                        out.append((k, None, FAILED, used, error))
                    else:
                        payload = reply.get(k)
                        out.append((k, payload, FOUND if payload is not None else MISSING, used, None))
            yield pd.DataFrame(out, columns=["key", "payload", "status", "attempts", "error"]).astype(
                {"attempts": "int32"})

    return run


def lookup_batches(pending: DataFrame, key: str, fetch: Callable[[list], dict], batch_size: int = 40,
                   attempts: int = 4, partitions: int | None = None, backoff_seconds: float = 0.0,
                   retry_on: Iterable[type[Exception]] = (OSError,)) -> DataFrame:
    """One row of ``LOOKUP_SCHEMA`` per distinct pending key, asked for in batches.

    ``fetch(keys) -> {key: payload}`` answers with JSON text; a key that is absent from the reply, or
    maps to None, was not found. An exception of ``retry_on`` (by default all errors of connections
    and time limits) fails the whole batch, which is tried up to ``attempts`` times; ``error`` keeps
    its last text. Any other exception is a fault in ``fetch`` and ends the job. ``fetch`` must be
    safe to call again for the same keys, because Spark may rerun a task; write the result once so
    that later steps never ask again.

    Keys are spread by hash over ``partitions`` tasks (default: the session's shuffle partitions), so
    that all of them work at once on keys of their own.
    """
    keys = pending.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
    spread = keys.repartition(partitions, "key") if partitions else keys.repartition("key")
    return spread.mapInPandas(_resolve(fetch, batch_size, attempts, backoff_seconds, tuple(retry_on)),
                              LOOKUP_SCHEMA)


def recorded_lookup(pending: DataFrame, key: str, replies: DataFrame, service: str,
                    attempts: int) -> DataFrame:
    """One row of ``LOOKUP_SCHEMA`` per distinct pending key, answered from recorded replies.

    ``replies`` holds ``service, lookup_key, attempt, status, body``. A key is asked for as attempt 1,
    2 and so on up to ``attempts``, until a reply settles it. An attempt without a recorded reply
    means that nothing was found. A key is failed if each attempt has a reply and none settles it.
    """
    keys = pending.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
    settled = F.col("status").isin(OK, NOT_FOUND)
    asked = (replies.where((F.col("service") == service) & F.col("attempt").between(1, attempts))
             .groupBy(F.col("lookup_key").alias("key")).agg(
                 F.min(F.when(settled, F.struct("attempt", "status", "body"))).alias("answer"),
                 F.collect_set("attempt").alias("seen"), F.max_by("body", "attempt").alias("last")))
    # At most `attempts` numbers, so the set stays small.
    gap = F.array_min(F.array_except(F.sequence(F.lit(1), F.lit(attempts)), "seen"))
    joined = keys.join(asked.withColumn("gap", gap), "key", "left")
    answered = F.col("answer").isNotNull() & (
        F.col("gap").isNull() | (F.col("answer.attempt") < F.col("gap")))
    failed = F.col("seen").isNotNull() & F.col("gap").isNull() & F.col("answer").isNull()
    found = answered & (F.col("answer.status") == OK)
    return joined.select(
        "key", F.when(found, F.col("answer.body")).alias("payload"),
        F.when(found, FOUND).when(failed, FAILED).otherwise(MISSING).alias("status"),
        F.when(answered, F.col("answer.attempt")).when(failed, attempts)
        .otherwise(F.coalesce("gap", F.lit(1))).cast("int").alias("attempts"),
        F.when(failed, F.col("last")).alias("error"))
