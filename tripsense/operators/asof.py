"""As-of join: for each left row, the latest right row of the same key at or before its time.

Spark has no as-of join operator, and a window over each key's whole history
would put a busy key (one place can hold a tenth of all trips) into a single
task. The join is therefore split by time buckets (an hour by default):

1. Left and right rows are unioned into one event table partitioned by
   (key, bucket) and ordered by time, right rows first on equal times; a
   running ``last(right, ignorenulls)`` gives each left row the latest right
   row of its own bucket at or before it.
2. For left rows with no right row earlier in their bucket, the answer is the
   best right row of any earlier bucket. Per (key, bucket) the best right row
   is one partial aggregate; a running minimum over the buckets of a key
   (their number is bounded by the calendar span, not the data) carries it
   forward, and an equi-join on (key, bucket) attaches it to left rows.

No pairs of rows are ever formed, and every partition holds one key's rows of
one bucket only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsense.functions.zoneless import epoch_micros

def _neg_micros(ts):
    return -epoch_micros(ts)


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_time: str,
    right_key: str,
    right_time: str,
    right_tiebreak: str,
    right_values: list[str],
    bucket: str = "hour",
    prefix: str = "r_",
    keep_unusable: bool = True,
) -> DataFrame:
    """Left rows with the latest right row at or before ``left_time`` with equal key.

    Ties on the right time are broken by the smallest ``right_tiebreak``. Right
    columns come back prefixed with ``prefix`` (NULL when no right row
    qualifies). Left rows with a NULL key or time get NULLs, or are left out
    without another scan when ``keep_unusable`` is off; right rows with a NULL
    key or time never match. Each left row travels through the event
    table as a struct, so it is never joined back to itself.
    """
    right_cols = [right_time, right_tiebreak, *[c for c in right_values if c not in (right_time, right_tiebreak)]]
    left_cols = left.columns
    # The ordering struct: earlier time first; on equal times the smallest tie-break wins.
    rstruct = F.struct(
        _neg_micros(F.col(right_time)).alias("neg_time"), *[F.col(c).alias(c) for c in right_cols]
    )
    lstruct = F.struct(*[F.col(c).alias(c) for c in left_cols])
    rights = right.where(F.col(right_key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(right_key).alias("_key"),
        F.col(right_time).alias("_time"),
        F.lit(0).alias("_kind"),
        F.col(right_tiebreak).alias("_tie"),
        rstruct.alias("_r"),
        F.lit(None).cast(left.select(lstruct.alias("s")).schema["s"].dataType).alias("_left"),
    )
    usable = F.col(left_key).isNotNull() & F.col(left_time).isNotNull()
    lefts = left.where(usable).select(
        F.col(left_key).alias("_key"),
        F.col(left_time).alias("_time"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(right.schema[right_tiebreak].dataType).alias("_tie"),
        F.lit(None).cast(rights.schema["_r"].dataType).alias("_r"),
        lstruct.alias("_left"),
    )
    events = rights.unionByName(lefts).withColumn("_bucket", F.date_trunc(bucket, "_time"))
    within = Window.partitionBy("_key", "_bucket").orderBy(
        F.col("_time"), F.col("_kind"), F.col("_tie").desc()
    ).rowsBetween(Window.unboundedPreceding, 0)
    in_bucket = (
        events.withColumn("_in", F.last("_r", ignorenulls=True).over(within))
        .where(F.col("_kind") == 1)
        .select("_key", "_bucket", "_left", "_in")
    )
    buckets = events.groupBy("_key", "_bucket").agg(F.min("_r").alias("_best"))
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.withColumn("_prev", F.min("_best").over(before)).select("_key", "_bucket", "_prev")
    matched = in_bucket.join(carried, ["_key", "_bucket"], "left").select(
        "_left", F.coalesce("_in", "_prev").alias("_m")
    )
    found = matched.select(
        *[F.col(f"_left.{c}").alias(c) for c in left_cols],
        *[F.col(f"_m.{c}").alias(f"{prefix}{c}") for c in right_cols],
    )
    if not keep_unusable:
        return found
    unmatched = left.where(~usable | usable.isNull()).select(
        *[F.col(c) for c in left_cols],
        *[F.lit(None).cast(right.schema[c].dataType).alias(f"{prefix}{c}") for c in right_cols],
    )
    return found.unionByName(unmatched)
