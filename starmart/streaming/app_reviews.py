"""Streams over reviews left in the app: changed opinions, and alarms when ratings drop."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starmart.functions import parse_timestamp
from starmart.plans import ods
from starmart.session import prepare

APP_REVIEW = ("review_id string, user_id string, business_id string, stars double, date string, "
              "delivered_at string")

OPINION_DAYS = 365

# An alarm compares the stars of so many latest ratings with as many before them.
RECENT = 10
DROP = 10.0
# Groups that businesses are dealt to by their ids.
GROUPS = 1024


def _start(found: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = found.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer).start(path)


# ---------------------------------------------------------------- changed opinions


def opinion_changes(reviews: DataFrame, app_reviews: DataFrame, days: int = OPINION_DAYS,
                    lateness: str | None = None) -> DataFrame:
    """Pairs of a written review and an app review of one user and business, at most ``days`` apart.

    Takes raw feeds, both streams or both tables.  Repeated rows count once;
    each version of an edited review counts.  Without ``lateness`` every row can
    still find a partner, however late it comes, so the state keeps a short row
    for each review.  With it, reviews are forgotten once no partner can come
    that is at most so late.
    """
    written = ods.ods_review(reviews)
    written = written.select(
        F.col("id").alias("review_id"), "user_id", "business_id", F.col("date").alias("review_date"),
        F.col("stars").alias("review_stars"), F.sha2(F.to_json(F.struct(*written.columns)), 256).alias("_row"),
        F.col("date").cast("timestamp").alias("_written"))
    app = app_reviews.select(
        F.col("review_id").alias("app_review_id"), "user_id", "business_id", parse_timestamp("date").alias("app_date"),
        F.col("stars").alias("app_stars")).where(F.col("app_date").isNotNull())
    app = app.withColumn("_left", F.col("app_date").cast("timestamp"))
    if lateness:
        written, app = written.withWatermark("_written", lateness), app.withWatermark("_left", lateness)
    w = written.dropDuplicates(["_row", "_written"]).alias("w")
    a = app.dropDuplicates(["app_review_id", "_left"]).alias("a")
    together = ((F.col("w.user_id") == F.col("a.user_id")) & (F.col("w.business_id") == F.col("a.business_id"))
                & (F.abs(F.expr("timestampdiff(SECOND, review_date, app_date)")) <= days * 24 * 3600))
    if lateness:
        # Times of the session's zone, which tell Spark what to forget, may be hours off; a day covers that.
        apart = F.expr(f"INTERVAL {days + 1} DAYS")
        together &= F.col("_left").between(F.col("_written") - apart, F.col("_written") + apart)
    return w.join(a, together).select("app_review_id", "review_id", "w.user_id", "w.business_id", "app_date",
                                      "review_date", "app_stars", "review_stars")


def start_opinion_changes(reviews: DataFrame, app_reviews: DataFrame, path: str, checkpoint: str,
                          available_now: bool = False, lateness: str | None = None) -> StreamingQuery:
    """Append the pairs to the table at ``path`` as either stream completes them."""
    prepare(reviews.sparkSession)
    return _start(opinion_changes(reviews, app_reviews, lateness=lateness), path, checkpoint, available_now)


# ---------------------------------------------------------------- rating alarms


def _low(stars: list[float]) -> bool:
    return len(stars) == 2 * RECENT and sum(stars[:RECENT]) - sum(stars[RECENT:]) >= DROP


def _alarms(key: tuple[Any, ...], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in the ratings of a group of businesses; judge those of deliveries that the watermark has passed.

    The state holds each business's latest stars, and the ratings whose delivery may go on.
    """
    stars: dict[str, list[float]] = {}
    ratings: dict[str, set[tuple]] = {}
    for business, latest, open_ratings in state.get[0] if state.exists else []:
        stars[business], ratings[business] = list(latest), {tuple(r) for r in open_ratings}
    if not state.hasTimedOut:
        for batch in batches:
            good = batch[batch["valid"]]
            for business, *rating in zip(good["business_id"], good["delivered"].tolist(), good["date"],
                                         good["review_id"], good["stars"].tolist(), good["delivered_at"]):
                ratings.setdefault(business, set()).add(tuple(rating))
    passed = state.getCurrentWatermarkMs()
    found = []
    for business, rated in ratings.items():
        latest = stars.get(business, [])
        for rating in sorted(r for r in rated if r[0] < passed):
            was_low = _low(latest)
            latest = [*latest, rating[3]][-2 * RECENT:]
            if _low(latest) and not was_low:
                found.append((business, rating[2], rating[4], sum(latest[RECENT:]) / RECENT, sum(latest[:RECENT]) / RECENT))
        stars[business], ratings[business] = latest, {r for r in rated if r[0] >= passed}
    if ratings:
        state.update(([(business, stars[business], sorted(rated)) for business, rated in ratings.items()],))
        first = min((r[0] for rated in ratings.values() for r in rated), default=None)
        if first is not None:
            state.setTimeoutTimestamp(max(first, passed + 1))
    if found:
        yield pd.DataFrame(found, columns=["business_id", "review_id", "delivered_at", "recent_avg", "earlier_avg"])


def rating_alarms(app_reviews: DataFrame) -> DataFrame:
    """An alarm for each rating at which a business's latest ratings turn much worse than those before.

    Ratings count in the order of their delivery, then date and id.  A delivery
    is judged once a row of a later one has arrived, so micro-batches may cut
    it anywhere; a row with nothing but a later ``delivered_at`` closes the last one.
    Deliveries must arrive in order.  Businesses share the state of their group,
    since a call for each of them would take far longer than the ratings do.
    """
    rated = app_reviews.withColumn("_time", F.to_timestamp("delivered_at")).withWatermark("_time", "1 second")
    valid: Column = F.col("stars").between(1, 5) & ~F.isnan("stars") & parse_timestamp("date").isNotNull()
    # Rows that do not count still move the watermark, so they are told apart only in the groups.
    rows = rated.select(F.coalesce("business_id", F.lit("")).alias("business_id"), "review_id", "date", "stars",
                        "delivered_at", F.unix_millis("_time").alias("delivered"),
                        F.coalesce(valid & F.col("business_id").isNotNull(), F.lit(False)).alias("valid"), "_time")
    grouped = rows.withColumn("group", F.pmod(F.xxhash64("business_id"), F.lit(GROUPS)))
    return grouped.groupBy("group").applyInPandasWithState(
        _alarms, "business_id string, review_id string, delivered_at string, recent_avg double, earlier_avg double",
        "businesses array<struct<business_id:string,stars:array<double>,ratings:array<struct<delivered:long,date:string,"
        "review_id:string,stars:double,delivered_at:string>>>>", "append", GroupStateTimeout.EventTimeTimeout)


def start_rating_alarms(app_reviews: DataFrame, path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Append each alarm once to the table at ``path``."""
    prepare(app_reviews.sparkSession)
    return _start(rating_alarms(app_reviews), path, checkpoint, available_now)
