"""Change tracking across dated snapshots.

Snapshots are compared with their predecessor: for a present date D, P is
the latest present date before it (days with no snapshot are skipped).  The
table of dates has one row per day, so it is small and joined by broadcast;
all per-id work is grouped by (date, id), never by date alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlake.sources.tables import stored


DATE = "snapshot_date"


def content(columns: list[str]) -> Column:
    """A row's content as one struct; struct equality is exact and null-safe."""
    return F.struct(*[F.col(c) for c in columns])


def date_pairs(df: DataFrame, date_col: str = DATE) -> DataFrame:
    """(date, previous_date, next_date) for every present date, null at the ends.

    The table is stored: it has one row per day, and with its size known the
    planner broadcasts it instead of shuffling what it is joined with.
    """
    dates = df.select(date_col).distinct()
    order = Window.orderBy(date_col)
    return stored(dates.select(date_col, F.lag(date_col).over(order).alias("previous_date"),
                               F.lead(date_col).over(order).alias("next_date")), "date-pairs")


def with_next(rows: DataFrame, pairs: DataFrame, date_col: str = DATE) -> DataFrame:
    """Rows of each date P re-dated to D, the date whose predecessor P is."""
    shift = pairs.where(F.col("previous_date").isNotNull()).select(
        F.col(date_col).alias("_next"), F.col("previous_date").alias(date_col))
    moved = rows.join(shift, date_col)
    return moved.drop(date_col).withColumnRenamed("_next", date_col)


def single_content_days(df: DataFrame, columns: list[str], date_col: str = DATE,
                        keep: list[str] | None = None) -> DataFrame:
    """(date, id, c) for ids with exactly one distinct content on a date.

    An id with one row on a date has one content; only ids with several
    rows are deduplicated by content, so whole contents are shuffled for
    those rows alone.  ``c`` holds the columns in ``keep``, by default all.
    """
    from brewlake.operators.aggregates import key_counts_and_repeats

    kept = content(keep or columns).alias("c")
    _, once, many = key_counts_and_repeats(df, [date_col, "id"])
    single = once.select(date_col, "id", kept)
    per_content = many.select(date_col, "id", *columns).distinct()
    per_id = per_content.groupBy(date_col, "id").agg(F.count(F.lit(1)).alias("n"), F.first(kept).alias("c"))
    return single.unionByName(per_id.where(F.col("n") == 1).drop("n"))


def paired_single_contents(df: DataFrame, columns: list[str], keep: list[str], pairs: DataFrame,
                           date_col: str = DATE) -> DataFrame:
    """(date, previous_date, id, now, before) for ids with one content on both days.

    ``pairs`` gives each date's predecessor.  The rows are shuffled once, by
    id, with the columns in ``keep`` only; each then looks at the one before.
    """
    order = Window.partitionBy("id").orderBy(date_col)
    single = single_content_days(df, columns, date_col, keep).withColumns({
        "before": F.lag("c").over(order), "before_date": F.lag(date_col).over(order)})
    return single.where(F.col("before_date").isNotNull()).join(pairs, date_col) \
        .where(F.col("before_date") == F.col("previous_date")) \
        .select(date_col, "previous_date", "id", F.col("c").alias("now"), "before")


def diff_snapshots(df: DataFrame, columns: list[str], date_col: str = DATE) -> DataFrame:
    """Ids added, removed or changed between each date and its predecessor.

    The set of contents an id has on a date becomes a mark: the number of
    different contents and the exclusive-or of two 64-bit hashes of each.
    Only marks are shuffled by id, where each row looks at the id's previous
    and next date: a date skipped means removed there and added again later.
    """
    keyed = df.where(F.col("id").isNotNull())
    # Null columns leave a hash as it is, so the hashes also cover which are null.
    nulls = [F.isnull(c) for c in columns]
    hashes = [F.xxhash64(F.lit(seed), *columns, *nulls).alias(f"h{seed}") for seed in (0, 1)]
    marks = keyed.select(date_col, "id", *hashes).distinct().groupBy(date_col, "id").agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor("h0").alias("h0"), F.bit_xor("h1").alias("h1")).alias("mark"))
    order = Window.partitionBy("id").orderBy(date_col)
    around = marks.withColumns({
        "before": F.lag("mark").over(order), "before_date": F.lag(date_col).over(order),
        "after_date": F.lead(date_col).over(order)}).join(date_pairs(df, date_col), date_col)
    stayed = F.col("before_date").eqNullSafe(F.col("previous_date"))
    here = F.when(F.col("previous_date").isNotNull() & ~stayed, "added") \
        .when(F.col("before_date").isNotNull() & stayed & (F.col("before") != F.col("mark")), "changed")
    gone = F.when(F.col("next_date").isNotNull() & ~F.col("next_date").eqNullSafe(F.col("after_date")), "removed")
    changes = F.array(
        F.struct(F.col(date_col).alias(date_col), "previous_date", "id", here.alias("change")),
        F.struct(F.col("next_date").alias(date_col), F.col(date_col).alias("previous_date"), "id", gone.alias("change")))
    return around.select(F.inline(changes)).where(F.col("change").isNotNull())


def history_versions(df: DataFrame, columns: list[str], date_col: str = DATE) -> DataFrame:
    """Versions of each id: maximal runs of equal content over its dates.

    Only dates with exactly one distinct content count for an id; absence
    on some dates does not split a run.  Gaps and islands over a window per
    id.  Returns id, valid_from, valid_to and the content struct ``c``.
    """
    return versions_of_days(single_content_days(df.where(F.col("id").isNotNull()), columns, date_col), date_col)


def versions_of_days(single: DataFrame, date_col: str = DATE) -> DataFrame:
    """Versions from (date, id, c) rows, one per id and date."""
    order = Window.partitionBy("id").orderBy(date_col)
    prev = F.lag("c").over(order)
    starts = single.withColumn("new", F.when(prev.isNull() | (prev != F.col("c")), 1).otherwise(0))
    numbered = starts.withColumn("version", F.sum("new").over(order))
    return numbered.groupBy("id", "version").agg(
        F.min(date_col).alias("valid_from"), F.max(date_col).alias("valid_to"),
        F.first("c").alias("c"),
    ).drop("version")


def merge_history(history: DataFrame, snapshot: DataFrame, day, columns: list[str]) -> DataFrame:
    """Merge one newer snapshot into stored versions (id, valid_from, valid_to, c).

    An id whose latest version has the same content is extended to ``day``;
    an id with new content opens a version; ids with several contents on
    ``day`` are skipped.  Older versions are unchanged.  Merging the dates
    one by one gives the same versions as :func:`history_versions`.
    """
    return merge_single_contents(history, single_content_days(snapshot.withColumn(DATE, F.lit(day)), columns), day)


def merge_single_contents(history: DataFrame, single: DataFrame, day) -> DataFrame:
    """Merge the (id, c) contents of one newer day into stored versions."""
    latest = Window.partitionBy("id").orderBy(F.col("valid_from").desc())
    ranked = history.withColumn("_rank", F.row_number().over(latest))
    old = ranked.where(F.col("_rank") > 1).drop("_rank")
    head = ranked.where(F.col("_rank") == 1).drop("_rank")
    return old.unionByName(merge_newest_versions(head, single, day).drop("is_newest"))


def merge_newest_versions(newest: DataFrame, single: DataFrame, day) -> DataFrame:
    """Merge a newer day's (id, c) into the newest version of each id.

    Returns the versions with ``is_newest``: false for those that a new version
    has just followed, which no later day changes.
    """
    joined = newest.join(single.select("id", F.col("c").alias("new_c")), "id", "full_outer")
    same = F.coalesce(F.col("c") == F.col("new_c"), F.lit(False))
    follows = F.col("c").isNotNull() & F.col("new_c").isNotNull() & ~same
    kept = F.when(F.col("c").isNotNull(), F.struct(
        "valid_from", F.when(same, F.lit(day)).otherwise(F.col("valid_to")).alias("valid_to"), "c", (~follows).alias("is_newest")))
    opened = F.when(F.col("c").isNull() | follows, F.struct(
        F.lit(day).alias("valid_from"), F.lit(day).alias("valid_to"), F.col("new_c").alias("c"), F.lit(True).alias("is_newest")))
    return joined.select("id", F.explode(F.array_compact(F.array(kept, opened))).alias("v")).select("id", "v.*")


def latest_records(df: DataFrame, columns: list[str], order: list[str],
                   date_col: str = DATE) -> DataFrame:
    """One row per id: first and last date, and its record on the last date.

    Among several records on the last date, the greatest by ``order`` wins
    (null lowest).  ``max`` over a struct led by the date does this in one
    aggregate with a map-side step, and merging partial results in any order
    gives the same answer, so snapshots can be folded in one at a time.
    """
    pick = F.struct(F.col(date_col).alias("_d"), *[F.col(c) for c in order],
                    *[F.col(c).alias(f"_v_{c}") for c in columns])
    agg = df.groupBy("id").agg(F.min(date_col).alias("first_seen"), F.max(pick).alias("_best"))
    return agg.select("id", "first_seen", F.col("_best._d").alias("last_seen"),
                      *[F.col(f"_best._v_{c}").alias(c) for c in columns])
