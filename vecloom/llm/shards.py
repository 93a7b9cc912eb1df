"""Shards of equal row counts that keep linked documents together.

Documents are linked when they belong to one group, such as equal texts. Balanced
label propagation deals them out: every linked document starts in a shard chosen by
its id, and in each round groups count their members per shard and the members
elsewhere ask to move to the shard that holds most of their group. A shard grants
as many moves as it has room, so a group larger than a shard fills several. At the
end documents without links fill every shard to its exact size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def ranked(df: DataFrame, part: str, *order: str, bucket_rows: int = 20_000, rows: int | None = None) -> DataFrame:
    """``df`` with ``rank``, a gapless position from 0 within each value of ``part``.

    Rows go in the order of the hash of each ``order`` column in turn, then by those
    columns. Hash ranges are counted first, so no task sorts more than about one range.
    """
    buckets = max(1, (df.count() if rows is None else rows) // bucket_rows)
    # A range of the first column's hash splits again by the second, for groups of any size.
    bucket = F.concat_ws(".", *(F.lpad(F.pmod(F.xxhash64(c), F.lit(buckets)).cast("string"), 12, "0") for c in order[:2]))
    if len(order) == 1 or buckets == 1:
        bucket = F.lpad(F.pmod(F.xxhash64(order[0]), F.lit(buckets)).cast("string"), 12, "0")
    split = df.withColumn("_bucket", bucket)
    counts = split.groupBy(part, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(part).alias("_part"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(part, "_bucket").orderBy(*order)
    joined = split.join(starts, split[part].eqNullSafe(starts["_part"]) & (split["_bucket"] == starts["_b"]))
    return joined.withColumn("rank", F.col("_before") + F.row_number().over(inside) - 1).drop("_part", "_b", "_bucket", "_n", "_before")


def assign(rows: DataFrame, shards: int = 8, rounds: int = 4) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1); sizes differ by one row at most.

    Needs the columns ``doc_id`` and ``link`` (a group's key) with unique, compact
    rows. A null link, or one that no other row has, ties a row to nothing.
    State between rounds is checkpointed below ``spark.checkpoint.dir``.
    """
    total = rows.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    sizes = rows.where("link IS NOT NULL").groupBy("link").count().where("count > 1").select("link")
    linked = rows.join(sizes, "link", "left_semi").select("doc_id", "_row", "link")
    linked = linked.withColumn("shard", F.pmod(F.xxhash64("_row"), F.lit(shards)).cast("int")).checkpoint()
    held = dict(linked.groupBy("shard").count().collect())
    for turn in range(rounds):
        free = {s: room[s] - held.get(s, 0) for s in range(shards)}
        is_open = F.col("shard").isin([s for s in free if free[s] > 0])
        # The fullest shard of a group with room; equal ones by the group's hash.
        votes = linked.groupBy("link", "shard").count().where(is_open | F.lit(turn == 0))
        goal = votes.groupBy("link").agg(F.max_by("shard", F.struct("count", F.xxhash64("link", "shard"))).alias("goal"))
        asked = linked.join(goal, "link", "left").withColumn("goal", F.coalesce("goal", "shard"))
        movers = ranked(asked.where("goal != shard").withColumn("_goal", F.col("goal")), "_goal", "link", "_row", rows=sum(held.values()))
        granted = _cases({s: max(0, n) for s, n in free.items()}, "goal")
        moved = movers.where(F.col("rank") < granted).select("_row", F.col("goal").alias("new"))
        before = linked
        linked = before.join(moved, "_row", "left").select("doc_id", "_row", "link", F.coalesce("new", "shard").alias("shard")).checkpoint()
        now = dict(linked.groupBy("shard").count().collect())
        if now == held and turn:
            break
        held = now
    # Shards that the first, random deal overfilled hand their surplus to the others.
    over = ranked(linked, "shard", "link", "_row", rows=sum(held.values())).withColumn("over", F.col("rank") >= _cases(dict(enumerate(room)), "shard"))
    stay = over.where("NOT over").select("_row", "shard")
    rest = rows.select("_row").join(stay.select("_row"), "_row", "left_anti").withColumn("_all", F.lit(0))
    places = ranked(rest, "_all", "_row", rows=total)
    bounds, at = [], 0
    for s in range(shards):
        at += room[s] - min(held.get(s, 0), room[s])
        bounds.append(at)
    shard = F.lit(shards - 1)
    for s in reversed(range(shards - 1)):
        shard = F.when(F.col("rank") < bounds[s], s).otherwise(shard)
    return rows.join(stay.unionByName(places.select("_row", shard.alias("shard"))), "_row")


def _cases(values: dict[int, int], column: str) -> Column:
    return F.create_map(*(F.lit(x) for item in values.items() for x in item))[F.col(column)]
