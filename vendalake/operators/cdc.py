"""Change-data-capture operators: compact a change log and merge it into a table.

A change row is a row image plus ``op`` (``I`` insert, ``U`` update, ``D``
delete) and its commit time ``change_ts``. Only the latest change per key
reaches a merge: the greatest ``change_ts``, with null below any time.

Ties on the latest time are broken deterministically by comparing the rest of
the row image, so every job that compacts the same log picks the same winner.

Compaction is a grouped ``max`` over a struct of (time, image): Spark
aggregates partially on the map side, so a key with millions of changes is
reduced before the shuffle, and the result does not depend on partitioning or
input order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALID_OPS = ("I", "U", "D")


def latest_per_key(changes: DataFrame, keys: tuple[str, ...] = ("id",),
                   order_by: str = "change_ts") -> DataFrame:
    """One row per key: the change with the greatest ``order_by`` (null lowest).

    Rows tying on ``order_by`` are ranked by the rest of the row image, in frame
    order, so the choice is repeatable. The chosen row is returned whole.
    """
    others = [c for c in changes.columns if c not in keys and c != order_by]
    best = F.max(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_best")
    picked = [F.col(f"_best.{c}").alias(c) for c in [order_by, *others]]
    return changes.groupBy(*keys).agg(best).select(*keys, *picked).select(*changes.columns)


def _prefixed(df: DataFrame, prefix: str, keys: tuple[str, ...]) -> DataFrame:
    return df.select(*[F.col(c) if c in keys else F.col(c).alias(prefix + c) for c in df.columns])


def merge_changes(target: DataFrame, changes: DataFrame, keys: tuple[str, ...] = ("id",),
                  op_col: str = "op", order_by: str = "change_ts", mode: str = "strict",
                  compact: bool = True) -> DataFrame:
    """Apply each key's latest change to a table.

    ``strict`` (delete, update, insert only new keys): ``D`` deletes every target row of a
    present key; ``U`` overwrites every column the change carries on those rows,
    nulls included; ``I`` inserts the change as one row only for an absent key.
    An insert for a present key, an update or delete for an absent key, and any
    other op (compared exactly, null included) change nothing.

    ``upsert``: ``I`` and ``U`` replace the key's rows by one row holding the
    change (or insert it); ``D`` deletes; other ops change nothing.

    Columns the change lacks keep their target value on update and are null on
    insert; change-only columns (such as ``file_name``) are not merged.
    """
    if mode not in ("strict", "upsert"):
        raise ValueError(f"unknown merge mode {mode!r}")
    latest = latest_per_key(changes, keys, order_by) if compact else changes
    shared = [c for c in target.columns if c in latest.columns and c not in keys]
    valid = latest.where(F.col(op_col).isin(*VALID_OPS)).select(*keys, *shared)
    key_cols = list(keys)

    if mode == "upsert":
        kept = target.join(valid.select(*key_cols), key_cols, "left_anti")
        new_rows = valid.where(F.col(op_col).isin("I", "U"))
        return kept.select(*target.columns).unionByName(_as_target_rows(new_rows, target))

    c = _prefixed(valid, "_c_", keys)
    cop = F.col("_c_" + op_col)
    joined = target.join(c, key_cols, "left")
    is_update = cop == F.lit("U")
    updated = joined.where(~cop.eqNullSafe(F.lit("D"))).select(*[
        F.when(is_update, F.col("_c_" + col)).otherwise(F.col(col)).alias(col)
        if col in shared else F.col(col)
        for col in target.columns])
    # Keys of the (small) change set that the target holds: a semi-join that
    # streams the target's key column past the change keys, so the target is
    # never shuffled when the change set is small enough to broadcast.
    present = target.select(*key_cols).join(valid.select(*key_cols), key_cols, "left_semi")
    inserts = valid.where(F.col(op_col) == F.lit("I")).join(present, key_cols, "left_anti")
    return updated.unionByName(_as_target_rows(inserts, target))


def _as_target_rows(rows: DataFrame, target: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name) if f.name in rows.columns
                         else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in target.schema.fields])


def ignored_changes(target: DataFrame, changes: DataFrame, keys: tuple[str, ...] = ("id",),
                    op_col: str = "op", order_by: str = "change_ts") -> DataFrame:
    """Latest changes the strict merge drops, with the reason.

    insert_on_present, update_on_absent, delete_on_absent, or unknown_op for any
    op that is not exactly I, U or D.
    """
    latest = latest_per_key(changes, keys, order_by)
    present = target.select(*keys).distinct().withColumn("_present", F.lit(True))
    j = latest.join(present, list(keys), "left")
    here = F.coalesce(F.col("_present"), F.lit(False))
    op = F.col(op_col)
    reason = (F.when(~op.isin(*VALID_OPS) | op.isNull(), "unknown_op")
              .when((op == "I") & here, "insert_on_present")
              .when((op == "U") & ~here, "update_on_absent")
              .when((op == "D") & ~here, "delete_on_absent"))
    return (j.select(*keys, op_col, order_by, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def latest_ties(changes: DataFrame, image_cols: list[str], keys: tuple[str, ...] = ("id",),
                order_by: str = "change_ts") -> DataFrame:
    """Keys whose latest changes share the commit time but hold different images."""
    c = changes.where(F.col(order_by).isNotNull())
    top = c.groupBy(*keys).agg(F.max(order_by).alias(order_by))
    at_top = c.join(top, [*keys, order_by])
    image = F.struct(*[F.col(x) for x in image_cols])
    out = at_top.groupBy(*keys, order_by).agg(
        F.count_distinct(image).alias("n_images_h"),
        F.count(F.lit(1)).alias("n_rows"))
    return out.where(F.col("n_images_h") >= 2).select(
        *keys, order_by, F.col("n_images_h").cast("bigint").alias("n_images"), "n_rows")


def state_as_of(log: DataFrame, as_of: Column | None, keys: tuple[str, ...] = ("id",),
                op_col: str = "op", order_by: str = "change_ts") -> DataFrame:
    """Rows present at a moment: each key's latest valid change at or before it, unless a delete.

    ``log`` holds snapshot and change rows alike; ``as_of`` of None takes all of it.
    """
    cand = log.where(F.col(op_col).isin(*VALID_OPS) & F.col(order_by).isNotNull())
    if as_of is not None:
        cand = cand.where(F.col(order_by) <= as_of)
    latest = latest_per_key(cand, keys, order_by)
    return latest.where(F.col(op_col) != "D")


def history_scd2(log: DataFrame, image_cols: list[str], keys: tuple[str, ...] = ("id",),
                 op_col: str = "op", order_by: str = "change_ts") -> DataFrame:
    """Type-2 history: one version per kept insert or update, valid until the key's next change."""
    cand = log.where(F.col(op_col).isin(*VALID_OPS) & F.col(order_by).isNotNull())
    one = _one_per_key_time(cand.select(*keys, order_by, op_col, *image_cols), keys, order_by)
    with_next = next_time_per_key(one, keys, order_by, "valid_to")
    versions = with_next.where(F.col(op_col).isin("I", "U"))
    return versions.select(*keys, *image_cols, F.col(order_by).alias("valid_from"), "valid_to",
                           F.col("valid_to").isNull().alias("is_current"))


def next_time_per_key(df: DataFrame, keys: tuple[str, ...], order_by: str, out: str,
                      chunk_seconds: int = 3600) -> DataFrame:
    """Add ``out``: the key's next ``order_by`` time (null for its last row).

    Times must be unique per key. Rows are windowed per (key, time chunk), so a
    key with a huge history is spread over many tasks; the next time across a
    chunk boundary comes from a window over one summary row per (key, chunk).
    """
    key_cols = list(keys)
    e = df.withColumn("_chunk", F.floor(F.unix_seconds(order_by) / F.lit(chunk_seconds)))
    local = Window.partitionBy(*key_cols, "_chunk").orderBy(order_by)
    e = e.withColumn("_next_local", F.lead(order_by).over(local))
    chunks = e.groupBy(*key_cols, "_chunk").agg(F.min(order_by).alias("_first"))
    chunks = chunks.withColumn("_next_chunk", F.lead("_first").over(Window.partitionBy(*key_cols).orderBy("_chunk")))
    j = e.join(chunks.select(*key_cols, "_chunk", "_next_chunk"), [*key_cols, "_chunk"])
    return (j.withColumn(out, F.coalesce(F.col("_next_local"), F.col("_next_chunk")))
            .drop("_chunk", "_next_local", "_next_chunk"))


def _one_per_key_time(df: DataFrame, keys: tuple[str, ...], order_by: str) -> DataFrame:
    """Keep one row per (key, time), choosing the greatest image deterministically."""
    others = [c for c in df.columns if c not in keys and c != order_by]
    best = F.max(F.struct(*[F.col(c) for c in others])).alias("_b")
    return df.groupBy(*keys, order_by).agg(best).select(
        *keys, order_by, *[F.col(f"_b.{c}").alias(c) for c in others])


def replay_batches(target: DataFrame, changes: DataFrame, batch_col: str = "file_name",
                   keys: tuple[str, ...] = ("id",), op_col: str = "op",
                   order_by: str = "change_ts", compact: bool = True) -> DataFrame:
    """The table after applying each batch (ascending ``batch_col``) as its own strict merge.

    Computed in one pass rather than one job per batch. Per key, the strict
    rule is a two-state machine: ``D`` makes a key absent, ``I`` present, and
    ``U`` changes nothing about presence. So the presence before a batch is set
    by the key's last earlier ``I``/``D`` (else by the target); a batch's change
    takes effect when it is a ``U`` on a present key or an ``I`` on an absent
    one; the final row image is the last effective change. A key's rows stay as
    many copies as the target held, unless an effective insert made it one row.

    Each key sees at most one row per batch after compaction, so the per-key
    window is bounded by the number of batches, however hot the key. Without
    ``compact``, the changes hold one row per key and batch already.
    """
    key_cols = list(keys)
    image = [c for c in target.columns if c not in keys and c in changes.columns]
    per_batch = changes.select(*keys, batch_col, order_by, *[c for c in image if c != order_by])
    if compact:
        per_batch = latest_per_key(per_batch, (*keys, batch_col), order_by)
    init = target.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n0"))
    op = F.col(op_col)
    setter = F.when(op == "D", F.lit(False)).when(op == "I", F.lit(True))
    w = Window.partitionBy(*keys).orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    steps = (per_batch.join(init, key_cols, "left")
             .withColumn("_set", setter)
             .withColumn("_prev", F.coalesce(F.last("_set", ignorenulls=True).over(w),
                                              F.col("_n0").isNotNull())))
    effective = ((op == "U") & F.col("_prev")) | ((op == "I") & ~F.col("_prev"))
    agg = steps.groupBy(*keys).agg(
        F.max(F.when(effective, F.struct(F.col(batch_col), *[F.col(c) for c in image]))).alias("_last"),
        F.max(F.when(effective & (op == "I"), F.lit(True))).alias("_inserted"),
        F.max(F.when(F.col("_set").isNotNull(), F.struct(F.col(batch_col), F.col("_set")))).alias("_final"),
        F.max("_n0").alias("_n0"))
    present = F.coalesce(F.col("_final._set"), F.col("_n0").isNotNull())
    effect = agg.select(*keys, "_last", "_inserted", present.alias("_present"))

    # Rows of untouched keys meet no effect; rows that an insert replaced come from the insert alone.
    kept = target.join(effect, key_cols, "left").where(
        F.col("_present").isNull() | (F.col("_present") & F.col("_inserted").isNull()))
    kept = kept.select(*[F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c)
                         if c in image else F.col(c) for c in target.columns])
    inserted = effect.where(F.col("_present") & F.col("_inserted"))
    inserted = inserted.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in image])
    return kept.unionByName(_as_target_rows(inserted, target))


def deduplicate_changes(changes: DataFrame, image_cols: list[str], file_col: str = "file_name") -> DataFrame:
    """One row per distinct change image, with the first file that holds it."""
    return changes.groupBy(*image_cols).agg(F.min(file_col).alias("first_file"))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def snapshot_diff(before: DataFrame, after: DataFrame, image_cols: list[str],
                  keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Insert, update and delete rows that turn state ``before`` into ``after``.

    Per key each state holds a set of distinct images (nulls equal). Keys only
    in ``after`` give ``I`` rows (one per image), keys only in ``before`` one
    ``D`` row with a null image, and keys whose image sets differ ``U`` rows
    with the new images. Set differences are anti-joins on (key, image), so no
    key's images are ever gathered into one value.
    """
    key_cols = list(keys)
    cols = [*keys, *image_cols]
    a = before.select(*cols).distinct()
    b = after.select(*cols).distinct()
    a_only = a.join(b, _null_safe_on(a, b, cols), "left_anti").select(*keys)
    b_only = b.join(a, _null_safe_on(b, a, cols), "left_anti").select(*keys)
    keys_a = a.select(*keys).distinct()
    keys_b = b.select(*keys).distinct()
    differing = a_only.unionByName(b_only).distinct()
    inserted = b.join(keys_a, key_cols, "left_anti").select(F.lit("I").alias("op"), *cols)
    updated = (b.join(keys_a, key_cols, "left_semi").join(differing, key_cols, "left_semi")
               .select(F.lit("U").alias("op"), *cols))
    types = {f.name: f.dataType for f in after.schema.fields}
    deleted = keys_a.join(keys_b, key_cols, "left_anti").select(
        F.lit("D").alias("op"), *keys, *[F.lit(None).cast(types[c]).alias(c) for c in image_cols])
    return inserted.unionByName(updated).unionByName(deleted)
