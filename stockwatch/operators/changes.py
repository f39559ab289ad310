"""The ordered change feed: before and after images of batches under a feed of stock updates.

An update targets one batch by `inventory_id`, or, when that is NULL, every batch of its
`product_id` whose batch number matches ignoring case and surrounding blanks. Rows repeating a
`seq` are one update delivered twice. Per batch, updates apply in `seq` order: each non-NULL
`set_` field replaces its value, then `quantity_delta` is added to the quantity.

Replaying is a prefix scan per batch. A plain window per batch would put a hot batch (one batch
can receive a large share of all updates) on one task, so the scan runs in two levels:

1. the feed is cut into fixed `seq` ranges ("chunks"); a window per (batch, chunk) computes each
   row's state relative to the chunk start, keeping the chunk's last row as its summary;
2. a window per batch over the chunk summaries (one row per chunk, far fewer than updates)
   folds the snapshot through earlier chunks into each chunk's starting state;
3. a join on (batch, chunk) turns the relative states into absolute before and after images.

Quantity updates compose as "set to c" or "shift by d" functions; with `cum` the running sum of
deltas, the quantity after a row is `anchor + cum`, where `anchor = set - cum_before_set` of
the latest set (or the starting value). Other fields take their latest non-NULL set value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwatch import schemas
from stockwatch.functions import available, is_valid_enum, norm

LAST_VALUE_FIELDS = [
    # (inventory column, update column)
    ("reserved_quantity", "set_reserved_quantity"),
    ("status", "set_status"),
    ("last_physical_count", "set_last_physical_count"),
]

FEED_COLUMNS = [
    "seq", "inventory_id", "changed_at", "product_id", "batch_number", "manufacturing_date", "expiry_date",
    "old_quantity", "new_quantity", "old_reserved_quantity", "new_reserved_quantity",
    "old_available", "new_available", "old_status", "new_status",
    "old_last_physical_count", "new_last_physical_count",
]

# A batch has at most one row per seq, so this is also the most rows of a batch that one task sorts.
SEQS_PER_CHUNK = 1 << 22


def batch_key(c: Column | str) -> Column:
    """Batch numbers compare trimmed and ignoring case."""
    return norm(c)


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per seq: rows delivered twice are exact copies, so a plain hash `distinct` does."""
    return updates.distinct()


def bad_status(c: Column | str = "set_status") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.coalesce(is_valid_enum(col, schemas.STATUSES), F.lit(False))


def target_batches(updates: DataFrame, inventory: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(update, batch) pairs: by inventory_id, else by product_id and normalised batch number.

    Both are equi-joins; a batch number shared by several batches expands to one pair each. `keep` names
    further batch columns to take along.
    """
    inv_cols = ["inventory_id", "product_id", "batch_number", "manufacturing_date", "expiry_date",
                "quantity", "reserved_quantity", "status", "last_physical_count", *keep]
    born = "_born" in inventory.columns  # batches inserted at a seq are seen only by later updates
    inv = inventory.select(*inv_cols, *(["_born"] if born else []))
    upd_cols = ["seq", "changed_at", "set_quantity", "quantity_delta", "set_reserved_quantity",
                "set_status", "set_last_physical_count"]
    by_id = updates.where(F.col("inventory_id").isNotNull()).select("inventory_id", *upd_cols).join(
        inv, "inventory_id")
    by_name = (updates.where(F.col("inventory_id").isNull() & F.col("product_id").isNotNull()
                             & F.col("batch_number").isNotNull())
               .select("product_id", batch_key("batch_number").alias("_bk"), *upd_cols)
               .join(inv.withColumn("_bk", batch_key("batch_number")), ["product_id", "_bk"])
               .drop("_bk"))
    pairs = by_id.unionByName(by_name)
    if born:
        pairs = pairs.where(F.col("_born").isNull() | (F.col("_born") < F.col("seq"))).drop("_born")
    return pairs


def change_feed(inventory: DataFrame, updates: DataFrame, seqs_per_chunk: int = SEQS_PER_CHUNK,
                with_links: bool = False) -> DataFrame:
    """Before and after image of every (update, batch) pair, replayed in seq order.

    Updates matching no batch, or carrying an invalid `set_status`, change nothing and give no
    row; an update that changes nothing still gives a row. With `with_links`, each row also
    carries `prev_seq` and `next_seq`: the batch's previous and next change (NULL at the ends).
    """
    return replay_pairs(targeted_updates(inventory, updates), seqs_per_chunk, with_links)


def targeted_updates(inventory: DataFrame, updates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct valid updates paired with every batch they target, with the batch's snapshot values."""
    return target_batches(distinct_updates(updates).where(~bad_status()), inventory, keep)


def _snapshot_value(field: str) -> Column:
    return norm(field) if field == "status" else F.col(field)


def replay_pairs(pairs: DataFrame, seqs_per_chunk: int = SEQS_PER_CHUNK,
                 with_links: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replay (update, batch) pairs per batch in seq order (pairs as `target_batches` makes them).

    Columns of the pairs named in `keep` are taken along.

    Every batch is cut into the same seq ranges, whatever its size: most batches have rows in few of
    them, and a very busy one is spread over many tasks. `inventory_id` may be any key that names one
    independent replay, which lets callers replay several variants of one batch at once.
    """
    rows = pairs.withColumn("_chunk", F.floor(F.col("seq") / F.lit(seqs_per_chunk)).cast("long"))

    # 1. relative state within each (batch, chunk)
    w = Window.partitionBy("inventory_id", "_chunk").orderBy("seq")
    incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    d = F.coalesce(F.col("quantity_delta").cast("long"), F.lit(0))
    rows = rows.withColumn("_d", d).withColumn("_cum", F.sum("_d").over(incl))
    anchor = F.when(F.col("set_quantity").isNotNull(),
                    F.struct((F.col("set_quantity").cast("long") - (F.col("_cum") - F.col("_d"))).alias("v")))
    rows = rows.withColumn("_anchor_row", anchor)
    rel = {
        "_cum_excl": F.col("_cum") - F.col("_d"),
        "_anc_incl": F.last("_anchor_row", ignorenulls=True).over(incl),
        "_anc_excl": F.last("_anchor_row", ignorenulls=True).over(excl),
        "_next_in_chunk": F.lead("seq").over(w),
        "_prev_in_chunk": F.lag("seq").over(w),
    }
    for field, setter in LAST_VALUE_FIELDS:
        value = norm(setter) if field == "status" else F.col(setter)
        setv = F.when(F.col(setter).isNotNull(), F.struct(value.alias("v")))
        rel[f"_{field}_incl"] = F.last(setv, ignorenulls=True).over(incl)
        rel[f"_{field}_excl"] = F.last(setv, ignorenulls=True).over(excl)
    rows = rows.withColumns(rel).drop("_anchor_row")

    # 2. one summary per (batch, chunk), its last row (same keys as the window)
    summary_fields = ["_cum", "_anc_incl"] + [f"_{f}_incl" for f, _ in LAST_VALUE_FIELDS]
    summaries = (rows.groupBy("inventory_id", "_chunk")
                 .agg(F.max_by(F.struct(*summary_fields), "seq").alias("_s"),
                      F.first(F.struct(F.col("quantity").alias("q0"),
                                       *[_snapshot_value(f).alias(f"{f}0") for f, _ in LAST_VALUE_FIELDS])).alias("_snap"),
                      F.min("seq").alias("_first"), F.max("seq").alias("_last"))
                 .select("inventory_id", "_chunk", "_s.*", "_snap", "_first", "_last"))

    # 3. fold the snapshot through earlier chunks: starting state of every chunk
    wc = Window.partitionBy("inventory_id").orderBy("_chunk")
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    inclc = wc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summaries = summaries.withColumn("_tot_incl", F.sum("_cum").over(inclc))
    chunk_anchor = F.when(F.col("_anc_incl").isNotNull(),
                          F.struct((F.col("_anc_incl.v") + F.col("_cum") - F.col("_tot_incl")).alias("v")))
    summaries = summaries.withColumns({
        "_tot_excl": F.coalesce(F.col("_tot_incl") - F.col("_cum"), F.lit(0)),
        "_chunk_anchor": chunk_anchor,
    })
    start_q_anchor = F.last("_chunk_anchor", ignorenulls=True).over(before)
    carry = {
        "_start_quantity": F.when(start_q_anchor.isNotNull(), start_q_anchor["v"] + F.col("_tot_excl"))
                            .otherwise(F.col("_snap.q0").cast("long") + F.col("_tot_excl")),
        "_next_chunk_first": F.lead("_first").over(wc),
        "_prev_chunk_last": F.lag("_last").over(wc),
    }
    for field, _ in LAST_VALUE_FIELDS:
        prev = F.last(f"_{field}_incl", ignorenulls=True).over(before)
        carry[f"_start_{field}"] = F.when(prev.isNotNull(), prev["v"]).otherwise(F.col(f"_snap.{field}0"))
    starts = summaries.select("inventory_id", "_chunk", *[v.alias(k) for k, v in carry.items()])

    return _images(rows, starts, with_links, keep)


def _images(rows: DataFrame, starts: DataFrame, with_links: bool, keep: tuple[str, ...]) -> DataFrame:
    """Absolute before and after images, from relative ones and the chunks' starting states."""
    joined = rows.join(starts, ["inventory_id", "_chunk"])
    rows_links = [F.coalesce("_prev_in_chunk", "_prev_chunk_last").alias("prev_seq"),
                  F.coalesce("_next_in_chunk", "_next_chunk_first").alias("next_seq")]

    def qty(anchor_col: str, cum_col: str) -> Column:
        return F.when(F.col(anchor_col).isNotNull(), F.col(f"{anchor_col}.v") + F.col(cum_col)).otherwise(
            F.col("_start_quantity") + F.col(cum_col)).cast("int")

    def last_value(field: str, side: str) -> Column:
        c = f"_{field}_{side}"
        return F.when(F.col(c).isNotNull(), F.col(f"{c}.v")).otherwise(F.col(f"_start_{field}"))

    links = rows_links if with_links else []
    out = joined.select(
        "seq", "inventory_id", "changed_at", "product_id", "batch_number", "manufacturing_date", "expiry_date",
        qty("_anc_excl", "_cum_excl").alias("old_quantity"), qty("_anc_incl", "_cum").alias("new_quantity"),
        last_value("reserved_quantity", "excl").alias("old_reserved_quantity"),
        last_value("reserved_quantity", "incl").alias("new_reserved_quantity"),
        last_value("status", "excl").alias("old_status"), last_value("status", "incl").alias("new_status"),
        last_value("last_physical_count", "excl").alias("old_last_physical_count"),
        last_value("last_physical_count", "incl").alias("new_last_physical_count"),
        *links, *keep,
    )
    return out.select(
        *FEED_COLUMNS[:11], available("old_quantity", "old_reserved_quantity").alias("old_available"),
        available("new_quantity", "new_reserved_quantity").alias("new_available"), *FEED_COLUMNS[13:],
        *(["prev_seq", "next_seq"] if with_links else []), *keep)


def linked(feed: DataFrame, seqs_per_chunk: int = SEQS_PER_CHUNK) -> DataFrame:
    """A feed with `prev_seq` and `next_seq`, the batch's previous and next row, found within `seq` ranges first."""
    rows = feed.withColumn("_chunk", F.floor(F.col("seq") / F.lit(seqs_per_chunk)))
    inside, over = Window.partitionBy("inventory_id", "_chunk").orderBy("seq"), Window.partitionBy("inventory_id").orderBy("_chunk")
    chunks = (rows.groupBy("inventory_id", "_chunk").agg(F.min("seq").alias("_first"), F.max("seq").alias("_last"))
              .select("inventory_id", "_chunk", F.lag("_last").over(over).alias("_before"), F.lead("_first").over(over).alias("_after")))
    return (rows.withColumns({"_lag": F.lag("seq").over(inside), "_lead": F.lead("seq").over(inside)}).join(chunks, ["inventory_id", "_chunk"])
            .select(*feed.columns, F.coalesce("_lag", "_before").alias("prev_seq"), F.coalesce("_lead", "_after").alias("next_seq")))


def apply_changes(inventory: DataFrame, feed: DataFrame) -> DataFrame:
    """The snapshot after a change feed: each batch takes its highest-seq after image.

    Batches are neither added nor removed; status is normalised in every row.
    """
    last = (feed.groupBy("inventory_id")
            .agg(F.max_by(F.struct("new_quantity", "new_reserved_quantity", "new_status", "new_last_physical_count"),
                          "seq").alias("_n")))
    hit = F.col("_n").isNotNull()
    changed = {
        "quantity": F.when(hit, F.col("_n.new_quantity")).otherwise(F.col("quantity")),
        "reserved_quantity": F.when(hit, F.col("_n.new_reserved_quantity")).otherwise(F.col("reserved_quantity")),
        "status": F.when(hit, F.col("_n.new_status")).otherwise(norm("status")),
        "last_physical_count": F.when(hit, F.col("_n.new_last_physical_count")).otherwise(F.col("last_physical_count")),
    }
    joined = inventory.join(last, "inventory_id", "left")
    cols = schemas.INVENTORY_COLUMNS
    out = joined.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in cols])
    return out.select(*[available("quantity", "reserved_quantity").alias("available_quantity")
                        if c == "available_quantity" else c for c in schemas.INVENTORY_WITH_AVAILABLE])


def apply_stock_updates(inventory: DataFrame, updates: DataFrame) -> DataFrame:
    """The inventory after the whole update feed."""
    return apply_changes(inventory, change_feed(inventory, updates))


def inventory_at_seq(inventory: DataFrame, updates: DataFrame, upto_seq: int) -> DataFrame:
    """The inventory as it stood right after update `upto_seq` (later rows ignored, whatever their time)."""
    return apply_stock_updates(inventory, updates.where(F.col("seq") <= F.lit(upto_seq)))


def validate_stock_updates(updates: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per distinct seq: deliveries, batches it targets, and outcome bad_status / no_match / applied."""
    per_seq = (updates.groupBy("seq")
               .agg(F.count(F.lit(1)).alias("deliveries"),
                    F.first(F.struct("inventory_id", "product_id", "batch_number", "set_status")).alias("_u")))
    one = per_seq.select("seq", "deliveries", "_u.*")
    targets = target_batches(
        one.select("seq", "inventory_id", "product_id", "batch_number",
                   *[F.lit(None).cast(t).alias(c) for c, t in
                     [("changed_at", "timestamp"), ("set_quantity", "int"), ("quantity_delta", "int"),
                      ("set_reserved_quantity", "int"), ("set_last_physical_count", "date")]],
                   F.lit(None).cast("string").alias("set_status")),
        inventory).groupBy("seq").agg(F.count(F.lit(1)).alias("matched_batches"))
    return (one.join(targets, "seq", "left")
            .select("seq", "deliveries", F.coalesce("matched_batches", F.lit(0)).cast("long").alias("matched_batches"),
                    F.when(bad_status(), F.lit("bad_status"))
                    .when(F.coalesce("matched_batches", F.lit(0)) == 0, F.lit("no_match"))
                    .otherwise(F.lit("applied")).alias("outcome")))


def rejected_updates(updates: DataFrame, checked: DataFrame) -> DataFrame:
    """The updates that wouldn't apply, whole, with the outcome that says why; one row per seq."""
    return distinct_updates(updates).join(checked.where(F.col("outcome") != "applied").select("seq", "outcome"), "seq")


def late_updates(inventory: DataFrame, updates: DataFrame, seqs_per_chunk: int = SEQS_PER_CHUNK) -> DataFrame:
    """Updates that arrived after a higher seq of the same batch: seq, inventory_id, changed_at.

    `updates` has an `arrival` column of any type that sorts; of repeated deliveries the first counts. A
    batch's rows are compared within `seq` ranges first, then with the first arrival in all higher ranges.
    """
    first = updates.groupBy("seq").agg(F.min("arrival").alias("arrival"))
    rows = (targeted_updates(inventory, updates.drop("arrival")).select("seq", "inventory_id", "changed_at").join(first, "seq")
            .withColumn("_chunk", F.floor(F.col("seq") / F.lit(seqs_per_chunk))))
    above = lambda w, order: w.orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (rows.groupBy("inventory_id", "_chunk").agg(F.min("arrival").alias("_first"))
              .select("inventory_id", "_chunk", F.min("_first").over(above(Window.partitionBy("inventory_id"), "_chunk")).alias("_later")))
    higher = F.min("arrival").over(above(Window.partitionBy("inventory_id", "_chunk"), "seq"))
    return (rows.withColumn("_higher", higher).join(chunks, ["inventory_id", "_chunk"])
            .where(F.least("_higher", "_later") < F.col("arrival")).select("seq", "inventory_id", "changed_at"))
