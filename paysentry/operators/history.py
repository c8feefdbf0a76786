"""Per-account history over prior rows: run velocity, last position, gap, baseline.

Every row's history depends on the rows of its account before it, ordered by
arrival time and then transaction id (nulls first); amount and coordinates break
remaining ties, so the order is total:

* ``txn_velocity_1h`` - rows earlier in the current run, where a run breaks
  after a gap of more than one hour (exactly one hour continues it); a stored
  run carries on while the first row continues it.
* ``prev_lat``/``prev_lon`` - the latest earlier *located* row (latitude
  non-null and non-zero, longitude non-null), else the stored pair; a
  position never expires.
* ``minutes_since_prev`` - minutes since the previous row, located or not.
* ``baseline_amount`` - the stored 30-day mean when non-null and non-zero,
  else the row's own amount.

Plan.  One account can hold a large share of all rows, and a window
partitioned by account alone would put all of them into one task.  So accounts
with more than ``rows_per_slice`` rows are cut into slices of about equally many
rows, by rank and not by time, so that a burst is cut like any other stretch.
All rows are shuffled once, by account and slice.  Every slice starts from the
state that its account is in after the slice before: for the first slice, and
for accounts that aren't cut, that is the stored state.  The states between
slices come from a short summary of each slice.  Only accounts that are cut need
summaries, so only their rows are read for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.functions.geo import haversine_km
from paysentry.session import run_dir

GAP_MICROS = 60 * 60 * 1_000_000
MICROS_PER_MINUTE = 60_000_000.0
HISTORY_COLUMNS = ["txn_velocity_1h", "prev_lat", "prev_lon", "minutes_since_prev", "baseline_amount"]
# Row order within an account: arrival time, then transaction id (missing first);
# amount and coordinates only break ties between otherwise equal deliveries.
ORDER_KEYS = ["_t", "_tid", "amount", "latitude", "longitude"]
SLICE = ["account_id", "_slice"]
SAMPLED = 64  # rows looked at for each slice
ROWS_PER_TASK = 50_000  # that one task sorts, about; also the default size of a slice
MOST_PER_TASK = 500_000  # the same for tables so large that more tasks would cost the writing side memory


def row_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ORDER_KEYS]


def located(lat: Column, lon: Column) -> Column:
    """A usable position: latitude non-null and non-zero, longitude non-null."""
    return lat.isNotNull() & (lat != 0) & lon.isNotNull()


def cut_points(tx: DataFrame, time_col: str = "received_at", rows_per_slice: int = ROWS_PER_TASK) -> DataFrame:
    """(account_id, cuts) for the accounts with more than about ``rows_per_slice`` rows.

    A cut is the order key of the first row of a slice.  Cuts are taken from a
    sample that has about ``SAMPLED`` rows for each slice, so nothing but the
    sample is shuffled, and a slice is unlikely to be off by a quarter.  Rows
    that are equal in all order keys stay in one slice.

    The result is stored, and has at most one cut for ``rows_per_slice`` rows.
    From the size of its files Spark tells whether it can be broadcast.
    """
    step = max(rows_per_slice // SAMPLED, 1)
    every = max(rows_per_slice // step, 1)
    keys = _prepare(tx, time_col).select("account_id", F.struct(*ORDER_KEYS).alias("cut")).filter(
        F.pmod(F.xxhash64("account_id", "cut"), F.lit(step)) == 0)
    ranked = keys.withColumn("rank", F.row_number().over(Window.partitionBy("account_id").orderBy("cut")))
    cuts = ranked.filter((F.col("rank") > 1) & (F.col("rank") % every == 1 % every)).groupBy("account_id").agg(
        F.array_sort(F.collect_list("cut")).alias("cuts"))
    path = run_dir(tx.sparkSession, "account_slices")
    cuts.write.parquet(path)
    return tx.sparkSession.read.parquet(path)


def _tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks sort ``rows`` rows; 0 when one could.

    The number follows the rows, so that a larger table doesn't take more memory
    in each task.  But up to a certain number of partitions Spark writes shuffled
    rows straight to files, and beyond it each writing task first collects all
    that it has read.  So that number is passed only when tasks would get too large.
    """
    straight = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return max(min(rows // ROWS_PER_TASK, straight), rows // MOST_PER_TASK)


def _with_slices(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """``rows`` dealt by account and ``_slice``: how many cuts lie before a row, or -1 in accounts without cuts."""
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(24))))  # binary search
    passed = lambda at: (at <= F.size("cuts")) & (F.get("cuts", at - 1) <= F.struct(*ORDER_KEYS))
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(passed(at + step), at + step).otherwise(at))
    sliced = rows.join(cuts, "account_id", "left").withColumn(
        "_slice", F.when(F.col("cuts").isNull(), -1).otherwise(place)).drop("cuts")
    tasks = _tasks_for(rows.sparkSession, rows.count())
    # Without a number, Spark may put all rows into one task, as it goes by their compressed size.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return sliced.repartition(max(tasks, cores), *SLICE) if tasks else sliced.repartition(*SLICE)


def continues(t: Column, before: Column) -> Column:
    """Whether a row at ``t`` goes on with the run of the row at ``before``."""
    return F.coalesce(t - before <= GAP_MICROS, F.lit(False))


def _state_columns(state: DataFrame | None) -> DataFrame | None:
    if state is None:
        return None
    return state.select(
        "account_id",
        F.unix_micros("last_txn_ts").alias("_st_t"),
        F.coalesce(F.col("txn_velocity_1h"), F.lit(0)).cast("long").alias("_st_v"),
        F.when(F.col("last_lat").isNotNull() & F.col("last_lon").isNotNull(),
               F.struct(F.col("last_lat").alias("lat"), F.col("last_lon").alias("lon"))).alias("_st_loc"),
        F.col("avg_amount_30d").alias("_st_avg"),
        F.col("last_lat").alias("_st_lat"),
        F.col("last_lon").alias("_st_lon"),
        F.col("last_txn_ts").alias("_st_ts"),
    )


def _no_state() -> dict[str, Column]:
    types = {"_st_t": "long", "_st_v": "long", "_st_loc": "struct<lat:double,lon:double>", "_st_avg": "double"}
    return {name: F.lit(None).cast(t) for name, t in types.items()}


def _prepare(tx: DataFrame, time_col: str) -> DataFrame:
    return tx.withColumns({
        "_t": F.unix_micros(F.col(time_col)),
        "_tid": F.col("transaction_id"),
        "_loc": F.when(located(F.col("latitude"), F.col("longitude")),
                       F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))),
    })


def _slice_states(rows: DataFrame, state: DataFrame | None) -> DataFrame:
    """For each slice, the account's state before it (``_st_...``) and after it (``_run_end``, ``_last_t``, ``_end_loc``)."""
    w = Window.partitionBy(*SLICE).orderBy(*row_order())
    local = rows.select(*SLICE, *ORDER_KEYS, "_loc").withColumns({
        "_rn": F.row_number().over(w), "_gap": F.col("_t") - F.lag("_t").over(w)})
    summary = local.groupBy(*SLICE).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_t").alias("_first_t"), F.max("_t").alias("_last_t"),
        F.max(F.when(F.col("_gap") > GAP_MICROS, F.col("_rn"))).alias("_last_start"),  # null: one run all through
        F.max_by("_loc", F.when(F.col("_loc").isNotNull(), F.struct(*ORDER_KEYS))).alias("_slice_loc"))
    stored = _state_columns(state)
    summary = summary.join(stored, "account_id", "left") if stored is not None else summary.withColumns(_no_state())

    wa = Window.partitionBy("account_id").orderBy("_slice")
    through = wa.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chain = summary.withColumns({
        "_before_t": F.coalesce(F.lag("_last_t").over(wa), "_st_t"),
        "_end_loc": F.coalesce(F.last("_slice_loc", ignorenulls=True).over(through), "_st_loc")})
    # Slices that one run passes through form a stretch; the run's length is the sum of what it has of each.
    breaks = F.col("_last_start").isNotNull() | ~continues(F.col("_first_t"), F.col("_before_t"))
    chain = chain.withColumn("_stretch", F.sum(breaks.cast("long")).over(through))
    ws = Window.partitionBy("account_id", "_stretch").orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chain = chain.withColumn("_run_end", F.sum(F.col("_n") - F.coalesce("_last_start", F.lit(1)) + 1).over(ws)
                             + F.when(F.col("_stretch") == 0, F.coalesce("_st_v", F.lit(0))).otherwise(0))
    is_first = F.row_number().over(wa) == 1
    before = lambda own, stored: F.when(is_first, F.col(stored)).otherwise(F.lag(own).over(wa)).alias(stored)
    return chain.select(*SLICE, "_run_end", "_last_t", "_end_loc", before("_last_t", "_st_t"), before("_run_end", "_st_v"),
                        before("_end_loc", "_st_loc"), "_st_avg")


def account_history(tx: DataFrame, state: DataFrame | None = None, *, time_col: str = "received_at",
                    rows_per_slice: int = ROWS_PER_TASK, enabled: bool = True) -> DataFrame:
    """``tx`` with the history columns added (see the module docstring).

    ``tx`` needs account_id, transaction_id, latitude, longitude, amount and
    ``time_col``; ``state`` is an optional account-state table (account_id,
    txn_velocity_1h, last_lat, last_lon, last_txn_ts, avg_amount_30d).  With
    ``enabled=False`` (no history store available) every row gets the
    fallback values: velocity 1, no position, no gap, its own amount.
    """
    if not enabled:
        return tx.withColumns({
            "txn_velocity_1h": F.lit(1), "prev_lat": F.lit(None).cast("double"),
            "prev_lon": F.lit(None).cast("double"), "minutes_since_prev": F.lit(None).cast("double"),
            "baseline_amount": F.col("amount").cast("double")})
    rows = _with_slices(_prepare(tx, time_col), cut_points(tx, time_col, rows_per_slice))
    entering = ["_st_t", "_st_v", "_st_loc", "_st_avg"]
    states = _slice_states(rows.filter("_slice >= 0"), state).select(*SLICE, *entering)
    if state is not None:
        states = states.unionByName(_state_columns(state).select("account_id", F.lit(-1).alias("_slice"), *entering))
    w = Window.partitionBy(*SLICE).orderBy(*row_order())
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.join(states, SLICE, "left").withColumns({
        "_rn": F.row_number().over(w),
        "_prev_t": F.coalesce(F.lag("_t").over(w), "_st_t"),
        "_prev_loc": F.coalesce(F.last("_loc", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)), "_st_loc"),
    })
    # Number of the row that starts the current run; none while the run is older than the slice.
    out = out.withColumn("_start", F.max(F.when(~continues(F.col("_t"), F.col("_prev_t")), F.col("_rn"))).over(running))
    velocity = F.coalesce(F.col("_rn") - F.col("_start"), F.col("_rn") - 1 + F.col("_st_v"))
    return out.select(
        *tx.columns, velocity.cast("int").alias("txn_velocity_1h"),
        F.col("_prev_loc.lat").alias("prev_lat"), F.col("_prev_loc.lon").alias("prev_lon"),
        ((F.col("_t") - F.col("_prev_t")) / F.lit(MICROS_PER_MINUTE)).alias("minutes_since_prev"),
        F.when(F.col("_st_avg").isNotNull() & (F.col("_st_avg") != 0), F.col("_st_avg")).otherwise(F.col("amount")).alias(
            "baseline_amount"))


def travel_distance() -> Column:
    """Great-circle km from the previous position to the row's own coordinates."""
    return haversine_km(F.col("prev_lat"), F.col("prev_lon"), F.col("latitude"), F.col("longitude"))


def account_snapshot(tx: DataFrame, state: DataFrame | None, as_of: Column, *, time_col: str = "received_at",
                     rows_per_slice: int = ROWS_PER_TASK, cuts: DataFrame | None = None) -> DataFrame:
    """Per-account history state after all rows of ``tx``, seeded by ``state``.

    The run length is reported as 0 once the last time is more than an hour
    before ``as_of``.  Accounts only in ``state`` keep their stored values
    under the same expiry rule.  Pass the ``cut_points`` of a larger table in
    ``cuts`` to use them for each of its parts.
    """
    cuts = cut_points(tx, time_col, rows_per_slice) if cuts is None else cuts
    states = _slice_states(_with_slices(_prepare(tx, time_col), cuts), state)
    last = states.groupBy("account_id").agg(F.max_by(F.struct("_run_end", "_last_t", "_end_loc"), "_slice").alias("s"))
    seen = last.select("account_id", F.col("s._run_end").alias("_run"), F.timestamp_micros("s._last_t").alias("_ts"),
                       F.col("s._end_loc").alias("_loc"))
    st = _state_columns(state)
    if st is not None:
        merged = seen.join(st, "account_id", "full_outer")
    else:
        merged = seen.withColumns(_no_state() | {"_st_lat": F.lit(None).cast("double"), "_st_lon": F.lit(None).cast("double"),
                                                "_st_ts": F.lit(None).cast("timestamp")})
    has_rows = F.col("_ts").isNotNull()
    last_ts = F.when(has_rows, F.col("_ts")).otherwise(F.col("_st_ts"))
    run = F.when(has_rows, F.col("_run")).otherwise(F.coalesce(F.col("_st_v"), F.lit(0)))
    expired = F.coalesce(last_ts < (as_of - F.expr("INTERVAL 1 HOUR")), F.lit(False))
    own_loc = F.col("_loc")
    return merged.select(
        "account_id",
        F.when(expired, F.lit(0)).otherwise(run).cast("int").alias("txn_velocity_1h"),
        F.when(has_rows & own_loc.isNotNull(), own_loc.getField("lat")).otherwise(F.col("_st_lat")).alias("last_lat"),
        F.when(has_rows & own_loc.isNotNull(), own_loc.getField("lon")).otherwise(F.col("_st_lon")).alias("last_lon"),
        last_ts.alias("last_txn_ts"),
        F.col("_st_avg").alias("avg_amount_30d"),
    )
