"""One-dimensional k-means of dollar values, per group (year or quarter).

The fit never moves rows to the driver. Transactions are first collapsed to
their distinct values with a multiplicity, ``(group, value, n)``, which is
stored once in the work folder; every pass is then one distributed
aggregation over that table, and only the centroids (at most k per group)
and their counts reach the driver. All groups advance together in one job
per pass, and a group that has converged is filtered out of later passes.

Each value times its multiplicity is summed as a decimal with 18 fractional
digits, an exact and order-free sum, so a pass gives the same centroids
however the rows are partitioned.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from satflow.session import materialize

MAX_K = 5
MAX_PASSES = 34
TOLERANCE = 3.0

# Names of the spending classes, by ascending centroid.
CLASS_NAMES = ["Minnoes", "Salmon", "Tuna", "Shark", "Big Fish"]

_SUM_TYPE = "decimal(38,18)"


def value_weights(txs: DataFrame, keys: list[str], value: str = "sum_usd") -> DataFrame:
    """Distinct values per group with their multiplicity: keys, value, n.

    Partial aggregation collapses repeated values (zeros above all) before
    the shuffle."""
    return txs.groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def distinct_nonzero(txs: DataFrame, keys: list[str], value: str = "sum_usd") -> DataFrame:
    """Distinct non-zero values per group, the pool of starting centroids."""
    return txs.where(F.col(value) != 0).select(*keys, value).distinct()


def value_positions(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """0-based position of each distinct value within its group, and the
    group's number of distinct values ``m``.

    A distributed rank: the values are range-partitioned and sorted by
    (group, value), each row gets its index inside its partition, and a small
    table of per-(partition, group) counts (at most partitions x groups rows)
    turns those into offsets. No group is ever gathered into one task.
    """
    spark = values.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (values.select(*keys, value).repartitionByRange(n_parts, *keys, value)
               .sortWithinPartitions(*keys, value)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id()))
    ordered = materialize(ordered)
    stats = ordered.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_cnt"),
                                               F.min("_row").alias("_first"))
    w = Window.partitionBy(*keys).orderBy("_pid")
    stats = stats.select("_pid", *keys, "_first",
                         (F.sum("_cnt").over(w) - F.col("_cnt")).alias("_offset"),
                         F.sum("_cnt").over(Window.partitionBy(*keys)).alias("m"))
    return (ordered.join(F.broadcast(stats), ["_pid", *keys])
            .select(*keys, value,
                    (F.col("_offset") + F.col("_row") - F.col("_first")).alias("pos"), "m"))


def spread_seeds(txs: DataFrame, keys: list[str], k: int = MAX_K, value: str = "sum_usd") -> DataFrame:
    """Deterministic start: with m distinct non-zero values v_0 < ... < v_(m-1)
    in a group, k' = min(k, m) centroids, centroid i = v at position
    floor((2i + 1) m / (2k')). Columns: keys, cluster_id, centroid."""
    pos = value_positions(distinct_nonzero(txs, keys, value).withColumnRenamed(value, "value"), keys)
    kk = F.least(F.col("m"), F.lit(k))
    targets = pos.select(*keys, "m").distinct().select(
        *keys, F.explode(F.sequence(F.lit(0), kk - 1)).alias("cluster_id"), "m")
    targets = targets.select(*keys, "cluster_id", F.floor(
        (2 * F.col("cluster_id") + 1) * F.col("m") / (2 * F.least(F.col("m"), F.lit(k))))
        .cast("long").alias("pos"))
    return (pos.join(targets, [*keys, "pos"])
            .select(*keys, F.col("cluster_id").cast("int"), F.col("value").alias("centroid")))


def random_seeds(txs: DataFrame, keys: list[str], k: int = MAX_K, seed: int = 0,
                 value: str = "sum_usd") -> DataFrame:
    """Random start: min(k, m) distinct non-zero values per group, chosen by
    a seeded hash of the value, numbered 0.. in ascending order."""
    pool = distinct_nonzero(txs, keys, value).withColumnRenamed(value, "value")
    chosen = pick_by_hash(pool, keys, "value", k, seed)
    w = Window.partitionBy(*keys).orderBy("value")
    return chosen.select(*keys, (F.row_number().over(w) - 1).cast("int").alias("cluster_id"),
                         F.col("value").alias("centroid"))


def pick_by_hash(pool: DataFrame, keys: list[str], value: str, k: int, seed: int) -> DataFrame:
    """The min(k, m) distinct values of each group with the smallest seeded
    hashes; columns keys and ``value``.

    Only values whose hash falls under a threshold sized for about 64
    candidates per group are ranked, so no group is gathered whole; a group
    that gets fewer than k candidates is retried with a threshold four times
    larger, ending with all of its values. The choice depends only on the
    values and the seed, never on partitioning.
    """
    # Uniform in [0, 1): the top 52 bits of a seeded 64-bit hash.
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(value)), 12).cast("double") / float(1 << 52)
    hashed = materialize(pool.select(*keys, value, u.alias("_u")))
    pending = materialize(hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m")))
    chosen = None
    factor = 64.0
    while True:
        cut = pending.select(*keys, "_m", F.least(F.lit(1.0), F.lit(factor) / F.col("_m")).alias("_t"))
        cands = hashed.join(cut, keys).where(F.col("_u") < F.col("_t"))
        counts = cands.groupBy(*keys, "_m", "_t").agg(F.count(F.lit(1)).alias("_c"))
        enough = materialize(counts.where((F.col("_c") >= F.least(F.col("_m"), F.lit(k)))
                                          | (F.col("_t") >= 1.0)).select(*keys))
        w = Window.partitionBy(*keys).orderBy("_u", value)
        top = (cands.join(enough, keys, "left_semi").withColumn("_r", F.row_number().over(w))
               .where(F.col("_r") <= k).select(*keys, value))
        top = materialize(top)
        chosen = top if chosen is None else chosen.unionByName(top)
        pending = materialize(pending.join(enough, keys, "left_anti"))
        if pending.isEmpty():
            return chosen
        factor *= 4.0


def centroid_arrays(centroids: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group with its centroids as an array ordered by cluster_id."""
    return centroids.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("cluster_id", "centroid"))).alias("_cs"))


def nearest(value: Column, cs: Column, k: int | None = None) -> tuple[Column, Column]:
    """(cluster_id, centroid) of the centroid in ``cs`` nearest to ``value``
    by absolute difference, the lowest cluster_id winning ties.

    Where the caller knows that there are at most ``k`` centroids, they are
    compared one by one, which stays in generated code."""
    if k is None:
        best = F.array_min(F.transform(cs, lambda c: F.struct(
            F.abs(value - c["centroid"]).alias("distance"), c["cluster_id"].alias("cluster_id"),
            c["centroid"].alias("centroid"))))
        return best["cluster_id"], best["centroid"]
    items = [F.get(cs, i) for i in range(max(k, 2))]
    dists = [F.abs(value - it["centroid"]) for it in items]
    best = F.least(*dists)
    cid = F.lit(None).cast("int")
    cen = F.lit(None).cast("double")
    for it, d in reversed(list(zip(items, dists))):
        cid = F.when(d == best, it["cluster_id"]).otherwise(cid)
        cen = F.when(d == best, it["centroid"]).otherwise(cen)
    return cid, cen


def assign_nearest(df: DataFrame, centroids: DataFrame, keys: list[str],
                   value: str = "sum_usd") -> DataFrame:
    """Add cluster_id and centroid, the nearest of its group's centroids.

    The centroid table holds at most k rows per group, so it is broadcast;
    rows of groups without centroids are dropped."""
    arrays = centroid_arrays(centroids, keys)
    joined = df.join(F.broadcast(arrays), keys)
    cid, cen = nearest(F.col(value), F.col("_cs"))
    return joined.select(*df.columns, cid.alias("cluster_id"), cen.alias("centroid"))


def cluster_totals(weights: DataFrame, centroids: DataFrame, keys: list[str]) -> DataFrame:
    """One k-means update: per (group, cluster_id) the number and exact sum
    of the values assigned to it, from the weighted value table."""
    assigned = assign_nearest(weights, centroids, keys, "value")
    return _totals(assigned, keys)


def _totals(assigned: DataFrame, keys: list[str]) -> DataFrame:
    return assigned.groupBy(*keys, "cluster_id").agg(
        F.sum("n").alias("n_tx"),
        F.sum((F.col("n") * F.col("value")).cast(_SUM_TYPE)).cast(_SUM_TYPE).alias("total"))


def _sql_literal(v, t) -> str:
    if isinstance(v, float):
        return f"{v!r}D" if v == v and abs(v) != float("inf") else f"CAST('{v}' AS DOUBLE)"
    return f"CAST({int(v)} AS {t.simpleString()})"


def _centroid_map(state: dict, keys: list[str], key_types) -> Column:
    """The driver's current centroids (at most k per group) as a literal map
    from the group key to its ordered centroid array.

    Built as one SQL expression: a single call, however many groups."""
    entries = []
    for key, cs in state.items():
        k_sql = ", ".join(f"'{k}', {_sql_literal(v, t)}" for k, v, t in zip(keys, key, key_types))
        c_sql = ", ".join(f"named_struct('cluster_id', {int(cid)}, 'centroid', {_sql_literal(float(c), None)})"
                          for cid, c in sorted(cs.items()))
        entries.append(f"named_struct({k_sql}), array({c_sql})")
    return F.expr(f"map({', '.join(entries)})")


def cluster_step(txs: DataFrame, centroids: DataFrame, keys: list[str],
                 value: str = "sum_usd") -> DataFrame:
    """One update for every group: centroid_old, n_tx, total_usd and
    centroid_new (the mean, or the old centroid for an empty cluster)."""
    totals = cluster_totals(value_weights(txs, keys, value), centroids, keys)
    j = centroids.join(totals, [*keys, "cluster_id"], "left")
    n = F.coalesce(F.col("n_tx"), F.lit(0))
    total = F.coalesce(F.col("total").cast("double"), F.lit(0.0))
    return j.select(*keys, "cluster_id", F.col("centroid").alias("centroid_old"),
                    n.alias("n_tx"), total.alias("total_usd"),
                    F.when(n > 0, F.col("total").cast("double") / n)
                    .otherwise(F.col("centroid")).alias("centroid_new"))


def _key_tuple(row, keys):
    return tuple(row[k] for k in keys)


def fit(txs: DataFrame, seeds: DataFrame, keys: list[str], value: str = "sum_usd",
        max_passes: int = MAX_PASSES, tol: float = TOLERANCE,
        history_path: str | None = None, stop_after: int | None = None,
        save_every_update: bool = True) -> DataFrame:
    """Per-group k-means from ``seeds``; returns the centroid history.

    History columns: keys, iteration, cluster_id, centroid; iteration 0 is
    the start and iteration t the centroids after update t. A group stops
    after the first update in which every centroid moved by a squared
    distance of at most ``tol``, or after ``max_passes`` updates; an empty
    cluster keeps its centroid.

    With ``history_path`` every update is appended there as it completes,
    and a fit that finds history there resumes after its last saved
    iteration instead of starting again. ``stop_after`` ends the run after
    that iteration (the saved history stays resumable). Without
    ``save_every_update`` the history is written once, at the end.
    """
    spark = txs.sparkSession
    key_types = [txs.schema[k].dataType for k in keys]
    hist_schema = T.StructType(
        [T.StructField(k, t) for k, t in zip(keys, key_types)]
        + [T.StructField("iteration", T.IntegerType()), T.StructField("cluster_id", T.IntegerType()),
           T.StructField("centroid", T.DoubleType())])

    state: dict[tuple, dict[int, float]] = {}
    iteration: dict[tuple, int] = {}
    done: set[tuple] = set()
    rows: list[tuple] = []

    saved = _read_history(spark, history_path, hist_schema)
    if saved is not None and saved:
        by_key: dict[tuple, dict[int, dict[int, float]]] = {}
        for r in saved:
            by_key.setdefault(_key_tuple(r, keys), {}).setdefault(r["iteration"], {})[r["cluster_id"]] = r["centroid"]
        for key, its in by_key.items():
            last = max(its)
            state[key] = its[last]
            iteration[key] = last
            if last >= max_passes or (last > 0 and _max_shift(its[last - 1], its[last]) <= tol):
                done.add(key)
            rows.extend((*key, it, cid, c) for it, cs in its.items() for cid, c in cs.items())
    else:
        for r in seeds.collect():
            key = _key_tuple(r, keys)
            state.setdefault(key, {})[r["cluster_id"]] = float(r["centroid"])
            iteration[key] = 0
        start = [(*key, 0, cid, c) for key, cs in state.items() for cid, c in cs.items()]
        rows.extend(start)
        if save_every_update:
            _append_history(spark, history_path, start, hist_schema)

    if any(key not in done for key in state):
        weights = materialize(value_weights(txs, keys, value)).persist()
        group_key = F.struct(*[F.col(k) for k in keys])
        nearest_id, _ = nearest(F.col("value"), F.col("_cs"), max(map(len, state.values())))
        while True:
            active = [key for key in state if key not in done and iteration[key] < max_passes]
            if stop_after is not None:
                active = [key for key in active if iteration[key] < stop_after]
            if not active:
                break
            cmap = _centroid_map({key: state[key] for key in active}, keys, key_types)
            cs = F.element_at(cmap, group_key)
            assigned = (weights.withColumn("_cs", cs).where(F.col("_cs").isNotNull())
                        .withColumn("cluster_id", nearest_id))
            totals = {}
            for r in _totals(assigned, keys).collect():
                totals[(_key_tuple(r, keys), r["cluster_id"])] = (r["n_tx"], r["total"])
            new_rows = []
            for key in active:
                old = state[key]
                new = {}
                for cid, c in old.items():
                    n, total = totals.get((key, cid), (0, None))
                    new[cid] = float(total) / n if n else c
                iteration[key] += 1
                state[key] = new
                new_rows.extend((*key, iteration[key], cid, c) for cid, c in sorted(new.items()))
                if _max_shift(old, new) <= tol:
                    done.add(key)
            rows.extend(new_rows)
            if save_every_update:
                _append_history(spark, history_path, new_rows, hist_schema)
        weights.unpersist()
    if not save_every_update:
        _append_history(spark, history_path, rows, hist_schema)
    return spark.createDataFrame(rows, hist_schema)


def _max_shift(old: dict[int, float], new: dict[int, float]) -> float:
    return max((new[c] - old[c]) ** 2 for c in old)


def _read_history(spark, path, schema):
    if path is None:
        return None
    try:
        return spark.read.schema(schema).parquet(path).collect()
    except Exception as e:  # no history saved yet
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise


def _append_history(spark, path, rows, schema):
    if path is None:
        return
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def final_centroids(history: DataFrame, keys: list[str]) -> DataFrame:
    """Centroids of each group's last iteration."""
    last = history.groupBy(*keys).agg(F.max("iteration").alias("iteration"))
    return history.join(last, [*keys, "iteration"]).select(*keys, "cluster_id", "centroid")


def convergence(history: DataFrame, keys: list[str], tol: float = TOLERANCE) -> DataFrame:
    """Per group and iteration >= 1: the largest squared centroid shift and
    whether it is within ``tol``. The history is small (at most k rows per
    group and iteration)."""
    w = Window.partitionBy(*keys, "cluster_id").orderBy("iteration")
    shifts = history.withColumn("prev", F.lag("centroid").over(w)).where(F.col("iteration") >= 1)
    return (shifts.groupBy(*keys, "iteration")
            .agg(F.max((F.col("centroid") - F.col("prev")) ** 2).alias("max_sq_shift"))
            .withColumn("converged", F.col("max_sq_shift") <= tol))


def class_names(centroids: DataFrame, keys: list[str], names: Iterable[str] = CLASS_NAMES) -> DataFrame:
    """Rank each group's centroids from the smallest (1) and name them."""
    names = list(names)
    w = Window.partitionBy(*keys).orderBy("centroid", "cluster_id")
    ranked = centroids.withColumn("class_rank", F.row_number().over(w).cast("int"))
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("class_rank"))
    return ranked.select(*keys, "cluster_id", "centroid", "class_rank",
                         F.when(F.col("class_rank") <= len(names), name).alias("class_name"))


def drift(history: DataFrame, keys: list[str]) -> DataFrame:
    """Signed percentage change of every centroid at every iteration >= 1;
    null when the previous value is 0."""
    w = Window.partitionBy(*keys, "cluster_id").orderBy("iteration")
    d = history.withColumn("previous", F.lag("centroid").over(w)).where(F.col("iteration") >= 1)
    return d.select(*keys, "iteration", "cluster_id", "centroid", "previous",
                    F.when(F.col("previous") != 0,
                           (F.col("centroid") - F.col("previous")) / F.col("previous") * 100)
                    .alias("drift_pct"))

