"""Statistics that charts compute from their input: histograms, densities, 2-D bins, bootstrap bands.

Bounds (minimum, maximum) are scalar subqueries; per-row work stays in built-in expressions. Only the
bootstrap draws random weights in Python, on compact (group, value, count) rows, in bounded blocks.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.operators.relate import join_bounded


def _adjusted_bounds(lo0: Column, hi0: Column) -> tuple[Column, Column]:
    """Widen an empty range by 0.5 each way, so that equal bounds still give bins of positive width."""
    same = lo0 == hi0
    return (F.when(same, lo0 - F.lit(0.5)).otherwise(lo0), F.when(same, hi0 + F.lit(0.5)).otherwise(hi0))


def _bin_of(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Equal-width bin 1..bins of x; the greatest value falls in the last bin."""
    return F.least(F.floor((x - lo) / width) + F.lit(1), F.lit(bins)).cast("int")


def stacked_histogram(df: DataFrame, value: str, group: str, bins: int = 30) -> DataFrame:
    """Counts of ``value`` per group in ``bins`` equal-width bins shared by all groups.

    One row per present group and bin, every bin listed: group, bin, lo, hi, n (0 if empty) and
    stack_base, the sum of n over groups that sort before this one in the same bin.
    """
    present = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    x = F.col(value).cast("double")
    b = present.agg(F.struct(F.min(x).alias("lo0"), F.max(x).alias("hi0"))).scalar()
    lo, hi = _adjusted_bounds(b["lo0"], b["hi0"])
    width = (hi - lo) / F.lit(float(bins))
    counts = (present.groupBy(F.col(group), _bin_of(x, lo, width, bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = present.select(group).distinct().select(group, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    stack = Window.partitionBy("bin").orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    return (grid.join(counts, [group, "bin"], "left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
            .select(group, "bin",
                    (lo + (F.col("bin") - 1) * width).alias("lo"), (lo + F.col("bin") * width).alias("hi"),
                    "n", F.coalesce(F.sum("n").over(stack), F.lit(0)).cast("bigint").alias("stack_base")))


def kernel_density(df: DataFrame, value: str, group: str, points: int = 200, hist_bins: int = 30) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on a shared grid of ``points`` points.

    Bandwidth is Scott's rule, h = s * n^(-1/5). The grid runs from the least to the greatest value
    of all groups. ``scaled`` multiplies the density by n and the width of a ``hist_bins``-bin
    histogram over the same values, the scale at which it overlays that histogram. Rows are first
    collapsed to (group, value, count), so the grid is expanded once per distinct value, not per row.
    Groups with fewer than two values or no spread are absent.
    """
    present = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    x = F.col(value).cast("double")
    b = present.agg(F.struct(F.min(x).alias("lo0"), F.max(x).alias("hi0"))).scalar()
    lo, hi = _adjusted_bounds(b["lo0"], b["hi0"])
    bin_width = (hi - lo) / F.lit(float(hist_bins))
    step = (b["hi0"] - b["lo0"]) / F.lit(float(points - 1))

    compact = present.groupBy(F.col(group), x.alias("__x")).agg(F.count(F.lit(1)).alias("__c"))
    stats = (present.groupBy(group).agg(F.count(x).alias("__n"), F.stddev_samp(x).alias("__s"))
             .where((F.col("__n") >= 2) & (F.col("__s") > 0))
             .withColumn("__h", F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))))
    grid = (join_bounded(compact, stats, group, "inner", bound_by=present.select(group).distinct())
            .select(group, "__x", "__c", "__n", "__h",
                    F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")))
    gx = b["lo0"] + (F.col("point") - 1).cast("double") * step
    z = (gx - F.col("__x")) / F.col("__h")
    sums = grid.groupBy(group, "point").agg(
        F.sum(F.col("__c") * F.exp(F.lit(-0.5) * z * z)).alias("__k"),
        F.first("__n").alias("__n"), F.first("__h").alias("__h"))
    density = F.col("__k") / (F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi)))
    return sums.select(group, F.col("point").cast("int").alias("point"),
                       (b["lo0"] + (F.col("point") - 1).cast("double") * step).alias("x"),
                       density.alias("density"),
                       (density * F.col("__n") * bin_width).alias("scaled"))


def pair_bins(df: DataFrame, measures: Sequence[str], group: str, bins: int = 20) -> DataFrame:
    """Two-dimensional bin counts for every ordered pair of different measures, per group.

    Each measure gets ``bins`` equal-width bins over its range among rows with a group. One row per
    (group, col_a, col_b, bin_a, bin_b) holding at least one row with both values present.
    """
    present = df.where(F.col(group).isNotNull())
    ms = list(measures)
    b = present.agg(F.struct(*[
        f for m in ms for f in (F.min(F.col(m).cast("double")).alias(f"lo_{m}"),
                                F.max(F.col(m).cast("double")).alias(f"hi_{m}"))
    ])).scalar()
    bin_cols = {}
    for m in ms:
        lo, hi = _adjusted_bounds(b[f"lo_{m}"], b[f"hi_{m}"])
        bin_cols[m] = _bin_of(F.col(m).cast("double"), lo, (hi - lo) / F.lit(float(bins)), bins)
    binned = present.select(F.col(group), *[bin_cols[m].alias(f"__b_{m}") for m in ms])
    pairs = F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(c).alias("col_b"),
                 F.col(f"__b_{a}").alias("bin_a"), F.col(f"__b_{c}").alias("bin_b"))
        for a in ms for c in ms if a != c
    ])
    return (binned.select(group, F.inline(pairs))
            .where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
            .groupBy(group, "col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n")))


def approx_quartiles(df: DataFrame, group: str, value: str,
                     probs: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per group, in one pass.

    The relative rank error is at most 1/accuracy, with memory bounded per group whatever its size.
    """
    present = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    q = F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy)
    out = present.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    names = [f"q{int(round(p * 100))}" for p in probs]
    return out.select(group, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


# Largest number of distinct values resampled together in one Python call of the bootstrap.
BOOTSTRAP_CHUNK_VALUES = 200_000
# Distinct values handled per Python call when small groups are batched, and the least number of
# batches (so that small inputs still spread over the cores).
BOOTSTRAP_BATCH_VALUES = 500_000
BOOTSTRAP_MIN_BATCHES = 16
# Cells of the weight matrix drawn at once (replicates x distinct values), bounding memory per task.
BOOTSTRAP_BLOCK_CELLS = 4_000_000
# The exact bootstrap distribution is computed directly when at most this many multisets of n draws
# exist, or else by FFT when the sums lie on a decimal grid of at most this many points. Beyond both
# the distribution has so many atoms that it is close to continuous, and a grid of at least as many
# points over the sums that can matter describes it well.
FEW_DRAWS = 200
EXACT_BOOTSTRAP_SUMS = 20_000
EXACT_BOOTSTRAP_POINTS = 1 << 16


def bootstrap_mean_ci(df: DataFrame, keys: Sequence[str], value: str, replicates: int = 1000,
                      level: float = 0.95, seed: int | None = None) -> DataFrame:
    """Mean, count and a percentile bootstrap interval of the mean of ``value`` per key combination.

    Rows are first collapsed to (keys, value, count), so a group costs its distinct values, not its
    rows. For a group with at most ``BOOTSTRAP_CHUNK_VALUES`` distinct values, the exact bootstrap
    distribution of the mean is computed: atom by atom when that is cheap (small or grid-valued
    groups), else with values rounded to a fine grid. That is what endless resamples of size n with
    replacement would give, at the price of one FFT. A larger group is never gathered in one task: it
    is split into hash chunks and resampled ``replicates`` times. Each resample's n draws are dealt to the chunks first, by the rows
    that they hold, and then drawn within each chunk, which is the same resampling in two steps;
    the chunks' sums are added per replicate. lo and hi are the tail percentiles of the bootstrap
    means, widened if needed to contain the mean; a group of one value gets lo = hi = mean.
    """
    # Helpers live inside the job so that executors receive them with the tasks.
    def _resampled_sums(x: np.ndarray, c: np.ndarray, draws: np.ndarray, seed: int):
        """Sum of each resample: ``draws[i]`` values drawn with replacement from x, which occur c times."""
        rng = np.random.default_rng(seed)
        sums = np.empty(len(draws))
        rows, most = int(c.sum()), int(draws.max())
        equal = bool((draws == most).all())
        few = equal and most <= 4 * len(x)
        block = max(1, BOOTSTRAP_BLOCK_CELLS // max(1, len(x), most if few else 1))
        for start in range(0, len(draws), block):
            part = draws[start:start + block]
            if few:
                sums[start:start + block] = x[rng.choice(len(x), size=(len(part), most), p=c / rows)].sum(axis=1)
            else:
                weights = rng.multinomial(most, c / rows, size=len(part)) if equal else rng.multinomial(part, c / rows)
                sums[start:start + block] = weights.astype(np.float64) @ x
        return sums

    def _exact_limits(x: np.ndarray, c: np.ndarray, level: float):
        """Tail percentiles of the exact bootstrap distribution of the mean, or None if too costly.

        On a decimal grid, the distribution of the sum of n draws is one FFT power of the value
        distribution. Off the grid, the n-fold convolution is done directly if n is small and few
        distinct sums are possible. The tails are read by the inverse CDF.
        """
        n = int(c.sum())
        if len(x) == 1:
            return float(x[0]), float(x[0])
        p = c / n
        tail = (1.0 - level) / 2.0
        for k in range(5):
            scaled = x * 10.0 ** k
            if np.all(np.abs(scaled - np.round(scaled)) < 1e-6) and np.abs(scaled).max() * n < 2.0 ** 52:
                ints = np.round(scaled).astype(np.int64)
                base = int(ints.min())
                steps = ints - base
                g = int(np.gcd.reduce(steps[steps > 0]))
                idx = steps // g
                points = n * int(idx.max()) + 1
                if points > EXACT_BOOTSTRAP_POINTS:
                    break
                pmf = np.zeros(int(idx.max()) + 1)
                np.add.at(pmf, idx, p)
                size = 1 << (points - 1).bit_length()
                dist = np.clip(np.fft.irfft(np.fft.rfft(pmf, size) ** n, size)[:points], 0.0, None)
                cdf = np.cumsum(dist)
                cdf /= cdf[-1]
                lo_k = int(np.searchsorted(cdf, tail - 1e-9))
                hi_k = int(np.searchsorted(cdf, 1.0 - tail - 1e-9))
                unit = 10.0 ** k
                return (base * n + g * lo_k) / (n * unit), (base * n + g * hi_k) / (n * unit)
        if n <= FEW_DRAWS and math.comb(n + len(x) - 1, n) <= EXACT_BOOTSTRAP_SUMS:
            sums, probs = x.copy(), p.copy()
            for _ in range(n - 1):
                sums, inverse = np.unique(np.round(np.add.outer(sums, x).ravel(), 9), return_inverse=True)
                probs = np.bincount(inverse, weights=np.outer(probs, p).ravel())
            cdf = np.cumsum(probs)
            lo = sums[min(len(sums) - 1, int(np.searchsorted(cdf, tail - 1e-12)))]
            hi = sums[min(len(sums) - 1, int(np.searchsorted(cdf, 1.0 - tail - 1e-12)))]
            return float(lo) / n, float(hi) / n
        return None

    def _grid_limits(x: np.ndarray, c: np.ndarray, level: float):
        """Tail percentiles of the bootstrap distribution of the mean on a grid, or None without a finite spread.

        The grid is a ring around the expected sum, 32 standard deviations of the sum long. Each value
        is shared between its two neighbours on the grid, which keeps the mean exact.
        """
        n = c.sum()
        p = c / n
        mean = p @ x
        spread = np.sqrt(p @ (x - mean) ** 2)
        if not 0 < spread < np.inf:
            return None
        size = max(EXACT_BOOTSTRAP_POINTS, 1 << math.ceil(math.log2(1024 * math.sqrt(n))))
        step = 32 * spread * math.sqrt(n) / size
        low = np.floor((x - mean) / step)
        part = (x - mean) / step - low
        at = low.astype(np.int64)
        pmf = np.bincount(at % size, p * (1 - part), size) + np.bincount((at + 1) % size, p * part, size)
        cdf = np.cumsum(np.roll(np.clip(np.fft.irfft(np.fft.rfft(pmf) ** n, size), 0.0, None), size // 2))
        tail = (1.0 - level) / 2.0
        lo, hi = np.searchsorted(cdf / cdf[-1], [tail, 1.0 - tail]) - size // 2
        return float(mean + lo * step / n), float(mean + hi * step / n)

    def _interval(sums: np.ndarray, n: int, level: float):
        tail = (1.0 - level) / 2.0 * 100.0
        lo, hi = np.percentile(sums / n, [tail, 100.0 - tail])
        return float(lo), float(hi)

    keys = list(keys)
    base_seed = random.getrandbits(62) if seed is None else int(seed)
    present = df.where(F.col(value).isNotNull())
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    x = F.col(value).cast("double")
    compact = present.groupBy(*keys, x.alias("__x")).agg(F.count(F.lit(1)).cast("double").alias("__c"))
    # Mean and count come from the compact rows, so the input is aggregated once for every branch.
    exact = compact.groupBy(*keys).agg((F.sum(F.col("__x") * F.col("__c")) / F.sum("__c")).alias("mean"),
                                       F.sum("__c").cast("bigint").alias("n"))
    sizes = compact.groupBy(*keys).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(BOOTSTRAP_CHUNK_VALUES))).cast("int").alias("__chunks"))
    chunked = (join_bounded(compact, sizes, keys, "inner", bound_by=present.select(*keys).distinct())
               .withColumn("__chunk", F.pmod(F.xxhash64("__x"), F.col("__chunks")).cast("int")))

    key_fields = [df.schema[k] for k in keys]
    single_schema = T.StructType(key_fields + [T.StructField("lo", T.DoubleType()),
                                               T.StructField("hi", T.DoubleType())])
    partial_schema = T.StructType(key_fields + [T.StructField("__sums", T.ArrayType(T.DoubleType())), T.StructField("__n", T.LongType())])

    def seed_of(key_values, chunk: int) -> int:
        material = repr([*key_values, int(chunk), base_seed])
        return int.from_bytes(hashlib.sha256(material.encode()).digest()[:8], "little")

    def whole_groups(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        # In order of value, so that a seed gives the same draws however the rows arrive.
        for key_values, g in pdf.sort_values("__x").groupby(keys, sort=False, dropna=False):
            key_values = key_values if isinstance(key_values, tuple) else (key_values,)
            x, c = g["__x"].to_numpy(np.float64), g["__c"].to_numpy(np.float64)
            limits = _exact_limits(x, c, level) or _grid_limits(x, c, level)
            if limits is None:
                limits = _interval(_resampled_sums(x, c, np.full(replicates, int(c.sum())), seed_of(key_values, 0)), int(c.sum()), level)
            rows.append((*key_values, *limits))
        return pd.DataFrame(rows, columns=[*keys, "lo", "hi"])

    def chunk_sums(pdf: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        key_values, chunk = tuple(group[k].iloc[0] for k in keys), int(group["__chunk"].iloc[0])
        held = np.array(group["__held"].iloc[0])
        # All chunks of a group deal out the same draws.
        dealt = np.random.default_rng(seed_of(key_values, -1)).multinomial(held.sum(), held / held.sum(), size=replicates)
        place = list(group["__chunks"].iloc[0]).index(chunk)
        pdf = pdf.sort_values("__x")
        sums = _resampled_sums(pdf["__x"].to_numpy(np.float64), pdf["__c"].to_numpy(np.float64), dealt[:, place], seed_of(key_values, chunk))
        return pd.DataFrame({k: [v] for k, v in zip(keys, key_values)} | {"__sums": [sums.tolist()], "__n": [int(held[place])]})

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = _interval(np.sum(np.stack(pdf["__sums"].to_list()), axis=0), int(pdf["__n"].sum()), level)
        return pd.DataFrame({k: [pdf[k].iloc[0]] for k in keys} | {"lo": [lo], "hi": [hi]})

    # Small groups travel together: each Python call handles a batch of whole groups, and the
    # number of batches grows with the data so that a batch stays near BOOTSTRAP_BATCH_VALUES rows.
    # The batches are spread over an explicit number of partitions, which adaptive execution does
    # not coalesce: small inputs would otherwise run every batch in one task, one after another.
    parallel = max(BOOTSTRAP_MIN_BATCHES, df.sparkSession.sparkContext.defaultParallelism)
    batches = chunked.agg(F.greatest(F.lit(parallel),
                                     F.ceil(F.count(F.lit(1)) / F.lit(BOOTSTRAP_BATCH_VALUES)))).scalar()
    cols = [*keys, "__chunk", "__x", "__c"]
    single = (chunked.where(F.col("__chunks") == 1).select(*cols)
              .withColumn("__batch", F.pmod(F.xxhash64(*keys), batches))
              .repartition(parallel, "__batch")
              .groupBy("__batch").applyInPandas(whole_groups, single_schema))
    large = chunked.where(F.col("__chunks") > 1).select(*cols)
    held = F.sort_array(F.collect_list(F.struct("__chunk", "__held")))
    shares = (large.groupBy(*keys, "__chunk").agg(F.sum("__c").cast("bigint").alias("__held")).groupBy(*keys).agg(held.alias("__all"))
              .select(*[F.col(k).alias(k) for k in keys], F.explode("__all.__chunk").alias("__chunk"), F.col("__all.__chunk").alias("__chunks"), F.col("__all.__held").alias("__held")))
    multi = (large.groupBy(*keys, "__chunk").cogroup(shares.groupBy(*keys, "__chunk")).applyInPandas(chunk_sums, partial_schema)
             .groupBy(*keys).applyInPandas(combine, single_schema))
    bands = single.unionByName(multi)
    return (exact.join(bands, keys, "inner")
            .select(*keys, "mean", "n",
                    F.least(F.col("lo"), F.col("mean")).alias("lo"),
                    F.greatest(F.col("hi"), F.col("mean")).alias("hi")))


def measure_densities(df: DataFrame, measures: Sequence[str], group: str, points: int = 200,
                      cut: float = 3.0) -> DataFrame:
    """Gaussian density of each measure per group, each on its own grid, weighted by group share.

    For every (group, measure) with at least two present values and some spread: Scott's bandwidth
    h = s * n^(-1/5); a grid of ``points`` points from the group's least value minus ``cut`` * h to
    its greatest plus ``cut`` * h; the density there; and ``weighted``, the density times the
    group's share of the measure's present values over all groups (the curves of all groups then
    sum to one density). Rows are collapsed to (group, measure, value, count) before the grid is
    expanded, so the work grows with distinct values, not rows.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("__x")) for m in measures])
    long = (df.where(F.col(group).isNotNull()).select(group, F.inline(pairs))
            .where(F.col("__x").isNotNull()))
    compact = long.groupBy(group, "measure", "__x").agg(F.count(F.lit(1)).alias("__c"))
    stats = (long.groupBy(group, "measure")
             .agg(F.count(F.lit(1)).alias("__n"), F.stddev_samp("__x").alias("__s"),
                  F.min("__x").alias("__lo"), F.max("__x").alias("__hi"))
             .where((F.col("__n") >= 2) & (F.col("__s") > 0))
             .withColumn("__h", F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))))
    totals = long.groupBy("measure").agg(F.count(F.lit(1)).alias("__total"))
    stats = join_bounded(stats, totals, "measure", "inner", bound_by=totals)
    grid = (join_bounded(compact, stats, [group, "measure"], "inner",
                         bound_by=long.select(group, "measure").distinct())
            .select(group, "measure", "__x", "__c", "__n", "__h", "__lo", "__hi", "__total",
                    F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")))
    start = F.col("__lo") - F.lit(cut) * F.col("__h")
    step = (F.col("__hi") - F.col("__lo") + F.lit(2.0 * cut) * F.col("__h")) / F.lit(float(points - 1))
    gx = start + (F.col("point") - 1).cast("double") * step
    z = (gx - F.col("__x")) / F.col("__h")
    sums = grid.groupBy(group, "measure", "point").agg(
        F.sum(F.col("__c") * F.exp(F.lit(-0.5) * z * z)).alias("__k"), F.first(gx).alias("x"),
        F.first("__n").alias("__n"), F.first("__h").alias("__h"), F.first("__total").alias("__total"))
    density = F.col("__k") / (F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi)))
    return sums.select(group, "measure", F.col("point").cast("int").alias("point"), "x",
                       density.alias("density"),
                       (density * F.col("__n") / F.col("__total")).alias("weighted"))
