"""Feature drift: how each feature's distribution per calendar year departs from training.

Per series and feature the training rows give ten bins through their exact
nearest-rank deciles; every calendar year's share of rows per bin is compared
with the training share by the population stability index

    psi = sum over bins of (s - b) * ln(s / b),

with both shares floored so that an empty bin stays finite.

Exact deciles need ranks, but not a sort of every value of every feature.
Approximate quantiles a little below and above each decile cut the values into slots.
Counting the slots tells which one holds each decile and at which place, and only
the few values in those slots are put in order. Any cuts give the same deciles; good
ones leave fewer values to order. No table with a row per bar and feature is stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.series import SERIES_KEYS

#: Number of bins; the edges are the 1st to 9th deciles.
N_BINS = 10

#: Smallest share a bin may take in the index.
SHARE_FLOOR = 0.0001

#: How far below and above a decile the cuts around it are placed, as a share of rows.
CUT_MARGIN = 0.005

#: Accuracy of the approximate quantiles that serve as cuts.
CUT_ACCURACY = 1_000


def bin_of(value: Column, edges: Column) -> Column:
    """0-based bin: the number of edges below the value (a value equal to an edge goes to the lower bin)."""
    return F.size(F.filter(edges, lambda e: value > e))


def _per_feature(rows: DataFrame, keep: Sequence[str], features: Sequence[str], **values) -> DataFrame:
    """One row per row and feature: ``keep``, ``feature``, and what each function in ``values`` makes of its name."""
    made = [F.struct(F.lit(f).alias("feature"), *[make(f).alias(name) for name, make in values.items()]) for f in features]
    return rows.select(*keep, F.explode(F.array(*made)).alias("_of")).select(*keep, "_of.*")


def decile_edges(rows: DataFrame, keys: Sequence[str], features: Sequence[str], n_bins: int = N_BINS, margin: float = CUT_MARGIN) -> DataFrame:
    """Per group and ``feature``, ``edges``: the nearest-rank percentiles 1/n_bins .. (n_bins-1)/n_bins, ascending.

    The nearest-rank percentile p of n values is the value at rank ceil(p * n),
    computed in integers as (d * n + n_bins - 1) div n_bins for p = d / n_bins.
    """
    shares = sorted(min(1.0, max(0.0, d / n_bins + side)) for d in range(1, n_bins) for side in (-margin, margin))
    cuts = rows.groupBy(*keys).agg(*[F.percentile_approx(f, shares, CUT_ACCURACY).alias(f"_cuts_{f}") for f in features])
    placed = _per_feature(
        rows.join(cuts, list(keys)), keys, features, value=F.col, slot=lambda f: bin_of(F.col(f), F.col(f"_cuts_{f}"))
    )
    group = [*keys, "feature"]
    slots = placed.groupBy(*group, "slot").agg(F.count(F.lit(1)).alias("_size"))
    lower = Window.partitionBy(*group).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumns({
        "_before": F.coalesce(F.sum("_size").over(lower), F.lit(0)),
        "_n": F.sum("_size").over(Window.partitionBy(*group)),
    })

    def target(d: Column) -> Column:
        rank = F.floor((d * F.col("_n") + F.lit(n_bins - 1)) / F.lit(n_bins))
        return F.struct(d.alias("decile"), (rank - F.col("_before")).alias("place"))

    targets = F.transform(F.sequence(F.lit(1), F.lit(n_bins - 1)), target)
    targets = F.filter(targets, lambda t: t["place"].between(1, F.col("_size")))
    wanted = slots.select(*group, "slot", targets.alias("_targets")).where(F.size("_targets") > 0)

    values = placed.join(wanted, [*group, "slot"]).groupBy(*group, "slot", "value").agg(F.count(F.lit(1)).alias("_size"), F.first("_targets").alias("_targets"))
    upto = F.sum("_size").over(Window.partitionBy(*group, "slot").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    values = values.withColumn("_upto", upto)
    hits = F.filter("_targets", lambda t: (t["place"] <= F.col("_upto")) & (t["place"] > F.col("_upto") - F.col("_size")))
    found = values.select(*group, "value", F.explode(hits).alias("_hit"))
    in_order = F.array_sort(F.collect_list(F.struct("_hit.decile", "value")))
    return found.groupBy(*group).agg(F.transform(in_order, lambda e: e["value"]).alias("edges"))


def stability_index(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    period: Column,
    is_base: Column,
    n_bins: int = N_BINS,
    floor: float = SHARE_FLOOR,
    margin: float = CUT_MARGIN,
) -> DataFrame:
    """Per (keys, feature, period): ``n`` rows and ``psi`` of the period against the base rows.

    ``is_base`` marks the rows whose deciles define the bins and whose shares are
    the baseline. Groups without such rows are left out.
    """
    rows = rows.select(*keys, *features, period.alias("_period"), is_base.alias("_base"))
    edges = decile_edges(rows.where("_base"), keys, features, n_bins, margin)
    edges = edges.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("feature", "edges"))).alias("_edges"))
    binned = _per_feature(
        rows.join(edges, list(keys)), [*keys, "_period", "_base"], features, _bin=lambda f: bin_of(F.col(f), F.col("_edges")[f])
    )
    group = [*keys, "feature"]
    cells = binned.groupBy(*group, "_period", "_bin").agg(F.count(F.lit(1)).alias("_c"), F.count_if("_base").alias("_bc"))
    bins = F.sequence(F.lit(0), F.lit(n_bins - 1))

    def counts(column: str) -> Column:
        """``column`` summed per bin, as a map."""
        return F.map_from_entries(F.collect_list(F.struct("_bin", column)))

    base = cells.groupBy(*group, "_bin").agg(F.sum("_bc").alias("_bc"))
    base = base.groupBy(*group).agg(counts("_bc").alias("_base"), F.sum("_bc").alias("_bn"))
    periods = cells.groupBy(*group, "_period").agg(counts("_c").alias("_counts"), F.sum("_c").alias("n"))

    def share(of: str, total: str, b: Column) -> Column:
        return F.greatest(F.coalesce(F.try_element_at(F.col(of), b), F.lit(0)) / F.col(total), F.lit(floor))

    def term(b: Column) -> Column:
        now, then = share("_counts", "n", b), share("_base", "_bn", b)
        return (now - then) * F.log(now / then)

    psi = F.aggregate(F.transform(bins, term), F.lit(0.0), lambda total, x: total + x)
    return periods.join(base, group).select(*group, "_period", "n", psi.alias("psi"))


def drift_by_year(
    features_with_split: DataFrame,
    feature_cols: Sequence[str],
    series_keys: Sequence[str] = SERIES_KEYS,
    base_split: str = "train",
    margin: float = CUT_MARGIN,
) -> DataFrame:
    """Population stability of every feature per calendar year against the ``base_split`` rows."""
    out = stability_index(features_with_split, series_keys, feature_cols, F.year("bar_time"), F.col("split") == base_split, margin=margin)
    return out.select(*series_keys, "feature", F.col("_period").cast("int").alias("year"), F.col("n").cast("long").alias("n"), "psi")
