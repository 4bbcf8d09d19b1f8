"""Observe-then-predict horizon tables over a daily panel.

A horizon table has one row per channel and start month M: predictors aggregated over an
observation part (the first ``n`` days of M, or whole months M..M+k-1) beside the label summed
over the whole horizon (months M..M+h-1, observation part included).

The panel is reduced once to per channel-month partials (sums and null counts of every
predictor over the first ``observe_days`` days and over the whole month, plus the label), then
range frames over a calendar month index slide across those partials. Every horizon is built from
the same partials, so the daily panel is scanned once however many tables are wanted, and no
window needs an explicit join between features and labels.

Null rule: a sum or mean is null when any daily value it covers is null. Means are unweighted
over days (sum of the daily values divided by the number of days covered), so two months of
different lengths are not averaged as monthly means.

Doubles are summed as ``decimal(38,12)``, which keeps small rates, so totals
are exact and do not depend on partitioning or row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.functions.dates import days_in_month, month_index
from revcast.session import tune_for_wide_plans
from revcast.schema import DOUBLE_FEATURES, FEATURES, HORIZON_COLUMNS, LABEL, MEAN_FEATURES

MONEY = "decimal(38,12)"


@dataclass(frozen=True)
class HorizonSpec:
    """One horizon table.

    ``observe_days``: when set, predictors cover days 1..observe_days of the start month;
    otherwise they cover ``feature_months`` whole months from the start month.
    ``label_months``: months summed into the label. ``drop_last``: valid start months dropped
    from the end of the period, beyond those that lack a full horizon.
    """

    name: str
    label_months: int
    feature_months: int = 1
    observe_days: int | None = None
    drop_last: int = 0


# The three tables of the revenue projection: 14 days to 1 month, 1 month to 2, and 2 months
# to 4 (which, like the original analysis, leaves out its last valid start month).
H14D_1M = HorizonSpec("14d_1m", label_months=1, observe_days=14)
H1M_2M = HorizonSpec("1m_2m", label_months=2, feature_months=1)
H2M_4M = HorizonSpec("2m_4m", label_months=4, feature_months=2, drop_last=1)
STANDARD_HORIZONS = (H14D_1M, H1M_2M, H2M_4M)


def _value(c: str) -> Column:
    v = F.col(c)
    return v.cast(MONEY) if c in DOUBLE_FEATURES or c == LABEL else v


def monthly_partials(panel: DataFrame, observe_days: int = 14) -> DataFrame:
    """Per (channel_id, year, month): day counts, and for every predictor the sum and null count
    over the first ``observe_days`` days (suffix ``__o``) and over the whole month (``__m``), and
    the label's sum and null count over the month.

    Doubles become exact decimals once per row, before the sums that share them.
    """
    panel = panel.withColumns({f"{c}__v": _value(c) for c in [*FEATURES, LABEL]})
    observed = F.dayofmonth(F.col("datestamp")) <= observe_days
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("days__m"),
        F.count_if(observed).alias("days__o"),
    ]
    for c in FEATURES:
        v, missing = F.col(f"{c}__v"), F.col(c).isNull()
        aggs += [
            F.sum(F.when(observed, v)).alias(f"{c}__o"),
            F.count_if(observed & missing).alias(f"{c}__on"),
            F.sum(v).alias(f"{c}__m"),
            F.count_if(missing).alias(f"{c}__mn"),
        ]
    label, label_missing = F.col(f"{LABEL}__v"), F.col(LABEL).isNull()
    aggs += [
        F.sum(label).alias(f"{LABEL}__m"),
        F.count_if(label_missing).alias(f"{LABEL}__mn"),
        F.sum(F.when(observed, label)).alias(f"{LABEL}__o"),
        F.count_if(observed & label_missing).alias(f"{LABEL}__on"),
    ]
    return panel.groupBy("channel_id", "year", "month").agg(*aggs)


def complete_partials(partials: DataFrame, months: DataFrame) -> DataFrame:
    """Partials of the channels observed on every day of every month of the period, joined to
    the month dimension (``mi``, ``month_days``, ``month_rank``)."""
    expected = expected_days(months).select("expected_days").scalar()
    channel_days = F.sum(F.col("days__m")).over(Window.partitionBy("channel_id"))
    base = partials.join(F.broadcast(months), ["year", "month"])
    return (
        base.withColumn("_channel_days", channel_days)
        .where(F.col("_channel_days") == expected)
        .drop("_channel_days")
    )


def period_months(partials: DataFrame) -> DataFrame:
    """The distinct calendar months of the period with their length, index and rank.

    Bounded by the calendar (twelve rows a year), so it is safe to broadcast.
    """
    months = partials.select("year", "month").distinct()
    mi = month_index(F.col("year"), F.col("month"))
    return months.select(
        "year",
        "month",
        mi.alias("mi"),
        days_in_month(F.make_date(F.col("year"), F.col("month"), F.lit(1))).alias("month_days"),
        F.row_number().over(Window.orderBy(mi)).alias("month_rank"),
    )


def expected_days(months: DataFrame) -> DataFrame:
    """One row: number of months and the total days a fully observed channel must have."""
    return months.agg(
        F.count(F.lit(1)).alias("months"), F.sum("month_days").cast("bigint").alias("expected_days")
    )


def _guarded_sum(w: Window, c: str, nulls: str) -> tuple[Column, Column]:
    total = F.sum(F.col(c)).over(w)
    missing = F.sum(F.col(nulls)).over(w)
    return total, missing


def _horizon_columns(spec: HorizonSpec, by_channel: Window, nulls: str) -> list[Column]:
    """Predictor and label expressions of one horizon over channel-month partials."""
    if spec.observe_days is not None:
        w = by_channel.rangeBetween(0, 0)
        suffix, days = "__o", "days__o"
    else:
        w = by_channel.rangeBetween(0, spec.feature_months - 1)
        suffix, days = "__m", "days__m"
    cols: list[Column] = []
    covered = F.sum(F.col(days)).over(w)
    for c in FEATURES:
        total, missing = _guarded_sum(w, f"{c}{suffix}", f"{c}{suffix}n")
        if c in MEAN_FEATURES:
            value = total.cast("double") / covered.cast("double")
        elif c in DOUBLE_FEATURES:
            value = total.cast("double")
        else:
            value = total
        if nulls == "propagate":
            value = F.when(missing == 0, value)
        cols.append(value.alias(c))
    lw = by_channel.rangeBetween(0, spec.label_months - 1)
    label, label_missing = _guarded_sum(lw, f"{LABEL}__m", f"{LABEL}__mn")
    label = label.cast("double")
    if nulls == "propagate":
        label = F.when(label_missing == 0, label)
    cols.append(label.alias(LABEL))
    cols.append((F.count(F.lit(1)).over(lw) == spec.label_months).alias("_full"))
    return cols


def horizon_frame(
    partials: DataFrame,
    months: DataFrame,
    specs: tuple[HorizonSpec, ...] = STANDARD_HORIZONS,
    nulls: str = "propagate",
    require_complete: bool = True,
) -> DataFrame:
    """One row per channel and start month with every horizon's columns side by side, named
    ``<horizon>__<column>``, plus ``<horizon>___valid``; see :func:`horizon_table`.

    Columns are flat (not nested in structs) so that the optimizer handles each window
    expression once.
    """
    if nulls not in ("propagate", "skip"):
        raise ValueError("nulls must be 'propagate' or 'skip'")
    tune_for_wide_plans(partials.sparkSession)
    totals = expected_days(months)
    expected = totals.select("expected_days").scalar()
    n_months = totals.select("months").scalar()
    base = partials.join(F.broadcast(months), ["year", "month"])
    by_channel = Window.partitionBy("channel_id").orderBy("mi")
    channel_days = F.sum(F.col("days__m")).over(Window.partitionBy("channel_id"))
    out = [
        F.col("channel_id"),
        F.make_date(F.col("year"), F.col("month"), F.lit(1)).alias("window_start"),
        F.col("year"),
        F.col("month"),
        (channel_days == expected).alias("_complete"),
    ]
    for spec in specs:
        cols = _horizon_columns(spec, by_channel, nulls)
        in_period = F.col("month_rank") <= n_months - spec.label_months - spec.drop_last + 1
        *values, full = cols
        out += [v.alias(f"{spec.name}__{c}") for v, c in zip(values, HORIZON_COLUMNS[4:])]
        out.append((full & in_period).alias(f"{spec.name}___valid"))
    frame = base.select(*out)
    if require_complete:
        frame = frame.where(F.col("_complete"))
    return frame


def select_horizon(frame: DataFrame, spec: HorizonSpec) -> DataFrame:
    """The rows and columns of one horizon from :func:`horizon_frame`."""
    return frame.where(F.col(f"{spec.name}___valid")).select(
        "channel_id",
        "window_start",
        "year",
        "month",
        *[F.col(f"{spec.name}__{c}").alias(c) for c in HORIZON_COLUMNS[4:]],
    )


def horizon_table(
    panel: DataFrame,
    spec: HorizonSpec,
    nulls: str = "propagate",
    require_complete: bool = True,
) -> DataFrame:
    """The horizon table ``spec`` over a daily panel.

    Only channels observed on every day of every month of the period are used when
    ``require_complete`` (the default). ``nulls='skip'`` ignores null daily values instead of
    propagating them.
    """
    return horizon_of_months(monthly_partials(panel, observe_days=spec.observe_days or 14), spec, nulls, require_complete)


def horizon_of_months(
    partials: DataFrame, spec: HorizonSpec, nulls: str = "propagate", require_complete: bool = True
) -> DataFrame:
    """:func:`horizon_table` from the panel's :func:`monthly_partials`, which it reads several times."""
    frame = horizon_frame(partials, period_months(partials), (spec,), nulls, require_complete)
    return select_horizon(frame, spec)


def horizon_tables(panel: DataFrame, specs: tuple[HorizonSpec, ...] = STANDARD_HORIZONS) -> DataFrame:
    """All horizons of ``specs`` from one pass over the panel, tagged by ``horizon`` name."""
    observe = {s.observe_days for s in specs if s.observe_days is not None}
    if len(observe) > 1:
        raise ValueError("one combined run supports a single observation length in days")
    partials = monthly_partials(panel, observe_days=observe.pop() if observe else 14)
    frame = horizon_frame(partials, period_months(partials), specs)
    tagged = F.array(
        *[
            F.struct(
                F.lit(s.name).alias("horizon"),
                F.col(f"{s.name}___valid").alias("_valid"),
                *[F.col(f"{s.name}__{c}").alias(c) for c in HORIZON_COLUMNS[4:]],
            )
            for s in specs
        ]
    )
    exploded = frame.select("channel_id", "window_start", "year", "month", F.explode(tagged).alias("h"))
    return exploded.where(F.col("h._valid")).select(
        F.col("h.horizon").alias("horizon"),
        "channel_id",
        "window_start",
        "year",
        "month",
        *[F.col(f"h.{c}").alias(c) for c in HORIZON_COLUMNS[4:]],
    )


def _finished(c: str, total: Column, missing: Column, covered: Column) -> Column:
    """A predictor or label from its exact total over the covered days; null if a daily value is."""
    value = total
    if c in MEAN_FEATURES:
        value = total.cast("double") / covered.cast("double")
    elif c in DOUBLE_FEATURES or c == LABEL:
        value = total.cast("double")
    return F.when(missing == 0, value).alias(c)


def month_rows(partials: DataFrame, observe_days: int = 14, finished: bool = True) -> DataFrame:
    """A row per channel and month that the channel has in full, whatever other months it misses.

    Predictors cover the first ``observe_days`` days, the label the month; ``revenue_to_date`` is the
    revenue of the observed days. With ``finished=False`` those days suffice, and the label covers
    the days received so far. ``partials`` must observe as many days (:func:`monthly_partials`).
    """
    first = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    enough = F.col("days__m") == days_in_month(first) if finished else F.col("days__o") == observe_days
    return partials.where(enough).select(
        "channel_id",
        first.alias("window_start"),
        "year",
        "month",
        *[_finished(c, F.col(f"{c}__o"), F.col(f"{c}__on"), F.col("days__o")) for c in FEATURES],
        _finished(LABEL, F.col(f"{LABEL}__m"), F.col(f"{LABEL}__mn"), F.col("days__m")),
        F.when(F.col(f"{LABEL}__on") == 0, F.col(f"{LABEL}__o").cast("double")).alias("revenue_to_date"),
    )


def window_rows(partials: DataFrame, start: str, spec: HorizonSpec) -> DataFrame:
    """The row of every channel that has each day of the one window of ``spec`` starting at ``start``
    (first day of a month); days outside the window don't matter."""
    first = F.lit(start).cast("date")
    offset = month_index(F.col("year"), F.col("month")) - month_index(F.year(first), F.month(first))
    observed = offset < spec.feature_months
    columns = [(c, F.when(observed, F.col(f"{c}__m")), F.when(observed, F.col(f"{c}__mn"))) for c in FEATURES]
    columns.append((LABEL, F.col(f"{LABEL}__m"), F.col(f"{LABEL}__mn")))
    sums = [F.sum("days__m").alias("_days"), F.sum(F.when(observed, F.col("days__m"))).alias("_observed")]
    for c, total, missing in columns:
        sums += [F.sum(total).alias(f"{c}__t"), F.sum(missing).alias(f"{c}__n")]
    totals = partials.where((offset >= 0) & (offset < spec.label_months)).groupBy("channel_id").agg(*sums)
    return totals.where(F.col("_days") == F.datediff(F.add_months(first, spec.label_months), first)).select(
        "channel_id",
        first.alias("window_start"),
        *[_finished(c, F.col(f"{c}__t"), F.col(f"{c}__n"), F.col("_observed")) for c, _, _ in columns],
    )
