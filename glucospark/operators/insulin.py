"""Insulin on board (IOB): bolus insulin still acting, decaying linearly.

With total bolus ``b`` (meal bolus plus delivered bolus, basal excluded), an
action time of ``A`` minutes and readings every ``d`` minutes (so
``n = A // d`` steps, 48 by default):

    iob[t] = sum over k = 0..min(t, n) of b[t - k] * (1 - k / n)

A dose weighs 1 when given, 1/48 at lag 47 and nothing from lag 48. Lags count
rows, not elapsed minutes.

Two forms are provided:

* ``insulin_on_board`` - a continuous series over a long table, as a sum of
  ``lag`` terms within blocks that overlap by the lags;
* ``window_iob`` - IOB inside one window's context array, using only the doses in
  that array (higher-order array functions, no shuffle at all).
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucospark.operators.ordering import with_global_position
from glucospark.session import materialize

ACTION_MINUTES = 240
STEP_MINUTES = 5
#: Readings that one task orders at once.
ROWS_PER_BLOCK = 200_000


def decay_steps(action_minutes: int = ACTION_MINUTES, step_minutes: int = STEP_MINUTES) -> int:
    return action_minutes // step_minutes


def total_bolus(meal: Column | str = "meal_bolus", bolus: Column | str = "bolus") -> Column:
    """Meal bolus plus delivered bolus, each NULL or NaN read as 0."""
    def fill(c):
        c = F.col(c) if isinstance(c, str) else c
        return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)

    return fill(meal) + fill(bolus)


def in_overlapping_blocks(df: DataFrame, order: list[Column], overlap: int, rows_per_block: int) -> DataFrame:
    """Deal rows out in ``order`` to blocks that also hold the last ``overlap`` rows of the block before.

    Adds ``_block``, and ``_carried`` for the copies. Whatever looks back at most
    ``overlap`` rows has the same result in a block as over all rows.
    """
    placed = with_global_position(materialize(df, "rows-in-order"), order, "_pos")
    block, place = F.floor((F.col("_pos") - 1) / rows_per_block), F.pmod(F.col("_pos") - 1, F.lit(rows_per_block))
    blocks = F.when(place >= rows_per_block - overlap, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    dealt = placed.withColumn("_ahead", F.explode(blocks))
    return dealt.withColumn("_block", block + F.col("_ahead")).withColumn("_carried", F.col("_ahead") == 1).drop("_pos", "_ahead")


def insulin_on_board(
    df: DataFrame,
    dose_col: str,
    partition_cols: list[str],
    order_cols: list[str],
    out_col: str = "iob",
    action_minutes: int = ACTION_MINUTES,
    step_minutes: int = STEP_MINUTES,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the continuous IOB of ``dose_col`` per partition, in ``order_cols`` order.

    A partition of any size is spread over blocks, such as all rows without a patient.
    """
    n = decay_steps(action_minutes, step_minutes)
    if rows_per_block < n:
        raise ValueError(f"a block must hold at least {n} rows")
    order = [F.col(c).asc_nulls_first() for c in [*partition_cols, *order_cols]]
    dealt = in_overlapping_blocks(df, order, n - 1, rows_per_block)
    w = Window.partitionBy("_block", *partition_cols).orderBy(*order_cols)
    terms = [
        F.coalesce(F.lag(dose_col, k).over(w), F.lit(0.0)) * F.lit((n - k) / n)
        for k in range(n)
    ]
    return dealt.withColumn(out_col, reduce(add, terms)).where("NOT _carried").drop("_block", "_carried")


def window_iob(
    x: Column | str,
    meal_channel: int = 2,
    bolus_channel: int = 3,
    action_minutes: int = ACTION_MINUTES,
    step_minutes: int = STEP_MINUTES,
) -> Column:
    """IOB at every step of a context matrix, from the doses inside it only."""
    n = decay_steps(action_minutes, step_minutes)
    xc = F.col(x) if isinstance(x, str) else x
    doses = F.transform(xc, lambda r: r[meal_channel] + r[bolus_channel])

    def iob_from(b):
        return F.transform(
            F.sequence(F.lit(0), F.size(b) - 1),
            lambda t: F.aggregate(
                F.sequence(F.greatest(F.lit(0), t - (n - 1)), t),
                F.lit(0.0),
                lambda acc, s: acc + b[s] * (F.lit(float(n)) - (t - s)) / F.lit(float(n)),
            ),
        )

    # Spark does not share subexpressions inside lambdas; binding the dose array
    # to a lambda variable computes it once per window instead of once per term.
    return F.transform(F.array(doses), iob_from)[0]


def append_channel(x: Column | str, values: Column) -> Column:
    """Append one value to every step of a context matrix."""
    xc = F.col(x) if isinstance(x, str) else x
    return F.zip_with(xc, values, lambda r, v: F.concat(r, F.array(v)))


def with_window_iob(df: DataFrame, x_col: str = "x", out_col: str = "x5") -> DataFrame:
    """Add the context matrix with IOB appended as the last channel."""
    return df.withColumn(out_col, append_channel(x_col, window_iob(x_col)))
