"""Row-local campaign features: goal ranges, bins, categorical crosses and numeric crosses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The open-ended top goal bucket, and the value both bounds take for it.
GOAL_TOP_TEXT = "100000+"
GOAL_TOP_VALUE = 100000
RANGE_PATTERN = r"^([0-9]+)-([0-9]+)$"

# Right-closed bins (lower edge excluded, upper edge included) and their labels.
DURATION_EDGES = [-1, 30, 45, 60, 100]
DURATION_LABELS = ["bins_d1", "bins_d2", "bins_d3", "bins_d4"]
GOAL_EDGES = [-1, 19999, 49999, 79999, 99999, None]
GOAL_LABELS = ["bins_g1", "bins_g2", "bins_g3", "bins_g4", "bins_g5"]
MISSING_TEXT = "nan"

RANGE_COLUMNS = [
    "goal_min", "goal_max", "goal_upper_flag", "goal_lower_flag", "goal_mean", "goal_q25", "goal_q75",
]


def goal_bounds(goal: Column) -> tuple[Column, Column]:
    """Lower and upper bound of a range text such as ``8001-9000`` or ``100000+``; null if malformed."""
    text = F.btrim(goal, F.lit(" \t\n\x0b\f\r"))
    is_range = text.rlike(RANGE_PATTERN)
    top = text == F.lit(GOAL_TOP_TEXT)
    lo = F.when(top, F.lit(GOAL_TOP_VALUE).cast("bigint")).when(
        is_range, F.regexp_extract(text, RANGE_PATTERN, 1).try_cast("bigint"))
    hi = F.when(top, F.lit(GOAL_TOP_VALUE).cast("bigint")).when(
        is_range, F.regexp_extract(text, RANGE_PATTERN, 2).try_cast("bigint"))
    # A range whose bound overflows is malformed: both bounds become null together.
    ok = lo.isNotNull() & hi.isNotNull()
    return F.when(ok, lo), F.when(ok, hi)


def with_range_features(df: DataFrame, goal: str = "goal") -> DataFrame:
    """Bounds, flags, midpoint and quartile points of the goal range (all null when malformed)."""
    lo, hi = goal_bounds(F.col(goal))
    df = df.withColumns({"goal_min": lo, "goal_max": hi})
    span = F.col("goal_max").cast("double") - F.col("goal_min").cast("double")
    base = F.col("goal_min").cast("double")
    return df.withColumns({
        "goal_upper_flag": F.col("goal_min") == F.lit(GOAL_TOP_VALUE),
        "goal_lower_flag": F.col("goal_min") == F.lit(1),
        "goal_mean": (F.col("goal_min").cast("double") + F.col("goal_max").cast("double")) / 2.0,
        "goal_q25": base + 0.25 * span,
        "goal_q75": base + 0.75 * span,
    })


def right_closed_bins(x: Column, edges: Sequence[float | None], labels: Sequence[str]) -> Column:
    """Label of the bin ``(edges[i], edges[i+1]]`` holding x; ``None`` as an edge means no upper limit.

    Values outside every bin, and nulls, give the text ``nan``.
    """
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = x > F.lit(lo)
        if hi is not None:
            cond = cond & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(MISSING_TEXT))


def with_bins(df: DataFrame) -> DataFrame:
    """``bins_duration`` and ``bins_goal`` (on goal_max, which must already be present)."""
    return df.withColumns({
        "bins_duration": right_closed_bins(F.col("duration"), DURATION_EDGES, DURATION_LABELS),
        "bins_goal": right_closed_bins(F.col("goal_max"), GOAL_EDGES, GOAL_LABELS),
    })


def as_text(c: str | Column) -> Column:
    """A column read as text, with null spelled ``nan``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(MISSING_TEXT))


def concat_keys(parts: Sequence[str | Column], sep: str = "") -> Column:
    """Parts read as text (null as ``nan``) and joined with ``sep`` (none by default)."""
    return F.concat_ws(sep, *[as_text(p) for p in parts]) if sep else F.concat(*[as_text(p) for p in parts])


CROSS_LEFT = ["country", "bins_duration", "bins_goal", "bins_DurationGoal"]
CROSS_RIGHT = ["category1", "category2", "category3"]
CROSS_COLUMNS = [f"{a}__{b}" for a in CROSS_LEFT for b in CROSS_RIGHT]


def with_categorical_crosses(df: DataFrame, sep: str = "") -> DataFrame:
    """``category3``, ``bins_DurationGoal`` and the twelve ``a__b`` crosses; needs the bins."""
    df = df.withColumns({
        "category3": concat_keys(["category1", "category2"], sep),
        "bins_DurationGoal": concat_keys(["bins_duration", "bins_goal"], sep),
    })
    return df.withColumns({f"{a}__{b}": concat_keys([a, b], sep) for a in CROSS_LEFT for b in CROSS_RIGHT})


NUMERIC_CROSS_COLUMNS = [
    f"{kind}_goal{x}_duration" for x in ("Max", "Min", "Mean") for kind in ("ratio", "prod")
]


def with_numeric_crosses(df: DataFrame) -> DataFrame:
    """Goal bound over (duration + 1) and goal bound times duration, for the max, min and mean."""
    d = F.col("duration").cast("double")
    out = {}
    for x, src in (("Max", "goal_max"), ("Min", "goal_min"), ("Mean", "goal_mean")):
        g = F.col(src).cast("double")
        out[f"ratio_goal{x}_duration"] = F.try_divide(g, d + 1.0)
        out[f"prod_goal{x}_duration"] = g * d
    return df.withColumns(out)


BASE_FEATURE_COLUMNS = (
    RANGE_COLUMNS + ["bins_duration", "bins_goal", "category3", "bins_DurationGoal"] + CROSS_COLUMNS
    + NUMERIC_CROSS_COLUMNS
)


def with_base_features(df: DataFrame) -> DataFrame:
    """All row-local campaign features in one projection chain."""
    return with_numeric_crosses(with_categorical_crosses(with_bins(with_range_features(df))))
