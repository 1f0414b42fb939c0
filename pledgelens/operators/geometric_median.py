"""Compute the geometric median of each group of points, with a guaranteed error bound.

Each iteration is a single aggregation over the points, so groups can be arbitrarily large. An iteration evaluates
several candidates per group: the Weiszfeld step as modified by Vardi and Zhang (2000), which guarantees descent;
damped Newton steps, which converge quickly; and the nearest input point, since the median often coincides with one.
"""

from pyspark.sql import DataFrame

from pledgelens.errors import NotConverged
from pledgelens.functions.sql import literal, only_if, project, named_struct, summarise
from pledgelens.operators.lookups import Lookup
from pledgelens.operators.reshape import union_by_name
from pledgelens.sources.scratch import spooled

MAX_ITERATIONS = 200
NEWTON_DAMPINGS = (1.0, 0.3, 0.1)
_DISTANCE_EPSILON = "1e-9"
_RIDGE = "1e-6"


def compute_geometric_medians(
    points: DataFrame, groups: Lookup, tolerance: float
) -> DataFrame:
    """Return the geometric median (``x``, ``y``) of each group of points and its ``mean_distance`` to them.

    The mean distance is within a relative ``tolerance`` of the optimum. ``groups`` bounds the number of groups,
    which determines whether the candidates are broadcast. ``points`` is read once per iteration.
    """
    keys = list(groups.keys)
    coordinate_median = named_struct(
        x="percentile_approx(x, 0.5, 100)", y="percentile_approx(y, 0.5, 100)"
    )
    candidates = summarise(
        points,
        keys,
        trials=f"array({coordinate_median}, {named_struct(x='avg(x)', y='avg(y)')})",
    )
    converged = []
    for _ in range(MAX_ITERATIONS):
        points_with_candidates = groups.holding(candidates).attach(points, "trials")
        best = spooled(_select_best_candidates(points_with_candidates, keys, tolerance))
        converged.append(
            best.filter("proven").selectExpr(*keys, "x", "y", "mean_distance")
        )
        candidates = _generate_candidates(best.filter("NOT proven"), keys)
        if candidates.isEmpty():
            return union_by_name(converged)
    raise NotConverged(
        f"geometric medians are not proven after {MAX_ITERATIONS} passes"
    )


def _select_best_candidates(
    points_with_candidates: DataFrame, keys: list[str], tolerance: float
) -> DataFrame:
    """Evaluate all candidates and keep the one with the lowest mean distance in each group.

    By convexity, ``mean * (1 - slope) / (1 + slope)`` is a lower bound on the optimum, where ``slope`` is the norm
    of the smallest subgradient of the mean distance at a candidate. The convergence check uses this bound.
    """
    offsets = project(
        points_with_candidates.selectExpr(
            *keys, "x", "y", "posexplode(trials) AS (trial, at)"
        ),
        "*",
        dx="x - at.x",
        dy="y - at.y",
        distance="sqrt(dx * dx + dy * dy)",
        apart=only_if(f"distance > {_DISTANCE_EPSILON}", "distance"),
        weight="coalesce(1 / apart, 0)",
        curve="weight * weight * weight",
    )
    candidate_stats = summarise(
        offsets,
        [*keys, "trial"],
        x="first(at.x)",
        y="first(at.y)",
        mean_distance="avg(distance)",
        points="count(*)",
        coincident="count(*) - count(apart)",
        weight="sum(weight)",
        pull_x="sum(weight * dx)",
        pull_y="sum(weight * dy)",
        curve_xx="sum(curve * dy * dy)",
        curve_xy="-sum(curve * dx * dy)",
        curve_yy="sum(curve * dx * dx)",
        nearest_x="min_by(x, apart)",
        nearest_y="min_by(y, apart)",
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    with_lower_bound = project(
        candidate_stats,
        "*",
        pull="hypot(pull_x, pull_y)",
        net_pull="greatest(pull - coincident, 0)",
        least_mean="mean_distance * (points - net_pull) / (points + net_pull)",
    )
    ranked = project(
        with_lower_bound,
        "*",
        proven=f"mean_distance <= {literal(1 + tolerance)} * max(least_mean) OVER ({partition_clause})",
        place=f"row_number() OVER ({partition_clause} ORDER BY mean_distance, trial)",
    )
    return ranked.filter("place = 1")


def _generate_candidates(best: DataFrame, keys: list[str]) -> DataFrame:
    """Generate the candidate positions for the next iteration.

    Newton steps are clipped to twice the mean distance, since the median lies within that radius.
    """
    steps = project(
        best,
        "*",
        push_x="pull_x * net_pull / pull",
        push_y="pull_y * net_pull / pull",
        xx=f"curve_xx + {_RIDGE} * weight",
        yy=f"curve_yy + {_RIDGE} * weight",
        newton_x="(yy * push_x - curve_xy * push_y) / (xx * yy - curve_xy * curve_xy)",
        newton_y="(xx * push_y - curve_xy * push_x) / (xx * yy - curve_xy * curve_xy)",
        reach="least(1D, try_divide(2 * mean_distance, hypot(newton_x, newton_y)))",
    )
    candidates = [
        named_struct(x="x + push_x / weight", y="y + push_y / weight"),
        named_struct(x="nearest_x", y="nearest_y"),
        *(
            named_struct(
                x=f"x + {literal(damping)} * reach * newton_x",
                y=f"y + {literal(damping)} * reach * newton_y",
            )
            for damping in NEWTON_DAMPINGS
        ),
    ]
    return project(steps, *keys, trials=f"array({', '.join(candidates)})")
