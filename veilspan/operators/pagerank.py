"""PageRank on DataFrames, with a guaranteed error bound.

Dangling vertices teleport uniformly, just like the random surfer's own jump. The scores are
then proportional to the solution of ``x = 1 + damping * flow(x)``, which needs no global sum
in each step. If a step changes no vertex by more than some tolerance, the relative error of
every value is within that tolerance.

Plain steps reduce the error only by a factor of ``damping`` each. So steps run in cycles, and each
cycle ends with the linear combination of its steps that minimizes the residual (reduced rank
extrapolation). That needs only the Gram matrix of the steps, which is small regardless of graph
size. Each cycle is one query and saves one table.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from veilspan.functions.numbers import double
from veilspan.operators.frames import aggregate
from veilspan.operators.skew import Lookup, repeated_join
from veilspan.sources import scratch

STEPS_PER_CYCLE = 12
MAX_CYCLES = 200

_STEPS = [f"step_{i}" for i in range(STEPS_PER_CYCLE + 1)]

# Upper bound on the size of a vertex row with all steps of a cycle, relative to a row with one.
_HISTORY_GROWTH = 3


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Return each ``vertex`` with its PageRank ``score``; the scores are positive and sum to 1.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    initial = Lookup.save(vertices.selectExpr("vertex", "0D AS value", "1D AS step"))
    state = initial.table
    history_bytes = initial.n_bytes * _HISTORY_GROWTH
    folder = scratch.create_scratch_folder(state.sparkSession)
    with repeated_join(
        _build_transition_weights(state, edges, damping), "vertex", history_bytes
    ) as join_edges:
        for _ in range(MAX_CYCLES):
            history = state.withColumnRenamed("step", _STEPS[0])
            for step_column in _STEPS[1:]:
                history = _with_step(
                    join_edges(history), history.columns[1:], step_column
                )
            previous_folder, folder = folder, scratch.create_scratch_folder(
                state.sparkSession
            )
            state, error, total = _extrapolate(scratch.save_in(folder, history))
            previous_folder.discard()
            if error <= tolerance:
                return state.selectExpr(
                    "vertex", f"(value + step) / {double(total)} AS score"
                )
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _build_transition_weights(
    vertices: DataFrame, edges: DataFrame, damping: float
) -> Lookup:
    """Compute the ``share`` of each vertex's step that is propagated to each ``target``.

    Each vertex also gets a self-loop with a null share, which carries its previous steps forward.
    Each step therefore reads the previous one only once, and a cycle's query plan stays linear.
    """
    saved_edges = Lookup.save(edges)
    out_weights = Lookup(
        aggregate(saved_edges.table, ["source"], total="sum(weight)"),
        saved_edges.n_bytes,
    )
    share_expr = f"{double(damping)} * weight / total AS share"
    transitions = out_weights.join(saved_edges.table, ["source"]).selectExpr(
        "source AS vertex", "target", share_expr
    )
    return Lookup.save(
        transitions.union(vertices.selectExpr("vertex", "vertex", "double(NULL)"))
    )


def _with_step(
    contributions: DataFrame, previous_columns: list[str], step_column: str
) -> DataFrame:
    """Return each vertex with its ``previous_columns`` and the next step, computed from the last."""
    carried_aggs = {
        name: f"sum(IF(share IS NULL, {name}, 0D))" for name in previous_columns
    }
    step_agg = {step_column: f"coalesce(sum(share * {previous_columns[-1]}), 0D)"}
    return aggregate(contributions, ["target AS vertex"], **carried_aggs, **step_agg)


def _extrapolate(history: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the next state, its largest absolute step, and the sum of its values after the step.

    Uses the extrapolation or the last plain step, whichever has the smaller residual. The plain
    step is guaranteed to shrink, so every cycle makes progress.
    """
    pairs = list(combinations_with_replacement(range(len(_STEPS)), 2))
    products_sql = ", ".join(
        f"coalesce(sum({_STEPS[i]} * {_STEPS[j]}), 0D)" for i, j in pairs
    )
    gram = np.zeros((len(_STEPS), len(_STEPS)))
    for (i, j), product in zip(
        pairs, history.selectExpr(f"array({products_sql})").first()[0]
    ):
        gram[i, j] = gram[j, i] = product

    candidates = [
        _weighted_means_sql(weights)
        for weights in (_solve_min_norm_weights(gram), np.eye(len(gram))[-1])
    ]
    metric_exprs = (
        f"array(sum(abs({step}))" f", max(abs({step})), sum({value} + {step}))"
        for value, step in candidates
    )
    (_, error, total), (value, step) = min(
        zip(history.selectExpr(*metric_exprs).first(), candidates)
    )
    state = history.selectExpr("vertex", f"{value} AS value", f"{step} AS step")
    return state, error or 0, total or 1


def _weighted_means_sql(weights: np.ndarray) -> tuple[str, str]:
    """Return SQL for the weighted means of the values before each step and of the steps."""
    value_expr = " + ".join(
        f"{double(weights[i + 1 :].sum())} * {s}" for i, s in enumerate(_STEPS)
    )
    step_expr = " + ".join(
        f"{double(weight)} * {s}" for weight, s in zip(weights, _STEPS)
    )
    return f"value + {value_expr}", step_expr


def _solve_min_norm_weights(gram: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, of the minimum-norm combination for this Gram matrix."""
    norms = np.sqrt(np.diag(gram))
    if norms.min() == 0:
        return np.eye(len(gram))[norms.argmin()]
    # Later steps are nearly collinear; a small ridge term keeps the system non-singular.
    cosines = gram / np.outer(norms, norms) + 1e-13 * np.eye(len(gram))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()
