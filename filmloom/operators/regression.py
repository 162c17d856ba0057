"""Ridge regression on categorical factors. Coefficients stay distributed and are never collected to the driver."""

from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    when,
)

from filmloom.functions.text import recode
from filmloom.operators.joins import (
    CachedJoinSide,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from filmloom.operators.reshape import union_all
from filmloom.sources.scratch import IterationState, materialize, materialized
from filmloom.sources.sizes import with_join_hint

MAX_ITERATIONS = 1_000
NEGLIGIBLE_LOSS = 1e-18


def _with_unique_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique integer id column and materialize the result so that the ids are stable."""
    return materialize(df.withColumn(name, monotonically_increasing_id()), name)


class _DesignMatrix:
    """The design matrix X, stored as blocks and never expanded into individual observations.

    ``terms`` assigns an id to each factor level, and ``slots`` has one row per (block, term) pair.
    ``weight`` is the number of the block's observations that contain the term. Their mean prediction is
    the term's effect plus the block's mean effect for every other factor, so multiplying X'X by a vector
    takes two passes over ``slots``.

    The terms of the lowest-cardinality factor are *coarse*. Their residuals grow with the data, which would
    make the iteration count grow too. They are therefore solved exactly given the effects of the remaining
    *fine* terms, and only the reduced system (the Schur complement) is solved iteratively.
    """

    def __init__(self, blocks: DataFrame, factors: Sequence[str], penalty: float):
        self._factors, self._penalty = factors, penalty
        self.terms = _with_unique_id(
            blocks.select("level", "factor").distinct(), "term"
        )
        level_counts = [count_if(col("factor") == name).alias(name) for name in factors]
        n_observations = reduce(mul, map(col, factors))
        self._blocks = _with_unique_id(
            blocks.groupBy("block").agg(*level_counts).filter(n_observations > 0),
            "block_no",
        )

        slots = lookup_join(blocks, self._blocks, "block")
        slots = lookup_join(slots, self.terms, ["level", "factor"], source=blocks)
        factor_no = recode(
            "factor", {name: index for index, name in enumerate(factors)}, lit(None)
        )
        slots = slots.withColumn("factor_no", factor_no).select(
            "block_no",
            "factor_no",
            "term",
            "response",
            self._of_own_factor().alias("peers"),
            (col("sign") * n_observations / self._of_own_factor()).alias("weight"),
        )
        self.slots = materialize(slots, "design")
        n_levels = dict(self.terms.groupBy("factor").count().collect())
        self.is_coarse = col("factor_no") == min(
            range(len(factors)), key=lambda i: n_levels.get(factors[i], 0)
        )
        self._coarse_slots = self.slots.filter(self.is_coarse)
        self._hot_coarse_terms = find_hot_keys(self._coarse_slots, "term")
        self._fine_by_term = CachedJoinSide(
            self.slots.filter(~self.is_coarse).drop("response", "weight"), "term"
        )
        self._by_block = CachedJoinSide(
            self.slots.drop("response", "peers"), "block_no"
        )

    def close(self) -> None:
        self._fine_by_term.close()
        self._by_block.close()

    def _of_own_factor(self) -> Column:
        """Select the per-factor column that corresponds to the row's ``factor_no``."""
        return coalesce(
            *(
                when(col("factor_no") == i, col(name))
                for i, name in enumerate(self._factors)
            )
        )

    def _shares(self, slots: DataFrame) -> DataFrame:
        """Compute the contribution of each slot's ``u`` to its block's mean effect for each factor."""
        contribution = col("u") / col("peers")
        factor_cols = (
            when(col("factor_no") == i, contribution).otherwise(0.0)
            for i in range(len(self._factors))
        )
        return slots.select("block_no", *factor_cols).toDF("block_no", *self._factors)

    def _means(self, *contributions: DataFrame) -> DataFrame:
        return (
            union_all(contributions)
            .groupBy("block_no")
            .agg(*(F.sum(name).alias(name) for name in self._factors))
        )

    def _coupled(self, means: DataFrame, condition: Column) -> DataFrame:
        """Compute ``diagonal`` and ``coupled`` per ``term`` for the slots that match ``condition``.

        ``coupled`` is the off-diagonal part of X'X multiplied by the effects.
        """
        other_effects = reduce(add, map(col, self._factors)) - self._of_own_factor()
        off_diagonal = F.sum(col("weight") * other_effects)
        diagonal = F.sum("weight") + self._penalty
        slots = self._by_block.join(means).filter(condition)
        return slots.groupBy("term").agg(
            off_diagonal.alias("coupled"), diagonal.alias("diagonal")
        )

    def fine_means(self, fine_effects: DataFrame) -> DataFrame:
        """Compute each block's mean effects from the effect ``u`` of each fine ``term``."""
        return self._means(self._shares(self._fine_by_term.join(fine_effects)))

    def on_coarse(self, fine_means: DataFrame) -> DataFrame:
        """Compute the change ``u`` that the fine effects cause in the optimal effect of each coarse ``term``."""
        return self._coupled(fine_means, self.is_coarse).selectExpr(
            "term", "-coupled / diagonal AS u"
        )

    def on_fine(self, coarse_effects: DataFrame, *fine_means: DataFrame) -> DataFrame:
        """Compute ``coupled`` per fine ``term`` from the materialized coarse effects ``u`` and any ``fine_means``."""
        slots = salted_join(
            self._coarse_slots,
            with_join_hint(coarse_effects),
            "term",
            hot=self._hot_coarse_terms,
        )
        return self._coupled(
            self._means(self._shares(slots), *fine_means), ~self.is_coarse
        ).drop("diagonal")

    @contextmanager
    def with_product(self, vectors: DataFrame, u: Column) -> Iterator[DataFrame]:
        """Yield the fine terms' ``vectors`` with ``coupled`` = (Schur complement - ``diagonal``) times ``u``."""
        with (
            materialized(
                self.fine_means(vectors.select("term", u.alias("u"))), "means"
            ) as means,
            materialized(self.on_coarse(means), "coarse") as coarse_effects,
        ):
            yield vectors.join(self.on_fine(coarse_effects, means), "term")


def _solve_conjugate_gradient(
    design: _DesignMatrix,
    equations: DataFrame,
    penalty: float,
    initial_loss: float,
    tolerance: float,
) -> DataFrame:
    """Solve the normal equations, given the ``diagonal`` and right-hand side ``b`` of each ``term``.

    Uses the Chronopoulos and Gear (1989) conjugate gradient variant with a diagonal preconditioner, which
    needs one matrix-vector product and one reduction per iteration. The optimality gap is at most the
    squared residual norm divided by ``penalty``, so the loss at the returned ``x`` is guaranteed to be
    within a relative ``tolerance`` of the minimum.
    """
    # x: solution; r: residual; p: search direction; s: the matrix times p.
    x, r, p, s = map(col, "xrps")
    # u: the preconditioned residual; w: the matrix times u.
    u, w = r / col("diagonal"), r + col("coupled")

    initial = equations.select("term", "diagonal", col("b").alias("r")).withColumns(
        dict.fromkeys("xps", lit(0.0))
    )
    with design.with_product(initial, u) as vectors:
        state = IterationState(vectors, "effects")
    loss = initial_loss
    alpha = None
    previous_gamma = None
    for _ in range(MAX_ITERATIONS):
        dot_products = state.table.agg(F.sum(r * u), F.sum(w * u), F.sum(r * r)).first()
        gamma, delta, squared_residual = (value or 0.0 for value in dot_products)
        gap_bound = squared_residual / penalty
        loss_lower_bound = loss - gap_bound
        if gap_bound <= max(tolerance * loss_lower_bound, NEGLIGIBLE_LOSS):
            return state.table
        beta = 0.0 if previous_gamma is None else gamma / previous_gamma
        alpha = gamma / (delta - (beta * gamma / alpha if beta else 0.0))
        loss, previous_gamma = loss - alpha * gamma, gamma
        updated = state.table.withColumns({"p": u + p * beta, "s": w + s * beta}).drop(
            "coupled"
        )
        with design.with_product(
            updated.withColumns({"x": x + p * alpha, "r": r - s * alpha}), u
        ) as vectors:
            state.update(vectors)
    raise RuntimeError(f"the fit did not converge in {MAX_ITERATIONS} iterations")


def fit_additive_effects(
    blocks: DataFrame,
    factors: Sequence[str],
    penalty: float = 1.0,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit ``response = mean + one effect per factor`` by ridge regression.

    The loss is the sum of squared errors plus ``penalty`` times the sum of squared effects.

    ``blocks`` has columns ``block``, ``factor``, ``level``, ``response`` and ``sign``, and is scanned several
    times. A block represents one observation per combination of its levels, all with the block's
    response; a block with sign -1 subtracts those observations. Returns ``factor``, ``level``,
    ``n_observations`` and ``effect``, with a loss within a relative ``tolerance`` of the minimum.
    """
    with closing(_DesignMatrix(blocks, factors, penalty)) as design:
        return _fit(design, penalty, tolerance)


def _fit(design: _DesignMatrix, penalty: float, tolerance: float) -> DataFrame:
    weight = col("weight")
    response = col("response")
    n, response_sum, sum_of_squares = (
        design.slots.filter(col("factor_no") == 0)
        .agg(
            F.sum(weight), F.sum(weight * response), F.sum(weight * response * response)
        )
        .first()
    )
    mean = response_sum / n if n else 0.0
    initial_loss = sum_of_squares - n * mean**2 if n else 0.0

    equations = design.slots.groupBy("term", design.is_coarse.alias("coarse")).agg(
        F.sum(weight).cast("long").alias("n_observations"),
        (F.sum(weight) + penalty).alias("diagonal"),
        F.sum(weight * (response - mean)).alias("b"),
    )
    equations = materialize(equations, "equations")
    b, x = col("b"), col("x")
    coarse = equations.filter("coarse").select(
        "term", "b", (b / col("diagonal")).alias("u")
    )
    initial_loss -= coarse.agg(F.sum(b * col("u"))).first()[0] or 0.0
    reduced = equations.join(design.on_fine(coarse), "term").withColumn(
        "b", b - col("coupled")
    )
    reduced = materialize(reduced.select("term", "diagonal", "b"), "equations")
    fine = _solve_conjugate_gradient(
        design, reduced, penalty, initial_loss, tolerance
    ).select("term", x.alias("u"))
    components = [
        equations.select("term", "n_observations"),
        fine,
        coarse,
        design.on_coarse(design.fine_means(fine)),
    ]
    sums = F.sum("n_observations").alias("n_observations"), F.sum("u").alias("effect")
    effects = materialize(
        union_all(components)
        .groupBy("term")
        .agg(*sums)
        .filter(col("n_observations") > 0),
        "effects",
    )
    return effects.join(design.terms, "term").select(
        "factor", "level", "n_observations", "effect"
    )
