"""Hypergeometric sampling (without replacement) as column expressions. Seeded only by ``key``, so it is deterministic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from farelake.llm.frames import let

# Truncate the support to mean +/- _SUPPORT_RADIUS * (stddev + 1). Outcomes outside that range are too
# unlikely ever to be sampled with a 52-bit random number.
_SUPPORT_RADIUS = 16


def _gumbel_noise(*key: Column) -> Column:
    uniform = (shiftrightunsigned(xxhash64(*key), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws from a ``population`` that contains ``successes``.

    Log probabilities are computed by recurrence from the previous outcome. Sampling uses the Gumbel-max trick
    (argmax of log probability plus Gumbel noise), so the probabilities need no normalising.
    """
    success_rate = successes / greatest(population, lit(1))
    mean = draws * success_rate
    radius = _SUPPORT_RADIUS * (sqrt(mean * (1 - success_rate)) + 1)
    lower = greatest(lit(0), draws + successes - population, floor(mean - radius))
    upper = least(successes, draws, ceil(mean + radius))

    def make_state(log_mass: Column, score: Column, outcome: Column) -> Column:
        return struct(
            log_mass.alias("log_mass"), score.alias("score"), outcome.alias("outcome")
        )

    def update_argmax(acc: Column, outcome: Column) -> Column:
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        score = acc["log_mass"] + _gumbel_noise(key, outcome)
        best_outcome = when(score > acc["score"], outcome).otherwise(acc["outcome"])
        return make_state(
            acc["log_mass"] + log(pmf_ratio),
            greatest(score, acc["score"]),
            best_outcome,
        )

    return aggregate(
        sequence(lower, upper),
        make_state(lit(0.0), lit(float("-inf")), lower),
        update_argmax,
    )["outcome"]


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """Sample the number of items per category in ``draws`` draws, given an array of category ``counts``."""

    def make_state(population: Column, to_draw: Column, outcomes: Column) -> Column:
        return struct(
            population.alias("population"),
            to_draw.alias("to_draw"),
            outcomes.alias("outcomes"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        population = acc["population"]
        to_draw = acc["to_draw"]
        outcomes = acc["outcomes"]
        return let(
            hypergeometric(population, count, to_draw, xxhash64(key, size(outcomes))),
            lambda outcome: make_state(
                population - count, to_draw - outcome, array_append(outcomes, outcome)
            ),
        )

    total_count = aggregate(
        counts, lit(0).cast("long"), lambda total, count: total + count
    )
    initial_state = make_state(
        total_count, draws.cast("long"), array().cast("array<long>")
    )
    return aggregate(counts, initial_state, sample_category)["outcomes"]
