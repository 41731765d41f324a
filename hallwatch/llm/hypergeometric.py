"""Deterministic random sampling as column expressions. All randomness comes from hashing a `seed` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hallwatch.llm.frames import let

# Outcomes more than this many times (stddev + 1) from the mean have negligible probability at double precision.
_TAIL_CUTOFF = 12
_SWAP_ROUNDS = 48


def _hash_to_uniform(*seeds: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / 2**53


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement from `population` items.

    Uses single-pass weighted reservoir sampling over the outcomes. Each weight is derived from the previous one,
    and an outcome replaces the current selection with probability weight / cumulative weight.
    """
    p = successes / F.greatest(population, F.lit(1))
    mean = draws * p
    margin = _TAIL_CUTOFF * (
        F.sqrt(
            mean * (1 - p) * (population - draws) / F.greatest(population - 1, F.lit(1))
        )
        + 1
    )
    lower = F.greatest(F.lit(0), draws + successes - population, F.floor(mean - margin))
    upper = F.least(draws, successes, F.ceil(mean + margin))

    def make_state(
        weight: Column, cumulative_weight: Column, selected: Column
    ) -> Column:
        return F.struct(
            weight.alias("weight"),
            cumulative_weight.alias("earlier"),
            selected.alias("held"),
        )

    def update_state(acc: Column, k: Column) -> Column:
        cumulative_weight = acc["earlier"] + acc["weight"]
        selected = F.when(
            _hash_to_uniform(seed, k) * cumulative_weight < acc["weight"], k
        ).otherwise(acc["held"])
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        return make_state(acc["weight"] * pmf_ratio, cumulative_weight, selected)

    return F.aggregate(
        F.sequence(lower, upper),
        make_state(F.lit(1.0), F.lit(0.0), lower),
        update_state,
    )["held"]


def array_sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample per-category counts for `draws` draws without replacement from categories of sizes `counts`."""

    def make_state(
        population: Column, remaining_draws: Column, drawn: Column
    ) -> Column:
        return F.struct(
            population.alias("population"),
            remaining_draws.alias("wanted"),
            drawn.alias("drawn"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        return let(
            hypergeometric(
                acc["population"],
                count,
                acc["wanted"],
                F.xxhash64(seed, F.size(acc["drawn"])),
            ),
            lambda k: make_state(
                acc["population"] - count,
                acc["wanted"] - k,
                F.concat(acc["drawn"], F.array(k)),
            ),
        )

    initial_state = make_state(
        array_sum(counts), draws.cast("bigint"), F.array().cast("array<bigint>")
    )
    return F.aggregate(counts, initial_state, sample_category)["drawn"]


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Map `index` through a random permutation of [0, `size`) using the swap-or-not shuffle (Hoang et al., 2012)."""

    def apply_round(position: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_num), size) - position, size)
        return F.when(
            F.xxhash64(seed, round_num, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index.cast("bigint"), apply_round
    )
