"""Sample the number of rows each partition sends to each shard in a uniformly random shuffle.

Given its row and column sums, this matrix is multivariate hypergeometric. It is sampled in SQL by
recursive bisection, following Gustedt, "Efficient sampling of random permutations" (2008): the
first half of the partitions samples from the shards' remaining capacity, the second half gets the
rest, and each half recurses independently. Counts are stored as bounds: prefix sums over the
shards, starting at 0.
"""

from pyspark.sql import DataFrame

from deedmill.functions.sql import pushdown_barrier
from deedmill.llm.rows import uniform

# Number of bisection levels between repartitions, which spread the groups across tasks.
_LEVELS_PER_STAGE = 5


def hypergeometric(population: str, successes: str, draws: str, *keys: str) -> str:
    """Return SQL that samples the number of successes in ``draws`` draws without replacement.

    Uses the Gumbel-max trick, with noise derived deterministically from ``keys``. Only ratios of
    consecutive probabilities are needed, so any population size is supported. The probability mass
    of the truncated tails is negligible at double precision.
    """
    success_rate = f"({successes}) / greatest({population}, 1D)"
    mean = f"({draws}) * {success_rate}"
    half_width = f"(10 * sqrt({mean} * (1 - {success_rate})) + 30)"
    excess_failures = f"({population}) - ({successes}) - ({draws})"
    pmf_ratio = (
        f"({successes} - k) / (k + 1D) * ({draws} - k) / ({excess_failures} + k + 1D)"
    )
    return f"""aggregate(
        sequence(
            greatest(0L, -({excess_failures}), floor({mean} - {half_width})),
            least({successes}, {draws}, ceil({mean} + {half_width}))),
        struct(0D AS log_weight, struct(double('-inf') AS score, 0L AS outcome) AS leader),
        (race, k) -> struct(
            race.log_weight + ln({pmf_ratio}) AS log_weight,
            greatest(race.leader, struct(
                race.log_weight - ln(-ln({uniform(*keys, "k")})) AS score,
                k AS outcome)) AS leader),
        race -> race.leader.outcome)"""


def communication_matrix(
    partition_sizes: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Sample ``bounds`` per ``partition``: it sends ``bounds[s + 1] - bounds[s]`` rows to shard s.

    ``partition_sizes`` has the columns ``partition`` and ``n_rows``. Shards are equally sized,
    except that the first shards get one extra row when the rows do not divide evenly.
    """
    groups = partition_sizes.selectExpr(
        "sort_array(collect_list(struct(partition, n_rows))) AS members",
        "sum(n_rows) AS total",
    ).selectExpr(
        "members",
        f"""transform(sequence(0, {n_shards}),
            s -> s * (total DIV {n_shards}) + least(s, total % {n_shards})) AS bounds""",
    )
    for level in range((partition_sizes.count() - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            groups = groups.repartition(2**level, groups["members"][0]["partition"])
        groups = _bisect_groups(
            groups.filter("size(members) > 0"), n_shards, seed, level
        )
    return groups.filter("size(members) = 1").selectExpr(
        "members[0].partition AS partition", "bounds"
    )


def _bisect_groups(
    groups: DataFrame, n_shards: int, seed: int, level: int
) -> DataFrame:
    """Split each group of partitions in two and divide its shard capacity between the halves."""
    sampled_count = hypergeometric(
        f"bounds[{n_shards}] - bounds[s]",
        "bounds[s + 1] - bounds[s]",
        "wanted - taken[s]",
        str(seed),
        str(level),
        "members[0].partition",
        "s",
    )
    left_size = "aggregate(slice(members, 1, half), 0L, (total, member) -> total + member.n_rows)"
    left_bounds = f"""aggregate(sequence(0, {n_shards - 1}), array(0L),
        (taken, s) -> concat(taken, array(taken[s] + {sampled_count})))"""
    return (
        groups.selectExpr("*", "int(size(members) DIV 2) AS half")
        .selectExpr("*", f"{left_size} AS wanted")
        .selectExpr("*", pushdown_barrier(drawn=left_bounds))
        .selectExpr(
            """inline(array(
                struct(slice(members, 1, half) AS members, drawn AS bounds),
                struct(slice(members, half + 1, size(members)) AS members,
                    zip_with(bounds, drawn, (both, first) -> both - first) AS bounds)))"""
        )
    )
