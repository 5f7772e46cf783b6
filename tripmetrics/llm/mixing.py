"""Mix sources to target weights with pivotal sampling, using only DataFrame functions.

A source's target sets the expected number of copies of each of its documents, e.g. 1.4. Rounding
each document independently would miss the target by a random error that grows with the source size.
Instead, two undecided documents pool their fractional word counts, which are randomly reallocated
so that one is fully included or excluded and both keep their inclusion probabilities (Deville and
Tillé, "Unequal probability sampling without replacement through a splitting method", 1998).
The other document carries the remainder forward.

These pairwise steps run as a tree aggregation: each small group passes its undecided document to
the next level. No task holds more than one such group, and a source misses its target by at most
half the size of its last undecided document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tripmetrics.functions.columns import constant_array
from tripmetrics.llm.frames import (
    left_join_null_safe,
    text_column,
    deterministic_uniform,
)
from tripmetrics.llm.words import WORD_PATTERN
from tripmetrics.sources.scratch import Workspace, materialize, workspace

# Number of documents per node of the aggregation tree.
FAN_IN = 64


@dataclass(frozen=True)
class Recipe:
    """Configuration for allocating ``budget`` times the corpus word count across sources.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence assigned round-robin to the sources in code point order with nulls last. Each source is
    capped at ``max_repeats`` times its own word count; the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_repeats: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_repeats) < 0:
            raise ValueError(f"not a usable recipe: {self}")


def plan_mix(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    Returns one row per input row, with ``doc_id``, ``source``, ``text_hash``, its word count
    ``size``, its sampled word count ``taken``, and its source's ``source_size`` and ``target``. The
    plan is deterministic for the given rows and seed, regardless of row order or partitioning.

    Null is a valid source or id. Null or blank text has size 0 and gets no copies. Rows with the
    same id, source and text are all counted, and are sampled as one unit. Other columns are
    ignored, and empty input returns an empty plan.
    """
    units = _allocate_copies(docs, recipe)
    exploded = units.withColumn("rows", explode(sequence(lit(1), "rows"))).drop("rows")
    return exploded.withColumn("taken", col("copies") * col("size"))


def mix(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """Replicate each row according to ``plan_mix``, adding a zero-based ``copy`` index.

    All other columns are preserved.
    """
    join_keys = _unit_keys()
    copy_counts = _allocate_copies(docs, recipe).select(
        *join_keys, col("copies").alias("copy")
    )
    sampled = left_join_null_safe(docs, copy_counts, **join_keys).filter(
        col("copy") > 0
    )
    return sampled.withColumn("copy", explode(sequence(lit(0), col("copy") - 1)))


def _unit_keys() -> dict[str, Column]:
    return {
        "doc_id": col("doc_id"),
        "source": col("source").cast("string"),
        "text_hash": xxhash64(text_column()),
    }


def _allocate_copies(docs: DataFrame, recipe: Recipe) -> DataFrame:
    keys, size = _unit_keys(), col("size")
    word_count = coalesce(regexp_count(text_column(), lit(WORD_PATTERN)), lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        *(key.alias(name) for name, key in keys.items()), word_count.alias("size")
    )
    with workspace(docs.sparkSession, "mix") as scratch:
        units = scratch.save(
            doc_sizes.groupBy(*keys, size).agg(F.count("*").alias("rows"))
        )
        sources, metrics = scratch.save_with(
            _compute_source_targets(units, recipe, scratch), leaves=F.max("leaves")
        )
        sampling_rate = when(size > 0, col("target") / col("source_size")).otherwise(
            0.0
        )
        units = units.join(
            sources.withColumnRenamed("source", "name"), expr("source <=> name")
        )
        units = units.withColumn("rate", sampling_rate)

        rounded_up = _select_units_to_round_up(
            units, metrics["leaves"] or 1, recipe.seed, scratch
        )
        units = left_join_null_safe(
            units,
            rounded_up.withColumn("extra", lit(1)),
            **{key: col(key) for key in keys},
        )
        copies = (floor("rate") + coalesce("extra", lit(0))).alias("copies")
        return materialize(
            units.select(*keys, size, "source_size", "target", copies, "rows")
        )


def _compute_source_targets(
    units: DataFrame, recipe: Recipe, scratch: Workspace
) -> DataFrame:
    """Compute ``source_size``, ``target`` and the number of tree ``leaves`` for each ``source``.

    Sources are never collected to the driver, so this scales to one source per web host.
    """
    sources = units.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        ceil(F.count("*") / FAN_IN).alias("leaves"),
    )
    sources = scratch.save(_with_weights(sources, recipe.weights, scratch))
    weight = col("weight")
    capacity = when(weight > 0, recipe.max_repeats * col("source_size")).otherwise(0)
    target = least(
        capacity, weight * _solve_words_per_weight(sources, capacity, recipe.budget)
    )
    return sources.select("source", "source_size", "leaves", target.alias("target"))


def _with_weights(
    sources: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    scratch: Workspace,
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    round_robin_weight = lit(list(map(float, weights)))[col("place") % len(weights)]
    return _with_source_index(sources, scratch).withColumn("weight", round_robin_weight)


def _with_source_index(sources: DataFrame, scratch: Workspace) -> DataFrame:
    """Add ``place``, each source's index in code point order, computed per range partition."""
    order = asc_nulls_last("source")
    partitioned = scratch.save(
        sources.repartitionByRange(order).withColumn("part", spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("part").count().collect())
    offsets = accumulate(
        (sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))),
        initial=0,
    )
    local_index = row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    return partitioned.withColumn(
        "place", get(constant_array(list(offsets), "long"), "part") + local_index
    )


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, budget: float
) -> float:
    """Find the words per unit weight that exhaust the budget, capping each source at ``capacity``.

    Uses water-filling: each iteration splits the remaining budget among the uncapped sources, until
    no additional source reaches its cap. Weights are summed as decimals so that row order cannot
    affect floating-point rounding.
    """
    weight, words_per_weight = col("weight"), 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        remaining_words = budget * F.sum("source_size") - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        remaining_weight = F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))).cast(
            "double"
        )
        (next_estimate,) = sources.agg(
            try_divide(remaining_words, remaining_weight)
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _select_units_to_round_up(
    units: DataFrame, n_nodes: int, seed: int, scratch: Workspace
) -> DataFrame:
    """Return the keys of the sampling units whose fractional copy count is rounded up."""
    capacity = (col("size") * col("rows")).cast("double")
    fraction = col("rate") % 1
    unit_key = struct("doc_id", "text_hash")
    unit_hash = xxhash64(lit(seed), "source", unit_key)
    undecided = units.filter(fraction > 0).select(
        "source",
        pmod(unit_hash, col("leaves")).alias("node"),
        _candidate_struct(unit_hash, unit_key, capacity, fraction * capacity).alias(
            "contender"
        ),
    )
    selected_by_level = []
    for level in count():
        candidates = sort_array(collect_list("contender")).alias("field")
        nodes = undecided.groupBy("source", "node").agg(candidates)
        nodes = scratch.save(
            nodes.select(
                "source",
                "node",
                _run_pivotal_sampling(col("field"), level).alias("end"),
            )
        )
        selected_by_level.append(nodes.select("source", inline("end.winners")))
        undecided = nodes.selectExpr(
            "source", f"node DIV {FAN_IN} AS node", "end.contender"
        )
        if n_nodes == 1:
            break
        n_nodes = -(-n_nodes // FAN_IN)
    selected_at_root = undecided.filter("2 * contender.mass >= contender.room")
    return reduce(
        DataFrame.unionByName,
        selected_by_level,
        selected_at_root.select("source", "contender.unit.*"),
    )


def _candidate_struct(
    unit_hash: Column, unit_key: Column, capacity: Column, mass: Column
) -> Column:
    """Build an undecided unit that is allocated ``mass`` of the ``capacity`` words in one copy."""
    return struct(
        unit_hash.alias("ticket"),
        unit_key.alias("unit"),
        capacity.alias("room"),
        mass.alias("mass"),
    )


def _run_pivotal_sampling(candidates: Column, level: int) -> Column:
    """Reduce a node's candidates to the selected ``winners`` and one undecided ``contender``."""
    empty_selection = F.slice(candidates["unit"], 1, 0)
    initial_state = struct(
        get(candidates, 0).alias("contender"), empty_selection.alias("winners")
    )
    return aggregate(
        F.slice(candidates, 2, F.size(candidates)),
        initial_state,
        partial(_pivotal_step, level),
    )


def _pivotal_step(level: int, state: Column, challenger: Column) -> Column:
    """Allocate two candidates' total mass to one, up to its capacity, and the rest to the other."""
    current = state["contender"]
    selected = state["winners"]
    total_mass = current["mass"] + challenger["mass"]
    max_mass = least(total_mass, current["room"])
    min_mass = greatest(total_mass - challenger["room"], lit(0.0))
    draw = deterministic_uniform(lit(level), challenger["ticket"])

    def allocate_mass(recipient: Column, other: Column) -> Column:
        is_full = total_mass >= recipient["room"]
        undecided = when(
            is_full, other.withField("mass", total_mass - recipient["room"])
        )
        undecided = undecided.otherwise(recipient.withField("mass", total_mass))
        next_selected = when(
            is_full, array_append(selected, recipient["unit"])
        ).otherwise(selected)
        return struct(undecided.alias("contender"), next_selected.alias("winners"))

    current_is_recipient = draw * (max_mass - min_mass) < current["mass"] - min_mass
    next_state = when(current_is_recipient, allocate_mass(current, challenger))
    return next_state.otherwise(allocate_mass(challenger, current))
