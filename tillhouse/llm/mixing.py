"""Mix data sources according to target weights that change over the course of training.

A source's schedule gives its weight at evenly spaced times from the start (0) to the end (1) of training, with linear
interpolation in between. Its integral is the source's overall weight, and its cumulative integral determines how many
words are needed from the source by each time. Documents are read from each source in shuffled order, over one or more
epochs. A document's position is the time at which that cumulative word count reaches the document's midpoint.

Sources stay in a DataFrame regardless of their number, and a large source's running total is computed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    get,
    least,
    lit,
    xxhash64,
)

from tillhouse.llm.documents import (
    ID_EXPR,
    KEY,
    ROW_HASH_EXPR,
    unpack_documents,
    pack_documents,
)
from tillhouse.llm.words import WORD_COUNT
from tillhouse.operators.frames import aggregate, join_null_safe
from tillhouse.operators.ranking import with_running_totals
from tillhouse.storage.scratch import materialize

# The cumulative area under a schedule at each of its points (trapezoidal rule).
_CUMULATIVE_INTEGRAL_EXPR = """
    aggregate(sequence(1, size(schedule) - 1), array(0D), (areas, point) ->
        array_append(areas, areas[point - 1] + (schedule[point - 1] + schedule[point]) / 2 / (size(schedule) - 1)))"""

_VALIDATED_SCHEDULE_EXPR = """
    IF(size(schedule) >= 2 AND forall(schedule, weight -> weight >= 0), CAST(schedule AS ARRAY<DOUBLE>),
       raise_error('A schedule needs two weights or more, none of them null or negative.'))"""


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialise only the key, `doc_id`, `source` and word count (`size`) of each row. Null text has size 0."""
    return materialize(
        docs.selectExpr(
            ID_EXPR, ROW_HASH_EXPR, "doc_id", "source", f"{WORD_COUNT} AS size"
        )
    )


def build_ramp_schedules(
    sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Build a linear ramp `schedule` for each `source`, all starting from the same weight.

    Overall weights are assigned round-robin from `weights`, with sources in code point order and nulls last.
    """
    numbered = with_running_totals(
        sizes.select("source").distinct(), [asc_nulls_last("source")], {"turn": "1"}
    )
    start_weight = float(min(weights))
    end_weights = lit([2.0 * weight - start_weight for weight in weights])
    end_weight = get(end_weights, ((col("turn") - 1) % len(weights)).cast("int"))
    return numbered.select(
        "source", array(lit(start_weight), end_weight).alias("schedule")
    )


def compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return each `source` with its `source_size`, `schedule`, cumulative integral `areas` and `target` word count.

    A `share` of all words is allocated to sources by overall weight. Each source is capped at `max_epochs` times its
    size, and the excess is redistributed by weight (water-filling). Sources reach their caps in order of capacity over
    weight, so one sorted pass finds the words per unit weight: the maximum of remaining budget over remaining weight
    across every possible number of capped sources.
    """
    integrated = schedules.selectExpr(
        "source", f"{_VALIDATED_SCHEDULE_EXPR} AS schedule"
    ).selectExpr("*", f"{_CUMULATIVE_INTEGRAL_EXPR} AS areas")
    sources = materialize(
        join_null_safe(
            aggregate(sizes, ["source"], source_size="sum(size)"),
            integrated,
            ["source"],
            "left",
        )
        .withColumn("weight", expr("coalesce(array_max(areas), 0D)"))
        .withColumn("room", expr(f"IF(weight > 0, {max_epochs} * source_size, 0)"))
    )
    running_totals = with_running_totals(
        sources,
        [expr("try_divide(room, weight)"), col("source")],
        {"rooms": "room", "weights": "weight", "words": "source_size"},
    )
    ratio_expr = f"try_divide({share}D * words_overall - (rooms - room), weights_overall - weights + weight)"
    words_per_weight = (
        running_totals.filter("weight > 0").agg(expr(f"max({ratio_expr})")).first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        "schedule",
        "areas",
        least("room", col("weight") * words_per_weight).alias("target"),
    )


def _inverse_integral_expr(area: str) -> str:
    """Build SQL for the time at which the cumulative integral reaches `area`, by solving a quadratic on one segment."""
    segment_expr = (
        f"size(filter(slice(areas, 2, size(areas) - 2), reached -> reached < {area}))"
    )
    remainder_expr = f"(({area}) - areas[piece]) * (size(areas) - 1)"
    sqrt_expr = f"sqrt(greatest(0D, pow(schedule[piece], 2) + 2 * (schedule[piece + 1] - schedule[piece]) * {remainder_expr}))"
    fraction_expr = (
        f"coalesce(try_divide(2 * {remainder_expr}, schedule[piece] + {sqrt_expr}), 0D)"
    )
    return f"transform(array({segment_expr}), piece -> (piece + {fraction_expr}) / (size(areas) - 1))[0]"


def plan_mix(
    sizes: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add `source_size`, `target` and `positions` (one per use in training) to the `compute_document_sizes` output.

    `schedules` has one row per source. Documents are never split, so a source misses its target by at most half a
    document. Null is treated as a regular source. Documents with no words, or whose source has no schedule, get no
    positions. Duplicate rows count as separate documents. The plan is deterministic for a given `seed`, and empty
    input gives an empty plan.
    """
    targets = compute_source_targets(sizes, schedules, share, max_epochs)
    random_order = [xxhash64(lit(seed), "row"), col("id")]
    cumulative_sizes = with_running_totals(
        sizes, random_order, {"supplied": "size"}, ["source"]
    )
    midpoints_expr = f"transform(sequence(0, {max_epochs - 1}), epoch -> epoch * source_size + supplied - size / 2)"
    selected_expr = f"filter({midpoints_expr}, middle -> size > 0 AND middle < target)"
    positions_expr = f"transform({selected_expr}, middle -> {_inverse_integral_expr('middle / target * array_max(areas)')})"
    return join_null_safe(cumulative_sizes, targets, ["source"]).selectExpr(
        *sizes.columns, "source_size", "target", f"{positions_expr} AS positions"
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Return one row per document occurrence, with its `epoch`, `position` and one-based training `step`."""
    occurrences = materialize(
        plan.selectExpr(
            "* EXCEPT (positions)", "posexplode(positions) AS (epoch, position)"
        )
    )
    order = [col(name) for name in ("position", "source", *KEY, "epoch")]
    return with_running_totals(occurrences, order, {"step": "1"}).drop("step_overall")


def order_training_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the documents in training order: one row per occurrence, range-partitioned and sorted by `position`.

    Among rows with the same ID, text and source, an arbitrary one supplies the other columns. An existing `position`
    column is overwritten. Ties are broken by source and then by `doc_id`.
    """
    occurrences = materialize(
        plan.selectExpr(
            *KEY, "xxhash64(source) AS source_key", "explode(positions) AS position"
        )
    )
    join_keys = [*KEY, "source_key"]
    unique_docs = (
        pack_documents(docs)
        .withColumn("source_key", xxhash64("document.source"))
        .dropDuplicates(join_keys)
    )
    return unpack_documents(
        unique_docs.join(occurrences, join_keys).orderBy(
            "position", "document.source", *KEY
        ),
        position="position",
    )
