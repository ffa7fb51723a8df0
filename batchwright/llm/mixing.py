"""Mixing sources to target weights by capped water-filling. Only built-in functions run.

Every source is offered its weight's share of the budget. One that would need more than the
allowed epochs is clamped, and its excess is shared among the others by weight, until all targets
are feasible. A source then repeats all its documents for each whole epoch, and a seeded sample of
them for the fraction that is left.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwright.llm.corpus import ASCII_WHITESPACE
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import Sized, join_dimension, store_sized
from batchwright.operators.ordered import with_running_aggregates, sum_before
from batchwright.operators.partitions import repartition_if_small
from batchwright.sources.scratch import materialize

# Adds ``weight`` to a table with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text_column: str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(
        F.regexp_count(text_column, F.lit(f"[^{ASCII_WHITESPACE}]+")), F.lit(0)
    )


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Weigh sources by name. One that is not listed is left out of the mix."""

    def weigh(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return weigh


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Deal ``weights`` out again and again to the sources in code point order, null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        keyed = sources.selectExpr("*", "0 AS corpus", "source IS NULL AS is_unnamed")
        ranked = with_running_aggregates(
            keyed, ["corpus"], ["is_unnamed", "source"], place=sum_before("1")
        )
        weight = F.lit(list(map(float, weights)))[F.col("place") % len(weights)]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return weigh


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How many ``copies`` of each row the mix takes, for ``budget`` times the sum of all sizes.

    The other columns are ``doc_id``, ``source``, ``size``, and the source's ``source_size`` and
    ``target``. What a source gives differs from its target by at most half a document, and does not
    depend on partitioning. If all sources are clamped, the mix is smaller than the budget.

    A null source is a source like any other, and a null or negative size is 0. A row of size 0 is
    repeated like its neighbours; a source of size or weight 0 gives nothing. Repeated rows count
    each time and get equal numbers of copies. A very long text is taken whole or not at all. No
    rows give no rows, and other columns are ignored.
    """
    sizes = docs.select(*_id_and_origin(id_column, source_column), size.alias("size"))
    planned = _plan(sizes, weighting, budget, max_epochs, seed)
    return planned.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_documents(
    docs: DataFrame,
    weighting: Weighting,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """The mixed corpus: each row, with all its columns, as often as ``plan_mix`` would take it.

    A source's sample is the start of its seeded order, and so is told by where it ends. Only these
    cut-offs, one for each source, are joined to the rows. While they are small enough to broadcast,
    no text is shuffled, however many documents there are. Odd rows fare as in ``plan_mix``.
    """
    identity = _id_and_origin(id_column, source_column)
    sizes = repartition_if_small(docs).select(*identity, size.alias("size"))
    cut_offs = aggregate(
        _plan(sizes, weighting, budget, max_epochs, seed),
        ["origin", "documents", "epochs"],
        last_sampled="max(IF(copies > epochs, struct(shelf, draw), NULL))",
    )
    rows = docs.select(*identity, F.struct("*").alias("row"))
    copies = "int(epochs) + IF(struct(shelf, draw) <= last_sampled, 1, 0)"
    return (
        join_dimension(rows, store_sized(cut_offs), ["origin"])
        .selectExpr("*", *_seeded_order(seed))
        .selectExpr("row", f"explode(array_repeat(0, {copies}))")
        .select("row.*")
    )


def apply_mix(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each row of ``docs`` as often as a stored or edited plan says for its id.

    This shuffles the rows once the plan is too large to broadcast; ``mix_documents`` does not.
    """
    keyed = plan.selectExpr("struct(doc_id) AS key", "copies")
    copies = aggregate(keyed, ["key"], copies="max(copies)")
    rows = docs.select(
        F.struct(F.col(id_column).alias("doc_id")).alias("key"),
        F.struct("*").alias("row"),
    )
    planned = join_dimension(
        rows, store_sized(copies.filter("copies > 0")), ["key"], "inner"
    )
    return planned.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to sources that have a ``source_size`` and a ``weight``.

    The level is the size that one unit of weight gets. Each pass clamps the sources that the level
    overflows and raises it by their excess; only its four sums leave the cluster.
    """
    cap = F.col("source_size") * float(max_epochs)
    level, clamped = 0.0, -1
    while True:
        is_full = cap <= F.col("weight") * level
        now_clamped, given, open_weight, total = sources.select(
            F.count_if(is_full),
            F.sum(F.when(is_full, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_full, F.col("weight"))),
            F.sum("source_size"),
        ).first()
        if now_clamped <= clamped or not open_weight:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = (budget * total - max_epochs * given) / open_weight
        clamped = now_clamped


def _id_and_origin(id_column: str, source_column: str) -> tuple[Column, Column]:
    """The ``origin`` wraps the source, so that null can be joined like any other."""
    source = F.col(source_column).cast("string").alias("source")
    return F.col(id_column).alias("doc_id"), F.struct(source).alias("origin")


def _plan(
    sizes: DataFrame, weighting: Weighting, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    if budget < 0 or max_epochs < 0:
        raise ValueError("neither the budget nor the epochs may be negative")
    sizes = materialize(sizes.withColumn("size", F.expr("greatest(bigint(size), 0)")))
    totals = aggregate(sizes, ["origin"], source_size="sum(size)", documents="count(*)")
    sources = materialize(
        weighting(materialize(totals.selectExpr("*", "origin.source")))
    )
    return _sample_copies(
        sizes, store_sized(allocate_source_targets(sources, budget, max_epochs)), seed
    )


def _seeded_order(seed: int) -> tuple[str, str]:
    """A source's ``documents`` are ordered by ``shelf``, and on a shelf by ``draw``."""
    return (
        f"xxhash64({seed}L, doc_id) AS draw",
        "pmod(draw, ceil(sqrt(documents))) AS shelf",
    )


def _sample_copies(sizes: DataFrame, targets: Sized, seed: int) -> DataFrame:
    """Take each source's documents in a seeded order until its fractional epoch is used up.

    The n documents of a source lie on the root of n shelves. One window runs over the totals of
    the shelves and another within each shelf, so no task sees all of a large source.
    """
    shelved = join_dimension(sizes, targets, ["origin"]).selectExpr(
        "*",
        *_seeded_order(seed),
        "coalesce(floor(try_divide(target, source_size)), 0) AS epochs",
    )
    shelves = aggregate(shelved, ["origin", "shelf"], size="sum(size)").selectExpr(
        "origin",
        "shelf",
        "sum(size) OVER (PARTITION BY origin ORDER BY shelf) - size AS earlier",
    )
    in_order = "PARTITION BY origin, shelf ORDER BY draw"
    placed = join_dimension(
        shelved, store_sized(shelves), ["origin", "shelf"]
    ).selectExpr(
        "*",
        f"earlier + sum(size) OVER ({in_order}) AS reach",
        f"sum(size) OVER ({in_order} RANGE CURRENT ROW) AS drawn",
    )
    is_sampled = "reach - drawn / 2 < target - epochs * source_size"
    return placed.selectExpr("*", f"epochs + IF({is_sampled}, 1, 0) AS copies")
