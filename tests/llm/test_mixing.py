import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from batchwright.llm.mixing import (
    apply_mix,
    mix_documents,
    named_weights,
    plan_mix,
    round_robin_weights,
    word_count,
)
from batchwright.llm.queries import source_mix
from batchwright.session import BROADCAST_BYTES
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    get_executed_plan,
    table,
    with_conflicting_columns,
    tokenize_words,
)

DOC_SIZE_SCHEMA = "doc_id bigint, source string, words bigint"


def compute_water_filling_targets(sizes, weights, budget, max_epochs):
    targets, remaining, uncapped = {}, budget * sum(sizes.values()), set(sizes)
    while uncapped and (total_weight := sum(weights[source] for source in uncapped)):
        targets |= {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        if not (capped := {s for s in uncapped if targets[s] > max_epochs * sizes[s]}):
            break
        targets |= {source: max_epochs * sizes[source] for source in capped}
        remaining, uncapped = (
            remaining - sum(targets[source] for source in capped),
            uncapped - capped,
        )
    return targets


def assert_mix(plan, weights, budget, max_epochs):
    sizes = Counter()
    for row in plan:
        sizes[row["source"]] += row["size"]
    for source, target in compute_water_filling_targets(
        sizes, weights, budget, max_epochs
    ).items():
        source_rows = [row for row in plan if row["source"] == source]
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        epochs = target / max(sizes[source], 1)
        assert all(abs(row["copies"] - epochs) < 1 for row in source_rows)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    counts = {"hot": 3000, "mid": 900, "small": 300, None: 40, "out": 9}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, source, int(rng.paretovariate(1.5) * 9) - 9)
        for i, source in enumerate(sources)
    ]
    return with_conflicting_columns(
        table(spark, [*rows, (-1, "blank", None), (None, "mid", 5)], DOC_SIZE_SCHEMA)
    )


@pytest.mark.parametrize(
    ("budget", "max_epochs"), [(0.3, 2), (1.5, 2), (2.5, 3), (9, 2), (0, 2)]
)
def test_plan_meets_water_filling_targets_within_half_a_document(
    skewed, budget, max_epochs
):
    weights = {"hot": 1, "mid": 1, "small": 2, None: 3, "blank": 4}
    plan = plan_mix(
        skewed,
        named_weights(weights),
        F.col("words"),
        budget=budget,
        max_epochs=max_epochs,
    )
    assert len(rows := list(collect_by_id(plan).values())) == skewed.count()
    assert_mix(rows, weights | {"out": 0}, budget, max_epochs)


def test_sample_depends_on_seed_but_not_on_partitioning(skewed, as_if_large):
    def collect_plan(docs, seed):
        return collect_by_id(
            plan_mix(docs, round_robin_weights([1]), F.col("words"), seed=seed)
        )

    assert (
        collect_plan(skewed, 1)
        == collect_plan(skewed.repartition(7), 1)
        != collect_plan(skewed, 2)
    )


def test_handles_edge_case_texts_and_orders_sources_by_code_point(spark):
    sources = ["B", "a", "é", "￿", "😀", None, "", "a", "B"]
    rows = [
        (i, *row) for i, row in enumerate(zip(sources, EDGE_CASE_TEXTS, strict=True))
    ]
    docs = table(spark, rows, "doc_id bigint, source string, text string")
    plan = collect_by_id(
        plan_mix(
            docs, round_robin_weights([5, 2, 1]), word_count("text"), budget=0.0001
        )
    )
    assert [plan[i]["size"] for i in sorted(plan)] == [
        len(tokenize_words(text)) for text in EDGE_CASE_TEXTS
    ]
    weights = {"": 5, "B": 2, "a": 1, "é": 5, "￿": 2, "😀": 1, None: 5}
    assert_mix(list(plan.values()), weights, 0.0001, 2)


def test_apply_mix_preserves_columns_and_replicates_duplicates_equally(spark):
    rows = [
        (1, "twice", 5),
        (1, "twice", 5),
        (None, "twice", 5),
        (2, "once", 30),
        (3, "never", 15),
    ]
    docs = with_conflicting_columns(table(spark, rows, DOC_SIZE_SCHEMA))
    mixed = apply_mix(
        docs, plan_mix(docs, named_weights({"twice": 1, "once": 1}), F.col("words"))
    )
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {1: 4, None: 2, 2: 1}


@pytest.mark.parametrize("budget", [0.3, 1.5])
def test_mix_documents_matches_plan_without_shuffle(spark, skewed, configure, budget):
    edge_case_rows = [(7, "mid", 4), (7, "mid", 4), (None, None, 3), (-2, "hot", -900)]
    docs = skewed.union(
        with_conflicting_columns(table(spark, edge_case_rows, DOC_SIZE_SCHEMA))
    )
    args = docs, round_robin_weights([5, 2, 1]), F.col("words")
    planned_copies = Counter()
    for row in plan_mix(*args, budget=budget, seed=3).collect():
        planned_copies[row.doc_id, row.source] += row.copies

    configure(BROADCAST_BYTES, 2000)
    mixed = mix_documents(*args, budget=budget, seed=3)
    assert mixed.columns == docs.columns
    assert (
        Counter((row.doc_id, row.source) for row in mixed.collect()) == planned_copies
    )
    assert not re.search(r"\bExchange", get_executed_plan(mixed))


def test_empty_table(spark):
    assert (
        plan_mix(
            table(spark, [], DOC_SIZE_SCHEMA), round_robin_weights([1]), F.col("words")
        ).count()
        == 0
    )


def test_query_mixes_all_documents_without_python_udfs(spark, corpus, documents):
    mix_df = source_mix(spark, corpus)
    plan = list(collect_by_id(mix_df).values())
    sources = sorted({doc["source"] for doc in documents})
    assert len(plan) == len(documents)
    assert all(row["taken"] == row["size"] * row["copies"] for row in plan)
    assert_mix(
        plan, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, 1.5, 2
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(mix_df))
