from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from batchwright.llm.corpus import DOCUMENTS
from tests.llm.made_up import table, with_conflicting_columns
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.support.running import LARGE_DATA_CONF

STAGES = dict(corpus_pipeline.STAGES)


def apply(spark, stage_name, docs, output_dir):
    STAGES[stage_name](spark, docs, "unused").write.parquet(
        f"{output_dir}/{stage_name}"
    )
    result = spark.read.parquet(f"{output_dir}/{stage_name}")
    assert stage_name == "packing" or dict(result.dtypes) == DOCUMENTS.columns
    return result


def ids_of(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_transforms_previous_stage_output(spark, corpus, tmp_path):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    outputs = {}
    for name in STAGES:
        docs = outputs[name] = apply(spark, name, docs, tmp_path)
    identified, deduplicated = (
        dict(outputs[name].select("doc_id", "text").collect())
        for name in ("language_id", "exact_dedup")
    )
    assert len(identified) >= 998
    assert len(deduplicated) == len(
        {b"".join(text.encode().split()) for text in identified.values()}
    )
    class_ids = {
        row["class_id"] for row in brute_force_jaccard_join(deduplicated).values()
    }
    assert ids_of(outputs["near_dedup"]) == Counter(class_ids) and len(class_ids) < len(
        deduplicated
    )

    mixed_counts = ids_of(outputs["source_mixing"])
    assert set(mixed_counts) < class_ids and set(mixed_counts.values()) == {1, 2}
    assert ids_of(outputs["packing"].filter("piece = 0")) == mixed_counts
    assert sorted(corpus_pipeline.run(spark, corpus).collect()) == sorted(
        docs.collect()
    )


def test_large_data_plans_return_same_rows_and_keep_only_final_checkpoint(
    spark, sample, configure
):
    expected = sorted(corpus_pipeline.run(spark, sample).collect())
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert sorted(corpus_pipeline.run(spark, sample).collect()) == expected
    assert [
        path.name.split("-")[1]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["packing"]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [3, 3, 4, 5, 6, None]),
        ("exact_dedup", [1, 3, 5, 6, None]),
        ("near_dedup", [1, 2, 3, 5, None]),
        ("source_mixing", None),
        ("packing", [1, 2, 3, 3, 4, 5, 6, None]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, tmp_path, name, expected):
    long_text = " ".join(
        f"{word} {n}" for n in range(9000) for word in ("some", "plain", "words")
    )
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        *[(3, "some plain words", "en", None, 16)] * 2,
        (4, "some plain words", None, "a", None),
        (5, long_text, "en", "b", 1),
        (6, f"{long_text} more", "en", "b", 1),
        (None, "plain words", "en", "a", 11),
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS.ddl))
    result = apply(spark, name, docs, tmp_path / "odd")
    id_counts = ids_of(result.filter("piece = 0") if name == "packing" else result)
    if expected:
        assert id_counts == Counter(expected)
    else:
        assert (
            id_counts[3],
            id_counts[4],
            id_counts[None],
            id_counts[5] + id_counts[6],
        ) == (4, 2, 2, 3)
    assert apply(spark, name, docs.limit(0), tmp_path / "empty").count() == 0


def test_language_id_keeps_all_documents_when_none_are_labelled(spark, tmp_path):
    docs = table(spark, [(1, "some words", None, "a", 10)], DOCUMENTS.ddl)
    assert apply(spark, "language_id", docs, tmp_path).count() == 1
