"""Tests for per-source targets and the guarantees of systematic sampling."""

import random
import re

import pytest
from pyspark.sql import functions as F

from skyledger import settings
from skyledger.llm.mixing import mix_sources, plan_mix
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    split_lowercase_words,
    create_documents_df,
)


def create_sized_documents(spark, sizes):
    return create_documents_df(
        spark,
        [(n, "w " * size, source) for n, (source, size) in enumerate(sizes)],
        "source",
    )


def get_targets_by_source(plan):
    return dict(to_tuples(plan.select("source", "target").distinct()))


@pytest.fixture
def corpus(spark):
    rng = random.Random(0)
    sources = ["hot"] * 4 + ["a", "b", "c", None]
    sizes = [(rng.choice(sources), int(rng.lognormvariate(3, 1))) for _ in range(3000)]
    return create_sized_documents(spark, sizes + [("hot", 7)] * 1500)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = create_sized_documents(
        spark, [("Z", 10), ("a", 70), ("é", 100), (None, 220), ("😀", 0), ("￿", 0)]
    )
    targets = get_targets_by_source(plan_mix(docs, (5, 2, 1), budget=1.25))
    assert targets == pytest.approx(
        {"Z": 20, "a": 140, "é": 170, "￿": 0, "😀": 0, None: 170}
    )


def test_targets_with_named_weights_or_unreachable_budget(spark):
    docs = create_sized_documents(spark, [("a", 10), ("b", 10), (None, 10)])
    assert get_targets_by_source(plan_mix(docs, {"a": 3, None: 2})) == {
        "a": 18,
        "b": 0,
        None: 12,
    }
    assert get_targets_by_source(plan_mix(docs, (1,), budget=9, max_copies=3)) == {
        "a": 30,
        "b": 30,
        None: 30,
    }


def test_each_source_is_within_one_document_of_its_target(corpus):
    plan = plan_mix(corpus, (5, 2, 1), budget=1.1).toPandas()
    assert len(plan) == 4500 and (plan.taken == plan.copies * plan["size"]).all()
    for _, rows in plan.groupby("source", dropna=False):
        target = rows.target.iloc[0]
        rate = rows.target.iloc[0] / rows["size"].sum()
        assert abs(rows.taken.sum() - target) <= rows["size"].max()
        assert abs(rows.copies.sum() - rate * len(rows)) < 1
        assert (abs(rows.copies - rate) < 1).all() and rows.copies.max() <= 2


def test_sampling_depends_on_seed_but_not_partitioning(spark, corpus, as_if_huge):
    baseline = to_tuples(plan_mix(corpus, (5, 2, 1)))
    with settings.overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(plan_mix(corpus.repartition(7), (5, 2, 1)), baseline)
    assert set(to_tuples(plan_mix(corpus, (5, 2, 1), seed=1))) != set(baseline)


def test_preserves_edge_case_rows_and_uses_no_python_udfs(spark):
    rows = [(*row, "a") for row in EDGE_CASE_ROWS]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (1, None, "wordless")], "source")
    )
    mixed = mix_sources(docs, (1,), budget=2)
    assert mixed.dtypes == docs.dtypes
    assert_rows(mixed, 2 * to_tuples(docs.where(F.col("source") == "a")))
    assert not re.search("Python|Arrow|Pandas", mixed._jdf.queryExecution().toString())
    sizes = plan_mix(docs, (1,)).where(F.col("source") == "a").select("doc_id", "size")
    assert_rows(
        sizes,
        [(doc_id, len(split_lowercase_words(text))) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(create_sized_documents(spark, []), (5, 2, 1)).collect() == []
    with pytest.raises(ValueError, match="weight"):
        plan_mix(create_sized_documents(spark, []), (1, -1))
