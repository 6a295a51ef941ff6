"""Tests that every corpus job returns the same rows despite repeated loss of shuffle output."""

import pytest

import corpus_pipeline
from skyledger import catalog
from tests.compare import assert_rows, to_tuples
from tests.faults import losing_shuffle_output

JOBS = {**catalog.queries("llm"), "pipeline": corpus_pipeline.run}


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, name):
    baseline = to_tuples(JOBS[name](spark, data_dir))
    with losing_shuffle_output(spark):
        assert_rows(JOBS[name](spark, data_dir), baseline)
