"""Test that row-indexing, iterative and file-writing jobs recover from lost shuffle output."""

import pytest

from skyledger import catalog
from tests.compare import assert_same_table, run_sql, get_sql_statements
from tests.faults import losing_shuffle_output

JOBS = (
    "weekly_max_positional_job",
    "observation_upsert",
    "location_clusters",
    "stream_district_monthly_stats",
)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unchanged_after_shuffle_output_loss(spark, data_dir, name):
    expected = run_sql(get_sql_statements()[name], data_dir)
    with losing_shuffle_output(spark):
        assert_same_table(catalog.queries()[name](spark, data_dir), expected)
