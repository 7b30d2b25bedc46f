"""Contradictions between decoded tables, and the grenades before a plant, against their expected SQL."""

import pytest

from replaylens.operators.consistency import REPLAY_CONSISTENCY_SQL
from replaylens.operators.executes import SITE_EXECUTES_SQL
from replaylens.plans import jobs
from tests.compare import assert_same, data_folder

EXPECTED = {"replay_consistency": REPLAY_CONSISTENCY_SQL, "site_executes": SITE_EXECUTES_SQL}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_expected_sql(spark, name, scale):
    folder = data_folder(scale)
    assert_same(getattr(jobs, name)(spark, folder), folder, EXPECTED[name])
