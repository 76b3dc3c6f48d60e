"""Each job with a reference SQL statement returns exactly what DuckDB computes from it."""

import pytest

from compare import diff
from sparkshape.plans import drops, queue, readings, registry


@pytest.mark.parametrize(
    "job,sql",
    [
        (readings.lines_quarantine, readings.LINE_FAULT_SQL),
        (queue.queue_form_fields, queue.FORM_FIELDS_SQL),
        (registry.registry_reject_report, registry.REJECT_REPORT_SQL),
        (drops.drops_relanded_dedupe, drops.RELANDED_DEDUPE_SQL),
        (drops.drops_relanded_files, drops.RELANDED_FILES_SQL),
        (registry.registry_latest_value, registry.LATEST_VALUE_SQL),
    ],
)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert diff(job(spark, odd_dir), sql, odd_dir) == ""
