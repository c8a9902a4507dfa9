from collections import Counter

import pytest

from tarmac import jobs


@pytest.mark.parametrize(
    "job", [jobs.classify_records, jobs.flight_state, jobs.operations_summary, jobs.raw_envelope]
)
def test_results_do_not_depend_on_ansi_mode(spark, data_dir, job):
    tables = f"{data_dir}/odd"
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        results = []
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results.append(Counter(map(tuple, job(spark, tables).collect())))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results[0] == results[1]
