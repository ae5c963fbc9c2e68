"""The same comparisons on the odd tables: NULL keys, repeated rows and keys.

Every extract run there holds a NULL or repeated key, so no run is accepted
and histories stay empty; the imported history has a key with two open
versions, which must stop the jobs built on it before they write.
"""

from __future__ import annotations

import os

import pytest

from histora.plans import employee, facts
from histora.plans.migration import AmbiguousOpenVersion

NEEDS_IMPORT = {
    "employee_history_migration", "history_merge", "surrogate_key_continue",
    "employee_dimension_from_migration", "fact_surrogate_key_lookup", "fact_lookup_misses",
    "receipts_per_supplier_version", "employee_erasure", "headcount_by_month", "dimension_point_in_time_join",
}


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize(
    "query", [employee.employee_history_migration, employee.history_merge, facts.fact_surrogate_key_lookup]
)
def test_two_open_imported_versions_stop_the_job(spark, odd, query):
    with pytest.raises(AmbiguousOpenVersion):
        query(spark, odd).collect()
