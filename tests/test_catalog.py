import pytest

from duosync.plans import catalog as g
from tests.conftest import assert_same, duck, store

CASES = [
    (g.effective_keys, g.EFFECTIVE_KEYS_SQL),
    (g.column_compatibility, g.COLUMN_COMPATIBILITY_SQL),
    (g.table_compatibility, g.TABLE_COMPATIBILITY_SQL),
    (g.check_catalog_compatibility, g.CHECK_CATALOG_COMPATIBILITY_SQL),
    (g.blocking_summary, g.BLOCKING_SUMMARY_SQL),
    (g.eligible_tables, g.ELIGIBLE_TABLES_SQL),
    (g.discover_tables, g.DISCOVER_TABLES_SQL),
    (g.extend_policies, g.EXTEND_POLICIES_SQL),
    (g.policy_catalog_orphans, g.POLICY_CATALOG_ORPHANS_SQL),
    (g.sync_projection, g.SYNC_PROJECTION_SQL),
    (g.bootstrap_missing_tables, g.BOOTSTRAP_MISSING_TABLES_SQL),
    (g.fk_catalog_integrity, g.FK_CATALOG_INTEGRITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    root = store(scale)
    assert_same(job(spark, root), duck(root), sql)
