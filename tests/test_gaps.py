from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duosync.operators import volume
from duosync.plans import gaps as g
from duosync.plans import jobs
from duosync.sources import files
from tests.conftest import assert_same, duck, store
from tests.fixtures import acc, make_store

CASES = [
    (g.count_gap_detail, g.COUNT_GAP_DETAIL_SQL),
    (g.count_gap_summary, g.COUNT_GAP_SUMMARY_SQL),
    (g.stats_freshness, g.STATS_FRESHNESS_SQL),
    (g.gap_candidates, g.GAP_CANDIDATES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    root = store(scale)
    assert_same(job(spark, root), duck(root), sql)


def _tables(spark, rows):
    return spark.createDataFrame(rows, "side string, table_name string, table_kind string, "
                                       "key_columns array<string>, num_rows bigint, last_analyzed timestamp_ntz")


def test_all_four_flags_and_rounding(spark):
    t = datetime(2025, 12, 30)
    rows = [("A", "EQ", "TABLE", None, 10, t), ("B", "EQ", "TABLE", None, 10, t),
            ("A", "D", "TABLE", None, 3, t), ("B", "D", "TABLE", None, 2, t),
            ("A", "NA", "TABLE", None, None, None), ("B", "NA", "TABLE", None, 5, t),
            ("A", "NB", "TABLE", None, 5, t), ("B", "NB", "TABLE", None, None, None),
            ("A", "NN", "TABLE", None, None, None), ("B", "NN", "TABLE", None, None, None),
            ("A", "ONLY_A", "TABLE", None, 9, t)]
    d = {r.table_name: r for r in volume.count_gap_detail(_tables(spark, rows)).collect()}
    assert set(d) == {"D", "NA", "NB", "NN"}
    assert (d["D"].flag, d["D"].diff, d["D"].diff_pct, d["D"].rank) == ("DIFF", -1, 33.33, 1)
    assert d["NA"].flag == "NO_STATS_A" and d["NB"].flag == "NO_STATS_B" and d["NN"].flag == "NO_STATS_BOTH"
    assert [d[n].rank for n in ("NA", "NB", "NN")] == [2, 3, 4]
    s = volume.count_gap_summary(_tables(spark, rows)).first()
    assert (s.total_tables, s.equal_tables, s.diff_tables, s.no_stats_a, s.no_stats_b) == (5, 1, 1, 2, 2)
    half = [("A", "H", "TABLE", None, 800, t), ("B", "H", "TABLE", None, 799, t)]
    # 1 * 100 / 800 = 0.125 exactly: half away from zero gives 0.13, not 0.12.
    assert volume.count_gap_detail(_tables(spark, half)).first().diff_pct == 0.13


def _name_more_tables(root, count):
    """Add made-up tables without data to both catalogs, with other estimates on each side, and policies for them."""
    def extend(name, rows):
        table = pq.read_table(f"{root}/{name}.parquet")
        pq.write_table(pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]), f"{root}/{name}.parquet")

    t = datetime(2025, 12, 30)
    names = [f"MADE_UP_{n}" for n in range(count)]
    extend("catalog_table", [{"side": s, "table_name": name, "table_kind": "TABLE", "key_columns": ["ID"], "num_rows": n, "last_analyzed": t}
                             for name in names for s, n in (("A", 1), ("B", 2))])
    extend("sync_policy", [{"table_name": name, "enabled": "Y", "direction": "BIDIRECTIONAL", "sync_mode": "INSERT",
                            "conflict_strategy": "ERROR_ON_CONFLICT", "priority": 10, "created_at": t} for name in names])
    return set(names)


@pytest.mark.parametrize("job,outcome", [(jobs.sync_all_enabled_tables, "NO_DATA"), (jobs.gap_driven_sync, "NO_DATA"),
                                         (jobs.fresh_gap_sync, "FAILED")], ids=lambda x: getattr(x, "__name__", x))
def test_files_are_sought_only_for_tables_in_the_store(spark, monkeypatch, job, outcome):
    root = make_store(accounts=([acc(1)], [acc(1)]))
    names, sought = _name_more_tables(root, 5), []
    read = files.read_side
    monkeypatch.setattr(files, "read_side", lambda s, r, table, side: sought.append(table) or read(s, r, table, side))
    found = {r.table_name: r.outcome for r in job(spark, root).collect()}
    assert {found[n] for n in names} == {outcome}
    assert not names & set(sought)
