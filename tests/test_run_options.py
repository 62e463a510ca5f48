"""Runs under stored options, on stores and options made up for the tests."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duosync.plans.catalog import audit_store
from duosync.plans.jobs import sync_under_options
from tests.fixtures import acc, make_store, prod, pur


def options(root, **values):
    n = len(values)
    pq.write_table(pa.table({"change_id": list(range(n)), "option_name": list(values), "option_value": list(values.values()),
                             "changed_at": pa.array([datetime(2025, 1, 1)] * n, pa.timestamp("us"))}), f"{root}/run_option.parquet")


def outcomes(spark, root, tables=("PURCHASE_LINE",)):
    return {r.table_name: (r.outcome, r.created, r.rows_b) for r in sync_under_options(spark, root, list(tables)).collect()}


def test_a_missing_table_is_created_filled_and_kept(spark):
    root = make_store(accounts=([acc(1)], [acc(1)]), products=([prod(1), prod(1), prod(2)], []), purchases=([pur(1, 1)], []),
                      lines=([(1, 1, 1, 1)], []), not_in_b="PRODUCT")
    options(root, AUTO_CREATE_MISSING_TABLE="Y")
    assert outcomes(spark, root) == {"ACCOUNT": ("SUCCESS", False, 1), "PRODUCT": ("SUCCESS", True, 2),
                                     "PURCHASE": ("SUCCESS", False, 1), "PURCHASE_LINE": ("SUCCESS", False, 1)}
    assert outcomes(spark, root)["PRODUCT"] == ("SUCCESS", False, 2)
    created = audit_store(spark).read(spark, "event").filter("event_type = 'TABLE_CREATED_IN_B'")
    assert created.filter(F.col("detail") == "PRODUCT_ID,LABEL,UNIT_PRICE,ACTIVE").count() == 1


@pytest.mark.parametrize("backfill, retries, line", [("Y", "3", "SUCCESS"), ("Y", "1", "FAILED"), ("N", None, "FAILED"), ("Y", "x", "FAILED")])
def test_parents_are_copied_into_a_blocked_table_if_the_options_say_so(spark, backfill, retries, line):
    # B holds purchase 1 with two different rows, so purchases are blocked; the line needs purchase 2.
    root = make_store(accounts=([acc(1)], [acc(1)]), products=([prod(1)], [prod(1)]), lines=([(2, 1, 1, 1)], []),
                      purchases=([pur(1, 1), pur(2, 1)], [pur(1, 1), pur(1, 1, "PAID")]))
    options(root, AUTO_BACKFILL_PARENTS=backfill, MAX_FK_RETRY=retries)
    got = outcomes(spark, root)
    assert got["PURCHASE_LINE"] == (line, False, int(line == "SUCCESS"))
    assert got["PURCHASE"] == ("BLOCKED", False, 2 + (line == "SUCCESS"))


def test_a_rejected_table_stays_as_it_was_created(spark):
    # The label is longer than the 200 characters that A declares.
    root = make_store(products=([prod(1, "L" * 201)], []), not_in_b="PRODUCT")
    options(root)
    assert outcomes(spark, root, ["PRODUCT"]) == {"PRODUCT": ("BLOCKED", False, None)}
    options(root, AUTO_CREATE_MISSING_TABLE="Y")
    assert outcomes(spark, root, ["PRODUCT"]) == {"PRODUCT": ("FAILED", True, 0)}
