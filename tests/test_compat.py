"""Compatibility rules on hand-made catalogs."""

from duosync.operators.compat import table_compatibility

KEY = ["ID"]


def test_a_table_gets_its_first_issue_only(spark):
    tables = spark.createDataFrame([
        ("A", "ONLY_A", "TABLE", KEY), ("B", "ONLY_B", "TABLE", KEY), ("A", "VIEWS", "VIEW", KEY), ("B", "VIEWS", "VIEW", KEY),
        ("A", "VIEW_IN_A", "VIEW", None), ("B", "VIEW_IN_A", "TABLE", KEY), ("A", "KEYLESS", "TABLE", None), ("B", "KEYLESS", "TABLE", KEY),
        ("A", "TWICE", "TABLE", KEY), ("B", "TWICE", "TABLE", ["X"]), ("A", "OTHER", "TABLE", KEY), ("B", "OTHER", "TABLE", ["X"]),
        ("A", "UNDECLARED", "TABLE", KEY), ("B", "UNDECLARED", "TABLE", None), ("A", "FINE", "TABLE", KEY), ("B", "FINE", "TABLE", KEY),
        ("A", "CONFIGURED", "TABLE", None), ("B", "CONFIGURED", "TABLE", KEY)],
        "side string, table_name string, table_kind string, key_columns array<string>")
    policies = spark.createDataFrame([("CONFIGURED", KEY)], "table_name string, key_columns array<string>")
    twice = spark.createDataFrame([("TWICE",), ("ONLY_A",)], "table_name string")
    assert sorted(table_compatibility(tables, policies, twice).collect()) == [
        ("KEYLESS", "PK_MISSING", "BLOCKING"), ("ONLY_A", "MISSING_IN_B", "BLOCKING"), ("ONLY_B", "MISSING_IN_A", "BLOCKING"),
        ("OTHER", "PK_MISMATCH", "BLOCKING"), ("TWICE", "KEY_NOT_UNIQUE", "BLOCKING"), ("UNDECLARED", "PK_MISMATCH", "WARNING"),
        ("VIEWS", "MISSING_IN_A", "BLOCKING"), ("VIEW_IN_A", "MISSING_IN_A", "BLOCKING")]
