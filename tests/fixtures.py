"""Small stores built by the tests: the four business tables on two sides plus
their catalog, foreign keys and policies.  All rows are made up for the tests."""

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

ACCOUNT = pa.schema([("account_id", pa.int64()), ("full_name", pa.string()), ("email", pa.string()),
                     ("created_at", pa.timestamp("us")), ("notes", pa.string())])
PRODUCT = pa.schema([("product_id", pa.int64()), ("label", pa.string()), ("unit_price", pa.decimal128(10, 2)),
                     ("active", pa.string())])
PURCHASE = pa.schema([("purchase_id", pa.int64()), ("account_id", pa.int64()), ("purchased_at", pa.timestamp("us")),
                      ("status", pa.string()), ("channel", pa.string())])
LINE = pa.schema([("purchase_id", pa.int64()), ("line_no", pa.int64()), ("product_id", pa.int64()),
                  ("quantity", pa.int64())])

CATALOG_COLUMNS = {
    "ACCOUNT": [("ACCOUNT_ID", "NUMBER", 22, None, None, "N"), ("FULL_NAME", "VARCHAR2", 100, None, None, "N"),
                ("EMAIL", "VARCHAR2", 200, None, None, "Y"), ("CREATED_AT", "DATE", 7, None, None, "Y"),
                ("NOTES", "CLOB", 4000, None, None, "Y")],
    "PRODUCT": [("PRODUCT_ID", "NUMBER", 22, None, None, "N"), ("LABEL", "VARCHAR2", 200, None, None, "N"),
                ("UNIT_PRICE", "NUMBER", 22, 10, 2, "N"), ("ACTIVE", "CHAR", 1, None, None, "Y")],
    "PURCHASE": [("PURCHASE_ID", "NUMBER", 22, None, None, "N"), ("ACCOUNT_ID", "NUMBER", 22, None, None, "N"),
                 ("PURCHASED_AT", "DATE", 7, None, None, "N"), ("STATUS", "VARCHAR2", 20, None, None, "N"),
                 ("CHANNEL", "VARCHAR2", 20, None, None, "Y")],
    "PURCHASE_LINE": [("PURCHASE_ID", "NUMBER", 22, None, None, "N"), ("LINE_NO", "NUMBER", 22, None, None, "N"),
                      ("PRODUCT_ID", "NUMBER", 22, None, None, "N"), ("QUANTITY", "NUMBER", 22, None, None, "N")],
}
KEYS = {"ACCOUNT": ["ACCOUNT_ID"], "PRODUCT": ["PRODUCT_ID"], "PURCHASE": ["PURCHASE_ID"],
        "PURCHASE_LINE": ["PURCHASE_ID", "LINE_NO"]}
FKS = [("FK_PURCHASE_ACCOUNT", "PURCHASE", "ACCOUNT", ["ACCOUNT_ID"], ["ACCOUNT_ID"]),
       ("FK_LINE_PURCHASE", "PURCHASE_LINE", "PURCHASE", ["PURCHASE_ID"], ["PURCHASE_ID"]),
       ("FK_LINE_PRODUCT", "PURCHASE_LINE", "PRODUCT", ["PRODUCT_ID"], ["PRODUCT_ID"])]
T0 = datetime(2025, 1, 1, 10, 0, 0)


def policies(account_strategy="SOURCE_A_WINS", account_direction="BIDIRECTIONAL"):
    return [("ACCOUNT", "Y", account_direction, "INSERT_UPDATE", account_strategy, 10, ["CREATED_AT"], None, T0),
            ("PRODUCT", "Y", "BIDIRECTIONAL", "INSERT_UPDATE", "ERROR_ON_CONFLICT", 10, None, None, T0),
            ("PURCHASE", "Y", "BIDIRECTIONAL", "INSERT_UPDATE", "SOURCE_A_WINS", 20, None, None, T0),
            ("PURCHASE_LINE", "Y", "BIDIRECTIONAL", "INSERT_UPDATE", "SOURCE_A_WINS", 20, None, None, T0)]


def acc(i, name="Ann", email=None, notes=None, created=T0):
    return (i, name, email, created, notes)


def prod(i, label="Lamp", price="79.90", active="Y"):
    return (i, label, Decimal(price), active)


def pur(i, account, status="OPEN", channel="WEB"):
    return (i, account, T0, status, channel)


def _write(path, schema, rows):
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    pq.write_table(pa.table([pa.array(list(c), type=f.type) for c, f in zip(cols, schema)], schema=schema), path)


def make_store(accounts=((), ()), products=((), ()), purchases=((), ()), lines=((), ()), policy_rows=None, not_in_b=None):
    """Write a store folder and return its path; side B lacks the table ``not_in_b``."""
    root = tempfile.mkdtemp(prefix="duosync-store-")
    for name, schema, (a, b) in (("account", ACCOUNT, accounts), ("product", PRODUCT, products),
                                 ("purchase", PURCHASE, purchases), ("purchase_line", LINE, lines)):
        _write(os.path.join(root, f"{name}_a.parquet"), schema, list(a))
        if name.upper() != not_in_b:
            _write(os.path.join(root, f"{name}_b.parquet"), schema, list(b))
    cc = [(side, t, c[0], i + 1, c[1], c[2], c[3], c[4], c[5])
          for side in ("A", "B") for t, cols in CATALOG_COLUMNS.items() for i, c in enumerate(cols) if side == "A" or t != not_in_b]
    _write(os.path.join(root, "catalog_column.parquet"), pa.schema([
        ("side", pa.string()), ("table_name", pa.string()), ("column_name", pa.string()), ("column_id", pa.int32()),
        ("data_type", pa.string()), ("data_length", pa.int32()), ("data_precision", pa.int32()),
        ("data_scale", pa.int32()), ("nullable", pa.string())]), cc)
    ct = [(side, t, "TABLE", KEYS[t], 10, T0) for side in ("A", "B") for t in CATALOG_COLUMNS if side == "A" or t != not_in_b]
    _write(os.path.join(root, "catalog_table.parquet"), pa.schema([
        ("side", pa.string()), ("table_name", pa.string()), ("table_kind", pa.string()),
        ("key_columns", pa.list_(pa.string())), ("num_rows", pa.int64()), ("last_analyzed", pa.timestamp("us"))]), ct)
    _write(os.path.join(root, "fk_constraint.parquet"), pa.schema([
        ("constraint_name", pa.string()), ("child_table", pa.string()), ("parent_table", pa.string()),
        ("child_columns", pa.list_(pa.string())), ("parent_columns", pa.list_(pa.string())),
        ("deferrable", pa.bool_()), ("status", pa.string())]), [(*f, False, "ENABLED") for f in FKS])
    _write(os.path.join(root, "sync_policy.parquet"), pa.schema([
        ("table_name", pa.string()), ("enabled", pa.string()), ("direction", pa.string()),
        ("sync_mode", pa.string()), ("conflict_strategy", pa.string()), ("priority", pa.int32()),
        ("excluded_columns", pa.list_(pa.string())), ("key_columns", pa.list_(pa.string())),
        ("created_at", pa.timestamp("us"))]), policy_rows or policies())
    return root
