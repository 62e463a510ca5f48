"""Row hashes kept from run to run."""

import os

from duosync.operators.diff import row_hashes
from duosync.operators.fingerprint import SyncSpec
from duosync.sources.row_hashes import KeptHashes

SPEC = SyncSpec("T", ("id",), ("name", "note"), ("note",))


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_only_new_and_changed_files_are_hashed(spark, tmp_path):
    kept, path = KeptHashes(str(tmp_path / "kept")), str(tmp_path / "t.parquet")

    def add(ids):
        spark.createDataFrame([(i, f"n{i % 3}", None if i % 5 else "long") for i in ids], "id long, name string, note string").coalesce(
            1).write.mode("append").parquet(path)

    def table():
        return spark.read.parquet(path)

    add([*range(50), 7, 7])
    want = rows(row_hashes(table(), SPEC))
    assert rows(kept.row_hashes(table(), SPEC)) == want

    # Spoil the rows of the hashed file on purpose and leave its footer, size and time: whoever reads them fails.
    file, = (os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet"))
    before = os.stat(file)
    with open(file, "r+b") as f:
        f.seek(4)
        f.write(b"\xff" * 60)
    os.remove(os.path.join(path, f".{os.path.basename(file)}.crc"))
    os.utime(file, ns=(before.st_atime_ns, before.st_mtime_ns))
    add([100, 101])
    got = rows(kept.row_hashes(table(), SPEC))
    assert len(got) == 54 and [r for r in got if r[0] < 100] == want

    # Other columns are another way of hashing; an empty table has no hashes.
    empty = str(tmp_path / "empty.parquet")
    table().limit(0).write.parquet(empty)
    assert rows(kept.row_hashes(spark.read.parquet(empty), SPEC)) == []


def test_a_batch_without_its_list_of_files_does_not_count(spark, tmp_path):
    kept, path = KeptHashes(str(tmp_path / "kept")), str(tmp_path / "t.parquet")
    spark.range(10).selectExpr("id", "'x' AS name", "'y' AS note").write.parquet(path)
    table = spark.read.parquet(path)
    folder = kept._folder(table, SPEC)
    # What a job leaves that died after writing some of its hashes.
    spark.createDataFrame([(1, 2, 3, "f", "hashes-0")], "id long, h1 long, h2 long, __file string, __batch string").write.parquet(f"{folder}/hashes-0")
    assert rows(kept.row_hashes(table, SPEC)) == rows(row_hashes(table, SPEC))
    assert rows(kept.row_hashes(table, SPEC)) == rows(row_hashes(table, SPEC))
