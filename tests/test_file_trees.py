from __future__ import annotations

import pyarrow as pa
import pytest
from py4j.java_gateway import JavaMember

from chaintally.errors import InputError
from chaintally.sources import file_trees
from chaintally.sources.file_trees import read_whole_files
from tests.support import collect_sorted

# Synthetic files with names and sizes that Spark's built-in reader would skip or treat as globs.
FILES = {
    "ann/own.addr": b"a",
    "ann/old/own.addr": b"older",
    "bob 100%+/own.addr": b"",
    "bob 100%+/own.gz": b"not compressed",
    ".team/_long.addr": b" " * 100_000 + b"w",
    "c[1]/own.addr": b"\xff",
}


@pytest.fixture
def tree(tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    return tmp_path


@pytest.mark.parametrize("by_arrow", [True, False])
@pytest.mark.parametrize(
    "pattern, numbers",
    [
        ("", range(6)),
        ("ann/own.addr", [0]),
        ("*/own.addr", [0, 2, 5]),
        ("{ann/old,b*}", [1, 2, 3]),
        ("[^a]*/own.??", [3]),
        (r"c\[1\]/*", [5]),
    ],
)
def test_reads_full_content_of_all_matching_files(
    spark, tree, monkeypatch, pattern, numbers, by_arrow
):
    if not by_arrow:
        monkeypatch.setitem(file_trees._ARROW_SCHEMES, "file", "unknown")
    all_files = [(f"{tree}/{name}", content) for name, content in FILES.items()]
    assert collect_sorted(read_whole_files(spark, f"{tree}/{pattern}")) == sorted(
        all_files[n] for n in numbers
    )


def test_file_deleted_after_listing_has_null_content(tree):
    listing = pa.record_batch({"path": [f"{tree}/gone.addr", f"{tree}/ann/own.addr"]})
    (batch,) = file_trees._SerializableFileSystem("file:///").contents([listing])
    assert batch["content"].to_pylist() == [None, b"a"]


def test_raises_when_no_files_match(spark, tree):
    for pattern in ("missing", "*/missing"):
        with pytest.raises(InputError, match="no file at"):
            read_whole_files(spark, f"file:{tree}/{pattern}")


def test_driver_py4j_calls_do_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    calls, original_call = [], JavaMember.__call__
    monkeypatch.setattr(
        JavaMember, "__call__", lambda *args: calls.append(1) or original_call(*args)
    )

    def count_py4j_calls(num_users: int) -> int:
        for user in range(num_users):
            (tmp_path / f"{num_users}/{user}").mkdir(parents=True)
            (tmp_path / f"{num_users}/{user}/_own.addr").write_text(f"w{user}")
        calls.clear()
        assert read_whole_files(spark, f"{tmp_path}/{num_users}").count() == num_users
        return len(calls)

    assert count_py4j_calls(3) >= count_py4j_calls(1500)
