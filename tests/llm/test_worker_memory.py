"""Tests that tasks release their memory on completion, since Spark reuses Python workers."""

import platform
import subprocess
import sys
from pathlib import Path

import pytest

from waybill.llm.arrays import then_release
from waybill.llm.packing import pack_documents

_MEMORY_RELEASE_SCRIPT = """
from pathlib import Path
from waybill.llm.arrays import release_memory

def resident_pages():
    return int(Path("/proc/self/statm").read_text().split()[1])

start = resident_pages()
blocks = [b"x" * 20_000 for _ in range(5_000)]
# The few that stay keep the heap from shrinking by itself.
blocks = blocks[99::100]
before = resident_pages()
release_memory()
print(before - start, resident_pages() - start)
"""


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc",
    reason="only GNU's C library can be told to shrink",
)
def test_freed_memory_is_returned_to_os():
    output = subprocess.check_output(
        [sys.executable, "-c", _MEMORY_RELEASE_SCRIPT], cwd=Path(__file__).parents[2]
    )
    before, after = map(int, output.split())
    assert after < before / 4


def test_packing_task_releases_memory_on_completion(spark, monkeypatch):
    release_count = spark.sparkContext.accumulator(0)

    def release_and_count(results):
        yield from then_release(results)
        release_count.add(1)

    monkeypatch.setattr("waybill.llm.packing.then_release", release_and_count)
    documents = spark.createDataFrame(
        [(1, "one two"), (2, "three")], "doc_id long, text string"
    ).coalesce(1)
    assert pack_documents(documents).count() == 2
    assert release_count.value >= 1
