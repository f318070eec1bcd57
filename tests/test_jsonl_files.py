"""Raw JSON Lines files: read back exactly, landed and streamed; landing twice leaves the vault unchanged."""

from __future__ import annotations

import gzip
import os
import tempfile
import uuid
from collections import defaultdict
from vaultkit.operators import vault
from vaultkit.session import scratch_dir
from vaultkit.streaming import feeds as streams


def _write_files(rows, folder):
    """Write each delivered file's distinct lines, in line order, as one gzip file."""
    by_file = defaultdict(dict)
    for name, line_no, line in rows:
        by_file[name][line_no] = line
    names = {}
    for i, (name, lines) in enumerate(sorted(by_file.items())):
        path = os.path.join(folder, f"part-{i:05d}.jsonl.gz")
        with gzip.open(path, "wt", encoding="utf-8", newline="\n") as out:
            for n in sorted(lines):
                out.write(lines[n] + "\n")
        names[f"file:{path}"] = name
    return names


def test_raw_files_are_streamed_as_they_arrive(spark):
    base = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    out = scratch_dir(spark, "raw-stream")
    for n, name in enumerate(("a", "b"), 1):
        with gzip.open(f"{base}/{name}.jsonl.gz", "wt") as file:
            file.write("\n".join(['{"a":1}'] * n + ["{"]) + "\n")  # the last line is cut off for the test
        streams.land_stream(spark, base, f"{out}/landing", f"{out}/checkpoint", f"{out}/quarantine", raw=True)
    for table, want in (("landing", [("a", 1), ("b", 1), ("b", 2)]), ("quarantine", [("a", 2), ("b", 3)])):
        rows = spark.read.parquet(f"{out}/{table}").collect()
        assert sorted((r.file_name.split("/")[-1][0], r.line_no) for r in rows) == want
