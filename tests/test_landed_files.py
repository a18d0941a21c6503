"""Landed files as numbered lines, whatever the splits they are read in."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from quire.sources.landed_files import read_landed_lines


@pytest.fixture(scope="module")
def landed() -> tuple[str, dict[str, bytes]]:
    # Made-up bytes: Windows-1252 text, carriage returns, empty lines, byte order marks, and files without a last line feed.
    rng = random.Random(2)
    body = b"\n".join(bytes(rng.choice(b"ab\t\r\xe9\xff\x00") for _ in range(rng.randint(0, 12))) for _ in range(3000))
    files = {"plain.txt": body + b"\n", "open.txt": b"\n\n" + body + b"x", "marked.txt": b"\xef\xbb\xbfone\n\xef\xbb\xbftwo\n", "mark.txt": b"\xef\xbb\xbf\n",
             "marked open.txt": b"\xef\xbb\xbfone\ntwo", "one.txt": b"\r\n", "none.txt": b""}
    folder = tempfile.mkdtemp(prefix="quire-landed-")
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    return folder, files


@pytest.mark.parametrize("split", ["1000", "4096", "128m"])
def test_lines_do_not_depend_on_splits(spark, landed, split):
    folder, files = landed
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    try:
        df = read_landed_lines(spark, folder)
        assert split != "1000" or df.rdd.getNumPartitions() >= 2
        got = sorted((os.path.basename(r.file).replace("%20", " "), r.line_no, bytes(r.line)) for r in df.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = []
    for name, data in files.items():
        lines = data.split(b"\n")
        want += [(name, i + 1, line) for i, line in enumerate(lines if lines[-1] else lines[:-1])]
    assert got == sorted(want)
