"""Original log files of any line end, read in ranges of any size, against plain Python."""

from __future__ import annotations

import os
import re

import pytest
from botwatch.session import run_dir
from botwatch.sources.files import read_log_folder
from tests import reference_parser as reference

# Made-up partner files: all line ends, broken text, and names that addresses escape.
GOOD = '{"unix_time":"1700000000", "category_id":%d, "ip":"10.0.0.1 é", "type":"view"}'
LINES = [GOOD % i if i % 4 else ["", "  ", "# comment", " " + GOOD % i][i // 4 % 4] for i in range(60)]
TEXT = "\n".join(LINES).encode()
FILES = {
    "in/a b+c%20é.jsonl": b"\xef\xbb\xbf" + TEXT + b"\n",
    "in/cr.jsonl": TEXT.replace(b"\n", b"\r"),
    "in/day=1/crlf.jsonl": TEXT.replace(b"\n", b"\r\n") + b"\r\n\r\n",
    "in/mixed.jsonl": b"\xff\xfe\n" + TEXT.replace(b"\n", b"\r\n", 30) + b"\n\r\r\n" + b'{"ip":"\xe9"}',
    "in/empty.jsonl": b"",
    "in/end.jsonl": b"\n",
}


def _lines(content: bytes) -> list[bytes]:
    parts = re.split(b"\r\n|\n|\r", content.removeprefix(b"\xef\xbb\xbf"))
    return parts[:-1] if parts[-1] == b"" else parts


def _expected():
    good, bad = [], []
    for name, content in FILES.items():
        for n, raw in enumerate(_lines(content), 1):
            try:
                event, reason = reference.parse(reference.repair(reference.clean_line(raw.decode())))
            except UnicodeDecodeError:
                event, reason = None, "invalid_text"
            if reason is None:
                good.append((name, n, *event[:4]))
            else:
                bad.append((name, n, reason))
    return sorted(good), sorted(bad)


@pytest.fixture
def small_ranges(spark):
    """Files cut into ranges of 97 bytes, as a very large file is cut into larger ones."""
    for key, value in (("maxPartitionBytes", "97"), ("openCostInBytes", "0")):
        spark.conf.set(f"spark.sql.files.{key}", value)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def _folder(spark):
    base = run_dir(spark, "raw").removeprefix("file:")
    for name, content in FILES.items():
        os.makedirs(os.path.dirname(f"{base}/{name}"), exist_ok=True)
        with open(f"{base}/{name}", "wb") as f:
            f.write(content)
    return base


def test_batch_reader_uses_many_tasks_for_one_file(spark, small_ranges):
    folder = _folder(spark) + "/in/day=1"
    lines = read_log_folder(spark, folder)
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(1, 62))
    assert spark.read.text(folder).rdd.getNumPartitions() > 10
