"""Reading partner log files from a folder, in batch and as a stream."""

from __future__ import annotations

import os

from botwatch.operators import feed
from botwatch.session import run_dir
from botwatch.sources.files import read_log_folder

MSG = '{"unix_time":"1700000000", "category_id":42, "ip":"10.0.0.1", "type":"view"}'

# Made-up partner files: a byte-order mark and CR-LF line ends, a comment and a
# blank line, and a file without a final line break.
FILES = {
    "a.jsonl": "﻿" + MSG + "\r\n" + MSG.replace("view", "click") + "\r\n",
    "b.jsonl": "# partner export\n\n" + MSG + "\n" + MSG.replace("42", "7"),
}


def _write(folder):
    os.makedirs(folder)
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_folder_lines_keep_numbers_and_parse(spark):
    folder = _local(run_dir(spark, "log-folder"))
    _write(folder)
    lines = read_log_folder(spark, folder)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in lines.collect())
    assert [(f, n) for f, n, _ in got] == [("a.jsonl", 1), ("a.jsonl", 2), ("b.jsonl", 1),
                                           ("b.jsonl", 2), ("b.jsonl", 3), ("b.jsonl", 4)]
    events = feed.accepted(feed.parse_lines(lines), feed.LINE)
    parsed = sorted((os.path.basename(r.file_name), r.line_no, r.category, r.type)
                    for r in events.collect())
    assert parsed == [("a.jsonl", 1, "42", "view"), ("a.jsonl", 2, "42", "click"),
                      ("b.jsonl", 3, "42", "view"), ("b.jsonl", 4, "7", "view")]
    quality = {os.path.basename(r.file_name): r for r in feed.file_quality(lines).collect()}
    assert (quality["b.jsonl"].blank, quality["b.jsonl"].malformed) == (1, 2)
