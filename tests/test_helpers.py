"""Calendar conformance, SQL over named frames, serving reads and landed-file checks.

The tampered rows and files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from epilake.sources.fetch import landed_payload_flags


def test_landed_payload_flags(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(root + "/a")
    with open(root + "/a/data.csv", "w") as f:
        f.write("country,value\nNorvania,1\n")
    with open(root + "/a/page.csv", "w") as f:
        f.write("\n  <!DOCTYPE html><html><body>not data</body></html>")
    flags = {os.path.basename(r.path): r.is_html for r in landed_payload_flags(spark, root).collect()}
    assert flags == {"data.csv": False, "page.csv": True}
