"""Extract file parsing against a plain-Python reading of the same records,
plus hand-made edge records; and the stream that appends files once."""

import csv
import datetime as dt
import io
import os
import re

import pyarrow.parquet as pq
import pytest

from staylake import jobs
from staylake.sources.schemas import LISTING_FIELDS

KINDS = {n: t.simpleString() for n, t in LISTING_FIELDS}


def py_fields(record):
    return next(csv.reader(io.StringIO(record), strict=False)) if record != "" else [""]


def py_value(text, kind):
    """(value, ok) under the extract rules."""
    if text is None or text in ("", "NA", "N/A"):
        return None, True
    if kind == "string":
        return text, len(text) <= 50
    if kind in ("bigint", "int"):
        if not re.fullmatch(r"-?[0-9]+(\.0+)?", text):
            return None, False
        v = int(text.split(".")[0])
        limit = 2 ** 63 if kind == "bigint" else 2 ** 31
        return (v, True) if -limit <= v < limit else (None, False)
    if kind == "boolean":
        low = text.lower()
        if low in ("t", "true"):
            return True, True
        if low in ("f", "false"):
            return False, True
        return None, False
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None, False
        try:
            return dt.date.fromisoformat(text), True
        except ValueError:
            return None, False
    raise AssertionError(kind)


def py_parse(records):
    """Accepted rows keyed by (file, record_no), and the rejected keys."""
    by_file = {}
    for r in records:
        by_file.setdefault(r["file_path"], []).append(r)
    accepted, rejected = {}, set()
    for path, recs in by_file.items():
        head = [r for r in recs if r["record_no"] == 0]
        names = [n.strip().lower() for n in py_fields(head[0]["record"])] if head else None
        valid = names is not None and len(set(names)) == len(names) and all(n in KINDS for n in names)
        for r in recs:
            if r["record_no"] <= 0:
                continue
            key = (path, r["record_no"])
            if not valid:
                rejected.add(key)
                continue
            fields = py_fields(r["record"])
            if len(fields) != len(names):
                rejected.add(key)
                continue
            row, ok = {}, True
            for n, kind in KINDS.items():
                text = fields[names.index(n)] if n in names else None
                v, good = py_value(text, kind)
                row[n], ok = v, ok and good
            if ok:
                accepted[key] = row
            else:
                rejected.add(key)
    return accepted, rejected


def records_of(root):
    return pq.read_table(os.path.join(root, "listing_extract_records.parquet")).to_pylist()


def test_stream_ingest_appends_each_file_once(spark, sf0001):
    batch = jobs.ingest_listing_extracts(spark, sf0001)
    streamed = jobs.incremental_listing_ingest(spark, sf0001)
    key = ["source_file", "record_no"]
    assert streamed.count() == batch.count()
    assert streamed.groupBy(*key).count().where("count > 1").count() == 0
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_manifest(spark, sf0001):
    rows = {r.file_path: r for r in jobs.source_manifest(spark, sf0001).collect()}
    recs = records_of(sf0001)
    for path, r in rows.items():
        mine = [x for x in recs if x["file_path"] == path]
        assert r.record_count == len(mine)
        assert r.bytes == sum(len(x["record"].encode()) + 1 for x in mine)
        assert r.folder == path.rsplit("/", 1)[0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_file_report_matches_plain_python(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.exists(os.path.join(root, "listing_extract_records.parquet")):
        pytest.skip("no extract records at this scale")
    recs = records_of(root)
    ok, bad = py_parse(recs)
    report = {r.file_path: r for r in jobs.extract_file_report(spark, root).collect()}
    for path in {r["file_path"] for r in recs}:
        data = [r for r in recs if r["file_path"] == path and r["record_no"] > 0]
        accepted = sum(1 for r in data if (path, r["record_no"]) in ok)
        assert (report[path].data_records, report[path].accepted) == (len(data), accepted), path
        assert report[path].accepted + report[path].rejected == report[path].data_records
