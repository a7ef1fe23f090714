import os

import pytest
from compare import data_dir

from zonemart.plans.billing.ingest import billing_ingest, ingest_billing
from zonemart.sources.versions import VersionedTable


def plain(rows):
    """What the job returns, line by line."""
    found = {}
    for r in rows:
        text = bytes(r["line"]).decode("latin-1")
        fields = text.split(";")
        good = len(fields) == 73
        if r["line_no"] != 1:
            found[r["archive"], r["line_no"]] = (
                r["member"], "aceita" if good else "rejeitada", text, tuple(f or None for f in fields) if good else None)
    return found


def as_dict(df):
    rows = df.collect()
    found = {(r.archive, r.line_no): (r.member, r.situacao, r.linha, tuple(r.campos) if r.campos else None) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_line_is_accounted_for(spark, scale):
    folder = data_dir(scale)
    want = plain(spark.read.parquet(f"{folder}/billing_file_lines.parquet").collect())
    assert as_dict(billing_ingest(spark, folder)) == want
    assert {v[1] for v in want.values()} == {"aceita", "rejeitada"}


def test_repeated_files_stops_and_late_lines(spark, tmp_dir, monkeypatch):
    # Files made up for the test; the second repeats the first and adds the rest of its archive.
    def line(i, fields=73):
        return (f"billing/2024/05/0{i % 3 + 1}/01/02/03/a.zip", "a.csv", i, bytearray(";".join(["é", "", *["x"] * (fields - 2)]).encode("latin-1")))

    landing, table, ckpt = (os.path.join(tmp_dir, x) for x in ("in", "raw", "ckpt"))
    schema = "archive string, member string, line_no bigint, line binary"
    rows = [line(i, 72 if i % 7 == 0 else 73) for i in range(1, 41)] + [("elsewhere", None, 5, bytearray())]
    commit = VersionedTable._commit

    def dies(*_):
        raise OSError("made up for the test")

    for n, part in enumerate((rows[:20], rows[:30], rows)):
        spark.createDataFrame(part + part[:3], schema).coalesce(2).write.mode("append").parquet(landing)
        monkeypatch.setattr(VersionedTable, "_commit", dies)
        with pytest.raises(Exception, match="made up for the test"):
            ingest_billing(spark, landing, table, ckpt, files_per_batch=1)
        monkeypatch.setattr(VersionedTable, "_commit", commit)
        ingest_billing(spark, landing, table, ckpt, files_per_batch=1 + n)
        want = plain([dict(zip(("archive", "member", "line_no", "line"), r)) for r in part])
        assert as_dict(VersionedTable(spark, table).read()) == want
    damaged = VersionedTable(spark, table).read(["rejeitada 2024-05-02"])
    assert sorted(r.line_no for r in damaged.collect()) == [7, 28]
