"""Archive jobs against their reference SQL, the sample laws, and a zip round trip."""

from __future__ import annotations

import csv
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from sqlcompare import assert_same_rows
from sorlens.operators import archives as A
from sorlens.plans import archives as AP
from sorlens.sources import archives as reader

CASES = [
    (AP.typed_archive_rows, AP.INGEST_ARCHIVES_SQL),
    (AP.archive_member_manifest, AP.ARCHIVE_MEMBER_MANIFEST_SQL),
    (AP.content_date_audit, AP.CONTENT_DATE_AUDIT_SQL),
    (AP.content_date_audit_by_archive, AP.CONTENT_DATE_AUDIT_BY_ARCHIVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, small_root, job, sql):
    assert_same_rows(job(spark, small_root), small_root, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_root, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


def test_archive_parts_add_up_to_platform_totals(spark, small_root):
    parts = AP.content_date_audit_by_archive(spark, small_root).groupBy("platform").sum("total", "null", "equal", "different")
    totals = {r.platform: (r.total, r.null, r.equal, r.different) for r in AP.content_date_audit(spark, small_root).collect()}
    for r in parts.collect():
        assert totals[r.platform] == (r["sum(total)"], r["sum(null)"], r["sum(equal)"], r["sum(different)"])


def test_sampled_audit_laws(spark, small_root):
    full = {r.platform: r for r in AP.content_date_audit(spark, small_root).collect()}
    first = sorted(tuple(r) for r in AP.content_date_audit_sampled(spark, small_root).collect())
    again = sorted(tuple(r) for r in AP.content_date_audit_sampled(spark, small_root).collect())
    assert first == again
    rows = AP.content_date_audit_sampled(spark, small_root).collect()
    assert {r.platform for r in rows} == set(full)
    for r in rows:
        assert r.archives_sampled == max(1, r.archives_total // 2)
        assert r.null + r.equal + r.different == r.total
        assert r.total <= full[r.platform].total
        for k in ("null", "equal", "different"):
            assert r[k] <= full[r.platform][k]
        pct = r.null_pct + r.equal_pct + r.diff_pct
        assert abs(pct - 100.0) < 1e-9 or pct == 0.0
    chosen = AP.chosen_archives(spark, small_root).collect()
    per_platform = {}
    for c in chosen:
        per_platform[c.platform] = per_platform.get(c.platform, 0) + 1
    assert all(per_platform[r.platform] == r.archives_sampled for r in rows)


def _csv_bytes(rows, header=("uuid", "content_date", "application_date", "territorial_scope")) -> bytes:
    out = io.StringIO()
    w = csv.writer(out, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    return out.getvalue().encode("utf-8")


def _inner_zip(name: str, payload: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr(name, payload)
    return buf.getvalue()


def test_zip_round_trip_with_odd_members(spark):
    # Invented decision rows and archive layout for the test.
    member_a = [
        ("u1", "2025-03-01 00:00:00", "2025-03-01 00:00:00", '["DE"]'),
        ("u2", None, "2025-02-30 00:00:00", '["DE","FR"]'),
        ("u3 with\nline break", "", "N/A", "DE,FR"),
        ("u4", "2025-03-01", "31/12/2025", None),
    ]
    member_c = [("u5", "2025-01-02 00:00:00", "2025-01-03 00:00:00", '["AT",\n"DE"]')]
    root = tempfile.mkdtemp(prefix="archives-")
    os.makedirs(os.path.join(root, "vidora"))
    os.makedirs(os.path.join(root, "natter"))
    with zipfile.ZipFile(os.path.join(root, "vidora", "sor-vidora-2025-03-01-full-00000.zip"), "w") as z:
        z.writestr("sor-vidora-2025-03-01-full-00000-000.csv.zip", _inner_zip("part-000.csv", _csv_bytes(member_a)))
        z.writestr("sor-vidora-2025-03-01-full-00000-001.csv.zip", _inner_zip("part-001.csv", _csv_bytes([])))
        z.writestr("README.txt", b"made-up read-me")
        z.writestr("sor-vidora-2025-03-01-full-00000-002.csv.zip.part", b"partial download")
    with zipfile.ZipFile(os.path.join(root, "natter", "sor-natter-2025-01-03-full-00000.zip"), "w") as z:
        z.writestr("sor-natter-2025-01-03-full-00000-000.csv", _csv_bytes(member_c))
    got = sorted(
        (tuple(r) for r in reader.read_archives(spark, root).collect()),
        key=lambda r: (r[0], r[1], r[2]),
    )
    want = sorted(
        [("vidora/sor-vidora-2025-03-01-full-00000.zip", "sor-vidora-2025-03-01-full-00000-000.csv.zip", i + 1, *row) for i, row in enumerate(member_a)]
        + [("natter/sor-natter-2025-01-03-full-00000.zip", "sor-natter-2025-01-03-full-00000-000.csv", 1, *member_c[0])],
        key=lambda r: (r[0], r[1], r[2]),
    )
    assert got == want
    typed = {r.uuid: r for r in A.typed_rows(reader.read_archives(spark, root)).collect()}
    assert str(typed["u1"].application_date) == "2025-03-01"
    assert typed["u2"].application_date is None and typed["u2"].raw_content_date is None
    assert typed["u3 with\nline break"].raw_content_date == ""
    assert str(typed["u4"].content_date) == "2025-03-01" and typed["u4"].application_date is None
    assert typed["u5"].platform == "natter"
    members = sorted(tuple(r)[:2] for r in reader.archive_members(spark, root).collect())
    assert len(members) == 5


def test_one_archive_is_read_by_several_tasks_and_damage_is_listed(spark, monkeypatch):
    # Made-up archive with many members: records with too few and too many fields, a cut member, and a file that is no archive.
    monkeypatch.setattr(reader, "MEMBERS_PER_TASK", 2)
    monkeypatch.setattr(reader, "BLOCK_BYTES", 64)
    root = tempfile.mkdtemp(prefix="archives-")
    os.makedirs(os.path.join(root, "vidora"))
    header = b"uuid,content_date,application_date,territorial_scope\n"
    with zipfile.ZipFile(os.path.join(root, "vidora", "day.zip"), "w") as z:
        for n in range(8):
            lines = [f"{n}-{k},,,DE\n" if k % 5 else f"{n}-{k},DE\n" if k % 2 else f"{n}-{k},,,DE,more\n" for k in range(1, 31)]
            packed = _inner_zip("part.csv", header + "".join(lines).encode())
            z.writestr(f"{n}.csv.zip", packed[: len(packed) // 2] if n == 7 else packed)
    with open(os.path.join(root, "vidora", "other.zip"), "wb") as f:
        f.write(b"no archive")
    rows, rejected = reader.ingest_archives(spark, root)
    assert len([f for f in rows.inputFiles() if "archive-records" in f]) > 1  # one part a task
    got = sorted((r.member_name, r.record_no, r.uuid) for r in rows.collect())
    assert got == sorted((f"{n}.csv.zip", k, f"{n}-{k}") for n in range(7) for k in range(1, 31) if k % 5)
    listed = [(r.archive_path, r.member_name, r.record_no, r.fields, r.reason) for r in rejected.collect()]
    want = [("vidora/day.zip", f"{n}.csv.zip", k, *((2, "too_few_fields") if k % 2 else (5, "too_many_fields"))) for n in range(7) for k in range(5, 31, 5)]
    want += [("vidora/day.zip", "7.csv.zip", None, None, "unreadable_member"), ("vidora/other.zip", None, None, None, "unreadable_archive")]
    assert sorted(listed, key=str) == sorted(want, key=str)


def test_sampled_audit_opens_only_the_chosen_archives(spark):
    # Made-up archives with one decision each; those outside the sample are then replaced by bytes that are no archive.
    root = tempfile.mkdtemp(prefix="archives-")
    os.makedirs(os.path.join(root, "vidora"))
    names = [f"vidora/day-{n}.zip" for n in range(4)]
    for name in names:
        with zipfile.ZipFile(os.path.join(root, name), "w") as z:
            z.writestr("part.csv", _csv_bytes([("u", "2025-03-01", "2025-03-01", "DE")]))
    assert [(r.total, r.equal) for r in AP.content_date_audit_tree(spark, root).collect()] == [(4, 4)]
    listed = spark.createDataFrame([(name,) for name in names], "archive_path string")
    chosen = {r.archive_path for r in A.sample_archives(listed).collect()}
    for name in set(names) - chosen:
        with open(os.path.join(root, name), "wb") as f:
            f.write(b"unreadable")
    audit = AP.content_date_audit_sampled_tree(spark, root).collect()
    assert [(r.platform, r.archives_total, r.archives_sampled, r.total, r.equal) for r in audit] == [("vidora", 4, 2, 2, 2)]


def test_sample_matches_brute_force_ranking(spark):
    # Invented archive listing for the test: one large platform, two small ones, a repeated row.
    paths = [f"bigtube/sor-bigtube-2025-{i:05d}-full-00000.zip" for i in range(5003)]
    paths += ["tiny/sor-tiny-2025-01-01-full-00000.zip", "pair/a.zip", "pair/b.zip", "pair/b.zip"]
    listing = spark.createDataFrame([(p, "m.csv.zip", 1) for p in paths], "archive_path string, member_name string, member_bytes bigint")
    got = {(r.platform, r.archive_path): (r.archives_total, r.archives_sampled) for r in A.sample_archives(listing).collect()}
    hashed = listing.select("archive_path").distinct().select(
        "archive_path", F.xxhash64(F.lit(A.defaults.SAMPLE_SEED), "archive_path").alias("h")
    ).collect()
    by_platform: dict[str, list] = {}
    for r in hashed:
        by_platform.setdefault(r.archive_path.split("/")[0], []).append((r.h, r.archive_path))
    want = {}
    for platform, items in by_platform.items():
        k = max(1, len(items) // 2)
        for _, path in sorted(items)[:k]:
            want[(platform, path)] = (len(items), k)
    assert got == want
