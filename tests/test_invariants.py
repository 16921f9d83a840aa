"""Results do not depend on how the work is partitioned."""

from __future__ import annotations

import pytest

from sorlens.operators import archives as AO
from sorlens.plans import analysis as A
from sorlens.plans import archives as AR
from sorlens.plans import labels as L
from sorlens.plans import quality as Q
from sorlens.sources.tables import ARCHIVE_MEMBERS, read_table

JOBS = [
    A.category_distribution,
    A.election_deviation_summary,
    L.category_documentation,
    Q.constant_columns,
    Q.duplicate_audit,
    AR.content_date_audit,
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _under(spark, partitions: int, fn):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], str(partitions))
    spark.conf.set(keys[1], "false")
    try:
        return fn()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_for_any_shuffle_width(spark, odd_root, job):
    one = _under(spark, 1, lambda: _rows(job(spark, odd_root)))
    many = _under(spark, 13, lambda: _rows(job(spark, odd_root)))
    assert one == many


def test_archive_sample_ignores_partitioning(spark, small_root):
    members = read_table(spark, small_root, ARCHIVE_MEMBERS)
    one = _under(spark, 1, lambda: _rows(AO.sample_archives(members.repartition(1))))
    many = _under(spark, 13, lambda: _rows(AO.sample_archives(members.repartition(7))))
    assert one == many
