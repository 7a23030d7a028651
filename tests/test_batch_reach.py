"""Tests that a micro-batch scans only the range of a keyed table that it can affect."""

from __future__ import annotations

import pyarrow.parquet as pq

from launchcurve.operators.grouped import filter_overlapping_range
from launchcurve.sources.commits import KeyedTable
from tests.compare import assert_same_rows


def test_batch_range_filter_is_pushed_down_to_sorted_snapshot_scan(
    spark, tmp_path, capsys, settings
):
    table = KeyedTable(spark, str(tmp_path), ["id"], order=["ended"])
    table.replace(
        spark.range(100).selectExpr(
            "id", "1000 - 10 * id AS began", "1005 - 10 * id AS ended"
        )
    )
    table.upsert(
        spark.createDataFrame(
            [(50, 1, 2), (200, 503, 504)], "id long, began long, ended long"
        )
    )
    batch_df = spark.createDataFrame([(496,), (509,)], "moment long")

    overlapping_df = filter_overlapping_range(
        table.read(), "began", "ended", batch_df, "moment", reach=1
    )
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        overlapping_df.explain()
    (scan,) = [
        line for line in capsys.readouterr().out.splitlines() if "-snapshot-" in line
    ]
    assert (
        "GreaterThanOrEqual(ended,495)" in scan and "LessThanOrEqual(began,510)" in scan
    )
    assert_same_rows(overlapping_df, [(49, 510, 515), (51, 490, 495), (200, 503, 504)])
    assert filter_overlapping_range(
        table.read(), "began", "ended", batch_df.limit(0), "moment"
    ).isEmpty()

    snapshot_end_values = pq.read_table(
        sorted(tmp_path.glob("*-snapshot-*/*.parquet"))
    )["ended"].to_pylist()
    assert snapshot_end_values == list(range(15, 1006, 10))
