"""Message tables stored as folders, and the row order of reports over several files."""

from __future__ import annotations

import os

import pytest

from tarmac.functions.fields import unwrap_quotes
from tarmac.plans import jobs, pipelines
from conftest import sorted_rows


@pytest.mark.parametrize("job", ["stream_origin_carrier_delay_cumulative", "read_topic", "sliding_word_count"])
def test_streams_read_a_folder_like_a_file(spark, sf0001, scratch, job):
    for table in ("flight_messages", "word_messages"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
        assert sum(f.endswith(".parquet") for f in os.listdir(f"{scratch}/{table}.parquet")) == 3
    one, many = (sorted_rows(getattr(jobs, job)(spark, tables).collect()) for tables in (sf0001, scratch))
    assert one and one == many


def test_delivered_reports_keep_their_order_over_several_files(spark, scratch):
    rows = spark.range(1000).selectExpr("lpad(id * 7 % 1000, 4, '0') AS origin", "id").repartition(7)
    got = pipelines.deliver_report(spark, rows, f"{scratch}/report", text="tuple", order=["origin"])
    origins = [r.origin for r in got.collect()]
    assert len(origins) == 1000 and origins == sorted(origins)


def test_a_quote_before_a_carriage_return_encloses_nothing(spark):
    row = spark.createDataFrame([('"x"\r', '"x"')], "a string, b string").select(unwrap_quotes("a"), unwrap_quotes("b")).first()
    assert tuple(row) == ('"x"\r', "x")
