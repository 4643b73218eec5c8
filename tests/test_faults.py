"""Storage on Spark's own file system, malformed JSON, and streams that ended earlier."""

from __future__ import annotations

from pyspark.sql import types as T

from feedpulse.operators.tables import BatchTable
from feedpulse.plans import reports
from feedpulse.sources.firehose import created_commits
from feedpulse.streaming.outputs import await_outputs

GOOD = ('{"did":"d","time_us":1,"kind":"commit","commit":{"operation":"create",'
        '"collection":"app.bsky.feed.like","rkey":"r","record":{}}}')


def test_tables_use_the_default_file_system(spark, scratch):
    conf = spark._jsc.hadoopConfiguration()
    old = conf.get("fs.defaultFS")
    conf.set("fs.viewfs.mounttable.own.link./data", f"file://{scratch}")
    try:
        path = "viewfs://own/data/table"
        table = BatchTable(spark, path, T.StructType([T.StructField("k", T.LongType()),
                                                      T.StructField("n", T.LongType())]),
                           key=("k",), day_of="k")
        table.upsert(spark.sql("SELECT 1L AS k, 5L AS n"), 0)
        table.upsert(spark.sql("SELECT 1L AS k, 7L AS n UNION ALL SELECT 2L, 1L"), 1)
        assert sorted(map(tuple, table.current().collect())) == [(1, 7), (2, 1)]
    finally:
        if old:
            conf.set("fs.defaultFS", old)


def test_malformed_lines_give_no_row(spark):
    # Deliberately broken lines, made up for the test.
    lines = [GOOD, GOOD + " x", GOOD + GOOD, GOOD + "," + GOOD, GOOD.replace('"', "'"), "", "[1]", "null"]
    df = spark.createDataFrame([(i, None, x) for i, x in enumerate(lines)],
                               "seq long, recv_ts timestamp, line string")
    assert created_commits(df).count() == 1


def test_missing_blocklist_table_gives_no_rows(spark, scratch):
    assert reports.load_blocklist(spark, scratch).count() == 0


def test_service_ignores_streams_that_ended_before(spark, scratch):
    def stream(name, **trigger):
        return (spark.readStream.format("rate").load().writeStream.format("noop")
                .option("checkpointLocation", f"{scratch}/{name}").trigger(**trigger).start())
    stream("earlier", availableNow=True).awaitTermination()
    running, ending = stream("a", processingTime="1 second"), stream("b", availableNow=True)
    ending.awaitTermination()
    assert running.isActive
    await_outputs(spark, {"a": running, "b": ending})
    assert not running.isActive
