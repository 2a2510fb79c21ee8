"""Monthly close and late-file report: lasting tables, repeated runs and any split give the same result."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import functions as F

from tests.duck import assert_same_rows
from tripsense.plans import trip_close
from tripsense.session import new_work_dir


def test_close_skips_known_content_and_repeats_a_broken_run(spark):
    header = "DATA_INICIO;DATA_FIM;CATEGORIA;LOCAL_INICIO;LOCAL_FIM;DISTANCIA;PROPOSITO"
    trip = "03-07-2026 09:0{};03-07-2026 10:00;Negocio;A;B;{};"

    def delivered(files):  # made-up landing files
        return spark.createDataFrame(
            [(f, at, i, line) for f, at, body in files for i, line in enumerate([header, *body], 1)],
            "file_name string, arrived_at string, line_no int, line string",
        ).withColumn("arrived_at", F.col("arrived_at").cast("timestamp_ntz"))

    work = new_work_dir(spark, "test-close-small")
    march, april = (trip_close.date(2026, m, 1) for m in (3, 4))
    first = delivered([("a", "2026-03-08", [trip.format(1, 5), "too;short"]), ("b", "2026-03-09", [trip.format(1, 5), "too;short"])])
    later = delivered([("c", "2026-04-02", [trip.format(2, 7)]), ("d", "2026-04-03", [trip.format(1, 5), "too;short"])])
    assert trip_close.close_month(spark, first, march, work)
    assert not trip_close.close_month(spark, first, march, work)
    assert trip_close.close_month(spark, later, april, work)
    day = trip_close.date(2026, 3, 7)
    log = [(march, day, 1, None, 1, False), (april, day, 1, 1, 2, True)]
    assert_same_rows(trip_close.close_log(spark, work), log)
    assert [tuple(r)[:3] for r in spark.read.parquet(f"{work}/set_aside").collect()] == [("a", 3, "field_count")]

    # The April run breaks off before it records its files, and is started again.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{work}/files/batch_id=2")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    assert_same_rows(trip_close.close_log(spark, work), log[:1])
    assert trip_close.close_month(spark, later, april, work)
    assert_same_rows(trip_close.close_log(spark, work), log)
    assert [r.n_trips for r in trip_close.published_days(spark, work).collect()] == [2]
