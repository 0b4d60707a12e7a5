"""Traffic figures that follow each delivery."""

import datetime
import glob
import io
import zipfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starlane.plans import archives, flights as fl, inputs, revisions
from starlane.plans import warehouse as wh


def test_changes_match_a_recount_after_every_delivery(spark, data_root, scratch, monkeypatch):
    listing = inputs.read_archives(spark, f"{data_root}/sf0.1").persist()
    order = [(r.path, (r.year, r.month), r.landed_at) for r in archives.inventory(listing).where("readable").orderBy("landed_at", "path").collect()]
    lines = archives.rows_of(archives.unpacked(listing), listing.select("path"))
    own = {path: Counter() for path, *_ in order}
    legs = wh.normalize(lines.select(*fl.RAW_COLUMNS, "path"), None, fl.CONVENTION, keep=("path",))
    for r in wh.kept_legs(legs, wh.calendar_dimension(spark)).select("path", "data_partida_real", "id_empresa", "numero_passag_pagos").collect():
        group = r.data_partida_real.replace(day=1), r.id_empresa
        own[r.path].update({(*group, "voos"): 1, (*group, "passageiros"): r.numero_passag_pagos})
    expected, months, total = {}, {}, Counter()
    for path, month, _ in order:
        old, before = own.get(months.get(month), {}), total.copy()
        total.update(own[path])
        total.subtract(old)
        for mes, airline, _ in {*own[path], *old}:
            expected[path, mes, airline] = tuple(t[mes, airline, c] for c in ("voos", "passageiros") for t in (before, total))
        months[month] = path

    # the second run stops before its log entry appears, and is repeated
    half = listing.where(F.col("modification_time") < F.lit(order[len(order) // 2][2]))
    revisions.revise_traffic(spark, half, scratch)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(revisions, "publish_file", stop)
        revisions.revise_traffic(spark, listing, scratch)
    for _ in range(2):
        revisions.revise_traffic(spark, listing, scratch)
    found = revisions.changes(spark, scratch).collect()
    assert {r[:3]: r[3:] for r in found} == expected and len(found) == len(expected)
    kept = {r[:2]: r[2:] for r in revisions.figures(spark, scratch).collect()}
    assert kept == {(mes, airline): (total[mes, airline, "voos"], total[mes, airline, "passageiros"]) for mes, airline, c in total if c == "voos" and total[mes, airline, c]}


def test_a_month_without_lines_and_one_that_lands_late(spark, data_root, scratch):
    listing = inputs.read_archives(spark, f"{data_root}/sf0.1")
    first, second = [r.path for r in archives.inventory(listing).where("readable and data_lines > 0 and year = 2001 and month = 7").orderBy("landed_at").collect()]
    empty = next(r.path for r in archives.inventory(listing).where("readable and data_lines = 0").collect())
    # made up: the header-only archive delivers that month again, last of all
    emptied = listing.where(F.col("path") == empty).withColumn("path", F.lit("/landing/basica2001-07_009.zip")).withColumn("modification_time", F.expr("timestamp_ntz'2030-01-01'"))
    for step, expected in ((listing.where(F.col("path") == second), True), (listing.where(F.col("path") == first), True), (emptied, False), (listing.where(F.col("path") == empty), False)):
        revisions.revise_traffic(spark, step, scratch)
        assert bool(revisions.figures(spark, scratch).count()) == expected
    assert {r.path for r in revisions.changes(spark, scratch).select("path").distinct().collect()} == {second, "/landing/basica2001-07_009.zip"}
    assert revisions.changes(spark, f"{scratch}/new").count() == 0


def test_sums_of_many_deliveries_lie_in_few_files(spark, data_root, scratch):
    revisions.revise_traffic(spark, inputs.read_archives(spark, f"{data_root}/sf0.1"), scratch)
    assert revisions.changes(spark, scratch).select("path").distinct().count() > 20
    assert len(glob.glob(f"{scratch}/data-*/parts/**/*.parquet", recursive=True)) < 5


def test_lines_without_airline_or_readable_passengers(spark, scratch):
    day = dict.fromkeys(("dt_referencia", "dt_partida_real", "dt_chegada_real", "dt_sistema"), "2001-07-02")

    def delivery(number, *lines):
        # made up: legs with dates and a few other fields only
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as archive:
            archive.writestr("basica.txt", "\n".join([archives.HEADER, *(";".join((day | line).get(c, "") for c in fl.RAW_COLUMNS) for line in lines)]))
        return f"/landing/basica2001-07_{number:03}.zip", datetime.datetime(2001, 8, 1 + number), packed.tell(), packed.getvalue()

    nameless, unread, good = {"nr_passag_pagos": "10"}, {"id_empresa": "7", "nr_passag_pagos": "1,5"}, {"id_empresa": "7", "nr_passag_pagos": "4"}
    listing = spark.createDataFrame([delivery(0, nameless, nameless, unread), delivery(1, good), delivery(2)], "path string, modification_time timestamp, length long, content binary")
    revisions.revise_traffic(spark, listing, scratch)
    found = {(r.path[-7:-4], r.id_companhia): r[3:] for r in revisions.changes(spark, scratch).collect()}
    assert found == {("000", 0): (0, 2, 0, 20), ("000", 7): (0, 1, 0, 0), ("001", 0): (2, 0, 20, 0), ("001", 7): (1, 1, 0, 4), ("002", 7): (1, 0, 4, 0)}
    assert revisions.figures(spark, scratch).count() == 0


def test_totals_of_all_steps_take_one_shuffle(spark):
    rows = [(-1, 1, 5, 50.0), (0, 1, 3, 30.0), (0, 1, -5, -50.0), (2, 1, 4, 1.5), (2, 2, 7, 0.0), (3, 2, -7, 0.0), (-1, None, 1, 2.0), (3, None, 0, 0.0)]
    deltas = spark.createDataFrame(rows, "step int, id_companhia int, voos long, passageiros double").withColumn("mes", F.lit("2001-07-01").cast("date"))
    totals = revisions._totals(deltas)
    assert totals._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    found = {(r.step, r.id_companhia): (r.voos_antes, r.voos_depois, r.passageiros_antes, r.passageiros_depois) for r in totals.collect() if r.step >= 0}
    assert found == {(0, 1): (5, 3, 50, 30), (2, 1): (3, 7, 30, 31.5), (2, 2): (0, 7, 0, 0), (3, 2): (7, 0, 0, 0), (3, None): (1, 1, 2, 2)}
    assert totals.count() == len(found) + 2
