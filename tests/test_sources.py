"""Archives, CSV round trips and the catalog."""

import csv
import io
import os
import zipfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlane.plans import archives as arch, versions
from starlane.plans import flights as fl
from starlane.plans import loads, serving
from starlane.plans import warehouse as wh
from starlane.sources.archives import land_months, read_archive_rows
from starlane.sources.feed import read_archives


def _brute(path):
    out = {}
    table = pq.read_table(path).to_pylist()
    for row in table:
        try:
            zf = zipfile.ZipFile(io.BytesIO(row["content"]))
            names = zf.namelist()
            text = zf.read(names[0]).decode("iso-8859-1") if len(names) == 1 else None
        except zipfile.BadZipFile:
            text = None
        out[row["path"]] = text
    return out


def test_inventory_and_rows_match_zipfile_and_csv(spark, data_root):
    path = f"{data_root}/sf0.1/archives.parquet"
    archives = spark.read.parquet(path)
    texts = _brute(path)
    inv = {r.path: r for r in arch.inventory(archives).collect()}
    header = ";".join(fl.RAW_COLUMNS)
    for p, text in texts.items():
        r = inv[p]
        assert r.readable == (text is not None)
        if text is not None:
            lines = text.split("\r\n")
            assert r.header_ok == (lines[0] == header)
            assert r.data_lines == sum(1 for x in lines[1:] if x)
    # a restated month's first delivery is superseded, its second is not
    months = {}
    for r in inv.values():
        if r.readable:
            months.setdefault((r.year, r.month), []).append(r)
    for group in months.values():
        latest = max(group, key=lambda r: (r.landed_at, r.path))
        assert all(r.superseded == (r.path != latest.path) for r in group)
    rows = read_archive_rows(archives, fl.RAW_SCHEMA).select("path", *fl.RAW_COLUMNS).collect()
    got = sorted((r[0],) + tuple("" if v is None else v for v in r[1:]) for r in rows)
    expected = sorted(
        (p,) + tuple(f)
        for p, text in texts.items() if text is not None
        for f in csv.reader([x for x in text.split("\r\n")[1:] if x], delimiter=";", quotechar='"')
    )
    assert got == expected


def test_land_months_replaces_only_that_month(spark, scratch):
    rows = spark.createDataFrame([(2000, 1, "a"), (2000, 2, "b")], "year int, month int, v string")
    land_months(rows, f"{scratch}/raw")
    land_months(spark.createDataFrame([(2000, 1, "c")], "year int, month int, v string"), f"{scratch}/raw")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/raw").select("year", "month", "v").collect())
    assert got == [(2000, 1, "c"), (2000, 2, "b")]


def test_rebuild_keeps_latest_delivery_per_month(spark, data_root):
    folder = f"{data_root}/sf0.1"
    archives = spark.read.parquet(f"{folder}/archives.parquet")
    got = versions.rebuild_restated_months_job(spark, folder)
    inv = arch.inventory(archives)
    latest = inv.where("readable and not superseded").select("path")
    rows = read_archive_rows(archives.join(latest, "path", "left_semi"), fl.RAW_SCHEMA).select(*fl.RAW_COLUMNS)
    expected = wh.flight_fact(wh.normalize_legs(rows), wh.calendar_dimension(spark))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_dimension_csv_roundtrip(spark, tiny, scratch):
    raw = spark.read.parquet(f"{tiny}/legs_raw.parquet")
    gaz = spark.read.parquet(f"{tiny}/gazetteer.parquet")
    airports = wh.airport_dimension(raw, gaz)
    # a made-up airport with quotes, separators, accents, an empty state and no coordinates
    odd_row = spark.createDataFrame(
        [(99999, "", "", 'Aero "Quote"; x, y', "São", "", "", "PAÍS", "", None, None, "")], airports.schema
    )
    tables = {"dim_aerodromos": airports.unionByName(odd_row), "dim_datas": wh.calendar_dimension(spark)}
    back = serving.dimension_csv_roundtrip(spark, tables, scratch)
    for name, df in tables.items():
        assert back[name].exceptAll(df).count() == 0 and df.exceptAll(back[name]).count() == 0


def test_star_schema_and_catalog_are_idempotent(spark, tiny, scratch):
    raw = spark.read.parquet(f"{tiny}/legs_raw.parquet")
    gaz = spark.read.parquet(f"{tiny}/gazetteer.parquet")
    first = {r.table_name: r.rows for r in loads.build_star_schema(spark, raw, gaz, scratch).collect()}
    second = {r.table_name: r.rows for r in loads.build_star_schema(spark, raw, gaz, scratch, "2001-01-01", "2001-12-31").collect()}
    assert first == second and first["dim_datas"] == 7671
    views = serving.register_serving_catalog(spark, scratch, "test_dw", "test_views")
    again = serving.register_serving_catalog(spark, scratch, "test_dw", "test_views")
    got = {r.view_name: (r.columns, r.rows) for r in again.collect()}
    assert {r.view_name: (r.columns, r.rows) for r in views.collect()} == got
    assert {k: v[0] for k, v in got.items()} == {
        "dim_empresas": 5, "dim_aeronaves": 2, "dim_digito_identificador": 4,
        "dim_aerodromos": 12, "dim_datas": 13, "fact_voos": 51,
    }
    assert {k: v[1] for k, v in got.items()} == first


def test_fact_key_integrity_finds_orphans(spark, tiny, scratch):
    raw = spark.read.parquet(f"{tiny}/legs_raw.parquet")
    gaz = spark.read.parquet(f"{tiny}/gazetteer.parquet")
    loads.build_star_schema(spark, raw, gaz, scratch)
    from starlane.sources.tables import read_table

    tables = {n: read_table(spark, f"{scratch}/{n}") for n in fl.TABLES if n != "fact_voos"}
    fact = read_table(spark, f"{scratch}/fact_voos")
    clean = {r.foreign_key: (r.fact_rows, r.orphan_rows) for r in loads.fact_key_integrity(fact, tables).collect()}
    assert set(clean) == set(fl.FACT_KEYS) and all(o == 0 and n == fact.count() for n, o in clean.values())
    # drop one airline from its dimension: exactly its legs become orphans
    victim = fact.first().id_companhia
    tables["dim_empresas"] = tables["dim_empresas"].where(F.col("id") != victim)
    broken = {r.foreign_key: r.orphan_rows for r in loads.fact_key_integrity(fact, tables).collect()}
    assert broken["id_companhia"] == fact.where(F.col("id_companhia") == victim).count() > 0
    assert sum(v for k, v in broken.items() if k != "id_companhia") == 0


def test_header_only_redelivery_empties_its_month(spark, data_root, scratch):
    from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampNTZType
    import datetime as dt

    folder = f"{data_root}/sf0.01"
    archives = spark.read.parquet(f"{folder}/archives.parquet")
    gaz = spark.read.parquet(f"{folder}/gazetteer.parquet")
    first = versions.rebuild_months(spark, archives, gaz, scratch)
    before = {(r.year, r.month): r["count"] for r in first.groupBy("year", "month").count().collect()}
    target = max(before.items(), key=lambda kv: kv[1])[0]
    target = type("Month", (), {"year": target[0], "month": target[1]})
    # a made-up later delivery of that month holding only the header line
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(f"basica{target.year}-{target.month:02d}.txt", (";".join(fl.RAW_COLUMNS) + "\r\n").encode("iso-8859-1"))
    content = buf.getvalue()
    schema = StructType([StructField("path", StringType()), StructField("modification_time", TimestampNTZType()),
                         StructField("length", LongType()), StructField("content", BinaryType())])
    path = f"/landing/basica/{target.year}/basica{target.year}-{target.month:02d}_009.zip"
    extra = spark.createDataFrame([(path, dt.datetime(2030, 1, 1), len(content), content)], schema)
    after = versions.rebuild_months(spark, extra, gaz, scratch)
    months = {(r.year, r.month): r["count"] for r in after.groupBy("year", "month").count().collect()}
    assert (target.year, target.month) not in months
    assert months == {k: v for k, v in before.items() if k != (target.year, target.month)}


def test_unsupported_zip_counts_as_unreadable(spark):
    from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampNTZType
    import datetime as dt

    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("basica2001-01.txt", "x")
    raw = bytearray(buf.getvalue())
    # a made-up archive claiming a compression method the reader does not support
    for offset in (8, raw.rfind(b"PK\x01\x02") + 10):
        raw[offset:offset + 2] = (9).to_bytes(2, "little")
    schema = StructType([StructField("path", StringType()), StructField("modification_time", TimestampNTZType()),
                         StructField("length", LongType()), StructField("content", BinaryType())])
    archives = spark.createDataFrame(
        [("/landing/basica/2001/basica2001-01_000.zip", dt.datetime(2001, 2, 1), len(raw), bytes(raw))], schema
    )
    row = arch.inventory(archives).first()
    assert (row.readable, row.header_ok, row.data_lines) == (False, False, 0)
    assert read_archive_rows(archives, fl.RAW_SCHEMA).count() == 0


def _archive_frame(spark, entries):
    from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampNTZType

    schema = StructType([StructField("path", StringType()), StructField("modification_time", TimestampNTZType()),
                         StructField("length", LongType()), StructField("content", BinaryType())])
    return spark.createDataFrame([(p, t, len(c), c) for p, t, c in entries], schema)


def _zip(name, text):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(name, text.encode("iso-8859-1"))
    return buf.getvalue()


def test_rebuild_with_only_header_deliveries_is_empty_not_an_error(spark, data_root, scratch):
    import datetime as dt

    header = ";".join(fl.RAW_COLUMNS) + "\r\n"
    # made-up deliveries holding only the header line; one name lacks a delivery number
    archives = _archive_frame(spark, [
        ("/landing/basica/2001/basica2001-01_000.zip", dt.datetime(2001, 2, 1), _zip("basica2001-01.txt", header)),
        ("/landing/basica/2001/basica2001-02.zip", dt.datetime(2001, 3, 1), _zip("basica2001-02.txt", header)),
    ])
    inv = {r.path: r for r in arch.inventory(archives).collect()}
    assert inv["/landing/basica/2001/basica2001-02.zip"].month == 2
    assert inv["/landing/basica/2001/basica2001-02.zip"].delivery is None
    gaz = spark.read.parquet(f"{data_root}/sf0.001/gazetteer.parquet")
    assert versions.rebuild_months(spark, archives, gaz, scratch).count() == 0


def test_archives_stream_in_as_they_land(spark, scratch):
    def land(name, *lines, cut=None):
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("basica.txt", "".join(f"{line}\r\n" for line in lines).encode("iso-8859-1"))
        with open(f"{scratch}/landing/{name}", "wb") as out:
            out.write(packed.getvalue()[:cut])

    def load():
        rows = read_archives(spark, f"{scratch}/landing", StructType.fromDDL("id string, nome string"), streaming=True, files_per_batch=1)
        query = rows.writeStream.option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True).start(f"{scratch}/rows")
        query.awaitTermination()
        found = spark.read.parquet(f"{scratch}/rows").select("month", "delivery", "line_number", "id", "nome")
        return len([p for p in query.recentProgress if p["numInputRows"]]), sorted(tuple(row) for row in found.collect())

    os.mkdir(f"{scratch}/landing")
    land("basica2001-01_001.zip", "id;nome", "1;São\x85Luís", "", '2;"a;b"')
    land("basica2001-02_002.zip", "id;nome", *[f"{n};x" for n in range(999)], cut=500)
    first = [(1, 1, 2, "1", "São\x85Luís"), (1, 1, 4, "2", "a;b")]
    assert load() == (2, first)
    land("basica2001-03_003.zip", "id;nome", "3;c")
    assert load() == (1, [*first, (3, 3, 2, "3", "c")])
    assert load() == (0, [*first, (3, 3, 2, "3", "c")])
