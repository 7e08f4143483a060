import datetime as dt
import json

from pyspark.sql import functions as F
import os

from streamtally.operators.posts import apply_posts
from streamtally.plans import history, students
from streamtally.sources.jdbc import id_range_scan, id_ranges
from tests.conftest import rows_of


def test_id_ranges_cover_everything(spark):
    for lo, hi, n in [(1, 100, 7), (5, 6, 4), (0, 1000, 1), (-50, 50, 3)]:
        ranges = id_ranges(lo, hi, n)
        for x in range(lo - 5, hi + 5):
            assert sum(1 for a, b in ranges if (a is None or x >= a) and (b is None or x < b)) == 1
    df = spark.createDataFrame([(i,) for i in range(0, 50)] + [(None,)], "id bigint")
    assert sorted(r.id for r in id_range_scan(df, "id", 6).collect() if r.id is not None) == list(range(50))
    assert id_range_scan(df, "id", 6).count() == 51


def test_log_json_keeps_every_field(spark):
    log = spark.createDataFrame([(1, None, "m", "d", None, "2026-05-04 00:00:00", None)],
                                "id bigint, tid string, mid string, did string, times int, create_at string, update_at string")
    r = history.log_json(log).first()
    assert "\n" in r.json
    assert json.loads(r.json) == {"id": 1, "tid": "", "mid": "m", "did": "d", "times": None,
                                  "create_at": "2026-05-04 00:00:00", "update_at": ""}


def test_posts_replace_and_insert(spark):
    log = spark.createDataFrame([(10, "a", "m", "d", 5, "c", "u"), (11, "b", "m", "d", 6, "c", "u")],
                                "id bigint, tid string, mid string, did string, times int, create_at string, update_at string")
    posts = spark.createDataFrame([  # made-up posted bodies
        (1, None, '{"id":10,"tId":"A","mId":"m","times":"7","createAt":"x"}'),
        (2, None, '{"tId":"n","mId":"m","dId":"d","createAt":"y","updateAt":null}'),
        (3, None, '{"id":10,"tId":"AA","times":8}'),
        (4, None, '[1,2]'),
        (5, None, '{"id":99,"tId":"q"}'),
    ], "post_id bigint, posted_at timestamp, body string")
    got = sorted(tuple(r) for r in apply_posts(log, posts).collect())
    assert got == [(10, "AA", None, None, 8, None, None), (11, "b", "m", "d", 6, "c", "u"),
                   (12, "n", "m", "d", 0, "y", None), (15, "q", None, None, 0, None, None)]


def test_student_upsert_is_idempotent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    once = students.student_upsert_job(spark, folder)
    flat_again = students.to_families(once)
    writes = spark.read.parquet(os.path.join(folder, "student_writes.parquet"))
    twice = students.upsert_students(flat_again, writes)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.select(*once.columns).collect()))


def test_merge_columns_keeps_unnamed_fields(spark):
    from streamtally.operators.merge import merge_columns
    target = spark.createDataFrame([(1, "ann", 30, "x"), (2, "bob", 40, "y")],
                                   "id bigint, name string, age int, code string")
    rows = spark.createDataFrame([(2, 41), (3, 19)], "id bigint, age int")
    got = sorted(tuple(r) for r in merge_columns(target, rows.select("id", "age", F.lit(None).cast("string").alias("name"),
                                                                    F.lit(None).cast("string").alias("code")),
                                                 ["id"], ["age"]).collect())
    assert got == [(1, "ann", 30, "x"), (2, "bob", 41, "y"), (3, None, 19, None)]


def test_post_save_brute_force(spark, data_root):
    from decimal import Decimal
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        log = {r.id: tuple(r)[1:] for r in spark.read.parquet(os.path.join(path, "alert_log.parquet")).collect()}
        original = set(log)
        inserted = []
        for p in sorted(spark.read.parquet(os.path.join(path, "alert_posts.parquet")).collect(), key=lambda r: r.post_id):
            try:
                body = json.loads(p.body)
            except ValueError:
                continue
            if not isinstance(body, dict):
                continue

            def text(name):
                v = body.get(name)
                return None if v is None else (v if isinstance(v, str) else json.dumps(v))
            t = body.get("times")
            times = 0 if t is None else int(Decimal(str(t)))
            row = (text("tId"), text("mId"), text("dId"), times, text("createAt"), text("updateAt"))
            pid = body.get("id")
            if pid is not None and int(pid) in original:
                log[int(pid)] = row
            else:
                inserted.append(row)
        got = history.alert_post_save(spark, path).collect()
        kept = {r.id: tuple(r)[1:] for r in got if r.id in original}
        assert kept == log
        new = [tuple(r)[1:] for r in got if r.id not in original]
        assert sorted(new, key=repr) == sorted(inserted, key=repr)
        assert len({r.id for r in got}) == len(got)


def test_student_golden_upserts(spark):
    import datetime as dt
    students_df = spark.createDataFrame([], "id_card_num bigint, column1 struct<Name:string,identy_num:string>, "
                                            "column2 struct<Age:int>")
    t = dt.datetime(2026, 5, 4)
    writes = spark.createDataFrame([(1, t, 102, "ann", 30, "1455666"), (2, t, 100, "bob", 34, "abc"),
                                    (3, t, 102, "ann", 31, "1455666")],
                                   "write_id bigint, written_at timestamp, id_card_num bigint, name string, age int, "
                                   "identy_num string")
    got = sorted(tuple(r) for r in students.upsert_students(students_df, writes).collect())
    assert got == [(100, "bob", 34, "abc"), (102, "ann", 31, "1455666")]


def test_student_versions(spark):
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    stored = spark.createDataFrame([(1, ("Ann", "x"), (20,)), (2, None, None)],
                                   "id_card_num bigint, column1 struct<Name:string,identy_num:string>, column2 struct<Age:int>")
    writes = spark.createDataFrame(
        [(1, 1, at(1), "Ann", 20, "x"), (2, 1, at(2), "Bea", 21, "x"), (3, 1, at(2), "Ann", None, "x"),
         (4, 1, at(3), "Ann", 20, "x"), (5, 2, at(1), None, None, None), (6, 3, at(1), None, None, None)],
        "write_id bigint, id_card_num bigint, written_at timestamp, name string, age int, identy_num string")
    got = {(r["id_card_num"], r["valid_from"]): (r["valid_to"], r["column1"], r["column2"])
           for r in students.student_versions(stored, writes).collect()}
    assert got == {
        (1, None): (at(2), ("Ann", "x"), (20,)), (1, at(2)): (at(3), ("Ann", "x"), None),
        (1, at(3)): (None, ("Ann", "x"), (20,)), (2, None): (None, None, None), (3, at(1)): (None, None, None)}


def test_latest_student_versions_are_the_upserted_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    latest = students.flatten_families(students.student_history_job(spark, folder).where("valid_to IS NULL"))
    assert rows_of(latest.collect()) == rows_of(students.student_upsert_job(spark, folder).select(*latest.columns).collect())
