import datetime as dt
from collections import Counter

import pytest

from tests.conftest import duck
from trendmood.plans import corpus, messages
from trendmood.sources import corpus as cp


def test_parse_hand_cases(spark):
    # made-up corpus lines covering the parse rules
    lines = ["1,1,good, really good", '2,0,"bad', "3,0,", "4,x,hello", "5,1", "6, 1 ,ok", "7,2,two",
             "8,1.0,no", "id,label,text", ""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    docs = sorted(tuple(r) for r in cp.corpus_documents(df).collect())
    assert docs == [("1", 1, "good, really good"), ("2", 0, '"bad'), ("3", 0, ""), ("6", 1, "ok"), ("7", 2, "two")]
    rejects = sorted(tuple(r) for r in cp.corpus_rejects(df).collect())
    assert rejects == sorted([("4,x,hello", "bad_label"), ("5,1", "too_few_fields"), ("7,2,two", "label_out_of_range"),
                              ("8,1.0,no", "bad_label"), ("id,label,text", "bad_label"), ("", "too_few_fields")])
    with pytest.raises(Exception):
        cp.corpus_documents(df, strict=True).collect()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _same(spark_df, base, sql, tables):
    cols, expected = duck(base, sql, tables)
    got = spark_df.select(*cols).collect()
    assert Counter(tuple(_norm(v) for v in r) for r in got) == Counter(tuple(_norm(v) for v in r) for r in expected)
    return len(got)


CORPUS_TABLES = ["train_lines", "test_lines", "stopword_lines"]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_corpus_jobs_match_reference_sql(spark, which, request):
    base = request.getfixturevalue(which)
    assert _same(corpus.corpus_scan(spark, base), base, corpus.CORPUS_SCAN_SQL, CORPUS_TABLES) > 0
    assert _same(corpus.corpus_rejects(spark, base), base, corpus.CORPUS_REJECTS_SQL, CORPUS_TABLES) > 0
    assert _same(corpus.stopword_scan(spark, base), base, corpus.STOPWORD_SCAN_SQL, CORPUS_TABLES) > 0
    _same(corpus.label_conflicts(spark, base), base, corpus.LABEL_CONFLICTS_SQL, CORPUS_TABLES)
    _same(corpus.train_test_overlap(spark, base), base, corpus.TRAIN_TEST_OVERLAP_SQL, CORPUS_TABLES)


def test_every_line_is_document_or_reject(spark, sf01):
    n_lines = sum(spark.read.parquet(f"{sf01}/{t}.parquet").count() for t in ("train_lines", "test_lines"))
    usable = corpus.corpus_scan(spark, sf01).where("label in (0, 1)").count()
    assert usable + corpus.corpus_rejects(spark, sf01).count() == n_lines


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_record_audits_match_reference_sql(spark, which, request):
    base = request.getfixturevalue(which)
    assert _same(messages.retried_records(spark, base), base, messages.RETRIED_RECORDS_SQL, ["score_records"]) > 0
    assert _same(messages.late_records(spark, base), base, messages.LATE_RECORDS_SQL, ["score_records"]) > 0


def test_labels_with_line_breaks_are_rejected(spark):
    from trendmood.sources import corpus as cp

    lines = spark.createDataFrame([("1,1\r,x",), ("2,1\n,x",), ("3, 1\t,x",)], "line string")
    got = {r.doc_id: r.reason for r in cp.parse_lines(lines).collect()}
    assert got == {"1": "bad_label", "2": "bad_label", "3": None}
