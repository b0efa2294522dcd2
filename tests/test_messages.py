import datetime as dt
import json
import math
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import close
from trendmood.functions import messages as msg
from trendmood.functions.timefmt import display_score
from trendmood.operators import records as rc
from trendmood.operators import windows as wn
from trendmood.plans import messages
from trendmood.sources import messages as ms
from trendmood.sources import snapshots as sn

UTC = dt.timezone.utc
_NUM = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*\Z")


def py_decode(value):
    """The decoding rules written directly in Python: (status, title, score, single_encoded)."""
    if value is None or len(value) == 0:
        return ("no_value", None, None, False)
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
        single = True
        if isinstance(obj, str):
            obj, single = json.loads(obj), False
    except ValueError:
        return ("malformed", None, None, False)
    if not isinstance(obj, dict):
        return ("malformed", None, None, False)
    t = obj.get("title")
    if t is None:
        title = ""
    elif isinstance(t, str):
        title = t
    elif isinstance(t, int) and not isinstance(t, bool):
        title = str(t)
    else:
        return ("malformed", None, None, False)
    if "sentiment_score" not in obj:
        return ("ok", title, 0.5, single)
    s = obj["sentiment_score"]
    if isinstance(s, bool) or s is None:
        return ("bad_score", None, None, single)
    if isinstance(s, (int, float)):
        return ("ok", title, float(s), single) if math.isfinite(s) else ("bad_score", None, None, single)
    if isinstance(s, str) and _NUM.match(s):
        return ("ok", title, float(s), single)
    return ("bad_score", None, None, single)


def _decode_one(spark, values):
    df = spark.createDataFrame([(i, None if v is None else v.encode()) for i, v in enumerate(values)],
                               "i int, value binary")
    rows = msg.decode(df).orderBy("i").collect()
    return [(r.status, r.title, r.sentiment_score) for r in rows]


def test_decode_defaults(spark):
    # made-up message values, one per rule
    once = json.dumps({"title": "film", "time": "2024-01-01 00:00:09", "sentiment_score": 0.75})
    values = [json.dumps(once), once, json.dumps(json.dumps({"sentiment_score": 0.1})),
              json.dumps(json.dumps({"title": "x"})), json.dumps(json.dumps({"title": "x", "sentiment_score": "0.25"})),
              json.dumps(json.dumps({"title": 5, "sentiment_score": 1})), json.dumps(json.dumps({"title": None, "sentiment_score": 0.2})),
              json.dumps(json.dumps({"title": "x", "sentiment_score": None})), json.dumps(json.dumps({"title": "x", "sentiment_score": "n/a"})),
              '"{\\"title\\": \\"x\\", \\"sen', "null", "", None, '{"title": "a", "title": "b", "sentiment_score": 0.3}',
              json.dumps(json.dumps({"title": True})), json.dumps(json.dumps([1, 2]))]
    got = _decode_one(spark, values)
    assert got == [
        ("ok", "film", 0.75), ("ok", "film", 0.75), ("ok", "", 0.1), ("ok", "x", 0.5), ("ok", "x", 0.25),
        ("ok", "5", 1.0), ("ok", "", 0.2), ("bad_score", None, None), ("bad_score", None, None),
        ("malformed", None, None), ("malformed", None, None), ("no_value", None, None), ("no_value", None, None),
        ("ok", "b", 0.3), ("malformed", None, None), ("malformed", None, None),
    ]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_decode_matches_python_json(spark, which, request):
    base = request.getfixturevalue(which)
    raw = duckdb.sql(f"select topic, partition, \"offset\", value from '{base}/score_records.parquet'").fetchall()
    expected = Counter()
    statuses = Counter()
    for topic, part, off, value in raw:
        status, title, score, _ = py_decode(value)
        statuses[status] += 1
        if status == "ok":
            expected[(topic, part, off, title, score)] += 1
    got = Counter((r.topic, r.partition, r.offset, r.title, r.sentiment_score)
                  for r in messages.message_decode(spark, base).collect())
    assert got == expected
    quality = {r.status: r.n_records for r in messages.decode_quality(spark, base).collect()}
    assert quality == dict(statuses)


def test_encode_then_decode_gives_back_values(spark, sf01):
    enc = messages.message_encode(spark, sf01)
    back = ms.decode_records(enc.withColumn("timestamp", F.current_timestamp()))
    joined = back.join(messages.message_decode(spark, sf01).withColumnRenamed("title", "t0")
                       .withColumnRenamed("sentiment_score", "s0"), ["topic", "partition", "offset"])
    bad = joined.where((F.col("status") != "ok") | (F.col("title") != F.col("t0")) | (F.col("sentiment_score") != F.col("s0")))
    assert bad.count() == 0 and joined.count() == enc.count()
    row = enc.limit(1).collect()[0]
    payload = json.loads(json.loads(bytes(row.value).decode()))
    assert set(payload) == {"title", "time", "sentiment_score"}
    assert json.loads(bytes(row.key).decode()) == payload["title"]


def test_message_time_is_utc_plus_8(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 9, 1, 20, 0, 9, tzinfo=UTC),)], "ts timestamp")
    assert df.select(msg.message_time(F.col("ts"))).collect()[0][0] == "2025-09-02 04:00:09"


def test_roundtrip_preserves_multiset(spark, sf001):
    got = Counter((r.title, r.sentiment_score) for r in messages.message_roundtrip(spark, sf001).collect())
    want = Counter((r.title, r.sentiment_score) for r in messages.message_decode(spark, sf001).collect())
    assert got == want


def _records(spark, rows):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([(base + dt.timedelta(seconds=s), t, v) for s, t, v in rows],
                                 "timestamp timestamp, title string, sentiment_score double")


WINDOW_ROWS = [(0, "a", 0.25), (9, "a", 0.75), (10, "a", 1.0), (29, "b", 0.5), (30, "a", 0.0)]


def test_sliding_windows_hand_case(spark):
    got = {(int(r.window_end.replace(tzinfo=UTC).timestamp() - 1704067200), r.title): r.avg_score
           for r in wn.topic_sentiment(_records(spark, WINDOW_ROWS)).collect()}
    assert got == pytest.approx({(10, "a"): 0.5, (20, "a"): 2 / 3, (30, "a"): 2 / 3, (40, "a"): 0.5, (50, "a"): 0.0,
                                 (60, "a"): 0.0, (30, "b"): 0.5, (40, "b"): 0.5, (50, "b"): 0.5})


def test_latest_window_selection(spark):
    recs = _records(spark, WINDOW_ROWS)
    at37 = wn.latest_window_from_records(recs, "2024-01-01 00:00:37").collect()
    assert sorted((r.title, r.avg_score) for r in at37) == [("a", pytest.approx(2 / 3)), ("b", 0.5)]
    assert wn.latest_window_from_records(recs, "2024-01-01 00:01:15").count() == 0
    full = wn.latest_window(wn.topic_sentiment(recs), "2024-01-01 00:00:37")
    assert sorted((r.title, round(r.avg_score, 9)) for r in full.collect()) == sorted((r.title, round(r.avg_score, 9)) for r in at37)


def test_latest_window_equals_filtered_full_table(spark, sf01):
    full = wn.latest_window(messages.sliding_sentiment(spark, sf01), messages.AS_OF)
    fast = messages.latest_window(spark, sf01)
    a = {(r.title, r.n_records, round(r.avg_score, 9)) for r in full.collect()}
    b = {(r.title, r.n_records, round(r.avg_score, 9)) for r in fast.collect()}
    assert a == b and a


def test_display_score(spark):
    df = spark.createDataFrame([(0.5,), (0.749,), (1.0,), (0.994,), (0.0,), (0.125,)], "x double")
    assert [r[0] for r in df.select(display_score(F.col("x"))).collect()] == ["0.5", "0.75", "1.0", "0.99", "0.0", "0.13"]


def test_leaderboard_positions(spark, sf01):
    rows = messages.current_leaderboard(spark, sf01).collect()
    assert [r.position for r in sorted(rows, key=lambda r: r.position)] == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.position)
    keys = [(-r.avg_score, r.title.encode("utf-16-be")) for r in ordered]
    assert all(a[0] <= b[0] for a, b in zip(keys, keys[1:]))


def test_snapshot_roundtrip_survives_awkward_titles(spark):
    from trendmood.session import run_dir

    w0, w1 = dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=UTC), dt.datetime(2024, 1, 1, 0, 0, 30, tzinfo=UTC)
    titles = ["plain", 'a, "quoted" title', "  spaced  ", "", "天气", "line\nbreak", "back\\slash"]
    df = spark.createDataFrame([(w0, w1, t, 0.1 + i / 7) for i, t in enumerate(titles)],
                               "window_start timestamp, window_end timestamp, title string, avg_score double")
    base = run_dir(spark, "snapshots")
    sn.write_snapshot(df, base)
    back = sn.read_snapshot(spark, base).collect()
    assert sorted(tuple(r) for r in back) == sorted(tuple(r) for r in df.collect())
    empty = run_dir(spark, "snapshots")
    sn.write_snapshot(df.limit(0), empty)
    assert sn.read_snapshot(spark, empty).count() == 0


def test_title_variants_brute_force(spark, sf01):
    rows = messages.message_decode(spark, sf01).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.title.strip().lower(), Counter())[r.title] += 1
    want = {k: (len(v), sum(v.values()), sorted(v, key=lambda s: s.encode("utf-32-be")))
            for k, v in groups.items() if len(v) >= 2}
    got = {r.normalized: (r.n_variants, r.n_records, list(r.variants)) for r in messages.title_variants(spark, sf01).collect()}
    assert got == want


def test_quantiles_exact_for_small_groups(spark, sf01):
    rows = messages.message_decode(spark, sf01).collect()
    by = {}
    for r in rows:
        by.setdefault(r.title, []).append(r.sentiment_score)
    for r in messages.approx_score_quantiles(spark, sf01).collect():
        vals = sorted(by[r.title])
        n = len(vals)
        assert r.n_records == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(p * n)
            lo, hi = max(1, rank - int(0.01 * n)), min(n, rank + int(0.01 * n))
            assert vals[lo - 1] <= got <= vals[hi - 1]


def test_hourly_counts_cover_all_records(spark, sf01):
    hourly = messages.hourly_topic_sentiment(spark, sf01)
    assert hourly.agg(F.sum("n_records")).collect()[0][0] == messages.message_decode(spark, sf01).count()
    assert all(r.hour_start.minute == 0 and r.hour_start.second == 0 for r in hourly.collect())


def test_late_records_split_into_blocks(spark, sf01):
    recs = messages.records(spark, sf01)
    whole = {tuple(r) for r in rc.late_records(recs, 30.0).collect()}
    small_blocks = {tuple(r) for r in rc.late_records(recs, 30.0, block=64).collect()}
    assert whole == small_blocks and whole


def test_score_trend_hand_case(spark):
    trend = wn.score_trend(wn.topic_sentiment(_records(spark, WINDOW_ROWS)))
    got = {(int(r.window_end.replace(tzinfo=UTC).timestamp() - 1704067200), r.title): r.delta for r in trend.collect()}
    assert got[(10, "a")] is None and got[(30, "b")] is None
    assert got[(20, "a")] == pytest.approx(2 / 3 - 0.5) and got[(40, "a")] == pytest.approx(0.5 - 2 / 3)
    assert got[(40, "b")] == 0.0 and got[(60, "a")] == 0.0


def test_floor_time_column(spark):
    from trendmood.functions.timefmt import floor_instant, floor_time

    t = dt.datetime(2025, 9, 1, 11, 0, 35, 123456, tzinfo=UTC)
    df = spark.createDataFrame([(t,)], "ts timestamp")
    got = df.select(floor_time(F.col("ts"), 10)).collect()[0][0].replace(tzinfo=UTC)
    assert got == floor_instant(t, 10) == dt.datetime(2025, 9, 1, 11, 0, 30, tzinfo=UTC)


def test_float_titles_are_malformed_but_big_integers_are_kept(spark):
    values = ['{"title": 5.0, "sentiment_score": 0.1}', '{"title": 123456789012345678901234567890}',
              '{"title": 1E2}', '{"title": -0}', json.dumps('{"title": 7.50}')]
    assert _decode_one(spark, values) == [
        ("malformed", None, None), ("ok", "123456789012345678901234567890", 0.5),
        ("malformed", None, None), ("ok", "0", 0.5), ("malformed", None, None)]
    assert [py_decode(v.encode())[:3] for v in values] == [
        ("malformed", None, None), ("ok", "123456789012345678901234567890", 0.5),
        ("malformed", None, None), ("ok", "0", 0.5), ("malformed", None, None)]


def test_text_after_the_object_is_malformed(spark):
    values = ['{"title": "a"} xyz', '{"title": "a"}  \n', json.dumps('{"title": "a"}') + " x",
              json.dumps('{"title": "a"} x'), json.dumps('{"title": "a"}\t')]
    want = [("malformed", None, None), ("ok", "a", 0.5), ("malformed", None, None),
            ("malformed", None, None), ("ok", "a", 0.5)]
    assert _decode_one(spark, values) == want
    assert [py_decode(v.encode())[:3] for v in values] == want


def test_text_after_a_value_is_malformed(spark):
    # deliberately corrupted messages, made up for the test
    bad = ['{"title":"a"}}', '{"title":"a"}{"b":1}', '{"title":"a"}]', '{"title":"a"} x', '{"title":"a"},{}']
    good = ['{"title":"]"}', ' {"title":["x"],"title":"a]"} ']
    values = bad + [json.dumps(v) for v in bad] + good + [json.dumps(v) for v in good]
    rows = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "i int, value binary")
    got = [r.status for r in msg.decode(rows).orderBy("i").collect()]
    assert got == ["malformed"] * 10 + ["ok"] * 4


def test_long_integer_titles_and_invalid_bytes(spark):
    # made-up values: a title beyond 38 digits, and bytes that are not UTF-8
    digits = "1" * 45
    rows = spark.createDataFrame([(0, b'{"title":' + digits.encode() + b"}"), (1, b'{"title":"\xff"}')], "i int, value binary")
    got = msg.decode(rows).orderBy("i").collect()
    assert (got[0].status, got[0].title) == ("ok", digits)
    assert got[1].status == "malformed"


def test_times_do_not_depend_on_the_session_zone(spark):
    from trendmood.streaming.consumer import hour_label

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        at = F.timestamp_micros(F.lit(1762065000000000))  # 2025-11-02 06:30 UTC, as clocks change there
        row = spark.range(1).select(msg.message_time(at).alias("t"), hour_label(at).alias("h")).first()
        assert tuple(row) == ("2025-11-02 14:30:00", "2025-11-02T06")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
