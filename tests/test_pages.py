import datetime as dt
import gc
import urllib.parse
import weakref

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trendmood.plans import pages
from trendmood.sources import html_pages as hp

# Made-up hot-list page: a pinned row, two ranked rows, an advert and a padded rank.
HOT = """<html><body><div id="pl_top_realtimehot"><table><tbody>
<tr><td class="td-01"></td><td class="td-02"><a href="/p">pinned</a></td></tr>
<tr><td class="td-01 ranktop">1</td><td class="td-02"><a href="/a">天气</a><span>900</span></td></tr>
<tr><td class="td-01 ranktop">•</td><td class="td-02"><a href="/x">advert</a><span>5</span></td></tr>
<tr><td class="td-01 ranktop"> 2 </td><td class="td-02"><a href="/b">film &amp; tv</a><span>tv 750</span></td></tr>
<tr><td class="td-01 ranktop">3</td><td class="td-02"><a href="/c">no heat</a></td></tr>
</tbody></table></div></body></html>"""


def test_hot_list_rows():
    assert hp.hot_rows(HOT) == [(2, 1, "天气", "900", "/a"), (4, 2, "film & tv", "750", "/b"), (5, 3, "no heat", None, "/c")]
    assert hp.lead_row(HOT) == [("pinned", None, "/p")]
    assert hp.numbered_rows(HOT) == [(1, "天气", "900"), (2, "advert", "5"), (3, "film & tv", "tv 750")]


def test_rank_may_follow_another_ranked_element():
    page = HOT.replace('<td class="td-01 ranktop">1</td>', '<td class="td-01 ranktop">new</td><td><i class="ranktop">1</i></td>')
    assert hp.hot_rows(page) == hp.hot_rows(HOT)


def test_pages_without_list_give_nothing():
    for page in [None, "", "<html><body>sign in</body></html>", "<div><table><tr><td>x", "<<<>>>&&&"]:
        assert hp.hot_rows(page) == [] and hp.lead_row(page) == [] and hp.numbered_rows(page) == []


def _card(text, full=None, action=True, extra=""):
    attr = ' action-type="feed_list_item"' if action else ""
    full_p = f'<p class="txt" node-type="feed_list_content_full">{full}</p>' if full is not None else ""
    return (f'<div class="card-wrap{extra}"{attr}><div class="card"><div class="card-feed"><div class="content">'
            f'<p class="txt" node-type="feed_list_content">{text}</p>{full_p}</div></div></div></div>')


def test_search_page_layouts():
    cards = (_card("short one") + _card("short", "full text") + _card("x", "") +
             _card('hi <a href="/n/u">@bob</a><br>there&nbsp;&amp;&#8203;', extra=" extra") +
             _card("promoted", action=False) + '<div class="card-wrap" action-type="feed_list_item"><div class="card"></div></div>')
    a = ('<html><body><div class="m-main"><div class="woo-box-flex"><div class="woo-box-flex" id="pl_feed_main">'
         f'<div class="main-full">{cards}</div></div></div><div class="m-side">{_card("side")}</div></div></body></html>')
    b = f'<html><body><div class="m-main"><div class="m-wrap"><div class="m-con-l">{cards}</div></div></div></body></html>'
    for page, name in ((a, "A"), (b, "B")):
        layout, posts, n_cards = hp.page_layout(page)
        assert layout == name and n_cards == 5
        assert posts == [(1, "short one", False), (2, "full text", True), (3, "", True),
                         (4, "hi @bobthere\xa0&\u200b", False)]
    assert hp.page_layout("<html><body><div class='m-main'>no container</div></body></html>") == ("none", [], 0)


def test_search_url_matches_form_encoding(spark):
    titles = ["天气 好", "a*b~c", "x&y=z/?#", "Hello World", "  lead", "é+%"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(pages.search_url(F.col("t"))).collect()]
    want = [pages.SEARCH_PREFIX + urllib.parse.quote_plus(t, safe="") + pages.SEARCH_SUFFIX for t in titles]
    assert got == want


def test_topic_posts_join_on_sweep_and_url(spark, sf01):
    tp = pages.topic_posts(spark, sf01)
    assert tp.count() > 0
    hot = {(r.page_id, r.row_pos): r.title for r in pages.hot_topics(spark, sf01).collect()}
    assert all(hot[(r.hot_page_id, r.row_pos)] == r.title for r in tp.collect())
    unmatched = pages.unmatched_topics(spark, sf01)
    kinds = {r.kind for r in unmatched.collect()}
    assert kinds <= {"topic_without_page", "page_without_topic"}


def test_topics_and_pages_without_each_other(spark, tmp_path):
    url = lambda title: pages.SEARCH_PREFIX + urllib.parse.quote_plus(title, safe="") + pages.SEARCH_SUFFIX
    at = dt.datetime(2025, 9, 1)
    rows = {"hot_pages": [(1, 7, "/", 200, at, HOT)],
            "search_pages": [(11, 7, url("天气"), 200, at, ""), (12, 7, url("stray"), 200, at, ""), (13, 8, url("no heat"), 200, at, "")]}
    for name, table in rows.items():
        spark.createDataFrame(table, "page_id long, sweep_id long, url string, status int, fetched_at timestamp, html string").write.parquet(f"{tmp_path}/{name}.parquet")
    got = {(r.kind, r.sweep_id, r.page_id, r["rank"], r.title) for r in pages.unmatched_topics(spark, str(tmp_path)).collect()}
    assert got == {("topic_without_page", 7, 1, 2, "film & tv"), ("topic_without_page", 7, 1, 3, "no heat"),
                   ("page_without_topic", 7, 12, None, None), ("page_without_topic", 8, 13, None, None)}


def _topic_rows(spark, rows):
    base = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(p, s, base + dt.timedelta(minutes=m), pos, rank, title, heat) for p, s, m, pos, rank, title, heat in rows],
        "page_id long, sweep_id long, fetched_at timestamp, row_pos int, rank int, title string, heat long")


def test_history_merge_is_idempotent_and_order_free(spark):
    # made-up sightings from three sweeps
    s1 = [(1, 1, 0, 2, 1, "a", 100), (1, 1, 0, 3, 2, "b", None)]
    s2 = [(2, 2, 10, 2, 3, "a", 50)]
    s3 = [(3, 3, 20, 2, 2, "b", 70), (3, 3, 20, 4, 5, "c", 10)]
    empty = spark.createDataFrame([], pages.HISTORY_SCHEMA)

    def run(order):
        h = empty
        for batch in order:
            h = pages.merge_history(h, pages.sweep_summary(_topic_rows(spark, batch)))
        return sorted(tuple(r) for r in pages.history_view(h).collect())

    forward = run([s1, s2, s3])
    assert forward == run([s3, s1, s2]) == run([s1, s2, s3, s2, s1])
    a = [r for r in forward if r[0] == "a"][0]
    assert (a[3], a[4], a[5], a[6]) == (2, 1, 3, 100)
    b = [r for r in forward if r[0] == "b"][0]
    assert (b[3], b[4], b[5], b[6]) == (2, 2, 2, 70)


def test_history_continues_a_stored_topic_table(spark, sf001, tmp_path):
    stored = spark.read.parquet(f"{sf001}/hot_pages.parquet")
    middle = stored.agg(F.percentile("sweep_id", 0.5)).first()[0]
    for name, part in (("early", F.col("sweep_id") <= middle), ("late", F.col("sweep_id") > middle)):
        stored.where(part).write.parquet(f"{tmp_path}/{name}/hot_pages.parquet")
    table = f"{tmp_path}/topics"
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    whole = rows(pages.hot_list_history(spark, sf001))
    first = rows(pages.hot_list_history(spark, f"{tmp_path}/late", table))
    assert first != whole
    assert rows(pages.hot_list_history(spark, f"{tmp_path}/early", table)) == whole
    assert rows(pages.hot_list_history(spark, f"{tmp_path}/late", table)) == whole
    assert len(list((tmp_path / "topics").glob("v=*"))) == 3


def test_published_scores_match_batch_scoring(spark, sf001):
    from trendmood.operators.naive_bayes import SentimentModel

    published = pages.publish_topic_scores(spark, sf001)
    model = SentimentModel.load(spark, pages.saved_model(spark, sf001))
    again = pages.score_posts(model, pages.topic_posts(spark, sf001), pages.PUBLISHED_COLUMNS[:-1])
    a = {(r.page_id, r.post_pos, r.hot_page_id, r.row_pos, round(r.sentiment_score, 9)) for r in published.collect()}
    b = {(r.page_id, r.post_pos, r.hot_page_id, r.row_pos, round(r.sentiment_score, 9)) for r in again.collect()}
    assert a == b
    assert published.count() == pages.topic_posts(spark, sf001).count()


def test_pages_are_read_in_blocks_and_freed():
    tree = hp.parse("<table><tbody><tr><td>a</td></tr></tbody></table>")
    gone = weakref.ref(tree)
    gc.disable()
    try:
        del tree
        assert gone() is None  # without waiting for the collector
    finally:
        gc.enable()
    # a page made up for the test
    page = '<table id="pl_top_realtimehot"><tbody><tr><td></td><td><a href="/x">t</a></td></tr></tbody></table>'
    n = 2 * hp.BLOCK + 1
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(n)), "html": [page] * (n - 1) + [None]})
    audits = list(hp.mapper("audit", ("page_id",))(iter([pages])))
    assert [len(batch) for batch in audits] == [hp.BLOCK, hp.BLOCK, 1]
    assert [i for batch in audits for i in batch.column("page_id").to_pylist()] == list(range(n))
