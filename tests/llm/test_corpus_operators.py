"""Corpus operators against brute-force versions on small tables with odd rows."""

import collections
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trendmood.llm import (
    anchors, byte_bpe, decontaminate, metric_search, pieces, repeated_bytes, repeated_passages, simhash, token_files,
    toxicity, unigram_counts, warc,
)
from trendmood.llm.anchors import shared_anchors
from trendmood.llm.store import keep

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, start int, source string"


def sample_rows():
    """Made-up documents: nulls, empty and long texts, copies, shared passages and repeated rows."""
    rng = random.Random(5)
    words = ["the", "of", "Weg", "día", "été", "x1", "don't", "-", "日本", "a" * 40, "ß", "wort,", "Z"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, long = text(40), text(3000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long), (6, passage), (7, f"{text(30)} {passage}\n{text(20)}"),
            (8, passage + "!"), (9, "ab" * 300), (10, "x" + "ab" * 200), (11, long[:9000]), (11, long[:9000]), (None, passage), (12, "　a\xa0b\x1c c")]
    rows += [(20 + i, text(rng.randrange(60))) for i in range(25)]
    return [(i, t, 0, "s") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(sample_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def repeated(rows, split, window):
    """For each row: its parts and which of them lie in a window that a smaller id also holds."""
    parts = [(i, split(t or "")) for i, t, *_ in rows]
    first = {}
    for i, p in parts:
        for at in range(len(p) - window + 1) if i is not None else ():
            key = bytes(p[at : at + window]) if isinstance(p, bytes) else tuple(p[at : at + window])
            first[key] = min(first.get(key, i), i)
    for i, p in parts:
        gone = np.zeros(len(p), bool)
        for at in range(len(p) - window + 1) if i is not None else ():
            key = bytes(p[at : at + window]) if isinstance(p, bytes) else tuple(p[at : at + window])
            if first[key] < i:
                gone[at : at + window] = True
        yield i, p, gone


def test_passages_of_earlier_documents_are_removed(docs, empty):
    got = rows_of(repeated_passages.remove(docs, repeated_passages.spans(docs)).select("doc_id", "kept", "n_words", "n_removed"))
    want = [(i, b" ".join(w for w, g in zip(p, gone) if not g).decode(), len(p), int(gone.sum()))
            for i, p, gone in repeated(sample_rows(), lambda t: t.encode().split(), 13)]
    assert got == sorted(want, key=str) and sum(r[3] for r in got) > 400
    assert rows_of(repeated_passages.remove(empty, repeated_passages.spans(empty))) == []


def test_words_with_equal_hashes_are_told_apart(docs, monkeypatch):
    weak = lambda text: np.array([len(word) for word in text.encode().split()], np.uint64)
    monkeypatch.setattr(repeated_passages, "word_hashes", weak)
    got = rows_of(repeated_passages.remove(docs, repeated_passages.spans(docs)).select("doc_id", "n_words", "n_removed"))
    want = [(i, len(p), int(gone.sum())) for i, p, gone in repeated(sample_rows(), lambda t: t.encode().split(), 13)]
    assert got == sorted(want, key=str)


def test_span_sources_hold_the_same_words(docs):
    texts = {i: (t or "").split() for i, t, *_ in sample_rows()}
    spans = repeated_passages.spans(docs).where("doc_id <> 12 and source_id <> 12").collect()
    for s in spans:
        size = s.stop - s.start
        assert texts[s.doc_id][s.start : s.stop] == texts[s.source_id][s.source_start : s.source_start + size]


def test_edges_of_many_paths_are_sent_together(spark):
    runs = []

    class Paths:
        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            runs.append(run)
            return self

    repeated_passages._edges(Paths(), 3)
    texts = ["a b c d", "b c d", "é x yy zzz w"] * 100
    paths = {"key": [b"%d" % i for i in range(300)], "segment": [t.encode() for t in texts], "first": list(range(300)), "start": [7] * 300}
    batches = list(runs[0](iter([pa.RecordBatch.from_pydict(paths)])))
    digest = pytest.importorskip("xxhash").xxh3_128_digest
    want = [(digest(" ".join(words[at : at + 3]).encode()), b"%d" % i, at, i, 7)
            for i, words in enumerate(map(str.split, texts)) for at in range(len(words) - 2)]
    assert len(batches) == 1 and [tuple(row.values()) for row in batches[0].to_pylist()] == want


@pytest.mark.parametrize("anchor_segments", [8000, 1])
def test_bytes_of_earlier_documents_are_removed(docs, empty, anchor_segments):
    found = repeated_bytes.matches(docs, anchor_segments=anchor_segments)
    got = rows_of(repeated_bytes.remove(docs, found).select("doc_id", F.hex("kept"), "n_bytes", "n_removed", "n_spans"))
    want = []
    for i, p, gone in repeated(sample_rows(), str.encode, 50):
        kept = bytes(b for b, g in zip(p, gone) if not g)
        want.append((i, kept.hex().upper(), len(p), int(gone.sum()), int((np.diff(np.append(False, gone).astype(int)) == 1).sum())))
    assert got == sorted(want, key=str)
    assert rows_of(repeated_bytes.remove(empty, repeated_bytes.matches(empty))) == []


@pytest.mark.parametrize("index_bytes", [500, 5000, repeated_bytes.INDEX_BYTES])
def test_long_periodic_text_is_compared_whole(spark, index_bytes):
    rng = random.Random(9)
    units = ["-", "ab ", "0123456", "é=", "".join(rng.choice("xyz") for _ in range(35))]
    rows = [(i, "".join(f"{rng.random()} " + rng.choice(units) * rng.randrange(20, 1500) for _ in range(3)), 0, "s") for i in range(12)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = repeated_bytes.matches(docs, index_bytes=index_bytes)
    got = rows_of(repeated_bytes.remove(docs, found).select("doc_id", F.hex("kept"), "n_removed"))
    want = [(i, bytes(b for b, g in zip(p, gone) if not g).hex().upper(), int(gone.sum())) for i, p, gone in repeated(rows, str.encode, 50)]
    assert got == sorted(want, key=str)


def test_one_anchor_may_have_more_text_than_an_index_holds(spark):
    rng = random.Random(3)  # a unit of 16 bytes returns every 30 bytes, with other bytes between
    line = lambda: "".join(rng.choices("0123456789abcdef", k=14))
    unit = min(("%016d" % i for i in range(100_000)), key=lambda u: repeated_bytes.grams(u)[0])
    shared = "".join(unit + line() for _ in range(100))
    rows = [(i, "".join(unit + line() for _ in range(37_000)) + shared, 0, "s") for i in (1, 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = rows_of(repeated_bytes.remove(docs, repeated_bytes.matches(docs)).select("doc_id", "n_bytes", "n_removed"))
    assert [r[:2] for r in got] == [(1, 1_113_000), (2, 1_113_000)]
    assert got[0][2] == 0 and 3000 <= got[1][2] < 3030


def test_text_around_one_long_anchor_is_grouped(spark, monkeypatch):
    rng, grouped, calls = random.Random(3), repeated_bytes._grouped, []
    monkeypatch.setattr(repeated_bytes, "_grouped", lambda *given: calls.append(given) or grouped(*given))
    line = lambda: "".join(rng.choices("0123456789abcdef", k=14))
    unit = min(("%024d" % i for i in range(100_000)), key=lambda u: repeated_bytes.long_grams(u)[0])
    shared = "".join(unit + line() for _ in range(100))
    rows = [(i, "".join(unit + line() for _ in range(29_000)) + shared, 0, "s") for i in (1, 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = rows_of(repeated_bytes.remove(docs, repeated_bytes.matches(docs)).select("doc_id", "n_removed"))
    assert calls and got[0] == (1, 0) and got[1][0] == 2 and 3800 <= got[1][1] < 3830


def test_anchors_share_small_indexes(spark, monkeypatch):
    index = repeated_bytes.earliest

    def checked(text, *others):
        assert len(text) <= 1 << 16
        return index(text, *others)

    monkeypatch.setattr(repeated_bytes, "earliest", checked)
    line = F.repeat(F.sha2(F.col("id").cast("string"), 256), 2).substr(1, 90)
    each = spark.range(12_000).select(F.col("id").alias("anchor"), line.alias("line"), F.explode(F.array(F.lit(0).cast("long"), F.lit(1).cast("long"))).alias("first"))
    segments = each.withColumn("segment", F.concat("line", F.col("first").cast("string")).cast("binary")).select(
        "anchor", "segment", F.unhex(F.md5("segment")).alias("key"), "first", F.col("first").alias("last"))
    found = repeated_bytes._indexed(segments, 50, repeated_bytes.INDEX_BYTES)
    assert rows_of(found.groupBy("earliest").count()) == [([0] * 41 + [1], 12_000)]


def test_short_common_strings_are_no_reason_to_compare(spark):
    # Lines of made-up digits around a string of 16 bytes that all documents have; two have a whole line in common.
    rng = random.Random(5)
    line = lambda: "".join(rng.choices("0123456789abcdef", k=60))
    same = line()
    texts = ["".join(line() + "0123456789ABCDEF" for _ in range(30)) + (same if i in (3, 8) else "") for i in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    common = shared_anchors(docs, repeated_bytes.long_grams, 50 - repeated_bytes.GRAM + 1).collect()
    assert {row.doc_id for row in common} == {3, 8}
    got = rows_of(repeated_bytes.remove(docs, repeated_bytes.matches(docs)).where("n_removed > 0").select("doc_id", "n_removed"))
    assert [i for i, _ in got] == [8] and 60 <= got[0][1] <= 80


@pytest.mark.parametrize("window", [16, 20])
def test_windows_may_be_shorter_than_an_anchor(docs, window):
    got = rows_of(repeated_bytes.remove(docs, repeated_bytes.matches(docs, window)).select("doc_id", "n_removed"))
    assert got == sorted([(i, int(gone.sum())) for i, _, gone in repeated(sample_rows(), str.encode, window)], key=str)


@pytest.mark.parametrize("size, batches", [(4 << 20, 1), (1, 300)])
def test_rows_of_many_documents_are_sent_together(size, batches):
    rows = [pa.RecordBatch.from_pydict({"key": [b"%d" % i, b"x"], "start": [i, 0]}) for i in range(300)]
    got = list(anchors.together(iter(rows), size))
    assert len(got) == batches and pa.Table.from_batches(got).equals(pa.Table.from_batches(rows))
    assert list(anchors.together(iter([]))) == []


def test_match_lengths_agree_with_direct_comparison():
    rng = random.Random(1)
    for _ in range(50):
        text = np.array([rng.randrange(1, 3) for _ in range(rng.randrange(1, 60))] + [0])
        order, match = repeated_bytes.match_lengths(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        for before, at in zip(order, order[1:]):
            assert match[at] == len(os.path.commonprefix([text[before:].tolist(), text[at:].tolist()]))


def test_fingerprints_and_groups(spark, docs, empty):
    import xxhash

    prints = []
    for i, t, *_ in sample_rows():
        words = (t or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[a : a + 3]), 42) for a in range(max(1, len(words) - 2))] if words else []
        prints.append((i, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    assert rows_of(simhash.groups(docs).select("doc_id", F.conv(F.hex("fingerprint"), 16, 10))) == sorted(((i, str(p)) for i, p in prints), key=str)
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(20)}
    for _ in range(150):  # chains of close fingerprints
        values.add(rng.choice(sorted(values)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    group = {v: v for v in values}
    find = lambda v: v if group[v] == v else find(group[v])
    for a, b in itertools.combinations(sorted(values), 2):
        if (a ^ b).bit_count() <= 2:
            group[find(a)] = find(b)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = simhash.links(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"))
    roots = {r.node: r.root for r in simhash.components(links).collect()}
    parts = {}
    for v in values:
        parts.setdefault(find(v), set()).add(roots.get(signed(v), signed(v)))
    assert all(len(p) == 1 for p in parts.values()) and len(set.union(*parts.values())) == len(parts)
    assert rows_of(simhash.groups(empty)) == []


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_benchmark_passages_are_found(spark, docs, empty, monkeypatch, limit):
    monkeypatch.setattr(decontaminate, "BROADCAST_SHINGLES", limit)
    texts = {i: t for i, t, *_ in sample_rows()}
    items = [("b", texts[6]), ("a", " ".join(texts[5].split()[100:125])), ("c", "ONE"), ("c", "ONE"), ("d", None), ("e", "?!"), (None, "one"), ("f", "w1 w2")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        words = cut(text)
        for at in range(max(1, len(words) - 9)) if words and item else ():
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    want = []
    for i, t, *_ in sample_rows():
        words, hit, names = cut(t), set(), set()
        for at, size in itertools.product(range(len(words)), {len(w) for w in windows}):
            if len(found := tuple(words[at : at + size])) == size and found in windows:
                hit |= set(range(at, at + size))
                names |= windows[found]
        want.append((i, len(words), len(hit), sorted(names)))
    table = spark.createDataFrame(items, "item_id string, text string")
    assert rows_of(decontaminate.find(docs, table)) == sorted(want, key=str)
    assert rows_of(decontaminate.find(empty, table)) == []
    assert {r[2] for r in rows_of(decontaminate.find(docs, table.limit(0)))} == {0}


def test_only_the_rarest_shingles_meet_the_documents(spark, monkeypatch):
    """Every word of the item is frequent but one, and the second item holds a word no document has."""
    common = [f"w{i}" for i in range(9)]
    item = " ".join([*common[:5], "rare", *common[5:]])
    rows = [(i, " ".join(common * 3)) for i in range(20)] + [(20, f"so {item} it")]
    joined = []
    places = decontaminate._places
    monkeypatch.setattr(decontaminate, "_places", lambda docs, shingles, *rest: joined.append(shingles.count()) or places(docs, shingles, *rest))
    items = spark.createDataFrame([("a", item), ("b", " ".join([*common, "unseen"]))], "item_id string, text string")
    got = decontaminate.find(spark.createDataFrame(rows, "doc_id long, text string"), items).where("n_hit > 0").collect()
    assert joined == [1] and [tuple(r) for r in got] == [(20, 12, 10, ["a"])]


def test_byte_bpe_agrees_with_tiktoken_and_round_trips(spark, docs, empty):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    same = tiktoken.Encoding("same", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})
    got = byte_bpe.roundtrip(docs, path).select("doc_id", "text", "ids", "decoded").collect()
    assert len(got) == len(sample_rows())
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == same.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert rows_of(byte_bpe.roundtrip(empty, path)) == []


def test_merges_follow_any_ranks():
    import tiktoken

    rng = random.Random(3)
    for _ in range(40):  # made-up ranks, under which a merge can open one of lower rank
        tokens = list({bytes([b]) for b in range(256)} | {"".join(rng.choice("abc") for _ in range(rng.randrange(2, 6))).encode() for _ in range(60)})
        rng.shuffle(tokens)
        ranks = {token: rank for rank, token in enumerate(tokens)}
        same = tiktoken.Encoding("same", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        texts = ["".join(rng.choice("abc") for _ in range(rng.randrange(40))) for _ in range(30)]
        assert [np.frombuffer(i, "<u4").tolist() for i in byte_bpe.BytePairCoder(ranks).encode(texts)] == [same.encode_ordinary(t) for t in texts]


def test_token_files_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    order = sorted(sample_rows(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    want, start = [], 0
    for i, t, *_ in order:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        want.append((i, start, ids.hex().upper()))
        start += len(ids) // 4
    got = token_files.read(token_files.write(docs, path, shard_ids=500)).select("key", "start", F.hex("ids"))
    assert rows_of(got) == sorted(want, key=str)
    assert rows_of(token_files.read(token_files.write(empty, path))) == []


@pytest.mark.parametrize("name, most", [("byte_bpe_50k.json", 10), ("word_bpe_49k.json", 10_000)])
def test_new_pieces_are_encoded_in_few_texts(monkeypatch, name, most):
    import tokenizers

    with open(os.path.join(TOKENIZERS, name), encoding="utf-8") as file:
        content = file.read()
    plain = tokenizers.Tokenizer.from_str(content)
    plain.encode_special_tokens = True
    sent = []

    class Counted:
        def from_str(content):
            return Counted()

        def __getattr__(self, name):
            return getattr(plain, name)

        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Counted)
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcé好'.,1<|>", k=rng.randrange(1, 9))) for _ in range(300)) + end for end in ("", " ", "\n\n", "<|endoftext|>", "\xa0")]
    encode, size = token_files._tokenizer(content)
    split = [texts[:1], ["", " ", "a", " \n a"], texts[1:]]
    assert [np.frombuffer(ids, "<u4").tolist() for part in split for ids in encode(part)] == [
        [i for piece in pieces.split(text) for i in plain.encode(piece, add_special_tokens=False).ids] for part in split for text in part]
    assert size == plain.get_vocab_size() and len(sent) <= most + 2 * len(texts)


def test_a_full_memory_of_pieces_keeps_those_in_use():
    asked = []
    cache = pieces.PieceCache(lambda new: [asked.append(piece) or piece.encode() for piece in new], limit=5)
    assert cache(["a b c d"]) + cache(["a b e f"]) + cache(["e f g"]) == [b"a b c d", b"a b e f", b"e f g"]
    assert sorted(asked) == sorted(["a", " b", " c", " d", " e", " f", "e", " g"]) and len(cache.known) <= 5


def test_any_range_of_a_shard_decodes():
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.tile(rng.integers(0, 50, 300), 20), np.zeros(99, int), rng.integers(0, 50_000, 500)])
    for vocabulary in (50_257, 200_000):
        shard = token_files.Shard(token_files.pack([1], [len(ids)], ids, vocabulary))
        assert len(shard.symbols) < len(ids) / 3
        for _ in range(100):
            a, b = sorted(rng.integers(0, len(ids) + 1, 2).tolist())
            assert shard.ids(a, b).tolist() == ids[a:b].tolist()


def test_all_frequent_pairs_of_a_shard_get_symbols():
    rng = np.random.default_rng(4)
    pairs = rng.permutation(50_000).reshape(-1, 2)  # more than the 16-bit symbols beyond the vocabulary
    ids = pairs[rng.permutation(np.repeat(np.arange(len(pairs)), 20))].ravel()
    data = token_files.pack([1], [len(ids)], ids, 50_257)
    shard = token_files.Shard(data)
    assert len(shard.rules) >= len(pairs) and len(shard.symbols) <= len(ids) / 2 and len(data) < 1.3 * len(ids)
    assert shard.ids(0, len(ids)).tolist() == ids.tolist() and shard.ids(77_777, 99_998).tolist() == ids[77_777:99_998].tolist()


def test_archives_round_trip(spark):
    pages = [(3, "http://a/ b\n", b"same"), (1, None, b"same"), (2, "u", b""), (4, "u", None), (5, "u", b"\r\n\r\nWARC/1.1\r\n"), (None, "u", b"same"), (3, "u", b"same")]
    table = spark.createDataFrame(pages, "key long, uri string, payload binary").coalesce(1)
    archives = warc.normalise(warc.capture(table, archive_bytes=6), least_revisit=1)
    got = warc.read(archives).collect()
    assert sorted(((r.key, r.size, r.record_type, r.refers_to) for r in got), key=str) == sorted([
        (1, 4, "response", None), (3, 4, "revisit", 1), (3, 4, "revisit", 1), (None, 4, "revisit", 1),
        (2, 0, "response", None), (4, 0, "response", None), (5, 14, "response", None)], key=str)
    assert all(r.digest == warc.digest_of(b"same") for r in got if r.size == 4)
    assert {bytes(r.payload) for r in got if r.record_type == "response"} == {b"same", b"", b"\r\n\r\nWARC/1.1\r\n"}
    assert warc.read(warc.normalise(warc.capture(table.limit(0)))).count() == 0


def test_search_agrees_with_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "TREE_ROWS", 300)
    rng = np.random.default_rng(4)
    centres = rng.integers(-60, 60, (12, 6))
    vectors = np.concatenate([centres[rng.integers(0, 12, 900)] + rng.integers(-3, 4, (900, 6)), np.ones((400, 6), int)])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())] + [(None, [1] * 6), (7000, None)], "vec_id long, vector array<long>")
    want = []
    for q in range(0, len(vectors), 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != q][:5]
        want += [(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)]
    assert rows_of(metric_search.top_k(table, table.where("vec_id % 50 = 0"), 5)) == sorted(want, key=str)
    assert metric_search.top_k(table.limit(0), table.limit(0)).count() == 0


def test_token_counts_equal_those_of_a_unigram_tokenizer(docs, empty):
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    scores = unigram_counts.fit_scores(docs, path)
    least = min(scores.values())
    others = [("<unk>", least), *((f"<0x{byte:02X}>", least) for byte in range(256))]
    library = Tokenizer(Unigram([*others, *scores.items()], unk_id=0, byte_fallback=True))
    count = lambda text: len(library.encode((" " + text).replace(" ", "▁")).ids) if text else 0
    got = unigram_counts.count_tokens(docs, scores).collect()
    assert len(got) == len(sample_rows()) and [r.n_tokens for r in got] == [count(r.text) for r in got]
    assert rows_of(unigram_counts.count_tokens(empty, scores)) == []


def test_piece_scores_follow_their_share_of_all_tokens(docs, empty):
    import sentencepiece

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    counts = collections.Counter(p for _, t, *_ in sample_rows() for p in tokenizer.encode(t or "", out_type=str))
    scores = unigram_counts.fit_scores(docs, path)
    total = sum(counts[piece] + 1 for piece in scores)
    assert scores == pytest.approx({piece: math.log((counts[piece] + 1) / total) for piece in scores})
    assert set(unigram_counts.fit_scores(empty, path).values()) == {-math.log(len(scores))}


def test_toxic_words_are_learnt_and_folded(spark, empty):
    rng = random.Random(6)
    plain = [f"word{chr(97 + i)}" for i in range(20)]
    rows = []
    for i in range(600):  # made-up labelled texts: two made-up insults, one of them with many endings
        text = [rng.choice(plain) for _ in range(rng.randrange(5, 60))]
        if i % 5 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(["grobnik", "zwack" + rng.choice(["en", "um", "ist"])]))
        rows.append((" ".join(text), int(i % 5 == 0)))
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(lexicon.weights) == {" grobnik ", " zwack"}
    new = spark.createDataFrame([(1, "worda GR0BNIK!"), (2, "worda zwаckend"), (3, "worda wordb"), (4, None), (5, "grob")], "doc_id int, text string")
    got = {r.doc_id: r.score for r in toxicity.score(new, lexicon).collect()}
    assert min(got[1], got[2]) >= 0.5 > max(got[3], got[4], got[5])
    assert toxicity.learn(spark.createDataFrame([], "text string, toxic int")).weights == {}
    assert rows_of(toxicity.score(empty, toxicity.Lexicon({}))) == []


def test_pipeline_stages_keep_columns_and_rows(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        made = corpus_pipeline.keep(stage(spark, docs, sf001), name)
        assert 0.7 * docs.count() < made.count() <= docs.count()
        if name != "tokens":
            assert made.columns == docs.columns
        docs = made


def test_pipeline_treats_rows_without_a_clear_id_as_documents(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    made = lambda stage, rows: rows_of(stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)))
    a, b, c, passage = text(60), text(60), text(60), text(12)
    rows = [(7, a), (None, a), (None, b), (None, b), (3, b), (5, c), (5, text(60)), (None, None)]
    assert made(corpus_pipeline.drop_near_copies, rows) == sorted([(7, a), (3, b), *rows[5:]], key=str)
    rows = [(None, a + "!"), (4, a), (4, b + a), (None, b + "?"), (None, None)]
    assert made(corpus_pipeline.cut_repeated_text, rows) == sorted([(None, "!"), (4, a), (4, b), (None, "?"), (None, None)], key=str)
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{a} {passage}"), (None, b), (6, f"{passage} {c}"), (6, c), (None, None)]
    assert made(corpus_pipeline.drop_contaminated, rows) == sorted([(None, b), (6, c), (None, None)], key=str)


def test_shared_anchors_whatever_the_batches(spark):
    rows = [(1, "a b c"), (2, "b c d"), (2, "b x"), (3, "d b"), (4, "e e"), (5, "f"), (5, "f"), (None, "e"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    grams = lambda text: np.array([ord(word) for word in text.split()], np.uint64)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        for size in (1, 2, 3, 100):
            spark.conf.set(setting, size)
            got = {row.doc_id: {chr(a) for a in row.anchors} for row in shared_anchors(docs, grams, 1).collect()}
            assert got == {1: {"b", "c"}, 2: {"b", "c", "d"}, 3: {"b", "d"}}
    finally:
        spark.conf.set(setting, before)


def test_repeated_bytes_stores_no_copy_of_the_texts(spark, monkeypatch):
    stored = []
    for module in (anchors, repeated_bytes):
        monkeypatch.setattr(module, "keep", lambda df, label: stored.append((label, df.columns)) or keep(df, label))
    same, other = "0123456789" * 6, "abcdefghij" * 6
    texts = [(1, same + "x" + other), (1, same + "x" + other), (2, same + "y" + other), (3, "z" + other)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(row.doc_id, row.n_removed) for row in repeated_bytes.remove(docs, repeated_bytes.matches(docs)).collect()}
    assert found == {(1, 0), (2, 120), (3, 60)}
    assert not [label for label, columns in stored if "segment" in columns or columns == ["anchor", "doc_id"]]
