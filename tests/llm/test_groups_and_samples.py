"""Near-duplicate groups, resampling and clustering against plain versions on small tables."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendmood.llm import centroids, metric_search, minhash, resampling, toxicity

SCHEMA = "doc_id long, text string, n_words string, root int"
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies of one original with some words changed, exact copies, short, empty and null ones."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgé日Ω", k=5))
    original = [word() for _ in range(150)]
    texts = []
    for i in range(60):
        changed = list(original)
        for at in rng.sample(range(150), i % 5):
            changed[at] = word()
        texts.append(" ".join(changed[: 150 - i % 4]))
    texts += [None, "", " \t", "One", "one", "a b c d", "A  b\nc d", "a b c d e", texts[5].upper(), "x " * 9000, "x " * 9001]
    texts += [" ".join(word() for _ in range(30)) for _ in range(8)]
    return [(100 - i, t, "own", i) for i, t in enumerate(texts)] + [(None, texts[0], None, None), (None, "b", None, None)]


def lowered(text):
    return (text or "").translate(LOWER)


def linked(rows):
    """Smallest id of each row's group, all pairs compared."""
    sets = []
    for _, text, *_ in rows:
        words = lowered(text).encode().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 85 * len(one | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, (doc_id, *_) in zip(group, rows):
        least[g] = min((i for i in (least.get(g), doc_id) if i is not None), default=None)
    return collections.Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("crowd", [minhash.CROWD, 3])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, rows, crowd):
    got = minhash.groups(spark.createDataFrame(rows, SCHEMA).repartition(3), crowd=crowd)
    want = linked(rows)
    assert collections.Counter(map(tuple, got.collect())) == want
    assert 15 < len({group for _, _, group in want}) < len(rows) - 15
    assert minhash.groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_documents_are_named_by_the_first_of_their_group(spark, rows, tmp_path):
    table = [r for r in rows if r[0] is not None]
    spark.createDataFrame(table, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = minhash.document_near_duplicates(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == set(linked(table))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_equals_plain_counting(spark, rows, tmp_path):
    rows = rows + [(i, " ".join(str(i * j % 17) for j in range(40)) + "y" * 70_000, None, None) for i in range(200, 260)]
    items = [(1, "3 6 9 12 and One"), (2, None), (3, "")]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = resampling.document_sample(spark, str(tmp_path)).collect()

    corpus, target = (collections.Counter(f for _, text, *_ in table for f in features(text)[1]) for table in (rows, items))
    s, t = sum(corpus.values()) + 10_000, sum(target.values()) + 10_000
    gain = [math.floor(1000 * math.log((target[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(10_000)]
    made = []
    for doc_id, text, *_ in rows:
        n_words, found = features(text)
        share = (int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in found)
        made.append((n_words, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(share)))))
    able = sorted((m[1:] for m in made if m[0] >= 20), key=lambda m: (-m[3], m[0] is None, m[0] or 0))
    drawn = 5 * len(able) // 100
    want = [(*m, at + 1 if at < drawn else None) for at, m in enumerate(able)] + [(*m[1:], None) for m in made if m[0] < 20]
    assert drawn > 3 and collections.Counter(map(tuple, got)) == collections.Counter(want)


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    gain = resampling.gains(resampling.bucket_counts(none, 50), resampling.bucket_counts(none, 50))
    assert gain.tolist() == [0] * 50
    assert resampling.draw(resampling.weigh(none, gain), 5, 20, 1).collect() == []


@pytest.mark.parametrize("largest", [3, 2**30, 2**42])
def test_orchard_search_finds_the_nearest_centroid(largest):
    rng = np.random.default_rng(largest)
    points = rng.integers(-largest, largest, (400, 5))
    held = np.concatenate([points[:30], points[:4]])
    cluster, distance = centroids.nearest(points, held)
    apart = ((points[:, None].astype(object) - held[None].astype(object)) ** 2).sum(2)
    assert cluster.tolist() == [int(np.argmin(row)) for row in apart] and distance.tolist() == apart.min(1).tolist()


def test_embedding_clusters_equal_plain_rounds(spark, tmp_path):
    rng = random.Random(2)
    vectors = [[rng.uniform(-2, 2) * 1000 ** (i % 2) for _ in range(64)] for i in range(90)]
    odd = [None, [], [1.0] * 63, [1.0] * 63 + [None], [1.0] * 63 + [math.nan], [1.0] * 63 + [math.inf]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + [vectors[0]] * 3 + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, distance string").repartition(3)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = centroids.embedding_clusters(spark, str(tmp_path)).collect()

    points = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows[:93]}
    held = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for last in [False] * 5 + [True]:
        found = {i: min((apart(p, c), n) for n, c in enumerate(held)) for i, p in points.items()}
        for n in range(0 if last else 40):
            if mine := [points[i] for i, (_, cluster) in found.items() if cluster == n]:
                held[n] = [sum(column) // len(mine) for column in zip(*mine)]
    tight = collections.Counter()
    for distance, n in found.values():
        tight[n] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in held]
    assert {tuple(r) for r in got} == {(i, n, d, tight[n], sum(tight.values()), digest[n]) for i, (d, n) in found.items()}
    assert len(got) == 93


def test_clusters_of_no_vectors_and_of_few(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert centroids.cluster(none, 3, 2, F.col("vec_id"))[0].collect() == []
    two = spark.createDataFrame([(1, [0, 0]), (2, [9, 9])], "vec_id long, vector array<long>")
    found, held = centroids.cluster(two, 3, 2, F.col("vec_id"))
    assert sorted(map(tuple, found.collect())) == [(1, 0, 0), (2, 1, 0)] and held == [[0, 0], [9, 9]]


def test_search_is_exact_for_large_components(spark):
    rng = random.Random(8)
    rows = [(i, [rng.randrange(-64_000_000, 64_000_000) for _ in range(8)]) for i in range(120)] + [(500, [64_000_000] * 8), (501, [64_000_000] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = metric_search.top_k(table, table.where("vec_id % 20 = 0"), 5).collect()
    want = set()
    for query, asked in rows:
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in rows if i != query)[:5]
            want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == want


def test_hits_inside_harmless_phrases_do_not_count():
    rng = random.Random(6)
    lexicon = toxicity.Lexicon({" bad ": 1.0, " ba": 0.5, " ugly ": 2.0}, [" not bad ", " bad luck ", " ugly duck "])
    hits = lexicon.matcher()
    for _ in range(200):
        text = toxicity.fold(" ".join(rng.choices(["bad", "not", "luck", "ugly", "duck", "bat"], k=12)))
        phrases = [(at, at + len(p) - 1) for p in lexicon.harmless for at in range(len(text)) if text.startswith(p, at)]
        want = {(at, at + len(w) - 1, w) for w in lexicon.weights for at in range(len(text)) if text.startswith(w, at)}
        assert set(hits(text)) == {h for h in want if not any(a <= h[0] and h[1] <= b for a, b in phrases)}


def test_equal_texts_with_both_labels_count_as_toxic(spark):
    docs = spark.createDataFrame([(i, "same text", None, None) for i in range(30)], SCHEMA)
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(30)], "doc_id long, quality int, toxic int")
    assert [tuple(r) for r in toxicity.sample(docs, labels).collect()] == [("same text", 1)]
