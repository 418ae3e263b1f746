"""Exact copies, spelling variants and hard negatives against brute force on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tradeloom.llm import exact_copies, hard_negatives, spelling


def copies_by_hand(rows):
    texts = collections.defaultdict(list)
    for i, t in rows:
        texts[t or ""].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in texts.items()}
    return sorted(((i, keep[t or ""], len(texts[t or ""]), i == keep[t or ""], hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows), key=str)


def test_exact_copies(spark):
    rng = random.Random(1)
    rows = [(i, "a text that most rows share") for i in range(300)]
    rows += [(i, f"text {rng.randrange(150)}") for i in range(300, 700)]
    rows += [(700, None), (701, ""), (702, "Text 1"), (703, "text 1 "), (704, "é" * 50_000), (705, "é" * 50_000), (None, "text 1"), (None, "without id"), (700, None)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, digest string, salt int")
    got = exact_copies.exact_copies(docs.repartition(5))
    assert sorted(map(tuple, got.collect()), key=str) == copies_by_hand(rows)
    kept = exact_copies.keep_one_copy(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text or "") for r in kept.collect()), key=str) == sorted({(i, t or "") for i, t in rows if i == max((j for j, u in rows if (u or "") == (t or "") and j is not None), default=None)}, key=str)
    assert exact_copies.exact_copies(docs.where("false")).count() == 0


def test_texts_that_share_a_digest_stay_apart(spark):
    rows = [(i, str(i % 37)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = exact_copies.exact_copies(docs, digest=lambda text: F.length(text).cast("string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == sorted(r[:3] for r in copies_by_hand(rows))


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def variants_by_hand(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(out)


def test_spelling_variants(spark):
    rng = random.Random(2)
    counts = collections.Counter()
    for _ in range(60):  # few letters, so that bigrams repeat inside words
        word = "".join(rng.choices("abcé", k=rng.randrange(6, 11)))
        counts[word] += rng.choice([5, 30, 200])
        for _ in range(8):
            k = rng.randrange(len(word))
            changed = rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice("abcé") + word[k:], word[:k] + rng.choice("abcé") + word[k + 1 :]])
            counts[changed] += rng.choice([1, 5, 7, 40])
    words = spark.createDataFrame([(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("", "x")], "word string, form string")
    assert sorted(map(tuple, spelling.spelling_variants(words).collect()), key=lambda r: r[0]) == variants_by_hand(counts)
    assert spelling.spelling_variants(words.where("false")).count() == 0


def test_document_words(spark):
    texts = {1: "Straße ÉCOLE École x-ray 12ab", 2: None, 3: "", 4: "Łódź ÀÿZ×"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, word int")
    want = [(i, "".join(c.lower() if c < "\x80" else c for c in run)) for i, t in texts.items() for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(map(tuple, spelling.document_words(docs).collect())) == sorted(want)


def negatives_by_hand(rows, is_anchor):
    usable = {i: (label, [int(np.floor(np.float64(v) * 256)) for v in x]) for i, x, label in rows if i is not None and label is not None and x is not None and all(v is not None and np.isfinite(v) for v in x)}
    dot = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    out = []
    for a in filter(is_anchor, usable):
        ranked = sorted((-dot(a, b), b) for b in usable if b != a and len(usable[a][1]) == len(usable[b][1]))
        for score, p in [(-s, b) for s, b in ranked if usable[b][0] == usable[a][0]][:5]:
            inside = [(-s, b) for s, b in ranked if usable[b][0] != usable[a][0] and 30 * score <= -100 * s <= 90 * score]
            out += [(a, p, k + 1, b, score, s) for k, (s, b) in enumerate(inside[:10])]
    return sorted(out)


def test_hard_negatives(spark):
    rng = np.random.default_rng(3)
    rows = [(i, np.round(rng.normal(size=8) + (i % 3 == 0), 1).tolist(), i % 3) for i in range(400)]
    rows += [(i, [3.0e5, -2.0e5, 1.0], i % 2) for i in range(400, 405)] + [(500, None, 1), (510, [1.0, None], 1), (520, [float("nan")], 1), (530, [1.0], None), (None, [1.0] * 8, 1), (540, [], 1), (550, [float("inf")], 2)]
    df = spark.createDataFrame([(i, x, label, 0) for i, x, label in rows], "vec_id long, embedding array<double>, label int, score int")
    got = hard_negatives.hard_negatives(df.repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == negatives_by_hand(rows, lambda i: i % 10 == 0)
    again = hard_negatives.hard_negatives(df.unionByName(df), F.col("vec_id") % 10 == 0)
    assert again.count() == got.count() and hard_negatives.hard_negatives(df.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_exact_scores_of_any_size():
    rng = np.random.default_rng(4)
    for size, largest in ((1, 2**27), (3, 2**26), (64, 1000), (5000, 2**20), (9000, 3)):
        a, b = (rng.integers(-largest, largest + 1, (5, size)) for _ in range(2))
        want = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
        assert hard_negatives.exact_scores(a, b).tolist() == want
