"""Training-data operators on small made-up texts, with nulls, repeats, ties and clashing columns."""

from __future__ import annotations

import collections
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tradeloom.llm import contamination, language_model, ngram_join, packing, passages, quality, token_counts, toxicity, url_rules, vectors
from tradeloom.llm.idsets import folded, may_contain
from tradeloom.llm.tables import stored
from tradeloom.llm.tokens import default_tokenizer, load_encoder
from tradeloom.llm.words import Words

DOCS = "doc_id long, text string, component string, score string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def frame(spark, texts: dict):
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], DOCS)


@pytest.fixture(scope="module")
def texts():
    base, other = words(1, 200), words(2, 120)
    near = [*base[:100], "changed", *base[101:]]
    return {0: " ".join(base), 1: " ".join(near), 2: " ".join(base).upper(), 3: " ".join(other), 4: " ".join([*words(3, 60), *other[20:90], *words(4, 60)]), 5: "", 6: None, 7: "two words", 8: "two  WORDS", 9: "same " * 3000}


def test_ngram_groups(spark, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(frame(spark, texts)).collect()}
    assert {i: c for i, (_, c) in got.items()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9}
    assert (got[0][0], got[5][0], got[6][0], got[7][0], got[9][0]) == (196, 0, 0, 1, 1)
    kept = ngram_join.keep_one_per_group(frame(spark, texts).union(frame(spark, {3: texts[3]})))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6, 7, 9]


def test_signature_tree_matches_all_pairs():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, rng.integers(0, 40)).astype(np.uint64)) for _ in range(120)]
    sets += [s[1:] for s in sets[:40]]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if len(a) and len(b) and 4 * shared >= 3 * (len(a) + len(b) - shared):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert ngram_join.tree_links(sets) == group


def test_small_groups_in_a_large_templated_cluster(spark):
    template = words(5, 160)
    docs = {}
    for i in range(0, 1100, 2):  # pages share 66 % of their shingles, the two of a pair 95 %
        own = words(1000 + i, 40)
        docs[i], docs[i + 1] = " ".join([*template, *own]), " ".join([*template, *own[:20], "changed", *own[21:]])
    got = {r.doc_id: r.component_id for r in ngram_join.similar_groups(frame(spark, docs)).collect()}
    assert got == {i: i - i % 2 for i in docs}


def test_repeated_passages(spark, texts):
    rows = passages.repeated_passages(frame(spark, texts)).collect()
    assert {(r.doc_id, r.source_doc_id) for r in rows} == {(1, 0), (2, 0), (4, 3)}
    assert [(r.start_word, r.end_word) for r in rows if r.doc_id == 4] == [(60, 130)]
    left = {r.doc_id: r.text for r in passages.remove_repeated_passages(frame(spark, texts)).collect()}
    assert left[4].split() == words(3, 60) + words(4, 60) and left[3] == texts[3] and 2 not in left and left[6] is None


def test_each_distinct_text_is_read_once(monkeypatch):
    read = []
    monkeypatch.setattr(passages, "Words", lambda texts: read.append(len(texts)) or Words(texts))
    source, other = " ".join(words(31, 90)), " ".join(words(32, 90))
    rows = {"doc_id": [7, 8, 9, 9], "source_doc_id": [1, 1, 1, 1], "low": [3, 0, 0, 0], "text": [source, source, other, other], "source_text": [source, source, source, other]}
    found = [r for batch in passages._verified([pa.RecordBatch.from_pydict(rows)]) for r in batch.to_pylist()]
    assert [(r["doc_id"], r["start_word"], r["end_word"]) for r in found] == [(7, 3, 93), (8, 0, 90), (9, 0, 90)]
    assert read == [4, 2]


def test_id_filter_runs_without_python_workers(spark):
    ids = spark.createDataFrame([(i,) for i in (-5, 0, 7, 2**40, None)], "id long")
    rows = spark.createDataFrame([(i,) for i in (-5, 0, 1, 2, 7, 2**40, None)], "id long")
    chosen = may_contain(ids, "id")
    assert {r.id for r in chosen(rows, "id").collect()} == {-5, 0, 7, 2**40}
    assert {r.id for r in chosen(rows, "id", contained=False).collect()} == {1, 2, None}
    assert "EvalPython" not in chosen(spark.range(9), "id")._jdf.queryExecution().toString()


def test_adjoining_passages_from_apart_in_the_source(spark):
    one, two, three = words(21, 100), words(22, 100), words(23, 100)
    near = [[*p[:50], "changed", *p[51:]] for p in (one, three)]
    docs = {1: [*one, *two, *three], 2: [*one[:60], *three[:60]], 3: [*three[:60], *one[:60]], 4: [*near[0], *near[1]]}
    rows = passages.repeated_passages(frame(spark, {i: " ".join(t) for i, t in docs.items()})).where("source_doc_id = 1").collect()
    got = {i: sorted((r.start_word, r.end_word) for r in rows if r.doc_id == i) for i in (2, 3, 4)}
    assert got == {2: [(0, 60), (60, 120)], 3: [(0, 60), (60, 120)], 4: [(0, 100), (100, 200)]}


@pytest.mark.parametrize("length,changes", [(60, 1), (80, 1), (80, 2), (120, 3)])
def test_passages_with_changed_words(length, changes):
    found = clean = 0
    for i in range(100):
        passage, rng = words(i + 50000, length), random.Random(i)
        near = list(passage)
        for k in range(changes):  # one in each part, so the similarity stays above the threshold
            near[rng.randrange(k * length // changes, (k + 1) * length // changes)] = "changed"
        source, text = ([*words(i + n, 90), *own, *words(i + n + 1000, 90)] for n, own in ((60000, passage), (70000, near)))
        values, first = Words(pa.array([" ".join(source), " ".join(text)])).shingles(5)
        spans = passages.shared_passages(values[first[1] :], values[: first[1]])
        covered = {w for a, b, _ in spans for w in range(a, b)}
        found += len(covered & set(range(90, 90 + length))) >= 0.75 * length
        clean += covered <= set(range(90, 90 + length))
    assert found >= 95 and clean == 100


def test_near_copies_of_short_passages(spark):
    docs = {}
    for i in range(100):
        passage = words(i + 50000, 60)
        at = 5 + i % 50
        docs[i] = " ".join([*words(i + 60000, 90), *passage, *words(i + 61000, 90)])
        docs[1000 + i] = " ".join([*words(i + 70000, 90), *passage[:at], "changed", *passage[at + 1 :], *words(i + 71000, 90)])
    rows = passages.repeated_passages(frame(spark, docs)).collect()
    assert all(r.source_doc_id == r.doc_id - 1000 and 90 <= r.start_word < r.end_word <= 150 for r in rows)
    assert len({r.doc_id for r in rows}) >= 99


def test_passages_made_of_frequent_lines(spark):
    docs = {}
    for g in range(0, 120, 10):  # two documents hold one line each, two later ones both lines
        one, two = words(g + 5001, 30), words(g + 5002, 30)
        for i, part in enumerate((one, two, [*one, *two], [*one, *two])):
            docs[g + i] = " ".join([*words(g + i + 6000, 40), *part, *words(g + i + 7000, 40)])
    rows = passages.repeated_passages(frame(spark, docs)).collect()
    for g in range(0, 120, 10):
        found = {w for r in rows if (r.doc_id, r.source_doc_id) == (g + 3, g + 2) for w in range(r.start_word, r.end_word)}
        assert found == set(range(40, 100))
    assert all(r.doc_id % 10 == 3 for r in rows)


def test_near_copies_around_a_frequent_line(spark):
    docs = {}
    for g in range(0, 1000, 10):  # the first document holds the line alone, two later ones 12 more words; one changes a word
        line, own = words(g + 5001, 40), words(g + 5002, 12)
        for i, part in enumerate((line, [*line, *own], [*line[:20], "changed", *line[21:], *own])):
            docs[g + i] = " ".join([*words(3 * g + i + 9000, 60), *part, *words(3 * g + i + 13000, 60)])
    rows = passages.repeated_passages(frame(spark, docs)).collect()
    assert all(r.doc_id % 10 == 2 and r.source_doc_id == r.doc_id - 1 and 60 <= r.start_word < r.end_word <= 112 for r in rows)
    assert len({r.doc_id for r in rows}) >= 97


def test_near_copies_among_many_holders_of_a_line(spark):
    line, docs = words(5001, 40), {}
    for i in range(300):  # all hold the line; the last 100 repeat the passage of another one with a changed word
        own = words(6000 + i % 200, 30)
        docs[i] = " ".join([*words(7000 + i, 60), *line, *own[:15], *(["changed", *own[16:]] if i >= 200 else own[15:]), *words(8000 + i, 60)])
    rows = passages.repeated_passages(frame(spark, docs)).collect()
    assert all(r.source_doc_id == r.doc_id - 200 for r in rows)
    assert len({r.doc_id for r in rows}) >= 99


def test_windows_of_many_texts_equal_those_of_each():
    rng = np.random.default_rng(1)
    texts = [rng.integers(1, top, n, dtype=np.uint64) for top in (2**63, 40) for n in (0, 45, 46, 47, 300, 2000)]
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    found = passages.all_windows(np.concatenate(texts), first)
    expected = [(d, *w) for d, t in enumerate(texts) for w in passages.compact_windows(t, 46)]
    assert sorted(zip(*(column.tolist() for column in found))) == sorted(expected)


def test_benchmark_passages(spark, texts):
    items = spark.createDataFrame([(1, " ".join(words(2, 120)[30:70])), (2, ""), (3, None), (4, " ".join(words(9, 30)))], "item_id long, text string")
    hits = contamination.benchmark_hits(frame(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.start_word, r.end_word) for r in hits} == {(3, 1, 30, 70), (4, 1, 70, 110)}
    assert contamination.remove_contaminated(frame(spark, texts), items).count() == 8


def test_benchmark_items_just_above_the_threshold():
    items, texts = [], []
    for i in range(600):  # 40 words with one changed: similarity 0.76
        item = words(i + 20000, 40)
        at = 5 + i % 30
        items.append((i, " ".join(item)))
        texts.append(" ".join([*words(i + 30000, 60 + i % 37), *item[:at], "changed", *item[at + 1 :], *words(i + 40000, 80)]))
    found = {(d, item) for d, item, *_ in contamination._places(contamination._index(tuple(items)), pa.array(texts))}
    assert found == {(i, i) for i in range(600)}


def test_packing_is_whole_and_gapless(spark, texts):
    encode = load_encoder(default_tokenizer())
    rows = packing.pack_documents(frame(spark, texts), default_tokenizer()).collect()
    for i, text in texts.items():
        ids = np.append(encode(text or ""), 0).astype("<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    places = collections.defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 2048


def test_plan_matches_best_fit_one_by_one():
    lengths = sorted(np.random.default_rng(2).integers(1, 65, 500).tolist(), reverse=True)
    rooms: list[int] = []
    for n in lengths:
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms[rooms.index(min(fits))] -= n
        else:
            rooms.append(64 - n)
    runs = packing.plan_packing(dict(collections.Counter(lengths)), 64)
    used = {s for length, place, s, _ in runs}
    assert max(used) + 1 <= len(rooms)


@pytest.mark.parametrize("block_tokens", [7, 1000, token_counts.BLOCK_TOKENS])
def test_token_counts_across_ranges(spark, texts, block_tokens):
    encode = load_encoder(default_tokenizer(), special=False)
    docs = frame(spark, {**texts, -5: "a negative id", 2**62 + 50256: "a large id"})
    docs = docs.union(docs.where("doc_id = 7")).union(spark.createDataFrame([(None, "no id", "x", None)], DOCS))
    rows = token_counts.token_counts(docs, default_tokenizer(), block_tokens).collect()
    assert collections.Counter((r.doc_id, r.n_tokens) for r in rows) == collections.Counter((r.doc_id, len(encode(r.text or ""))) for r in docs.collect())
    assert all(r.closed for r in rows)
    assert token_counts.token_counts(docs.where("false"), default_tokenizer()).count() == 0


def test_flat_files_from_elsewhere(spark, tmp_path):
    (tmp_path / "a b.bin").write_bytes(np.array([1, 2, 9, 3, 4, 5, 9, 9, 6], "<u2").tobytes())
    (tmp_path / "closed.bin").write_bytes(np.array([1, 9], "<u2").tobytes())
    (tmp_path / "empty.bin").write_bytes(b"")
    for size in (1, 2, 4, 100):
        rows = token_counts.count_tokens(token_counts.find_separators(spark, str(tmp_path), 9, 1, size)).collect()
        got = {name: sorted((r.doc_no, r.start, r.n_tokens, r.closed, r.head) for r in rows if r.file.endswith(name)) for name in ("a b.bin", "closed.bin", "empty.bin")}
        assert got == {
            "a b.bin": [(0, 0, 2, True, [1]), (1, 3, 3, True, [3]), (2, 7, 0, True, [9]), (3, 8, 1, False, [6])],
            "closed.bin": [(0, 0, 1, True, [1])],
            "empty.bin": [],
        }


def test_spelled_out_separator_is_ordinary_text(spark):
    encode = load_encoder(default_tokenizer(), special=False)
    docs = {1: "before", 2: "a text that names <|endoftext|> and goes on", 3: "after it", 4: "<|endoftext|>"}
    assert all(token_counts.END_OF_DOCUMENT not in encode(t) for t in docs.values())
    rows = token_counts.token_counts(frame(spark, docs).coalesce(1), default_tokenizer()).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(i, len(encode(t))) for i, t in docs.items()]


def test_language_model(spark, texts):
    rows = {r.doc_id: r for r in language_model.language_scores(frame(spark, texts)).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), "end"] for i, t in texts.items()}
    seen = collections.Counter(w for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in own)
    total = sum(seen.values())
    for i, own in tokens.items():
        want = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own)
        assert math.isclose(rows[i].base_score, want, rel_tol=1e-9) and rows[i].train_tokens == total and math.isfinite(rows[i].score)


def test_url_rules(spark):
    urls = {1: "http://A.Example.net/en/x?q", 2: "https://example.net/de/", 3: "http://xexample.com/de/", 4: None, 5: "no scheme", 6: "http://www.example.com/de/a/b#c", 7: "http://a.net", 8: "http://w.org/fr/"}
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string"), rules).collect()}
    none = (None, "allow")
    assert got == {1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: none, 4: none, 5: none, 6: ("example.com/de/", "block"), 7: none, 8: ("org/fr/", "allow")}


def test_near_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.1], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [0.0, 0.0], 1), (6, None, 1), (7, [1.0, None], 1), (8, [1.0, 0.0], None), (9, [0.0, 1.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(df).collect()}
    assert got == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False), **{i: (0, i, True) for i in range(4, 10)}}


def test_classifiers_learn_and_survive_empty_tables(spark):
    good = {i: " ".join(words(i, 80)) for i in range(150)}
    docs = {**good, **{i: " ".join([*words(i, 40), "awfulword", *words(i + 999, 40)]) for i in range(150, 300)}, **{i: "spam !! " * 60 for i in range(300, 400)}, 400: None, 401: ""}
    labels = spark.createDataFrame([(i, int(i < 300), int(150 <= i < 300)) for i in range(400)], "doc_id long, quality int, toxic int")
    for scored, truth in ((quality.quality_scores(frame(spark, docs), labels), lambda i: i < 300), (toxicity.toxicity_scores(frame(spark, docs), labels), lambda i: 150 <= i < 300)):
        rows = scored.collect()
        held = [r for r in rows if r.held_out and r.doc_id < 400]
        assert len(rows) == 402 and np.mean([r.predicted == truth(r.doc_id) for r in held]) > 0.95
    none = frame(spark, {1: "a"}).where("false")
    for query in (quality.quality_scores, toxicity.toxicity_scores):
        assert query(none, labels.where("false")).count() == 0
    for query in (ngram_join.similar_groups, passages.repeated_passages, language_model.language_scores):
        assert query(none).count() == 0
    assert packing.pack_documents(none, default_tokenizer()).count() == 0


def test_very_long_runs_of_blanks(spark):
    docs = {1: "a" + " " * 2_000_000 + "b", 2: "\n" * 1_500_000, 3: "c"}
    rows = packing.pack_documents(frame(spark, docs), default_tokenizer()).groupBy("doc_id").sum("length").collect()
    counted = token_counts.token_counts(frame(spark, docs), default_tokenizer()).collect()
    lengths = {r.doc_id: r.n_tokens for r in counted}
    assert lengths == {1: 2_000_001, 2: 750_000, 3: 1} and {r.doc_id: r["sum(length)"] - 1 for r in rows} == lengths


def test_long_blocks_are_scored_in_bounded_parts():
    lengths = np.random.default_rng(0).integers(1, 300, 500)
    parts = language_model.parts_of(lengths, 1000)
    assert sorted(np.concatenate(parts)) == list(range(500))
    assert max(lengths[p].sum() for p in parts) < 1000 + 300


def test_id_filter_is_as_small_as_its_set_allows(spark):
    table = np.zeros(1 << 12, dtype=np.int64)
    table[[5, 4000]] = 1, 2
    small = folded(table)
    assert len(small) == 1 and int(np.bitwise_count(small).sum()) == 2
    assert len(folded(np.full(1 << 12, -1))) == 1 << 12
    ids, rows = spark.range(0, 90_000, 3), spark.range(100_000)
    chosen = may_contain(ids, "id")
    passed = {r.id for r in chosen(rows, "id").collect()}
    assert passed >= set(range(0, 90_000, 3)) and len(passed) < 31_000
    assert {r.id for r in chosen(rows, "id", contained=False).collect()} == set(range(100_000)) - passed


def test_blocks_of_texts_do_not_follow_the_batches(spark):
    docs = frame(spark, {i: f"same words and w{i}" for i in range(1200)}).select("doc_id", "text").coalesce(1)
    blocks = stored(docs.mapInArrow(language_model._encode, language_model._BLOCKS), "blocks").collect()
    assert len(blocks) == 1 and len(blocks[0].words) == 1200 + 4  # and the end
    assert blocks[0].doc_ids == list(range(1200)) and set(blocks[0].lengths) == {5}


def test_stored_tables_leave_no_shuffle_files(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def setting(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"cleanup": [TaskContext.get().getLocalProperty(key)]})

    before = spark.conf.get(key)
    seen = stored(spark.range(1).coalesce(1).mapInArrow(setting, "cleanup string"), "setting").collect()
    assert [r.cleanup for r in seen] == ["true"] and spark.conf.get(key) == before
