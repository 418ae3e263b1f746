"""Spelling variants: words that differ from a much more frequent word by one letter.

Every word chooses two pivots: disjoint bigrams, as rare as possible, found by
dynamic programming among the word's rarest bigrams, its gram prefix. One
changed letter can break only one pivot, so the other still stands in the
other word, and is in that word's gram prefix, or the same holds with the
words exchanged. On one side of it the words are equal, which limits
its position: a pivot is looked up together with all that precedes or follows
it. Pairs that meet are verified by edit distance.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.tables import read, stored

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 6
MIN_COUNT = 5
MIN_RATIO = 5
_PREFIX = 3  # bigrams: two for each letter that may change, and one
_RANKED_GRAMS = 10_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every run of Latin letters in ``docs(doc_id, text)``, A-Z in lower case.

    Null and empty texts have no words.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    # lower() would also change accented letters, which only occur where a word has more bytes than letters.
    plain = F.octet_length("word") == F.char_length("word")
    return runs.select("doc_id", F.when(plain, F.lower("word")).otherwise(F.translate("word", _UPPER, _LOWER)).alias("word"))


def pivots_and_prefix(word: str, counts: dict[str, int]) -> tuple[list[int], list[int]]:
    """Positions of the word's two pivots, and of the bigrams in its prefix.

    The prefix holds the three rarest bigrams, and all that equal the third.
    """
    grams = sorted((counts.get(word[p : p + 2], 0), word[p : p + 2], p) for p in range(len(word) - 1))
    last = grams[_PREFIX - 1][:2]
    prefix = sorted((p, n) for n, gram, p in grams if (n, gram) <= last)
    chosen, single, waiting = None, None, []
    for p, n in prefix:  # single: the rarest bigram that ends before p
        while waiting and waiting[0][1] <= p - 2:
            single = min(single or waiting[0], waiting[0])
            waiting.pop(0)
        if single and (chosen is None or single[0] + n < chosen[0]):
            chosen = (single[0] + n, [single[1], p])
        waiting.append((n, p))
    return chosen[1], [p for p, _ in prefix]


def _keys(word: str, positions: list[int]) -> list[str]:
    """Each bigram with all that precedes it, and with all that follows it."""
    return [k for p in positions for k in ("<" + word[: p + 2], ">" + word[p:])]


def _with_keys(counts: dict[str, int]):
    def run(batches):
        for batch in batches:
            words = batch["word"].to_pylist()
            found = [pivots_and_prefix(w, counts) for w in words]
            columns = [pa.array([_keys(w, f[side]) for w, f in zip(words, found)], pa.list_(pa.string())) for side in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], *columns], names=["word", "n", "pivots", "prefix"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: all pairs of ``words(word, n)`` at an edit distance of exactly one, both ways.

    Words are distinct and have at least four letters.
    """
    grams = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda p: F.substring("word", p, F.lit(2)))).alias("gram"))
    ranked = grams.groupBy("gram").count().orderBy(F.desc("count"), "gram").limit(_RANKED_GRAMS)
    keyed = stored(words.mapInArrow(_with_keys({r["gram"]: r["count"] for r in ranked.collect()}), "word string, n long, pivots array<string>, prefix array<string>"), "word-grams")
    left = keyed.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode("pivots").alias("key"))
    right = keyed.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode("prefix").alias("key"))
    lengths = F.abs(F.char_length("a") - F.char_length("b")) <= 1
    pairs = left.join(right, "key").where((F.col("a") != F.col("b")) & lengths & (F.levenshtein("a", "b", 1) == 1))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("p"))
    return both.select("p.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of ``forms(word, form)`` lead in the end.

    Each round doubles the number of steps that a row has followed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(roots.join(further, "root", "left"), "word-roots")
        if followed.where("next is not null").isEmpty():
            return roots
        roots = followed.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``words(word)`` that occurs often enough.

    ``words`` has a row for each occurrence; nulls and words of fewer than
    ``MIN_LENGTH`` letters or ``MIN_COUNT`` occurrences are left out. Two words
    are near if one letter is inserted, deleted or replaced. A word's ``form``
    is its most frequent near word (the first in code-point order among
    equals) if that occurs at least ``MIN_RATIO`` times as often; ``root`` is
    where forms lead in the end. Other columns are ignored.
    """
    often = words.where(F.char_length("word") >= MIN_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)
    often = stored(often, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_words(often).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    joined = often.join(near, "word", "left")
    has_form = -F.col("best.minus_n") >= MIN_RATIO * F.col("n")
    variants = stored(
        joined.select(
            "word",
            F.when(has_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, -F.col("best.minus_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(variants.where("form is not null"))
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants in the ``documents`` table."""
    return spelling_variants(document_words(read(spark, root, "documents")))
