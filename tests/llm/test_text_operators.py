"""Operators on documents: small made-up tables with NULLs, repeats, ties and long texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from touchpay.llm.contamination import contaminated_documents, without_contamination
from touchpay.llm.language import fit_languages, language_of
from touchpay.llm.licenses import scan_licenses
from touchpay.llm.mixing import draw_mix, plan_mix
from touchpay.llm.ngrams import fit_ngrams, score_of
from touchpay.llm.simhash import fingerprint_links, near_duplicates, without_near_duplicates
from touchpay.llm.toxicity import fit_toxicity, marginals, toxicity_of

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def docs(spark, rows):
    """rows: (doc_id, text[, lang[, source]]); a column named like an operator's output comes with them."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), 1, "x") for r in rows], DOCS)


def prose(seed, n, stem=""):
    rng = random.Random(seed)
    return " ".join(stem + "".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows(spark):
    """NULL and empty texts, a NULL id, a repeated row and a very long text."""
    return docs(spark, [(1, None), (2, ""), (3, " \n"), (None, "the cat"), (4, "a b c"), (4, "a b c"), (5, prose(1, 30_000))])


def test_licenses(spark, odd_rows):
    rows = docs(spark, [(1, "All  Rights-Reserved. GNU General Public License, version 3 or later; CC BY-NC 4.0"), (2, "cc by " * 3000)])
    a, b = scan_licenses(rows).orderBy("doc_id").collect()
    assert (a.n_words, a.n_base, a.first_word, a.last_word) == (16, 3, 0, 11)
    assert a.base_labels == "cc-by,gpl,reserved" and a.labels == "cc-by,cc-by-nc-4.0,gpl,gpl-3.0,reserved"
    assert (b.n_words, b.n_base, b.first_word, b.last_word) == (6000, 3000, 0, 5998)
    got = scan_licenses(odd_rows).collect()
    assert len(got) == 7 and sum(r.n_base for r in got) == 0
    assert scan_licenses(odd_rows.limit(0)).count() == 0


def test_languages(spark, odd_rows):
    known = docs(spark, [(i, prose(i, 40, "th"), "x") for i in range(20)] + [(i, prose(i, 40, "ñu"), "y") for i in range(20, 40)])
    model = fit_languages(known)
    new = docs(spark, [(1, prose(99, 9, "th")), (2, prose(98, 9, "ñu")), (3, "12 !"), (4, None)])
    got = new.select("doc_id", language_of(model, F.col("text"), spark).alias("f")).orderBy("doc_id").collect()
    assert [r.f.lang for r in got] == ["x", "y", "und", "und"] and got[0].f.score > 0.9
    assert odd_rows.select(language_of(model, F.col("text"), spark)).count() == 7
    empty = fit_languages(known.limit(0))
    assert new.select(language_of(empty, F.col("text"), spark)["lang"]).distinct().collect() == [("und",)]


def test_many_languages(spark):
    """More languages than the matrix has room for at full width; each has a letter pair of its own."""
    pair = [a + b for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"][:600]
    model = fit_languages(docs(spark, [(i, f"{p}{p}{p} " * 30, f"l{p}") for i, p in enumerate(pair)]))
    assert len(model.languages) == 600 and model.merged == 1
    new = docs(spark, [(i, f"{p}{p}{p} {p}{p}{p}") for i, p in enumerate(pair)])
    got = new.select("doc_id", language_of(model, F.col("text"), spark)["lang"].alias("lang")).collect()
    assert sum(r.lang == f"l{pair[r.doc_id]}" for r in got) > 590


@pytest.mark.parametrize("gap", [0, 60, 100, 150, 4000])
def test_question_and_answer_far_apart(spark, gap):
    question, answer = prose(50, 25), prose(51, 25)
    items = spark.createDataFrame([(1, question, answer), (2, prose(52, 25), answer)], "item_id bigint, question string, answer string")
    found = contaminated_documents(docs(spark, [(7, f"{prose(53, 40)} {question} {prose(54, gap)} {answer}"), (8, answer)]), items)
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(7, 1)]


def test_marginals_match_single_texts():
    rng = np.random.default_rng(1)
    evidence, begins = rng.random(40) * 3, np.zeros(40, bool)
    begins[[0, 5, 6, 30, 39]] = True
    weights, steps = np.array([-1.0, 1.2]), rng.normal(size=(2, 2))
    got, places = marginals(evidence, begins, weights, steps)[0], [*np.flatnonzero(begins), 40]
    for a, b in zip(places, places[1:], strict=False):
        total = np.zeros((b - a, 2))
        for code in range(2 ** min(b - a, 10)) if b - a <= 10 else []:
            state = [(code >> t) & 1 for t in range(b - a)]
            log = sum(s * (weights[0] + weights[1] * e) for s, e in zip(state, evidence[a:b], strict=True))
            log += sum(steps[s, t] for s, t in zip(state, state[1:], strict=False))
            total[np.arange(b - a), state] += np.exp(log)
        if b - a <= 10:
            assert np.allclose(got[a:b], total[:, 1] / total.sum(axis=1))


def test_toxicity(spark, odd_rows):
    rows = [(i, prose(i, 30) + (" you blarg " if i % 3 == 0 else " ") + prose(-i, 5), int(i % 3 == 0)) for i in range(400)]
    known = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit_toxicity(known)
    new = docs(spark, [(1, "abcde Blarg! fgh"), (2, prose(5000, 4000)), (3, None)])
    got = new.select("text", toxicity_of(model, F.col("text"), spark).alias("f"), "doc_id").orderBy("doc_id").collect()
    assert [r.f.score >= 0.5 for r in got] == [True, False, False]
    assert [got[0].text[s.start : s.end] for s in got[0].f.spans] == ["Blarg"]
    assert odd_rows.select(toxicity_of(model, F.col("text"), spark)).count() == 7
    assert fit_toxicity(known.filter("toxic = 0")) is None


def test_simhash_groups_match_all_pairs(spark, odd_rows):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(30)] + [0]
    prints = {b ^ sum(1 << p for p in rng.sample(range(64), k)) for b in base for k in (0, 1, 2, 3, 3, 5) for _ in range(4)}
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fp bigint")

    def groups(links):
        root = {p: p for p in prints}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in links:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return {p: find(p) for p in prints}

    want = groups((a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3)
    for longest in (4096, 2):  # 2: crowded variants are indexed again
        found = [(r.a % 2**64, r.b % 2**64) for r in fingerprint_links(table, 3, longest).collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in found)
        assert groups(found) == want
    got = {(r.doc_id, r.fingerprint): r.component_id for r in near_duplicates(odd_rows).collect()}
    assert got[1, "0" * 16] == got[2, "0" * 16] == got[3, "0" * 16] == 1
    assert got[4, f"{xxhash.xxh64_intdigest(b'a b c', 42):016x}"] == 4
    kept = without_near_duplicates(odd_rows)
    assert kept.columns == odd_rows.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5]


def test_one_document_of_each_group_stays(spark):
    one, two, three = prose(21, 50), prose(22, 50), prose(23, 50)
    rows = docs(spark, [(None, one), (None, one), (7, two), (7, three), (None, three), (8, two)])
    kept = without_near_duplicates(rows).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, one), (7, two), (7, three)])


def test_contamination(spark, odd_rows):
    item, other = prose(7, 40), prose(8, 90)
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id bigint, text string")
    changed = " ".join("new" if i == 20 else w for i, w in enumerate(item.split()))
    rows = docs(spark, [(1, prose(1, 70) + " " + item.upper() + " ! " + prose(2, 300)), (2, changed), (3, other + " " + item), (4, " ".join(item.split()[:20])), (5, prose(9, 500))])
    assert sorted((r.doc_id, r.item_id) for r in contaminated_documents(rows, items).collect()) == [(1, 1), (2, 1), (3, 1), (3, 2)]
    assert [r.doc_id for r in without_contamination(rows, items).orderBy("doc_id").collect()] == [4, 5]
    assert without_contamination(odd_rows, items).count() == 7
    assert without_contamination(odd_rows, items.limit(0)).count() == 7


def test_contamination_by_short_items(spark):
    question, answer = prose(11, 12), "ninety two"
    pairs = spark.createDataFrame([(1, question, answer), (2, "who won", "nobody did"), (3, prose(12, 9), prose(13, 9))], "item_id bigint, question string, answer string")
    rows = docs(spark, [
        (1, f"{prose(1, 200)} {question}? Answer: {answer}. {prose(2, 200)}"),
        (2, f"{prose(3, 200)} {question}? Answer: two, not ninety. {prose(4, 200)}"),
        (3, f"{prose(5, 200)} Who won? Answer: nobody did. {prose(6, 200)}"),
        (4, f"{prose(7, 200)} {prose(12, 9)} Answer {prose(13, 9)} {prose(8, 200)}"),
    ])
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in contaminated_documents(rows, pairs).collect()) == [(1, 1, 1.0), (3, 2, 1.0), (4, 3, 1.0)]
    texts = spark.createDataFrame([(1, prose(14, 7)), (2, prose(15, 3))], "item_id bigint, text string")
    rows = docs(spark, [(i, f"{prose(1, 200)} {x} {prose(2, 200)}") for i, x in enumerate([prose(14, 7), prose(15, 3), " ".join(prose(15, 3).split()[::-1])])])
    assert sorted((r.doc_id, r.item_id) for r in contaminated_documents(rows, texts).collect()) == [(0, 1), (1, 2)]


def test_mix_uses_every_document_and_meets_the_limit(spark, odd_rows):
    rows = docs(spark, [(i, prose(i, 20), "x", "big" if i < 400 else "small" if i < 440 else None) for i in range(450)])
    mix = plan_mix(rows, max_passes=3.0)
    drawn = draw_mix(rows, mix).select("row.doc_id", "mix.*").collect()
    n = {s: sum(r.source == s for r in drawn) for s in ("big", "small", "")}
    assert len({r.doc_id for r in drawn}) == 450 and n["big"] == 400
    assert 28 <= n[""] <= 30 and 40 < n["small"] < 120 and all(0 <= r.turn <= 1 for r in drawn)
    half = plan_mix(rows, budget=4500.0, entropy=0.5)
    spent = draw_mix(rows, half).agg(F.sum("mix.words")).first()[0]
    assert abs(spent - 4500) <= 60
    assert draw_mix(odd_rows, plan_mix(odd_rows)).count() == 7
    assert draw_mix(odd_rows.limit(0), plan_mix(odd_rows.limit(0))).count() == 0


def test_ngram_scores(spark, odd_rows):
    model = fit_ngrams(docs(spark, [(i, "the cat sat\tDown") for i in range(5)] + [(9, None)]))
    assert (model.tokens, model.words) == (26, 5)
    new = docs(spark, [(1, "the cat sat down"), (2, "down THE dog"), (3, None)])
    a, b, c = (r.f for r in new.select("doc_id", score_of(model, F.col("text"), spark).alias("f")).orderBy("doc_id").collect())
    assert (a.n_tokens, a.n_known, b.n_tokens, b.n_known, c.n_tokens) == (5, 5, 4, 3, 1)
    assert np.isclose(b.base_score, np.log10([6 / 32, 6 / 32, 1 / 32, 7 / 32]).sum())
    assert a.score > a.base_score
    assert odd_rows.select(score_of(model, F.col("text"), spark)).count() == 7
    nothing = fit_ngrams(odd_rows.limit(0))
    assert new.select(score_of(nothing, F.col("text"), spark)).count() == 3


def test_ngrams_know_pairs_seen_once(spark):
    model = fit_ngrams(docs(spark, [(1, "one two three four")]))
    new = docs(spark, [(1, "one two three four"), (2, "four three two one")])
    a, b = (r.f for r in new.select("doc_id", score_of(model, F.col("text"), spark).alias("f")).orderBy("doc_id").collect())
    assert np.isclose(a.base_score, b.base_score)
    # each word follows the one before it in the only text: 0.25 + 0.75 * 2 / 11
    assert np.isclose(a.score, 5 * np.log10(0.25 + 0.75 * 2 / 11), atol=0.1)
    assert np.isclose(b.score, 5 * np.log10(0.75 * 2 / 11), atol=0.1)
