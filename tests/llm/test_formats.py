"""Conversations, token shards and embeddings: exact round trips and brute force."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchpay.llm.chat import format_conversations, parse_conversations, unescape
from touchpay.llm.eliasfano import encode, find
from touchpay.llm.tokens import Encoder, WordStore, read_token_ids, read_token_shards, write_token_shards
from touchpay.llm.vectors import near_vectors


def test_conversations_round_trip(spark):
    # made-up turns with control strings, backslashes, NULLs, ties and a repeated row
    turns = [
        (1, 0, "user", "a <|end|> \\<|start|>b [INST] <"), (1, 1, "assistant", "|x</s>"), (1, 2, "assistant", ""), (1, 2, "assistant", "\\"),
        (1, 3, None, "<<SYS>>"), (2, 0, "user", None), (2, 0, "user", None), (2, None, "assistant", "é\n$1"),
    ]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    learned = F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"]))
    got = {r.conv_id: r for r in parse_conversations(format_conversations(table)).withColumn("learned", learned).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r or "", x) for _, _, r, x in turns[:5]]
    assert [tuple(t) for t in got[2].turns] == [("assistant", "é\n$1"), ("user", ""), ("user", "")]
    assert got[1].learned == ["|x</s>", "", "\\"] and got[1].formatted == "".join(p.text for p in got[1].pieces)
    assert got[1].formatted.count("<|start|>") == 3 and "[INST]" not in got[1].formatted


def test_token_shards_match_the_library(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "Hello, world! " * 200, "a\tb  c\n\n d", "<|endoftext|> x\x00y", "naïve — 東京 \xa0x", "I'm\nfine.", "!" * 50]
    rows = [(i if i != 6 else None, t) for i, t in enumerate(texts)] + [(3, texts[3])]
    write_token_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), path, str(tmp_path / "ids"))
    whole, start = Tokenizer.from_file(path), 0
    got = read_token_shards(spark, str(tmp_path / "ids")).orderBy("start").collect()
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    assert [r.doc_id for r in got] == [r[0] for r in order]
    for r, (_, text) in zip(got, order, strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    texts = {i: text for i, text in rows if i is not None}
    some = [i for i in texts if [x for x, _ in rows].count(i) == 1][::3]
    chosen = read_token_ids(spark, str(tmp_path / "ids"), [*some, -5]).collect()
    assert sorted(r.doc_id for r in chosen) == sorted(some) and some
    for r in chosen:
        assert np.frombuffer(r.ids, "<u4").tolist() == [*whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
    assert read_token_ids(spark, str(tmp_path / "ids"), []).count() == 0
    write_token_shards(spark.createDataFrame([], "doc_id bigint, text string"), path, str(tmp_path / "none"))
    assert read_token_shards(spark, str(tmp_path / "none")).count() == 0


def test_ids_stay_in_the_task_that_sums_them(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id bigint, text string")
    write_token_shards(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "ids"))
    plan = read_token_shards(spark, str(tmp_path / "ids"))._jdf.queryExecution().optimizedPlan().toString()
    assert "ids_crc32#" in plan and " ids#" not in plan


def test_elias_fano_finds_members():
    rng = np.random.default_rng(0)
    for universe, n in ((1 << 63, 3000), (1000, 700), (5, 5), (1 << 40, 1), (1 << 20, 0)):
        values = np.unique(rng.integers(0, universe, n, dtype=np.uint64))
        asked = np.concatenate([values, rng.integers(0, universe, 2000, dtype=np.uint64)])
        places = {int(v): i for i, v in enumerate(values)}
        assert find(encode(values, universe), asked).tolist() == [places.get(int(v), -1) for v in asked]


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    x = np.concatenate([c + rng.standard_normal((6, 16)) * s for c, s in zip(centres, np.linspace(0, 0.25, 40), strict=True)])
    label = np.arange(240) // 6 % 3
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None], 1), (904, [], 1), (905, x[0].tolist(), None)]
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, label, strict=True))]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    found = sum(got[i].n_links for i in range(240))
    assert all(got[i].n_links <= near[i].sum() for i in range(240)) and found >= 0.99 * near.sum() > 0
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 906))
    assert near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")).count() == 0


def test_the_tokenizer_gets_few_texts_at_a_time():
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole, calls = encoder.tokenizer, []

    class Noting:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return whole.encode_batch_fast(texts, **options)

    encoder.tokenizer = Noting()
    texts = [f"two  spaces {i}" for i in range(100)] + [f"some word{i}, then" for i in range(100)]
    assert [x.tolist() for x in encoder.encode(texts)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert max(calls) <= 16


def test_words_are_encoded_as_in_the_whole_text():
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole, draw = encoder.tokenizer, np.random.default_rng(3)
    # made-up scraps: contractions, signs, control characters and letters of several scripts
    scraps = ["a", "the", "é", "ɏ", "×", "ª", "'s", "'ll", ".", "!?", ",", " ", " ", " ", "\n", "\x00", "\x7f", "12", "東京", "\xad", "_", "x" * 300]
    texts = ["'s first", "x"] + ["".join(draw.choice(scraps, draw.integers(0, 14))) for _ in range(3000)]
    for part in (texts[:1500], texts[1500:], texts[:50]):
        assert [x.tolist() for x in encoder.encode(part)] == [whole.encode(t, add_special_tokens=False).ids for t in part]


def test_many_words_are_told_apart():
    store = WordStore()
    for low in range(0, 200_000, 40_000):
        data = np.frombuffer(b"".join(b"%06d" % i for i in range(low, low + 40_000)), np.uint8)
        hashes = store.hash(data, np.arange(0, data.size, 6))
        assert (store.find(hashes) == -1).all()
        store.add(hashes, np.arange(low, low + 40_000, dtype=np.uint32), np.arange(1, 40_001))
        assert (store.ids[store.starts[store.find(hashes)]] == np.arange(low, low + 40_000)).all()
    assert store.size == 200_000 and store.slots.size >= 2 * store.size
