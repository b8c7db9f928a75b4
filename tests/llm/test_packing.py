"""Packing: every token lies in one place, and windows keep the mixture."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from mixline.llm import packing
from mixline.llm.packing import REST, Mixture, Turns, pack

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_windows_keep_proportions_and_positions_cover_every_token():
    totals = {"a": 70_001, "b": 20_500, "c": 9_876}
    mix = Mixture(totals, totals, 512)
    seen, by_window = set(), defaultdict(Counter)
    for queue, total in totals.items():
        for at in range(0, total, 777):
            size = min(777, total - at)
            pieces = list(mix.pieces(queue, at, size))
            assert [p[2] for p in pieces] == np.cumsum([0, *(p[3] for p in pieces)])[:-1].tolist()
            assert sum(p[3] for p in pieces) == size
            for w, offset, _, n in pieces:
                by_window[w][queue] += n
                for k in range(n):
                    assert (w, offset + k) not in seen
                    seen.add((w, offset + k))
    assert len(seen) == sum(totals.values())
    whole = sum(totals.values())
    for w in range(whole // 512):
        assert sum(by_window[w].values()) == 512
        assert all(abs(by_window[w][q] - 512 * totals[q] / whole) < 2 for q in totals)
    assert all(sum(c.values()).bit_count() == 1 for w, c in by_window.items() if w >= whole // 512)


def test_a_dry_queue_leaves_its_share_to_the_others():
    mix = Mixture({"a": 3_000, "b": 30_000}, {"a": 0.5, "b": 0.5}, 1000)
    assert [mix.taken(0, w) for w in (0, 1, 6, 7, 20)] == [0, 500, 3000, 3000, 3000]
    assert mix.taken(1, 7) == 4000


def test_sources_without_weight_come_last():
    mix = Mixture({"a": 3_000, "b": 1_000, "c": 2_000}, {"a": 1.0, "b": 0, "c": 0}, 1000)
    assert [[mix.taken(k, w) for k in range(3)] for w in (3, 6)] == [[3000, 0, 0], [3000, 1000, 2000]]
    assert [p[:2] for p in mix.pieces("b", 0, 10)] == [(3, 0)]


def test_forgotten_words_are_learnt_again(monkeypatch):
    monkeypatch.setattr(packing, "_WORD_CACHE", 6)
    encoder, plain = packing.WordTokenizer(PATH), packing.WordTokenizer(PATH)
    texts = [f"word{i % 7} again, {chr(97 + i % 9)}b. x{i % 4}" for i in range(60)]
    assert [encoder.encode([t])[0] for t in texts] == plain.encode(texts)
    assert len(encoder.words) < len(plain.words)


@pytest.mark.parametrize("weights", [None, {"web": 0.6, "book": 0.4}])
def test_pack_keeps_the_ids_of_the_plain_tokenizer(spark, weights):
    from tokenizers import Tokenizer

    texts = [None, "", "  two\twords here ", "It's 2 o'clock,\nisn't it? " * 300, "éte über", "x" * 5000]
    rows = [(i, t, ["web", "book", None][i % 3], 7) for i, t in enumerate(texts * 5)] + [(0, "again", "web", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start int").repartition(3)
    out = pack(docs, PATH, weights=weights).toPandas()
    plain = Tokenizer.from_file(PATH)
    want = Counter((i, tuple(plain.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t, *_ in rows)
    pieces = defaultdict(list)
    for r in out.itertuples():
        pieces[r.doc_id, r.doc_tokens].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for (doc, size), found in pieces.items():
        ids = tuple(x for _, p in sorted(found) for x in p)
        assert want.pop((doc, ids)) == 1 and len(ids) == size
    assert not want
    ends = defaultdict(list)
    for r in out.itertuples():
        ends[r.sequence_id].append((r.offset, r.offset + len(r.ids) // 4))
    for spans in ends.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert spans[-1][1] == 2048 or spans[-1][1].bit_count() == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert pack(docs, PATH).count() == 0


def test_small_sources_share_a_queue():
    mix = Mixture({REST: 5, "a": 5000}, {REST: 5, "a": 5000}, 100)
    assert sum(p[3] for p in mix.pieces(REST, 0, 5)) == 5


def test_small_queues_take_turns_by_their_size():
    totals = {f"s{i:02}": 4000 + 50 * i for i in range(40)} | {"tiny": 3, "little": 300, "big": 40_000}
    turns, whole = Turns(totals, 64), sum(totals.values())
    merged = [""] * whole
    for queue, total in totals.items():
        for at in range(0, total, 777):
            found = turns.places(queue, at, min(777, total - at))
            assert sum(n for *_, n in found) == min(777, total - at)
            for place, _, n in found:
                assert not any(merged[place : place + n])
                merged[place : place + n] = [queue] * n
    assert all(merged)
    for at in range(0, whole - 20_000, 5000):
        part = Counter(merged[at : at + 20_000])
        assert all(abs(part[q] - 20_000 * n / whole) < 260 for q, n in totals.items())


def test_many_like_sources_mix_in_every_window(spark):
    rows = [(i, "word " * 299, f"s{i // 10:02}") for i in range(400)]  # sorted by source
    out = pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), PATH).toPandas()
    sources = out.groupby("sequence_id")["source"].nunique()
    assert sources[: 400 * 300 // 2048].min() >= 15
    assert out["ids"].str.len().sum() == 4 * 400 * 300
