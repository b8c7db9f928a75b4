"""Alignment of two tokenizers against whole texts encoded at once and pairs compared one by one."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from mixline.llm import alignment
from mixline.llm.alignment import align_texts, common_groups, weigh_links

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


def overlaps(ends_a, ends_b):
    spans = lambda ends: list(zip([0, *ends], ends))
    return [(i, j) for i, a in enumerate(spans(ends_a)) for j, b in enumerate(spans(ends_b)) if a[0] < b[1] and b[0] < a[1]]


def test_groups_end_wherever_both_sides_end():
    rnd = random.Random(3)
    for _ in range(300):
        n = rnd.randint(1, 60)
        share = rnd.random()
        ends_a, ends_b = ([p for p in range(1, n) if rnd.random() < share] + [n] for _ in range(2))
        ends_b = sorted({*ends_b, *(p for p in ends_a if rnd.random() < 0.8)})
        groups = list(common_groups(ends_a, ends_b))
        assert [ends_a[g[1] - 1] for g in groups] == sorted({*ends_a} & {*ends_b}) == [ends_b[g[3] - 1] for g in groups]
        assert [g[0] for g in groups] == [0, *(g[1] for g in groups[:-1])]
        assert [g[2] for g in groups] == [0, *(g[3] for g in groups[:-1])]


def expected(rows):
    """Everything from whole texts, through the JSON tokenizer and the decoded letters of its tokens."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    all_links, texts = Counter(), []
    for doc, text in rows:
        a = plain.encode(" " + text, add_special_tokens=False) if text else None
        b = pieces.encode(text) if text else []
        parts_a = [bytes(letters[c] for c in t) for t in a.tokens] if a else []
        parts_b = [
            bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            texts.append((doc, [], [], [], [0], ""))
            continue
        ends_a, ends_b = list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b)))
        links = [(a.ids[i], b[j]) for i, j in overlaps(ends_a, ends_b)]
        all_links.update(links)
        cuts = [0, *sorted({*ends_a} & {*ends_b})]
        inside = lambda ids, ends, lo, hi: ",".join(str(i) for i, e in zip(ids, ends) if lo < e <= hi)
        groups = ";".join(f"{inside(a.ids, ends_a, *c)}|{inside(b, ends_b, *c)}" for c in zip(cuts, cuts[1:]))
        texts.append((doc, a.ids, b, links, cuts, groups))
    best = defaultdict(int)
    for (_, b), n in all_links.items():
        best[b] = max(best[b], n)
    return sorted(
        (doc, len(a), len(b), len(cuts) - 1, groups, len(links), sum(all_links[x] == best[x[1]] for x in links), sum(all_links[x] for x in links))
        for doc, a, b, links, cuts, groups in texts
    )


ODD = [
    None, "", " ", "  ", "x ", " x", "a  b   c", "a \n b\n\n  c", "tab\tand\r\nline ", "It's 3.14, isn't it?", "<s> <|endoftext|> </s>",
    "a ▁ b", "naïve cafés über 漢字 かな", "　wide  \x1c \x85 odd", "🙂🙂 ok", "<0x41>", "x" * 3000, "word " * 400, "\x00",
]


@pytest.mark.parametrize("memory, block", [(200_000, 8_000_000), (3, 200)])
def test_counts_match_whole_texts(spark, sf0001, monkeypatch, memory, block):
    monkeypatch.setattr(alignment, "_WORDS", memory)
    monkeypatch.setattr(alignment, "_BLOCK_BYTES", block)
    alignment._aligners.clear()
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").where("length(text) < 3000").orderBy("doc_id").limit(20).collect()]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "word again"), (None, "word again")]
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, n_links int").repartition(3)
    found = weigh_links(align_texts(docs, *PATHS)).collect()
    by_id = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r))
    wanted = expected([(-1 if doc is None else doc, text) for doc, text in rows])
    assert by_id(map(tuple, found)) == by_id((None if r[0] == -1 else r[0], *r[1:]) for r in wanted)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert weigh_links(align_texts(docs, *PATHS)).count() == 0
