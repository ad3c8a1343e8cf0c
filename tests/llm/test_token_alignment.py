"""Token alignment against whole texts tokenized and compared link by link, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import sys
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from latscope.llm import token_alignment
from latscope.llm.byte_pairs import codec
from latscope.llm.tokens import vocabulary_path

A, B = vocabulary_path(), vocabulary_path("piece_bpe_32k.model")
ODD_TEXTS = [None, "", " ", "\n", "  two  spaces \n next ", "a▁b", "a　b", "</s> <|endoftext|> <unk>", "x\r\n\r\ny\tz",
             "中文 \U0001F600\U0001F600 naïve \x00", "'s's we'll", "ends with spaces   ", "word " * 3000, "x" * 3000]


def spelled(pieces: SentencePieceProcessor, i: int) -> bytes:
    piece = pieces.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()


@pytest.fixture(scope="module")
def whole_texts():
    """Tokenizes a whole text with both libraries: ids with the bytes each covers."""
    a = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=B)
    lengths = codec(A).lengths

    def tokens(text: str):
        if not text:
            return [], []
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        if b"".join(spelled(b, i) for i in b_ids) != (" " + text).encode():
            return [], []
        out = []
        for ids, sizes in ((a_ids, lengths[a_ids].tolist()), (b_ids, [len(spelled(b, i)) for i in b_ids])):
            at, spans = 0, []
            for i, n in zip(ids, sizes):
                spans.append((i, at, at + n))
                at += n
            out.append(spans)
        return out

    return tokens


def plain_report(texts, tokens) -> list[tuple]:
    """The report by comparing the byte range of each token with those of all others."""
    rows, linked = [], Counter()
    for text in texts:
        a, b = tokens(text)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [";".join([]) or ",".join(str(i) for i, _, e in a if low < e <= high) + "|"
                  + ",".join(str(i) for i, _, e in b if low < e <= high) for low, high in zip([0, *cuts], cuts)]
        pairs = Counter()
        for i, start, end in a:
            pairs.update((i, j) for j, s, e in b if s < end and start < e)
        linked.update(pairs.keys())
        rows.append((len(a), len(b), groups, pairs))
    highest = defaultdict(int)
    for (i, _), n in linked.items():
        highest[i] = max(highest[i], n)
    return [(n_a, n_b, len(groups), pairs.total(), sum(n for p, n in pairs.items() if linked[p] == highest[p[0]]),
             sum(n * linked[p] for p, n in pairs.items()),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, pairs in rows]


def test_report_equals_a_plain_comparison(spark, whole_texts, monkeypatch):
    draw = random.Random(4)
    letters = "  \n\tabcdeilnorstu'.,19é中"
    texts = ODD_TEXTS[:-2] + ["word " * 40, "x" * 90] + ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(400)]
    texts += texts[:50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).withColumnRenamed(
        "doc_id", "block")
    got = {r[0]: tuple(r)[1:] for r in token_alignment.alignment_report(docs, A, B, doc_id="block").collect()}
    assert [got[i] for i in range(len(texts))] == plain_report(texts, whole_texts)
    assert token_alignment.alignment_report(docs.limit(0), A, B, doc_id="block").count() == 0


def test_groups_of_long_and_odd_texts(spark, whole_texts):
    docs = spark.createDataFrame([(t,) for t in ODD_TEXTS], "a string")
    for text, groups in docs.select("a", token_alignment.aligned("a", A, B)).collect():
        a, b = whole_texts(text)
        assert [i for g in groups for i in g["a"]] == [i for i, *_ in a], text
        assert [i for g in groups for i in g["b"]] == [i for i, *_ in b], text


def test_forgotten_words_are_aligned_again(monkeypatch):
    texts = ["one two three one", "three four", "one two three one"]
    kept = token_alignment.Aligner(A, B)
    expected = [[kept[w] for w in kept.words(t)] for t in texts]
    monkeypatch.setattr(token_alignment, "_KEPT_WORDS", 3)
    forgetful = token_alignment.Aligner(A, B)
    assert [[forgetful[w] for w in forgetful.words(t)] for t in texts] == expected


def test_aligning_a_word_takes_no_call_for_each_token():
    use, calls = token_alignment.Aligner(A, B), Counter()
    word = " " + "x1" * 500
    ids = use.b.encode(word[1:])
    sys.setprofile(lambda frame, event, _: calls.update([event]))
    try:
        found = use.align(word, ids)
    finally:
        sys.setprofile(None)
    assert found.sizes[2] > 100 and calls["call"] < 20
