"""Token alignment against a plain version, on texts made up for the test."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridlake.llm import alignment

TEXTS = [None, "", " ", "\n", "a  b ", "Über den Fluß, naïve café.", "日本語 テキスト" * 40, "x" * 900, "▁ rewritten",
         "<s> and <|endoftext|> are <0x41> text here\x00" * 12, "the same row", "the same row", "a " * 700 + "end"]


def plain_alignment(texts):
    """Every column for every text, by walking over both token lists."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(
        b for b in range(256) if b not in shown)}
    read, counts = [], Counter()
    for text in texts:
        whole = first.encode(f" {text or ''}", add_special_tokens=False)
        pieces = second.encode(text or "")
        a = [(i, bytes(byte[c] for c in token)) for i, token in zip(whole.ids, whole.tokens, strict=True)]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in zip(pieces, map(second.id_to_piece, pieces), strict=True)]
        groups, at_a, at_b, open_a, open_b = [], 0, 0, [], []
        if text and b"".join(x for _, x in b) == f" {text}".encode():
            n_a, n_b = len(a), len(b)
            while a or b:
                side, tokens = (open_a, a) if at_a <= at_b else (open_b, b)
                token, spelt = tokens.pop(0)
                side.append(token)
                at_a, at_b = (at_a + len(spelt), at_b) if side is open_a else (at_a, at_b + len(spelt))
                if at_a == at_b:
                    groups.append((open_a, open_b))
                    open_a, open_b = [], []
        else:
            n_a = n_b = 0
        links = [(x, y) for left, right in groups for x in left for y in right]
        counts.update(set(links))
        read.append((n_a, n_b, groups, links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[0]] for x in links),
             sum(counts[x] for x in links),
             hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode())
             .hexdigest() if groups else "") for n_a, n_b, groups, links in read]


@pytest.mark.parametrize("size", [alignment.RANGE, 100])
def test_whole_and_ranged_texts_match_a_plain_alignment(spark, monkeypatch, size):
    monkeypatch.setattr(alignment, "RANGE", size)
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(TEXTS)],
                                 "doc_id long, text string, links string")
    found = {row[0]: tuple(row[1:]) for row in alignment.align(docs).collect()}
    assert [found[i] for i in range(len(TEXTS))] == plain_alignment(TEXTS)


def test_ranges_cover_every_byte_once():
    for text in ("word " * 40_000, "x" * 200_000, "é " * 70_000 + "y" * 150_000):
        ranges = alignment.range_texts(text)
        assert sum(r["high"] - r["low"] for r in ranges) == len(text.encode()) + 1
        assert all(r["text"].startswith(" ") for r in ranges)


def test_no_documents_and_no_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(none).count() == 0
    unnamed = spark.createDataFrame([(None, "a b"), (None, "a b")], none.schema)
    assert [tuple(row)[:4] for row in alignment.align(unnamed).collect()] == [(None, 2, 2, 2)] * 2
