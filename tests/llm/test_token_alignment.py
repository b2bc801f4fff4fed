"""Token alignment against a version that compares every pair of tokens of a text."""

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillroll.llm.byte_bpe import read_ranks
from tillroll.llm.token_alignment import align_tokens, default_tokenizers

TEXTS = [
    "The cat sat on the mat, and the cat ran.",
    "The cat sat on the mat, and the cat ran.",
    "Übergrößen  kosten\n\n  mehr\tals 12.345,67 €!",
    "语言模型 需要 很多 数据",
    "emoji 👩‍👩‍👧 and <|endoftext|> </s> <0x0A> are plain text",
    "trailing spaces   ",
    " leading space",
    "a piece mark ▁ can not be given back",
    "",
    None,
    "\n",
    "x" * 3000 + " thatthe " * 500,
]


def brute_force(texts):
    """Token ids with their byte ranges, all overlapping pairs, and groups between shared ends."""
    ranks, model = default_tokenizers()
    byte_bpe = Tokenizer.from_file(os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json"))
    byte_bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    token_bytes = {rank: token for token, rank in read_ranks(ranks).items()}

    def piece_bytes(i):
        piece = pieces.id_to_piece(i)
        return bytes.fromhex(piece[3:5]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def placed(ids, to_bytes):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(to_bytes(i))))
            at = out[-1][2]
        return out

    documents = []
    for text in texts:
        a = placed(byte_bpe.encode(f" {text}", add_special_tokens=False).ids, token_bytes.get) if text else []
        b = placed(pieces.encode(text), piece_bytes) if text else []
        if b"".join(piece_bytes(i) for i, _, _ in b) != f" {text}".encode():
            a = b = []
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, start = [], 0
        for end in ends:
            sides = (",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
            groups.append("|".join(sides))
            start = end
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        documents.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in documents for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = []
    for n_a, n_b, groups, links in documents:
        best = sum(counts[link] == highest[link[1]] for link in links)
        rows.append((n_a, n_b, len(groups), len(links), ";".join(groups), best, sum(counts[link] for link in links)))
    return rows, counts


@pytest.mark.parametrize("parts", [1, 4])
def test_every_overlap_counts(spark, documents, parts):
    docs = documents(list(enumerate(TEXTS))).repartition(parts)
    found, pairs = align_tokens(docs, *default_tokenizers())
    expected, counts = brute_force(TEXTS)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == dict(enumerate(expected))
    assert {(r.a, r.b): r["count"] for r in pairs.collect()} == counts


def test_odd_rows(odd_documents):
    found, _ = align_tokens(odd_documents, *default_tokenizers())
    rows = found.collect()
    assert len(rows) == odd_documents.count()
    assert {r.doc_id: r.n_a for r in rows}[1] == 0
    assert [r.n_b > 0 for r in rows if r.doc_id is None] == [True]


def test_empty_table(documents):
    found, pairs = align_tokens(documents([]), *default_tokenizers())
    assert found.count() == 0 and pairs.count() == 0
