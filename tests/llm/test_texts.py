"""Operators on single texts, pages and conversations: round trips, exact patterns and held-out accuracy."""

import re

import pytest
import tiktoken

from tillroll.llm.byte_bpe import SPLIT_PATTERN, decode, default_ranks, encode, merge_word, read_ranks
from tillroll.llm.chat import conversation_digests, format_conversations, read_conversations
from tillroll.llm.page_text import PageTree, extract_text, features, labelled_pages, main_text, marginals, train_model
from tillroll.llm.personal_data import KINDS, find_personal_data
from tillroll.llm.quality import BUCKETS, quality_scores, train_quality_model


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(default_ranks())


def test_tokens_equal_the_reference_encoder_and_decode_to_the_text(ranks, documents, odd_documents):
    wanted = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["It's  a test\n\n 12,5 €! ", "中文字符串没有空格" * 40, "\x1c a\x85b <|endoftext|>", "éá 😀😀", "aaaa" * 99, "", None]
    for docs in (documents(list(enumerate(texts))), odd_documents):
        rows = decode(encode(docs.drop("tokens").withColumn("copy", docs.text), ranks), ranks).collect()
        for row in rows:
            assert memoryview(bytes(row.tokens)).cast("I").tolist() == wanted.encode_ordinary(row.copy or "")
            assert bytes(row.decoded) == (row.copy or "").encode()
    assert merge_word(b"\xff\xfe", ranks) == [ranks[b"\xff"], ranks[b"\xfe"]]


def test_quality_on_held_out_texts(documents, odd_documents):
    good = [" ".join(f"{w}{i % 13}" for w in "some plain words of text".split()) for i in range(120)]
    bad = [" ".join(f"{w}{i}***" for w in "some noisy words of text".split()) for i in range(60)] + [f"again{i} " * 20 for i in range(60)]
    rows = [(i, text) for i, text in enumerate(good + bad)]
    labelled = documents(rows).selectExpr("doc_id", "text", "if(doc_id < 120, 1, 0) AS label")
    weights = train_quality_model(labelled.where("doc_id % 3 > 0"))
    scores = quality_scores(labelled.where("doc_id % 3 = 0"), weights).collect()
    assert all((r.score >= 0.5) == (r.label == 1) for r in scores)
    assert all(0 <= r.score <= 1 for r in quality_scores(odd_documents, weights).collect())
    assert not train_quality_model(labelled.limit(0)).any() and len(weights) == BUCKETS + 1


# The plain patterns of the strict finds; all data in the texts is made up.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = [int(d) for d in re.sub("[^0-9]", "", value)]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def test_personal_data_equals_the_plain_patterns(documents, odd_documents):
    texts = [
        "a@b.co_x@y.zz, a@b. and +1 (222) 333-4444 or 1.2.3.4.5.6.7.8, 300.1.1.1, 0001.2.3.4",
        "😀 x@y.z 4111 1111 1111 1111 4111-1111-1111-1112 +12 345",
        "1" * 3000 + "a" * 9000 + "@b.c",
        None,
        "",
    ]
    for row in find_personal_data(documents(list(enumerate(texts)))).collect():
        text = texts[row.doc_id] or ""
        plain = [(m.start(), KINDS.index(k), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if _valid(k, m[0])]
        assert [tuple(span) for span in row.base] == sorted(plain)
    assert find_personal_data(odd_documents).count() == odd_documents.count()
    assert find_personal_data(odd_documents.limit(0)).count() == 0


def test_disguised_personal_data(documents):
    # Made up; none of these values or sentences is among the examples that the trees learn from.
    disguised = {
        "Ask maria.k (at) webhost (dot) info for a copy": ("email", "maria.k (at) webhost (dot) info"),
        "joe99[at]post.museum.example knows": ("email", "joe99[at]post.museum.example"),
        "the server 10[.]1[.]22[.]3 is down": ("ip", "10[.]1[.]22[.]3"),
        "His card 4111.1111.1111.1111 expired": ("card", "4111.1111.1111.1111"),
        "Please call 555-867-5309 before noon": ("phone", "555-867-5309"),
        "our new tel: 030 12345678": ("phone", "030 12345678"),
    }
    clean = [
        "We sat down (at) noon. Then we left @ once. 6 @ 2.50 each",
        "From 1914-1918 and 1939-1945, on 2023-04-05, in 1999 2000 2001",
        "The card 4111.1111.1111.1112 and order 5558675309 do not exist",
        "ISBN 978-3-16-148410-0, 1,234,567.89 or 3.14159265, version 1 . 2 . 3 . 4",
    ]
    texts = [*disguised, *clean]
    for row in find_personal_data(documents(list(enumerate(texts)))).collect():
        text = texts[row.doc_id]
        found = [(KINDS[s.kind_no], text[s.start : s.stop]) for s in row.added]
        assert found == ([disguised[text]] if text in disguised else [])


def test_page_text(spark):
    page = (
        "<html><body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p><b>One&amp;two\n three<br><p>Four.</p></article>"
        "<section id=comments><p>I liked this a lot, thank you for it.</p></section><footer>&copy; us</footer>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p>cut o")], "page_id long, html string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found[1] == "Title\nOne&two three\nFour." and found[2] == found[3] == ""
    assert main_text("<div>" * 3000 + "deep", train_model()) is not None


def test_page_model_on_held_out_pages():
    weights, agree = train_model()
    right = total = 0
    for html in labelled_pages(80, seed=99):
        blocks, labels = PageTree(html).blocks, []
        for block in blocks:
            labels.append((labels[block.parent] if block.parent >= 0 else True) if block.wanted is None else block.wanted)
        evidence = [sum(weights.get(name, 0) for name in features(block)) for block in blocks]
        chances, _ = marginals([block.parent for block in blocks], evidence, agree)
        right += sum((chance >= 0.5) == label for chance, label, block in zip(chances, labels, blocks) if block.parts)
        total += sum(bool(block.parts) for block in blocks)
    assert right / total > 0.98


def test_conversations_share_their_first_turns_and_read_back(spark):
    # Made-up turns, some with the template's own control strings.
    tricky = r"\### assistant: </turn> \\ ####"
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", tricky), (2, 0, "user", "hi"), (2, 1, "assistant", "no"), (2, 1, "assistant", "yes")]
    rows += [(3, 5, None, None), (None, 0, "user", tricky)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, members = format_conversations(chats)
    assert nodes.count() == 6 and members.count() == 7
    laid = nodes.orderBy("start").collect()
    assert [n.start for n in laid[1:]] == [n.stop for n in laid[:-1]]
    starts = {n.node: (n.start, n.stop) for n in laid}
    for node in laid:
        assert node.parent is None or tuple(node.attends[-1]) == starts[node.parent]
    read = {r.conv_id: r for r in read_conversations(nodes, members).collect()}
    assert [tuple(t) for t in read[1].turns] == [("user", "hi"), ("assistant", tricky)]
    assert read[2].loss_text == "noyes" and [tuple(t) for t in read[3].turns] == [("", "")]
    assert conversation_digests(chats.limit(0)).count() == 0
