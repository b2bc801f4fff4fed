"""Operators on documents, against brute force on small made-up tables and odd rows."""

import hashlib
import itertools
import random

import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm import near_dedup, paragraphs
from tillroll.llm.components import connected_components
from tillroll.llm.decontamination import COMPARED_WORDS, MASKS, _possible_windows, drop_leaks, find_leaks
from tillroll.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tillroll.llm.near_dedup import drop_near_duplicates, near_duplicates
from tillroll.llm.paragraphs import remove_repeated_paragraphs, repeated_paragraphs
from tillroll.llm.passages import repeated_passages
from tillroll.llm.repeats import maximal_repeats, remove_repeats


def prose(seed, words):
    return " ".join(f"w{(seed * 7919 + i * 104729) % 1000003}" for i in range(words))


def test_exact_duplicates_keep_the_largest_id(documents, odd_documents):
    docs = documents([(1, "same"), (9, "same"), (4, "same"), (5, "Same"), (6, None), (7, "")])
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert found == {1: (9, 3, False), 9: (9, 3, True), 4: (9, 3, False), 5: (5, 1, True), 6: (7, 2, False), 7: (7, 2, True)}
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [5, 7, 9]
    assert exact_duplicates(odd_documents).count() == odd_documents.count()
    assert exact_duplicates(odd_documents.limit(0)).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100)}


def _components(texts):
    """Brute force: compare all pairs of shingle sets and follow the links."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    return component


def test_near_duplicates_equal_brute_force(documents, odd_documents):
    rng = random.Random(3)
    texts = {1000: None, 1001: "", 1002: "two words", 1003: "Two  words"}
    for i in range(150):  # one large family of edited copies, some of them too far from all others
        words = prose(i // 120, 90).split()
        for _ in range(rng.randint(0, 8)):
            words[rng.randrange(90)] = f"edit{rng.random()}"
        texts[i] = " ".join(words)
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(list(texts.items()))).collect()}
    assert found == _components(texts)
    assert len(set(found.values())) > 10
    assert near_duplicates(odd_documents).count() == odd_documents.count()
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_leaks_survive_changed_words_and_spare_clean_texts(spark, documents, odd_documents):
    item = prose(50, 30)
    words = item.split()
    words[4] = words[17] = "changed"
    benchmark = spark.createDataFrame([(7, item), (8, item), (9, "too short"), (10, None)], "item_id long, text string")
    rows = [(1, f"{prose(1, 40)} {item.upper()}, {prose(2, 9)}"), (2, f"{prose(3, 5)} {' '.join(words)}"), (3, prose(4, 200))]
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(rows), benchmark).collect()}
    assert found == {(1, 7), (2, 7)}
    assert find_leaks(odd_documents, benchmark).count() == 0
    assert find_leaks(documents(rows), benchmark.limit(0)).count() == 0


def test_masks_find_any_three_changed_words():
    for changed in itertools.combinations(range(COMPARED_WORDS), 3):
        reads = ({at + i for i, read in enumerate(mask) if read == "1"} for mask in MASKS for at in range(COMPARED_WORDS - len(mask) + 1))
        assert any(places.isdisjoint(changed) for places in reads), changed


def test_leaks_with_every_fifth_word_changed(spark, documents):
    item = prose(60, 40)
    changed = " ".join("changed" if i % 5 == 2 else word for i, word in enumerate(item.split()))
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [r.doc_id for r in find_leaks(documents([(1, changed), (2, prose(61, 40))]), benchmark).collect()] == [1]


def _without_repeats(texts, length=100):
    seen, left = set(), {}
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for k in range(len(raw) - length + 1):
            if raw[k : k + length] in seen:
                covered[k : k + length] = b"\1" * length
            seen.add(raw[k : k + length])
        left[i] = bytes(b for b, hidden in zip(raw, covered) if not hidden)
    return left


def test_removed_repeats_equal_brute_force(documents, odd_documents):
    rng = random.Random(4)
    passages = [prose(i, 30) for i in range(4)]
    texts = {1000: None, 1001: "", 1002: "ab" * 300, 1003: "é" * 99}
    for i in range(40):
        parts = [rng.choice(passages)[rng.randint(0, 40) :], prose(100 + i, 12), rng.choice(passages)[: rng.randint(90, 200)]]
        texts[i] = "\n".join(parts)
    found = {r.doc_id: bytes(r.kept_bytes) for r in remove_repeats(documents(list(texts.items()))).collect()}
    assert found == _without_repeats(texts)
    assert remove_repeats(odd_documents).count() == odd_documents.count()
    assert remove_repeats(odd_documents.limit(0)).count() == 0


def test_maximal_repeats_hold_all_occurrences():
    found = {(size, tuple(sorted(places))) for size, places in maximal_repeats([b"xabcdy", b"zabcdw", b"qabcr"], 3)}
    assert found == {(4, ((0, 1), (1, 1))), (3, ((0, 1), (1, 1), (2, 1)))}


def test_repeated_paragraphs(documents, odd_documents):
    shared = prose(1, 60)
    docs = documents([(1, f"intro\n{shared}"), (2, f"{shared} more\nshort line"), (3, f"short line\n{prose(2, 80)}")])
    assert [tuple(r) for r in repeated_paragraphs(docs).collect()] == [(2, 0, 1, 1)]
    kept = {r.doc_id: r.text for r in remove_repeated_paragraphs(docs).collect()}
    assert kept[2] == "short line" and kept[1].endswith(shared)
    assert {r.doc_id for r in repeated_paragraphs(odd_documents).collect()} == {5}
    assert repeated_paragraphs(odd_documents.limit(0)).count() == 0


def _repeated_words(texts, length=50):
    seen, found = set(), set()
    for i, text in sorted(texts.items()):
        words = (text or "").lower().split()
        for k in range(len(words) - length + 1):
            run = tuple(words[k : k + length])
            if run in seen:
                found |= {(i, n) for n in range(k, k + length)}
            seen.add(run)
    return found


def test_repeated_passages_equal_brute_force(documents, odd_documents):
    rng = random.Random(5)
    passages = [prose(i, 90).split() for i in range(4)]
    texts = {1000: None, 1001: "", 1002: "a b " * 80}
    for i in range(40):
        words = [*prose(100 + i, 30).split(), *rng.choice(passages)[rng.randint(0, 45) :], *prose(200 + i, 7).split()]
        words += rng.choice(passages)[: rng.randint(45, 90)]
        # Half of the texts are one long line, the others are wrapped.
        texts[i] = " ".join(words) if i % 2 else "\n".join(" ".join(words[k : k + 12]) for k in range(0, len(words), 12))
    rows = repeated_passages(documents(list(texts.items()))).collect()
    assert {(r.doc_id, n) for r in rows for n in range(r.start_word, r.stop_word)} == _repeated_words(texts)
    for r in rows:
        run, kept = texts[r.doc_id].split()[r.start_word : r.stop_word], texts[r.kept_doc_id].split()[r.kept_start_word :]
        assert run == kept[: len(run)] and (r.kept_doc_id, r.kept_start_word) < (r.doc_id, r.start_word)
        assert r.paragraph == (0 if r.doc_id % 2 or r.doc_id > 999 else r.start_word // 12)
    assert {r.doc_id for r in repeated_passages(odd_documents).collect()} == {5}
    assert repeated_passages(odd_documents.limit(0)).count() == 0


def test_removal_cuts_a_passage_out_of_a_longer_line(documents):
    shared = prose(1, 60)
    docs = documents([(1, f"{prose(2, 90)} {shared}"), (2, f"own {shared} {prose(3, 90)}\n{shared}\nend")])
    kept = {r.doc_id: r.text for r in remove_repeated_paragraphs(docs).collect()}
    assert kept == {1: f"{prose(2, 90)} {shared}", 2: f"own  {prose(3, 90)}\nend"}


def test_dropping_leaves_one_row_with_repeated_and_missing_ids(spark, documents):
    text, leaked = prose(1, 200), prose(9, 40)
    rows = [(1, text), (1, text), (None, text), (2, f"{text} more"), (None, f"{text} end"), (3, None), (3, None)]
    rows += [(None, "alone"), (None, "alone"), (None, leaked), (4, leaked), (None, f"{leaked} too")]
    docs = documents(rows)
    once = drop_exact_duplicates(docs)
    assert once.columns == docs.columns
    left = [(1, text), (2, f"{text} more"), (None, f"{text} end"), (3, None), (None, "alone"), (4, leaked), (None, f"{leaked} too")]
    assert sorted(map(str, left)) == sorted(str((r.doc_id, r.text)) for r in once.collect())
    left = [(1, text), (3, None), (None, "alone"), (4, leaked)]
    assert sorted(map(str, left)) == sorted(str((r.doc_id, r.text)) for r in drop_near_duplicates(once).collect())
    benchmark = spark.createDataFrame([(7, leaked)], "item_id long, text string")
    assert {r.text for r in drop_leaks(docs, benchmark).collect()} == {t for _, t in rows if leaked not in (t or "")}


def test_leak_search_works_out_only_windows_that_may_meet_an_item(spark):
    texts = spark.createDataFrame([(1, f"a b c {prose(9, 12)} d"), (2, prose(61, 400)), (3, ""), (4, prose(9, 12))], "doc_id long, words string")
    items = spark.createDataFrame([(prose(9, 12),)], "words string")
    assert {r.doc_id: r["at"] for r in _possible_windows(texts, items, MASKS).collect()} == {1: [3, 4, 5], 4: [0, 1, 2]}


def test_near_duplicate_hashes_take_few_texts_at_a_time():
    texts = pa.RecordBatch.from_pydict({"doc_id": list(range(1000)), "text": ["one two three four five six"] * 1000})
    sizes = [batch.num_rows for batch in near_dedup._sketch_batches(4, 2)(iter([texts]))]
    assert sum(sizes) == 1000 and max(sizes) <= near_dedup.SKETCHED_ROWS


def test_candidates_are_sent_to_their_texts(spark, monkeypatch):
    """The texts of all documents are not shuffled to pick out those of the candidates."""
    plans = []
    search = near_dedup.linked_groups

    def watched(members, sets_of, *rest):
        def shown(chosen):
            sets = sets_of(chosen)
            plans.append(sets._jdf.queryExecution().executedPlan().toString())
            return sets

        return search(members, shown, *rest)

    monkeypatch.setattr(near_dedup, "linked_groups", watched)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = " ".join(f"w{i}" for i in range(60))
        docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "something else")], "doc_id long, text string")
        groups = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert groups == {1: 1, 2: 1, 3: 3}
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_words_of_a_paragraph_are_counted_like_split_parts(spark):
    texts = ["", " ", "a", "a b", " a  b ", "a\tb\r", "\ta b", "a b c", "a b c", " \t ", "a b c d"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    parts = F.size(F.split(F.trim("text"), r"[\x20\x09-\x0D]+"))
    for count in (1, 2, 3, 4):
        differs = rows.where(paragraphs._has_words(F.col("text"), count) != (parts >= count))
        assert differs.collect() == []
