"""Groups of nearly equal documents against a comparison of all pairs."""

import random
import re

import pytest

from tillroll.llm import candidates
from tillroll.llm.ngram_join import ngram_groups


def ngrams(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def brute_force(texts, percent=90):
    sets = {i: ngrams(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in texts}


def varied(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words))
        words[at : at + rng.choice([0, 1, 1, 2])] = [f"new{rng.randrange(10**6)}"] * rng.choice([0, 1, 1, 2])
    return " ".join(words)


def family(rng, size, length, most):
    base = [f"w{rng.randrange(5000)}" for _ in range(length)]
    return [varied(rng, base, rng.randrange(most)) for _ in range(size)]


def test_equals_all_pairs(documents, odd_documents):
    rng = random.Random(11)
    texts = ["", None, "One two", "one TWO", "one two three", "a b c d e f g h i j k l", "a b c d e f g h i j k l m"]
    for length in (9, 10, 11, 12, 20, 40, 95, 300, 1200):
        texts += family(rng, 12, length, 2 + length // 40)
    texts = dict(enumerate(texts))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_groups(documents(list(texts.items()))).collect()}
    assert found == brute_force(texts)
    assert ngram_groups(odd_documents).count() == odd_documents.count()
    assert ngram_groups(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("block", [10, 1000])
def test_large_families(documents, monkeypatch, block):
    """A family whose members are mostly linked only through others, in one block and in many."""
    monkeypatch.setattr(candidates, "FAMILY_BLOCK", block)
    rng = random.Random(block)
    texts = dict(enumerate(family(rng, 90, 150, 7)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_groups(documents(list(texts.items()))).collect()}
    assert found == brute_force(texts)
