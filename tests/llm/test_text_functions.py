"""Functions that work on lists of texts, against plain versions of the same. All texts are made up."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest

from citelink.llm import blocks, packing, repeated_spans, token_counts, tokens
from citelink.llm.main_text import main_text
from citelink.llm.near_duplicates import shingle_sets
from citelink.llm.near_vectors import tables_for
from citelink.llm.words import hashed_words

ODD = ["don't I'LL it's, it's. 's.", "áb é É ß ΑΣ Σ.", "x<|endoftext|>y", "\x1c a\x85b c\xa0d", "...", ",", "a., 1,234.5 a1. \t tab",
       "İ i̇ ﬁ", "\r\n a\rb\x00c", "😀😀 👨‍👩‍👧", "", None, "The the THE The, the. " * 50]


@pytest.fixture(scope="module")
def definition():
    return tokens.definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_word_hashes_follow_words():
    found = hashed_words(["The cat", None, "the\n\vCAT é", ""])
    assert found.bounds.tolist() == [0, 2, 2, 5, 5]
    assert found.hashes[0] == found.hashes[2] and found.hashes[1] == found.hashes[3]
    assert len(set(found.hashes.tolist())) == 3


@pytest.mark.parametrize("at_once", [7, 1_000_000])
def test_encoder_gives_the_ids_of_whole_texts(definition, monkeypatch, at_once):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 20)  # so that it forgets between the calls
    monkeypatch.setattr(tokens, "AT_ONCE", at_once)
    own = tokens.WordEncoder(definition)
    for texts in (ODD, ODD[::-1], [None], []):
        ids, at = own.encode(texts)
        for text, a, b in zip(texts, at, at[1:]):
            assert ids[a:b].tolist() == own._whole.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("top", [1, 2, 50_000, 2**32])
def test_blocks_round_trip(n, top):
    random = np.random.default_rng(n)
    ids = random.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
    ids[random.random(n) < 0.05] = top - 1
    data = blocks.pack(ids)
    assert (blocks.unpack(data) == ids).all()
    assert (blocks.unpack(data, 1, 2) == ids[1024:2048]).all()


def test_pieces_are_greedy_longest_matches(definition):
    vocabulary = set(json.loads(definition)["model"]["vocab"])
    counter, letters = token_counts.PieceCounter(sorted(vocabulary)), token_counts.byte_letters()

    def plain(word):
        left, n = [letters[b] for b in word.encode()] + ["</w>"], 0
        while left:
            size = next(k for k in range(len(left), 0, -1) if "".join(left[:k]) in vocabulary | {"</w>"})
            left, n = left[size:], n + (left[:size] != ["</w>"])
        return n

    for word in ["a", "unbelievable", "thonre", "aaaaaaaaab", "straße", "日本", "zzqxj", "internationalisation"]:
        assert counter.word(word) == plain(word)
    small = token_counts.PieceCounter(["ab", "abcd", "c", "d</w>", "e</w>"])
    assert small.word("abcd") == 1 and small.word("abce") == 3 and small.word("abx") == 1  # an unknown word is one piece


def test_best_fit_leaves_no_avoidable_room():
    random = np.random.default_rng(1)
    for counts in ({5: 3}, {10: 7, 1: 1}, {int(k): int(v) for k, v in zip(random.integers(1, 101, 60), random.integers(1, 50, 60))}):
        places = []
        for length, rank, each, first, offset in packing.plan(counts, 100).tolist():
            following = [r[1] for r in packing.plan(counts, 100).tolist() if r[0] == length and r[1] > rank]
            for i in range((min(following) if following else counts[length]) - rank):
                places.append((first + i // each, offset + i % each * length, length))
        places.sort()
        assert sorted(p[2] for p in places) == sorted(k for k, n in counts.items() for _ in range(n))
        for (s, a, n), (t, b, _) in zip(places, places[1:]):
            assert (b == a + n) if s == t else (t == s + 1 and b == 0)
        assert max(a + n for _, a, n in places) <= 100
        least = -(-sum(k * n for k, n in counts.items()) // 100)
        assert places[-1][0] + 1 <= 1.05 * least + 1


def test_shingles_are_exact_sets():
    a, b, c, d, e = shingle_sets(["the cat The cat sat", "CAT sat", "one", "", None], 2)
    assert [len(x) for x in (a, b, c, d, e)] == [3, 1, 1, 0, 0] and b[0] in a


def test_repeated_passage_is_covered_whatever_stands_around_it():
    passage = "Alpha beta gamma delta. Yes. No. " + "One two three four five six seven. " * 2 + "Eight nine ten eleven twelve thirteen fourteen fifteen. It."
    texts = [f"Some words here. {passage} Tail one.", f"Other words in front.\n{passage}\nAnother tail."]
    text, a, b, hashes = repeated_spans.spans(texts, 3, 12)
    shared = set(hashes[text == 0].tolist()) & set(hashes[text == 1].tolist())
    ranges = sorted((x, y) for t, x, y, h in zip(text, a, b, hashes.tolist()) if t == 1 and h in shared)
    covered = {i for x, y in ranges for i in range(x, y)}
    assert covered == set(range(4, 4 + len(passage.split())))
    assert repeated_spans.cut(texts[1], np.array([[4, 4 + len(passage.split())]])) == "Other words in front.\nAnother tail."


def test_main_text_of_pages():
    assert main_text(None) == main_text("") == main_text("<html><body><nav>Menu</nav></body></html>") == ""
    page = ("<html><head><title>T</title><style>p{}</style><script>var a='<p>x</p>'</script></head><body><header>Site</header>"
            "<ul class=menu><li><a href=/>Home</a></ul><div id=content><h1>Head&amp;line</h1><p>First <b>bo</b>ld\n text<br>line.<p>Second &eacute;."
            "<div class='ad'>Buy</div></div><div class=comments><p>A reader says a lot of things here, more than the text.</div>"
            "<footer>&copy; me</footer></body></html>")
    assert main_text(page) == "Head&line First bold text line. Second é."
    assert main_text("<p>Just text &lt;here") == "Just text <here"


def test_more_vectors_need_longer_keys():
    assert tables_for(1_000, 0.93, 0.999)[0] < tables_for(1_000_000, 0.93, 0.999)[0]
