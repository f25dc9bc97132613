"""Tokeniser fertility: counts against a plain version, bands per language, and odd texts."""

import random
import re
from collections import Counter

from eventide.llm.fertility import fertility_rules

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain_counts(text):
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    runs = [tuple(words[k: k + 8]) for k in range(len(words) - 7)]
    often = Counter(runs)
    inside = {p for k, run in enumerate(runs) if often[run] > 1 for p in range(k, k + 8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)]


def test_counts_equal_a_plain_version(documents):
    rng = random.Random(5)
    texts = ["".join(rng.choices(["a ", "b ", "çà ", "#1 ", "\n", "\t", "\x0b", " "], k=rng.randint(0, 120))) for _ in range(80)]
    texts += [None, "", " ", "\n\n", "one", "same line\nsame line\n same line", "a b c d e f g h " * 2_000, "x" * 300_000, "🙂 " * 25]
    got = fertility_rules(documents(texts)).orderBy("doc_id").collect()
    assert [[r[c] for c in COUNTS] for r in got] == [_plain_counts(t) for t in texts]
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)


def test_each_language_has_its_own_bands(documents):
    """Made-up letters that the vocabulary knows only as bytes are normal in one language and odd in another."""
    rng = random.Random(6)
    prose = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    latin, rare = "etaoinshr", "ꙮꚠꚢꚤꚦ"
    texts = [prose(latin) for _ in range(30)] + [prose(rare) for _ in range(30)] + [prose(rare), " ".join(rng.choices(["to", "be"], k=60))]
    got = fertility_rules(documents(texts, ["en"] * 30 + [None] * 30 + ["en", "en"])).orderBy("doc_id").collect()
    assert all(r.kept for r in got[:60])
    assert "byte_share" in got[60].reasons and not got[60].kept
    assert got[61].reasons and not got[61].kept


def test_an_empty_table(documents):
    assert fertility_rules(documents([])).count() == 0
