"""Near-duplicate operators against brute force, on rows with copies, blanks and extra columns."""

import random

import numpy as np
import pytest

from eventide.llm.hashing import shingles, text_bytes
from eventide.llm.repeats import without_repeats
from eventide.llm.shingle_join import most_shared, similar_texts
from eventide.llm.small_world import SmallWorld
from eventide.llm.vector_classes import linked_vectors, shard_links


def _classes(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def _edited(words, rng, changes):
    words = list(words)
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"w{rng.random()}"
    return " ".join(words)


def test_classes_of_similar_texts(documents):
    rng = random.Random(3)
    passage = [f"p{k}" for k in range(30)]
    texts = [None, "", " \t", "one two", "One  two", "one two three"]
    for _ in range(6):
        words = [f"v{rng.randrange(10_000)}" for _ in range(rng.randint(40, 120))]
        texts += [_edited(words, rng, k) for k in (0, 0, 1, 1, 2, 3, 4)] + [" ".join(passage + words[:25])]
    got = {r.doc_id: r for r in similar_texts(documents(texts)).collect()}
    sets = [set(shingles(text_bytes(t), 5).tolist()) for t in texts]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert {k: r.component_id for k, r in got.items()} == _classes(range(len(texts)), pairs)
    assert [got[k].n_shingles for k in range(6)] == [0, 0, 0, 1, 1, 1]


def test_edited_copies_meet_the_text_they_come_from(spark):
    # Text 9 shares all of its shingles; copies 1 to 4 each lost two of these to edits.
    posts = [(9, s) for s in range(8)] + [(copy, s) for copy in range(1, 5) for s in range(8) if s // 2 != copy - 1]
    table = spark.createDataFrame([(lead, 40, 16, s) for lead, s in posts], "lead long, size long, band int, shingle long")
    assert {(r.shingle, r.hub.lead) for r in most_shared(table).collect()} == {(s, 9) for s in range(8)}


def test_no_texts(documents):
    assert similar_texts(documents([])).count() == 0
    assert without_repeats(documents([])).count() == 0


def _without_repeats(texts, length):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if data[k: k + length] in seen:
                gone[k: k + length] = True
            seen.add(data[k: k + length])
        out.append((bytes(b for b, g in zip(data, gone, strict=True) if not g), int(gone.sum())))
    return out


def test_repeated_strings(documents):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared, line = word(150), word(54)
    texts = [None, "", word(99), shared, word(40) + shared + word(30), shared[:99], shared[20:125], "a" * 400, "xyz" * 100, word(30) + "xyz" * 50]
    texts += [word(80) + line + word(80) for _ in range(5)] + [texts[4], texts[4][:60] + "#" + texts[4][61:]]
    got = {r.doc_id: (bytes(r.kept), r.n_removed) for r in without_repeats(documents(texts)).collect()}
    assert [got[k] for k in range(len(texts))] == _without_repeats(texts, 100)


@pytest.mark.parametrize("shard", [8_192, 150])
def test_linked_vectors(spark, shard):
    """Whole labels in one shard, and labels dealt into several."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([centres[rng.integers(0, 40, 560)] + rng.normal(scale=0.25, size=(560, 16)), np.repeat(centres[:1], 40, axis=0)])
    rows = [(k, v.tolist(), k % 2, k) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    rows += [(1_000 + k, v, 0, 0) for k, v in enumerate(odd)] + [(2_000, vectors[-1].tolist(), None, 0)]
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n long"), shard=shard).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(600)[:, None] % 2 == np.arange(600) % 2) & ~np.eye(600, dtype=bool)
    root = _classes(range(600), zip(*(x.tolist() for x in np.nonzero(near)), strict=True))
    found = sum(got[k].n_links for k in range(600))
    assert 0.99 * near.sum() <= found <= near.sum()
    assert np.mean([got[k].component_id == root[k] for k in range(600)]) > 0.99
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in [*range(1_000, 1_006), 2_000])


def test_copies_do_not_hide_near_vectors(spark):
    """Near vectors link with all of 1,500 copies, wherever those lie."""
    rng = np.random.default_rng(6)
    centre = np.eye(16)[0]
    near = [(centre + 0.3 * np.eye(16)[k]).tolist() for k in range(1, 5)]
    vectors = near + [centre.tolist()] * 1_500 + rng.normal(size=(300, 16)).tolist()
    frame = spark.createDataFrame([(k, v, 0) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in linked_vectors(frame, shard=700).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert [got[k].n_links for k in range(1_504)] == links[:1_504].tolist()
    assert {got[k].component_id for k in range(1_504)} == {0}


def test_every_linked_vector_counts_in_the_audit():
    """Of two shards without copies, 40 rows have one link each and a large group has the most pairs."""
    rng = np.random.default_rng(7)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    single = rng.normal(size=(40, 32))
    group = rng.normal(size=32) + rng.normal(scale=0.05, size=(1_200, 32))
    one, other = (SmallWorld(unit(np.concatenate([single + rng.normal(scale=0.02, size=single.shape), part, rng.normal(size=(800, 32))])))
                  for part in (group[:600], group[600:]))
    weights = tuple(np.ones(len(x.vectors), np.int64) for x in (one, other))
    of_one, of_other, _ = shard_links(one, other, weights, False, 0.93, 0.99, beam=1)
    near = one.vectors @ other.vectors.T >= 0.93
    assert (of_one == near.sum(axis=1)).mean() > 0.99 and (of_other == near.sum(axis=0)).mean() > 0.99
    assert (of_one[:40] > 0).all()
