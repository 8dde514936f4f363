"""The exact set join against comparing all pairs."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from helpdesk_lake.llm import set_join
from tests.llm.rows import ODD, documents, prose


def plain_sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 4:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 4]) for i in range(len(words) - 3)}


def plain_components(rows):
    """Every row's set size and the smallest id that links lead to."""
    sets = [plain_sets(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                root[find(i)] = find(j)
    smallest = {}
    for i, (number, _) in enumerate(rows):
        smallest[find(i)] = min(smallest.get(find(i), number), number)
    return sorted((number, len(own), smallest[find(i)] if own else number) for i, ((number, _), own) in enumerate(zip(rows, sets, strict=True)))


def edited(text, draw, share):
    """The text with some words replaced."""
    return " ".join(f"new{draw.random()}" if draw.random() < share else word for word in text.split())


@pytest.mark.parametrize("shingles", [2_000_000, 700])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, shingles):
    """Copies edited more and less, chains of edits, passages shared by many; also where tiles are cut into blocks."""
    monkeypatch.setattr(set_join, "TILE_SHINGLES", shingles)
    draw = random.Random(shingles)
    shared, texts = prose(99, 120), []
    for seed in range(12):
        original = prose(seed, draw.choice([3, 6, 20, 60, 300]))
        texts += [original, original.upper(), *(edited(original, draw, draw.choice([0.01, 0.03, 0.05])) for _ in range(12))]
        chain = original
        for _ in range(5):
            chain = edited(chain, draw, 0.02)
            texts.append(chain)
        texts.append(f"{shared} {prose(seed + 100, 30)}")
    draw.shuffle(texts)
    rows = [(i * 3, text) for i, text in enumerate(texts)]
    got = set_join.similar_documents(documents(spark, rows)).collect()
    assert sorted(map(tuple, got)) == plain_components(rows)


def test_sets_in_many_tiles_are_compared_in_turns(spark, monkeypatch):
    """What one comparison shuffles is bounded by the sets, however many tiles they stand in."""
    steps, write = [], set_join.stored
    monkeypatch.setattr(set_join, "stored", lambda table, name: steps.append(name) or write(table, name))
    monkeypatch.setattr(set_join, "TILE_SHINGLES", 500)
    monkeypatch.setattr(set_join, "SETS_AT_ONCE", 1)
    passages = [prose(1000 + i, 6) for i in range(12)]
    rows = [(i, " ".join([*random.Random(i).sample(passages, 6), prose(i, 2)])) for i in range(120)]
    got = set_join.similar_documents(documents(spark, rows)).collect()
    assert sorted(map(tuple, got)) == plain_components(rows)
    # Each of the two comparisons reads bitmaps, then sets: four steps if all tiles were compared at once.
    assert steps.count("compared") > 4


def tile(homes, guests, classes):
    """The rows of one tile, with each set's number as its node."""
    rows = [(1, 0, 0, 0, i, len(own), set_join.signature(own), own.tobytes(), -1, False) for i, own in enumerate(homes)]
    rows += [(1, 0, 0, 0, 100 + i, len(own), set_join.signature(own), own.tobytes(), c, True) for i, (own, c) in enumerate(zip(guests, classes, strict=True))]
    return pd.DataFrame(rows, columns=[*set_join._TILE, "node", "n_shingles", "bitmap", "shingles", "class", "guest"])


def test_links_at_the_very_threshold():
    """17 of 20 shingles in common are just enough, 84 of 100 are not."""
    numbers = np.sort(set_join.tb.mix(np.arange(300, dtype=np.uint64)))
    found = lambda *sides: set_join._links(tile(*sides)).to_numpy().tolist()
    assert found([numbers[:20]], [numbers[:17]], [7]) == [[100, 0]]
    assert found([numbers[:100]], [numbers[:84]], [7]) == []
    # One link is enough for a class.
    assert found([numbers[:20]], [numbers[:17], numbers[:18]], [7, 7]) == [[100, 0]]
    # Bitmaps of different lengths are folded to the shorter, and never rule out a similar pair.
    assert found([numbers[:70]], [numbers[:60]], [7]) == [[100, 0]]
    assert set_join._hopeful(tile([numbers[:64], numbers[200:264]], [numbers[3:63]], [7]))["node"].tolist() == [0, 100]


def test_odd_rows(spark):
    rows = [(r[0], r[1]) for r in ODD]
    assert sorted(map(tuple, set_join.similar_documents(documents(spark, ODD)).collect())) == plain_components(rows)
    nameless = documents(spark, [(None, "one two three four five"), (9, "one two three four five"), (None, None)])
    assert sorted(map(str, (tuple(r) for r in set_join.similar_documents(nameless).collect()))) == ["(9, 2, 9)", "(None, 0, None)", "(None, 2, 9)"]
    assert set_join.similar_documents(documents(spark, [])).isEmpty()
