import random
from collections import Counter

import numpy as np

from helpdesk_lake.llm import fingerprints, near_duplicates, vector_search
from tests.llm.rows import ODD, documents, prose


def test_near_copies_share_a_class_and_other_texts_do_not(spark):
    base = prose(1, 200)
    edited = [" ".join([*base.split()[:k], f"changed{k}", *base.split()[k + 1 :]]) for k in range(0, 200, 10)]
    passage = prose(2, 40)
    sharing = [f"{passage} {prose(100 + i, 150)}" for i in range(20)]
    texts = [base, *edited, *sharing, base]
    rows = near_duplicates.duplicate_classes(documents(spark, [(i, x) for i, x in enumerate(texts)])).collect()
    classes = {row.doc_id: row.class_id for row in rows}
    assert all(classes[i] == 0 for i in [*range(21), 41])
    assert all(classes[i] == i for i in range(21, 41))


def edited(text, seed, changes=4):
    words = text.split()
    for place in random.Random(seed).sample(range(0, len(words), 6), changes):
        words[place] = f"changed{seed}x{place}"
    return " ".join(words)


def test_separately_edited_copies_meet_in_their_original(spark):
    base, rarity = prose(1, 200), np.zeros(near_duplicates.COUNT_BUCKETS, dtype=np.float32)
    texts = [edited(base, i) for i in range(300)]
    texts.insert(150, base)
    # Copies of a copy, which are too far from the original.
    texts += [edited(texts[7], 1000 + i) for i in range(20)]
    assert near_duplicates.similarity(texts[0], texts[1], rarity) < near_duplicates.SIMILARITY < near_duplicates.similarity(texts[0], base, rarity)
    others = [(1000 + i, prose(1000 + i, 50)) for i in range(3000)]
    rows = near_duplicates.duplicate_classes(documents(spark, [*enumerate(texts), *others])).collect()
    assert Counter(row.class_id for row in rows if row.doc_id < 1000) == {0: len(texts)}
    assert all(row.class_id == row.doc_id for row in rows if row.doc_id >= 1000)


def test_no_link_is_lost_among_many_texts_that_are_nearly_similar(spark):
    # Invented texts: all are edited from one, most too far apart to be linked, but each has a copy that just is.
    base, rarity = prose(1, 230), np.zeros(near_duplicates.COUNT_BUCKETS, dtype=np.float32)
    texts = [edited(base, i) for i in range(600)]
    copies = [edited(text, 10_000 + i, changes=5) for i, text in enumerate(texts)]
    assert all(near_duplicates.similarity(a, b, rarity) >= near_duplicates.SIMILARITY for a, b in zip(texts, copies, strict=True))
    # Enough others that the shared words are not common.
    others = [(100_000 + i, prose(1000 + i, 6)) for i in range(12_000)]
    rows = near_duplicates.duplicate_classes(documents(spark, [*enumerate(texts), *enumerate(copies, 1000), *others])).collect()
    classes = {row.doc_id: row.class_id for row in rows}
    assert [i for i in range(600) if classes[i] != classes[1000 + i]] == []


def test_duplicate_classes_of_odd_rows(spark):
    rows = near_duplicates.duplicate_classes(documents(spark, ODD)).collect()
    found = sorted((row.doc_id, row.class_id) for row in rows)
    assert found == [(1, 1), (2, 2), (3, 2), (4, 1), (4, 1), (5, 5), (6, 6), (7, 7), (8, 8)]
    assert near_duplicates.duplicate_classes(documents(spark, ODD).limit(0)).count() == 0


def test_documents_without_id_and_repeated_rows_count_once_each(spark):
    a, b, c, d, e = (prose(200 + i, 30) for i in range(5))
    docs = documents(spark, [(None, a), (None, a), (None, b), (5, c), (5, c), (None, c), (6, None), (None, ""), (7, d), (7, e)])
    found = [(row.doc_id, row.class_id) for row in near_duplicates.duplicate_classes(docs).collect()]
    assert Counter(found) == {(None, None): 3, (5, 5): 2, (None, 5): 1, (6, 6): 1, (None, 6): 1, (7, 7): 2}
    kept = near_duplicates.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in kept.collect()) == Counter([(None, a), (None, b), (5, c), (6, None), (7, d), (7, e)])


def test_samples_agree_as_often_as_texts_are_similar():
    base, rarity = prose(3, 400), np.zeros(near_duplicates.COUNT_BUCKETS, dtype=np.float32)
    other = " ".join([*base.split()[:300], *prose(4, 100).split()])
    a, b = near_duplicates.samples([base, other], rarity)
    assert abs((a == b).mean() - near_duplicates.similarity(base, other, rarity)) < 0.2


def _best(vectors, top):
    out = []
    for query, row in ((i, r) for i, r in vectors if i % 3 == 0):
        scores = sorted((-sum(a * b for a, b in zip(row, r, strict=True)), i) for i, r in vectors if i != query and len(r) == len(row))
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:top], start=1)]
    return sorted(out)


def test_search_matches_brute_force_with_ties_and_several_shards(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.integers(-3, 4, 4).tolist()) for i in range(900)]
    table = spark.createDataFrame([*vectors, vectors[5], (None, [1, 2, 3, 4]), (5000, None), (5001, [])], "vec_id long, row array<long>")
    found = vector_search.nearest(table, table["vec_id"] % 3 == 0, top=7, shard_rows=300)
    assert sorted(map(tuple, found.collect())) == _best(vectors, 7)
    assert vector_search.nearest(table.limit(0), table["vec_id"] % 3 == 0).count() == 0


def test_fingerprints_tell_how_much_two_texts_share():
    texts = [prose(5, 500), prose(6, 500)]
    mixed = fingerprints.half_replaced(*texts)
    a, b, c, again, empty, short = fingerprints.fingerprints([*texts, mixed, texts[0], "", "ab"], np.arange(fingerprints.LEVELS + 1))
    assert fingerprints.likeness(a, again) == 1 and (a == again).all()
    assert fingerprints.likeness(a, b) < 0.1 < 0.3 < fingerprints.likeness(a, c) < 0.8
    assert fingerprints.likeness(empty, empty) == 1 and fingerprints.likeness(a, empty) == 0 and len(short) == 1


def test_window_entropy_matches_its_definition():
    text = (prose(7, 30) + "aaaa" * 30).encode()
    levels = fingerprints._levels(fingerprints._laid_out([text])[0])
    for start in (0, 1, 50, len(text) - 64):
        share = np.unique(list(text[start : start + 64]), return_counts=True)[1] / 64
        assert levels[start] == round(-(share * np.log2(share)).sum() * 1000 / 6)


def test_next_text_follows_ascending_ids(spark):
    rows = [(i, f"text {i}") for i in (5, 1, 9, 40, 7, 22, 23)]
    found = {row.doc_id: row.next_text for row in fingerprints.with_next_text(documents(spark, rows)).collect()}
    order = sorted(found)
    assert found == {a: f"text {b}" for a, b in zip(order, order[1:] + order[:1], strict=True)}
    assert fingerprints.with_next_text(documents(spark, ODD)).count() == len(ODD)
    assert fingerprints.with_next_text(documents(spark, ODD).limit(0)).count() == 0
