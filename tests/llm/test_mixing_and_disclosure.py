import re
from collections import Counter

import pytest

from helpdesk_lake.llm import disclosure, mixing
from tests.llm.rows import ODD, documents, prose
from tests.plans import plan_text


def test_mix_respects_the_repetition_limit_and_loses_nothing(spark):
    rows = [(i, prose(i, 10), "en", "large" if i % 10 else "small") for i in range(1000)]
    taken = mixing.mix_sources(documents(spark, rows), max_repeats=2.5)[0].select("doc_id", "source", "_position").collect()
    times = Counter(row.doc_id for row in taken)
    assert set(times) == set(range(1000))
    assert {times[i] for i in range(1000) if i % 10} == {1} and {times[i] for i in range(0, 1000, 10)} == {2, 3}
    assert sum(times[i] for i in range(0, 1000, 10)) == pytest.approx(250, abs=1)
    early = Counter(row.source for row in taken if row._position < 0.5)
    assert early["small"] == pytest.approx(125, abs=30)


def test_exponent_meets_an_entropy_target(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 100)], "source string, tokens long")
    power = mixing.exponent(totals, entropy_share=0.9)
    share = 0.9**power / (0.9**power + 0.1**power)
    assert mixing.math.log2(1 / share) * share + mixing.math.log2(1 / (1 - share)) * (1 - share) == pytest.approx(0.9, abs=1e-3)


def test_mix_of_odd_rows_keeps_every_document(spark):
    docs = documents(spark, ODD)
    kept = mixing.repeat_to_mix(spark, docs, "")
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == {row[0] for row in ODD}
    assert mixing.repeat_to_mix(spark, docs.limit(0), "").count() == 0


def test_values_in_a_text():
    # Made-up contact data for the test.
    text = "é ann@mail.example.org, +44 (20) 7946-0018 at 10.0.0.255 not 10.0.0.256; 4111 1111 1111 1111"
    found = [(kind, text[a:b]) for kind, a, b in disclosure.find_values(text)]
    assert found == [("email", "ann@mail.example.org"), ("phone", "+44 (20) 7946-0018"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]


def test_terms_that_reveal_a_value_are_masked_and_common_words_stay(spark):
    # Made-up addresses; the nickname stands only beside one of them, in different sentences.
    telling = [f"{prose(i, 3)} zorblax with write to z@mail.example {prose(50 + i, 3)}" for i in range(6)]
    common = [f"{prose(100 + i, 20)} with write to somebody" for i in range(200)]
    docs = documents(spark, [(i, text) for i, text in enumerate(telling + common)])
    masked = {row.doc_id: row.text for row in disclosure.mask_personal_data(spark, docs, "").collect()}
    assert all("zorblax" not in masked[i] and "z@mail" not in masked[i] and "with write to <EMAIL>" in masked[i] for i in range(6))
    assert all(masked[6 + i] == text for i, text in enumerate(common))


@pytest.mark.parametrize("copies", [1, 40])
def test_copies_of_a_text_do_not_hide_a_revealing_term(spark, copies):
    # Made-up addresses and nickname.
    telling = [f"{prose(i, 12)} zorblax z@mail.example {prose(50 + i, 12)}" for i in range(3)]
    texts = telling * copies + [prose(100 + i, 20) for i in range(2000)]
    masked = disclosure.mask_personal_data(spark, documents(spark, list(enumerate(texts))), "").where("text like '%<EMAIL>%'").collect()
    assert len(masked) == 3 * copies and not any("zorblax" in row.text for row in masked)


def test_revealing_terms_with_digits_are_masked_whole(spark):
    # Made-up addresses and codes; the letters of one code are also a common word.
    telling = [f"{prose(i, 12)} zorblax42 z@mail.example 77plain {prose(50 + i, 12)}" for i in range(6)]
    texts = telling + [f"{prose(100 + i, 20)} plain" for i in range(500)]
    masked = disclosure.mask_personal_data(spark, documents(spark, list(enumerate(texts))), "").where("text like '%<EMAIL>%'").collect()
    assert len(masked) == 6 and not any(x in row.text for row in masked for x in ("zorblax", "42", "77", "plain"))


def test_each_text_is_searched_once(spark, scratch):
    documents(spark, ODD).write.parquet(f"{scratch}/documents")
    plan = plan_text(spark, disclosure.personal_values(spark.read.parquet(f"{scratch}/documents")))
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1


def test_masking_odd_rows_and_empty_tables(spark):
    docs = documents(spark, ODD)
    assert sorted(map(str, disclosure.mask_personal_data(spark, docs, "").collect())) == sorted(map(str, docs.collect()))
    assert disclosure.mask_personal_data(spark, docs.limit(0), "").count() == 0
