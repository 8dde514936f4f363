"""The whole corpus pipeline on a small table, held against what each step should do."""

import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from helpdesk_lake.llm import bpe
from tests.llm.rows import documents, prose


def test_pipeline_keeps_good_texts_once_masked_and_encoded(spark, scratch):
    good = {i: prose(i, 60) + "." for i in range(150)}
    poor = {1000 + i: " | ".join(prose(1000 + i, 60).split()) for i in range(150)}
    copies = {2000 + i: good[i] for i in range(20)}
    # A made-up address in otherwise good texts.
    private = {3000 + i: f"{prose(3000 + i, 30)} ann{i}@mail.example {prose(4000 + i, 30)}." for i in range(5)}
    texts = good | poor | copies | private
    rows = [(i, text, "en", "small" if i % 10 == 0 else "large", len(text)) for i, text in texts.items()]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i in good), 0) for i in [*good, *poor]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    found = corpus_pipeline.run(spark, scratch).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    times = Counter(row.doc_id for row in found)
    assert times.keys() == {*good, *private}
    assert {times[i] for i in times if i % 10} == {1} and min(times.values()) == 1 < max(times.values())
    for row in found:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        text = library.decode(ids, skip_special_tokens=False)
        assert len(ids) == row.n_tokens and ids == library.encode(text, add_special_tokens=False).ids
        if row.doc_id in good:
            assert text == good[row.doc_id]
        else:
            assert "@" not in text and "<EMAIL>" in text


def test_pipeline_of_empty_tables(spark, scratch):
    documents(spark, []).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
