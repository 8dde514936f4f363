import os
import random

import numpy as np
from tokenizers import Tokenizer

from helpdesk_lake.llm import bpe, token_files
from tests.llm.rows import ODD, documents

LETTERS = "abcdefT'sréllvé  \n\t!?.,0123½日本́İΣ\x1c\x85_-"


def _texts() -> list[str]:
    draw = random.Random(4)
    pick = lambda: draw.choice(LETTERS) if draw.random() < 0.95 else "<|endoftext|>"
    return ["", "he's we're 'tis ''s", "a" * 3000] + ["".join(pick() for _ in range(draw.randint(0, 60))) for _ in range(1500)]


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoder_agrees_with_the_tokenizers_library():
    texts, library = _texts(), Tokenizer.from_file(_file(bpe.VOCABULARY))
    with open(_file(bpe.VOCABULARY), encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    found = bpe.encode_texts(vocabulary, texts)
    assert [ids.tolist() for ids in found] == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    assert [bpe.decode_ids(vocabulary, ids) for ids in found] == texts


def test_pieces_encode_like_whole_texts():
    texts = [*_texts(), "(('s 's''s don't 3'4 é'été <| ½x²", "I\u0301 a\u0301'll b\x0bc\xa0d"]
    with open(_file(token_files.VOCABULARY), encoding="utf-8") as file:
        content = file.read()
    whole = Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in token_files.encode_texts(content, texts)] == [x.ids for x in whole]


def test_token_files_round_trip(spark, scratch):
    library = Tokenizer.from_file(_file(token_files.VOCABULARY))
    rows = [*ODD, (None, "no id")]
    token_files.write_token_files(documents(spark, rows), f"{scratch}/files", _file(token_files.VOCABULARY))
    found = sorted(token_files.read_token_files(spark, f"{scratch}/files").collect(), key=lambda row: row.start)
    expected = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    start = 0
    for row, (doc_id, text, *_) in zip(found, expected, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row.doc_id, row.start, np.frombuffer(row.token_ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_token_files_of_an_empty_table(spark, scratch):
    token_files.write_token_files(documents(spark, ODD).limit(0), f"{scratch}/files", _file(token_files.VOCABULARY))
    assert token_files.read_token_files(spark, f"{scratch}/files").count() == 0


def test_ids_and_text_of_odd_rows(spark):
    encoded = bpe.with_token_ids(documents(spark, ODD), _file(bpe.VOCABULARY))
    rows = bpe.with_decoded_text(encoded, _file(bpe.VOCABULARY)).collect()
    assert [row.decoded for row in rows] == [row[1] or "" for row in ODD]
