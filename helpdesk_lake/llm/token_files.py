"""Token ids as flat binary files that training jobs can memory-map.

A folder holds, for each range of document ids, one file of unsigned integers
with the ids of all its documents back to back, one of 64-bit offsets (one per
document and the end), and one of 64-bit document ids.  A small Parquet table
named ``index`` lists them in order, each with its base: the number of ids in
all files before it, a prefix sum over the files' sizes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from helpdesk_lake.llm import text_blocks as tb
from helpdesk_lake.llm.storage import new_folder, read_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
#: What tokens that end a word end in.
WORD_END = "</w>"
#: Code points below this are Latin letters and what goes with them.
LATIN = 0x250
#: Pieces of text that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
WORDS_AT_ONCE = 1_000
ROWS_AT_ONCE = 10_000
#: Stands for a null document id in the files.
NO_ID = np.iinfo(np.int64).min


class _KnownPieces:
    """Token ids of the pieces of text seen so far, found by their hashes a whole block at a time."""

    def __init__(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.starts, self.counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys are not known."""
        if not len(self.keys):
            return np.ones(len(keys), dtype=bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys

    def add(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Remember pieces by their ascending keys, with their ids back to back."""
        places, starts = np.searchsorted(self.keys, keys), len(self.ids) + tb.offsets(counts)[:-1]
        self.keys = np.insert(self.keys, places, keys)
        self.starts, self.counts = np.insert(self.starts, places, starts), np.insert(self.counts, places, counts)
        self.ids = np.concatenate([self.ids, ids])

    def __getitem__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.searchsorted(self.keys, keys)
        return self.starts[places], self.counts[places]


class _Encoder:
    def __init__(self, content: str) -> None:
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known = _KnownPieces()

    def each(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces back to back, and how many each has."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), dtype=np.uint32), np.array([len(ids) for ids in found], dtype=np.int64)

    def words(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that are one word each: many go through the tokenizer as one text, cut after word ends."""
        out = [(np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64))]
        for first in range(0, len(pieces), WORDS_AT_ONCE):
            own = pieces[first : first + WORDS_AT_ONCE]
            ids, _ = self.each([" ".join(own)])
            counts = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
            out.append((ids, counts) if len(counts) == len(own) else self.each(own))
        ids, counts = zip(*out, strict=True)
        return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=2)
def _encoder(content: str) -> _Encoder:
    return _Encoder(content)


@lru_cache(maxsize=1)
def _plain() -> np.ndarray:
    """Characters that stay as they are next to any other of them: Latin ones, but for İ, which lower case turns into two, controls and rare blanks."""
    plain = np.arange(LATIN) >= 32
    plain[(tb.character_classes()[:LATIN] == tb.SPACE) | (np.arange(LATIN) == 0x130)] = False
    return plain


def _pieces(block: tb.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of pieces that are encoded alike wherever they stand, and which of them are single words.

    Chunks end at blanks, and where a full stop or comma follows a Latin letter.
    Those of plain characters fall into runs of letters, single digits and runs of
    others.  An apostrophe stays with the letters behind it, since the two can be one
    word; so does whatever may be a special token.
    """
    codes = block.codes
    blank = (codes == 32) | (codes == 10) | (codes == 9) | (codes == 13)
    starts_here = np.zeros(len(codes), dtype=bool)
    starts_here[tb.run_starts(blank, block.starts)] = True
    before, classes = codes[:-1], tb.character_classes()[codes]
    stops = (codes[1:] == ord(".")) | (codes[1:] == ord(","))
    starts_here[1:] |= stops & (before < LATIN) & (before != 0x130) & (classes[:-1] == tb.LETTER)
    chunks = np.flatnonzero(starts_here)

    plain = _plain()[np.minimum(codes, LATIN - 1)] & (codes < LATIN)
    plain[:-1] &= ~((before == ord("<")) & (codes[1:] == ord("|")))
    splits = np.repeat(np.logical_and.reduceat(plain, chunks) if len(chunks) else plain[:0], np.diff(chunks, append=len(codes)))
    changes = (classes[1:] != classes[:-1]) | (classes[1:] == tb.NUMBER)
    joined = (before == ord("'")) & (classes[1:] == tb.LETTER) & ~starts_here[1:]
    starts_here[1:] |= splits[1:] & changes & ~joined
    begin = np.flatnonzero(starts_here)
    length = np.diff(begin, append=len(codes))
    single = splits.copy()
    single[1:] &= ~joined
    return begin, length, np.logical_and.reduceat(single, begin) if len(begin) else single[:0]


def encode_texts(content: str, texts: list[str]) -> list[np.ndarray]:
    """Encode texts by their distinct pieces, each of which goes through the tokenizer once.

    For vocabularies with word ends that drop white space, lower letters, and take runs of letters, single
    digits and runs of other characters as words.
    """
    encoder = _encoder(content)
    block, whole = tb.code_points(texts), "".join(texts)
    begin, length, single = _pieces(block)
    hashes = tb.hash_runs(block.codes, begin, length)
    first = block.codes[begin]
    kept = ~((first == 32) | (first == 10) | (first == 9) | (first == 13))
    begin, length, single = begin[kept], length[kept], single[kept]
    keys, places, numbers = np.unique(hashes[kept], return_index=True, return_inverse=True)
    if len(encoder.known.keys) >= REMEMBERED:
        encoder.known = _KnownPieces()
    new = encoder.known.missing(keys)
    for is_word, encode in ((True, encoder.words), (False, encoder.each)):
        own = np.flatnonzero(new & (single[places] == is_word))
        at = places[own]
        encoder.known.add(keys[own], *encode([whole[a : a + n] for a, n in zip(begin[at].tolist(), length[at].tolist(), strict=True)]))
    starts, counts = encoder.known[keys]
    count = counts[numbers]
    ends = tb.offsets(count)
    ids = encoder.known.ids[np.arange(ends[-1]) + np.repeat(starts[numbers] - ends[:-1], count)]
    cuts = ends[np.searchsorted(begin, block.starts)]
    return [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


def _mapped(path: str, kind: str) -> np.ndarray:
    """A file's numbers, memory-mapped where the folder is mounted and read where it is not."""
    files, place = _open(path)
    if not files.get_file_info(place).size:
        return np.zeros(0, dtype=kind)
    if isinstance(files, pyarrow.fs.LocalFileSystem):
        return np.memmap(place, dtype=kind, mode="r")
    with files.open_input_file(place) as file:
        return np.frombuffer(file.read(), dtype=kind)


def write_token_files(docs: DataFrame, folder: str, vocabulary_file: str, end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the files in ascending ``doc_id`` order.

    Null texts count as empty; rows with a null id come first; rows with equal
    ids are ordered by text.  A task that runs again writes files of a new name,
    and the index names only those of the attempt that counted.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())
    kind = "<u2" if Tokenizer.from_str(shared.value).get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else "<u4"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId()
        name = f"{folder}/{number:06d}-{uuid4().hex}"
        files, place = _open(name)
        files.create_dir(os.path.dirname(place), recursive=True)
        tokens = documents = 0
        with (
            files.open_output_stream(f"{place}.ids") as ids_file,
            files.open_output_stream(f"{place}.offsets") as offsets_file,
            files.open_output_stream(f"{place}.documents") as documents_file,
        ):
            offsets_file.write(np.zeros(1, dtype="<i8").tobytes())
            for batch in batches:
                documents_file.write(batch["doc_id"].fillna(NO_ID).to_numpy(dtype="<i8").tobytes())
                documents += len(batch)
                for texts in tb.text_blocks(batch["text"]):
                    encoded = encode_texts(shared.value, texts)
                    ends = tokens + np.cumsum([len(ids) + 1 for ids in encoded])
                    tokens = int(ends[-1])
                    offsets_file.write(ends.astype("<i8").tobytes())
                    with_end = chain.from_iterable((ids, np.array([end_id], dtype=np.uint32)) for ids in encoded)
                    ids_file.write(np.concatenate(list(with_end)).astype(kind).tobytes())
        yield pd.DataFrame({"number": [number], "path": [name], "documents": [documents], "tokens": [tokens]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = ordered.mapInPandas(write, "number long, path string, documents long, tokens long").toPandas()
    index = index.sort_values("number", ignore_index=True)
    index["base"] = tb.offsets(index["tokens"].to_numpy())[:-1]
    index["kind"] = kind
    schema = "number long, path string, documents long, tokens long, base long, kind string"
    spark.createDataFrame(index, schema).coalesce(1).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder: ``doc_id``, ``start`` among all ids, and ``token_ids`` as 32-bit integers."""
    index = spark.read.parquet(f"{folder}/index")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file in (row for batch in batches for row in batch.itertuples()):
            ids, starts = _mapped(f"{file.path}.ids", file.kind), _mapped(f"{file.path}.offsets", "<i8")
            numbers = _mapped(f"{file.path}.documents", "<i8")
            for first in range(0, len(numbers), ROWS_AT_ONCE):
                own = numbers[first : first + ROWS_AT_ONCE]
                cuts = starts[first : first + len(own) + 1]
                yield pd.DataFrame({
                    "doc_id": pd.Series(own, dtype="Int64").mask(own == NO_ID),
                    "start": file.base + cuts[:-1],
                    "token_ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
                })

    files = max(index.count(), 1)
    return index.repartition(files).mapInPandas(read, "doc_id long, start long, token_ids binary")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to the shared folder, and check them as read back from the files."""
    folder = new_folder(spark, "token-files")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    write_token_files(read_table(spark, data_dir, "documents"), folder, file)
    return read_token_files(spark, folder).select(
        "doc_id", "start", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )
