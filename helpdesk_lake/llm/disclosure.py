"""Find and mask personal data, and the terms that would give it away.

Fixed patterns find e-mail and IP addresses, card and phone numbers.  Masking
these is not enough if a term beside one occurs hardly anywhere else: whoever
reads the term knows the value.  Counts over the whole corpus measure this.  The
information that a term gives about a value, as a share of the value's own
information content, is its disclosure; terms above a threshold are generalised
to a placeholder, and those that give away everything are removed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice, takewhile

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm import text_blocks as tb
from helpdesk_lake.llm.storage import read_table, small_batches, stored

KINDS = ("email", "ip", "card", "phone", "term", "removed")
#: Terms this many words before or after a value are its context.
REACH = 8
#: Contexts, all different, that must hold both; fewer are chance.
SUPPORT = 3
DISCLOSURE = 0.8
FILTER_BITS = 1 << 23
EMITTED_AT_ONCE = 200_000

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match cannot start inside a run of digits, so each run is tried once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")
# Whole runs of letters and digits, as the corpus counts them.
_WORD = re.compile(r"(?<![^\W_])[^\W_]{3,}+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    """Whether a number's check digit fits."""
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_values(text: str) -> list[Span]:
    """Kind, start and end of all personal values, by start and then in the order of ``KINDS``."""
    if not _ANY.search(text):
        return []
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(x.isdigit() for x in m[0]) <= 15]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _number(text: str) -> int:
    """A 64-bit number for a value or term."""
    block = tb.code_points([text])
    return int(tb.hash_runs(block.codes, np.zeros(1, dtype=np.int64), np.array([len(block.codes)])).view(np.int64)[0])


def contexts(text: str, values: list[Span]) -> list[tuple[int, int, int, int, int]]:
    """Value, context, term, start and end of every term near a value and outside all values."""
    out = []
    for _, start, end in values:
        # Words are short: this many characters hold the words in reach, but for very long ones.
        first, last = max(start - 40 * REACH, 0), end + 40 * REACH
        before = [m.span() for m in takewhile(lambda m: m.start() < start, _WORD.finditer(text, first))][-REACH:]
        after = [m.span() for m in islice(takewhile(lambda m: m.start() < last, _WORD.finditer(text, end)), REACH)]
        near = [(a, b) for a, b in before + after if not any(a < y and x < b for _, x, y in values)]
        if not near:
            continue
        terms = [text[a:b].lower() for a, b in near]
        value, context = _number(text[start:end].lower()), _number(" ".join(terms))
        out += [(value, context, _number(term), a, b) for term, (a, b) in zip(terms, near, strict=True)]
    return out


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def read_spans(spans: str) -> list[Span]:
    return [(kind, int(start), int(end)) for kind, start, end in (x.split(":") for x in spans.split(",") if x)]


_NEAR = "array<struct<value: long, context: long, term: long, start: int, end: int>>"


def _described(texts: pd.Series) -> pd.DataFrame:
    values = [find_values(text) for text in texts]
    near = [contexts(text, found) if found else [] for text, found in zip(texts, values, strict=True)]
    return pd.DataFrame({"base": [written(found) for found in values], "near": pd.Series(near, dtype=object)})


def _text_number() -> Column:
    """A 64-bit number for a row's text, the same for all its copies."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _row_number() -> Column:
    """A 64-bit number for a document's id and text."""
    return F.xxhash64("doc_id", "text")


def term_texts(docs: DataFrame, terms: DataFrame, copies: DataFrame) -> DataFrame:
    """In how many distinct texts each of the ``terms`` stands, counted over all documents.

    A text of n ``copies`` adds one nth with each, so no texts are gathered.  A
    bit filter of fixed size lets only these terms, and a few others by chance,
    out of the scan; the join drops the others.
    """
    bits = terms.select(F.pmod("term", F.lit(FILTER_BITS)).alias("bit")).distinct()
    words = bits.groupBy(F.floor(F.col("bit") / 32).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    table[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64).astype(np.uint32)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            done = 0
            for texts in tb.text_blocks(batch["text"]) if shared.value.any() else ():
                found = tb.words(tb.code_points(texts), punctuation=False)
                bit = (found.hashes.view(np.int64) % FILTER_BITS).astype(np.int64)
                passed = (shared.value[bit // 32] >> (bit % 32).astype(np.uint32)) & 1 > 0
                pairs = pd.DataFrame({"text": tb.owners(found.starts)[passed], "term": found.hashes.view(np.int64)[passed]}).drop_duplicates()
                shares = 1 / batch["copies"].to_numpy()[done + pairs["text"].to_numpy()]
                total.update(pd.Series(shares, index=pairs["term"]).groupby(level=0).sum().to_dict())
                done += len(texts)
            if len(total) > EMITTED_AT_ONCE:
                yield pd.DataFrame({"term": list(total.keys()), "texts": list(total.values())})
                total.clear()
        yield pd.DataFrame({"term": pd.Series(list(total.keys()), dtype="int64"), "texts": pd.Series(list(total.values()), dtype="float64")})

    numbered = docs.select("text", _text_number().alias("number")).join(copies.where("copies > 1"), "number", "left")
    counted = numbered.select("text", F.coalesce("copies", F.lit(1)).alias("copies")).mapInPandas(count, "term long, texts double")
    return counted.groupBy("term").agg(F.round(F.sum("texts")).alias("texts")).join(terms, "term", "left_semi")


def revealing(docs: DataFrame, near: DataFrame) -> DataFrame:
    """``value``, ``term`` and ``disclosure`` of the pairs at or above the threshold.

    With p the share of a term's texts that hold the value beside it, and q the
    value's share of all texts, the disclosure is log(p/q) / log(1/q).  Copies of
    a text count once throughout.
    """
    pairs = near.groupBy("value", "term").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("text").alias("together"))
    pairs = stored(pairs.where(F.col("contexts") >= SUPPORT).drop("contexts"), "terms-near-values")
    values = near.join(pairs.select("value").distinct(), "value", "left_semi").groupBy("value").agg(F.count_distinct("text").alias("holding"))
    copies = stored(docs.groupBy(_text_number().alias("number")).agg(F.count("*").alias("copies")), "copies")
    counted = pairs.join(term_texts(docs, pairs.select("term").distinct(), copies), "term").join(values, "value")
    share = F.least(F.col("together") / F.col("texts"), F.lit(1.0))
    content = F.greatest(-F.log(F.col("holding") / F.lit(float(max(copies.count(), 1)))), F.lit(1e-9))
    return counted.select("value", "term", (1 + F.log(share) / content).alias("disclosure")).where(F.col("disclosure") >= DISCLOSURE)


def personal_values(docs: DataFrame) -> DataFrame:
    """Of each distinct row that holds personal values: its number, its text's, their spans and the terms near them."""
    # Spark repeats a deterministic function in a filter on its result, which takes twice the Python processes and time.
    described = F.pandas_udf(_described, f"base string, near {_NEAR}").asNondeterministic()
    found = docs.select(_row_number().alias("row"), _text_number().alias("text"), described(F.coalesce("text", F.lit(""))).alias("found"))
    return found.select("row", "text", "found.*").where("base != ''").dropDuplicates(["row"])


def with_spans(docs: DataFrame) -> DataFrame:
    """Add ``_base``, the spans of personal values, and ``_spans``, with revealing terms (``term``, or ``removed``) besides.

    Spans are text like ``email:3:17,phone:40:52``, in code points.  A null text
    has none.  Rows are matched by id and text, so repeated ids do no harm.
    """
    scanned = stored(personal_values(docs), "personal-values")
    near = scanned.select("row", "text", F.explode("near").alias("near")).select("row", "text", "near.*")
    given = near.join(revealing(docs, near), ["value", "term"])
    kind = F.when(F.max("disclosure") >= 1, F.lit("removed")).otherwise(F.lit("term"))
    terms = given.groupBy("row", "start", "end").agg(kind.alias("kind")).groupBy("row").agg(
        F.array_join(F.sort_array(F.collect_list(F.concat_ws(":", "kind", "start", "end"))), ",").alias("terms")
    )
    found = stored(scanned.select("row", "base").join(terms, "row", "left"), "spans")

    @F.pandas_udf("string")
    def together(base: pd.Series, terms: pd.Series) -> pd.Series:
        parts = (read_spans(a or "") + read_spans(b or "") for a, b in zip(base, terms, strict=True))
        return pd.Series([written(sorted(x, key=lambda span: (span[1], KINDS.index(span[0])))) for x in parts], dtype=object)

    found = found.select(F.col("row").alias("_row"), F.col("base").alias("_base"), together("base", "terms").alias("_spans"))
    joined = docs.withColumn("_row", _row_number()).join(found, "_row", "left").drop("_row")
    return joined.withColumns({name: F.coalesce(name, F.lit("")) for name in ("_base", "_spans")})


def masked(text: str, spans: list[Span]) -> str:
    """The text with a placeholder for each span; overlapping spans share the first one's, and removed terms have none."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], "" if kind == "removed" else f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def document_disclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and spans of the personal data in every document."""
    found = with_spans(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.regexp_count("_base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2("_base", 256).alias("base_sha256"), F.col("_spans").alias("spans"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal values and revealing terms masked; other columns unchanged, but ``n_chars`` follows the text."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([masked(a, read_spans(b)) if b else None for a, b in zip(texts, spans, strict=True)], dtype=object)

    small_batches(spark)
    # Few texts hold personal data; only those leave the JVM.
    held = F.when(F.col("_spans") != "", F.col("text"))
    out = with_spans(docs).withColumn("text", F.coalesce(cleaned(held, "_spans"), "text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
