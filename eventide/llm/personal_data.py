"""Finding and masking personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Masking these is not enough where a word nearly always stands beside the same
address: whoever reads the word then knows the address.  How much a term
reveals of an entity is measured on the whole corpus.  An entity carries
``-log p(entity)`` of information, and a term that occurs near it tells
``log p(entity | term) - log p(entity)`` of that.  Terms that tell at least
``DISCLOSED`` of it, in several different contexts, are personal data as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_corpus, staged, with_row_ids
from eventide.llm.text import LETTERS, Texts, Words, text_runs, words_of

KINDS = ("email", "ip", "card", "phone")
#: What masked passages are generalised to.
MASKS = {"email": "<EMAIL>", "ip": "<IP>", "card": "<CARD>", "phone": "<PHONE>", "term": "<TERM>"}
#: Share of an entity's information that a term may not tell, different contexts
#: needed as evidence, and characters on each side of an entity that are its context.
DISCLOSED, CONTEXTS, NEAR = 0.9, 3, 60
_FILTER = 1 << 20

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all pattern matches, by kind and then by start, in code points."""
    found, free = [], 0
    for match in _DOMAIN.finditer(text):
        # the local part is the run of its characters before the @, as far as no match has taken it
        before = text[max(free, text.rfind("@", free, match.start()) + 1):match.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            found.append(("email", match.start() - local, match.end()))
            free = match.end()
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            found.append(("ip", *match.span()))
    for match in _DIGITS.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


def spans_text(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _blanked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with its matches blanked out, at unchanged length."""
    for _, start, end in spans:
        text = text[:start] + " " * (end - start) + text[end:]
    return text


def _surroundings(docs: DataFrame) -> DataFrame:
    """A row per text and entity in it: the entity, the terms near it and a hash of them."""

    def look(batches):
        for batch in batches:
            entities, contexts = [], []
            for text in batch.column(0).to_pylist():
                spans = find_personal_data(text) if text else []
                if not spans:
                    continue
                near: dict[int, list[str]] = {}
                blank = _blanked(text, spans)
                for kind, start, end in spans:
                    # whole words only: what the window cuts is left out
                    left = blank[max(0, start - NEAR):start]
                    right = blank[end:end + NEAR]
                    left = left if start <= NEAR else left.partition(" ")[2]
                    right = right if end + NEAR >= len(blank) else right.rpartition(" ")[0]
                    near.setdefault(_hash(f"{kind} {text[start:end].lower()}"), []).append(f"{left} {right}")
                entities += near
                contexts += map(" ".join, near.values())
            terms = []
            for run in text_runs(pa.array(contexts, pa.string())):
                words = words_of(run, LETTERS)
                terms += [np.unique(words.hashes[a:b]).view(np.int64)
                          for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
            marks = [int(t.sum()) for t in terms]
            yield pa.RecordBatch.from_arrays(
                [pa.array(entities, pa.int64()), pa.array(marks, pa.int64()), pa.array(terms, pa.list_(pa.int64()))],
                names=["entity", "context", "terms"])

    return docs.select("text").mapInArrow(look, "entity bigint, context bigint, terms array<bigint>")


def _slots(terms: DataFrame) -> Broadcast:
    """A filter of fixed size by which tasks know the terms."""
    slot = F.pmod(F.col("term"), F.lit(_FILTER)).cast("int").alias("slot")
    filled = np.zeros(_FILTER, dtype=bool)
    filled[terms.select(slot).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    return terms.sparkSession.sparkContext.broadcast(np.packbits(filled))


def _known_words(column: pa.Array, slots: Broadcast) -> Iterator[tuple[Texts, Words, np.ndarray, np.ndarray]]:
    """Run by run: the texts, their words, which of these pass the filter, and the text of each of those.

    Words inside personal data do not count.
    """
    known = np.unpackbits(slots.value).astype(bool)
    texts = [_blanked(t, find_personal_data(t)) if t else "" for t in column.to_pylist()]
    for run in text_runs(pa.array(texts, pa.string())):
        words = words_of(run, LETTERS)
        at = np.flatnonzero(known[words.hashes.view(np.int64) % _FILTER])
        yield run, words, at, np.searchsorted(words.bounds, at, side="right") - 1


def _text_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How many texts hold each of the terms, summed up within tasks first: ``term``, ``term_texts``."""
    slots = _slots(terms)

    def count(batches):
        for batch in batches:
            for _, words, at, owner in _known_words(batch.column(0), slots):
                found, number = np.unique(words.hashes[at], return_inverse=True)
                width = max(len(found), 1)
                once = np.unique(owner * width + number) % width
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.bincount(once, minlength=len(found)))], names=["term", "n"])

    found = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("term_texts"))
    return found.join(terms, "term", "left_semi")


def _occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where texts hold one of the terms: ``id``, ``term``, ``start``, ``end``.

    The join drops what only passed the filter.
    """
    slots = _slots(terms)
    kind = docs.schema["id"].dataType.simpleString()

    def find(batches):
        for batch in batches:
            parts = [[np.zeros(0, dtype=np.int64)] for _ in range(4)]
            for run, words, at, owner in _known_words(batch.column(1), slots):
                points = np.concatenate([[0], np.cumsum((run.data & 0xC0) != 0x80)])
                begin = points[run.offsets[owner]]
                for part, values in zip(parts, (run.first + owner, words.hashes[at].view(np.int64),
                                                points[words.starts[at]] - begin, points[words.ends[at]] - begin), strict=True):
                    part.append(values)
            owner, *values = (pa.array(np.concatenate(p)) for p in parts)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), *values], names=["id", "term", "start", "end"])

    found = docs.select("id", "text").mapInArrow(find, f"id {kind}, term bigint, start bigint, end bigint")
    return found.join(terms, "term", "left_semi")


def revealing_terms(docs: DataFrame) -> DataFrame:
    """Where texts (``id``, ``text``) hold terms that disclose an entity: ``id``, ``start``, ``end``."""
    near = staged(_surroundings(docs), "surroundings")
    entities = near.groupBy("entity").agg(F.count("*").alias("entity_texts"))
    pairs = near.select("entity", "context", F.explode("terms").alias("term")).groupBy("entity", "term").agg(
        F.count("*").alias("together"), F.count_distinct("context").alias("contexts")).where(
        F.col("contexts") >= CONTEXTS)
    pairs = staged(pairs.join(entities, "entity"), "term-pairs")
    spread = _text_counts(docs, pairs.select("term").distinct())
    texts = docs.count()
    told = F.log(F.col("together") / F.col("term_texts")) - F.log(F.col("entity_texts") / texts)
    telling = pairs.join(spread, "term").where(told >= -DISCLOSED * F.log(F.col("entity_texts") / texts)).where(
        F.col("entity_texts") < texts).select("term").distinct()
    return _occurrences(docs, staged(telling, "terms")).select("id", "start", "end").distinct()


def _term_spans(docs: DataFrame) -> DataFrame:
    """``id`` and the spans of its revealing terms, in order."""
    return revealing_terms(docs).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("places"))


def _with_terms(docs: DataFrame, text_col: str) -> DataFrame:
    """All rows as ``_row``, with the places of revealing terms in their own text."""
    numbered = with_row_ids(docs, "_place")
    terms = staged(_term_spans(numbered.select(F.col("_place").alias("id"), F.col(text_col).alias("text"))), "term-spans")
    rows = numbered.select("_place", F.struct(*docs.columns).alias("_row"))
    return rows.join(terms, F.col("_place") == F.col("id"), "left")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text.

    Returns one row per input row: the id, how many e-mail addresses, IP
    addresses, card and phone numbers it holds, the SHA-256 of their spans and
    ``spans``: all spans as ``kind:start:end`` in code points, those of
    revealing terms (kind ``term``) last.  Null texts count as empty.  Rows
    may lack an id or repeat one.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def report(batches):
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                spans = find_personal_data(text or "")
                base = spans_text(spans)
                kinds = [kind for kind, _, _ in spans]
                spans += [("term", p["start"], p["end"]) for p in places or []]
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(base.encode()).hexdigest(), spans_text(spans)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
                names=[id_col, *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    found = _with_terms(docs.select(id_col, text_col), text_col)
    return found.select(F.col("_row")[id_col].alias("_id"), F.col("_row")[text_col].alias("text"), "places").mapInArrow(
        report, f"`{id_col}` {kind}, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")


def mask(text: str | None, places: list[dict] | None) -> str | None:
    """The text with personal data and revealing terms generalised; overlapping spans become one."""
    if not text:
        return text
    spans = [*find_personal_data(text), *(("term", p["start"], p["end"]) for p in places or [])]
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], MASKS[kind]]
        done = max(done, end)
    return "".join([*out, text[done:]])


def masked(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, all columns, with personal data in their texts generalised."""

    def hide(batches):
        for batch in batches:
            texts = batch.column(0).to_pylist()
            hidden = map(mask, texts, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(hidden, pa.string()), batch.column(2)], names=["text", "_row"])

    found = _with_terms(docs, text_col).select(F.col("_row")[text_col].alias("text"), "places", "_row")
    # the text itself does not travel twice
    rest = [c for c in docs.columns if c != text_col]
    found = found.withColumn("_row", F.struct(*[F.col("_row")[c].alias(c) for c in rest]))
    schema = found.select("text", "_row").schema
    hidden = found.mapInArrow(hide, schema)
    return hidden.select(*[F.col("text").alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_corpus(spark, folder, "documents"))
