"""Chat records of any known layout as training text with a loss mask.

Data sets store conversations in different layouts: lists of messages, pairs of
prompt and response, instructions with an input, or one row per turn.  The
nested field paths of a record are hashed to a fingerprint, which selects the
declarative mapping (a ``Layout``) that turns the record into roles and texts.

Turns are then written with marks around them.  Control strings of chat formats
inside a text get a backslash after their first character, so that no tokenizer
takes them for marks; a string that already has backslashes there gets one more,
which makes the step reversible.  All of this runs in Spark's own functions.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Roles that go by other names in some data sets.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "chatgpt": "assistant"}


class Layout(NamedTuple):
    """How records with certain fields map to turns.

    Either ``turns`` lists the role of each turn (or the path of a field that
    holds it) and the paths whose texts it joins by an empty line, or ``each``
    is the path of a list of turns with the fields ``role`` and ``text``, whose
    roles may go by the names in ``ROLE_NAMES``.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    each: str | None = None
    role: str = "role"
    text: str = "content"
    #: Fields that may be there besides and say nothing new.
    besides: tuple[str, ...] = ()

    def paths(self) -> tuple[str, ...]:
        if self.each:
            own = (self.each, f"{self.each}[0].{self.role}", f"{self.each}[0].{self.text}")
        else:
            own = tuple(p for role, texts in self.turns for p in (role, *texts) if p.startswith("$"))
        return tuple(sorted({*own, *self.besides}))


LAYOUTS = (
    Layout("turn", (("$.role", ("$.text",)),)),
    Layout("turn with content", (("$.role", ("$.content",)),)),
    Layout("messages", each="$.messages"),
    Layout("messages with prompt", each="$.messages", besides=("$.prompt",)),
    Layout("message texts", each="$.messages", text="text"),
    Layout("conversations", each="$.conversations", role="from", text="value"),
    Layout("conversation messages", each="$.conversations"),
    Layout("prompt and response", (("user", ("$.prompt",)), ("assistant", ("$.response",)))),
    Layout("prompt and completion", (("user", ("$.prompt",)), ("assistant", ("$.completion",)))),
    Layout("system, prompt and response", (("system", ("$.system",)), ("user", ("$.prompt",)), ("assistant", ("$.response",)))),
    Layout("question and answer", (("user", ("$.question",)), ("assistant", ("$.answer",)))),
    Layout("system, question and response",
           (("system", ("$.system_prompt",)), ("user", ("$.question",)), ("assistant", ("$.response",)))),
    Layout("instruction", (("user", ("$.instruction",)), ("assistant", ("$.output",)))),
    Layout("instruction with input", (("user", ("$.instruction", "$.input")), ("assistant", ("$.output",)))),
    Layout("instruction with context", (("user", ("$.instruction", "$.context")), ("assistant", ("$.response",)))),
)


def fingerprint(record: Column, paths: list[str]) -> Column:
    """Hash of the field paths among ``paths`` that a variant record has; fields with null values count."""
    return F.xxhash64(F.concat_ws(" ", *[
        F.when(F.try_variant_get(record, p, "variant").isNotNull(), F.lit(p)) for p in paths]))


def _mapped(record: Column, layout: Layout) -> Column:
    def text(value: Column, path: str) -> Column:
        return F.try_variant_get(value, path, "string")

    if layout.each:
        def turn(message: Column) -> Column:
            given = text(message, f"$.{layout.role}")
            role = given
            for name, usual in ROLE_NAMES.items():
                role = F.when(given == name, usual).otherwise(role)
            return F.struct(role.alias("role"), text(message, f"$.{layout.text}").alias("text"))

        return F.transform(F.try_variant_get(record, layout.each, "array<variant>"), turn)
    return F.array(*[F.struct(
        (text(record, role) if role.startswith("$") else F.lit(role)).alias("role"),
        (text(record, texts[0]) if len(texts) == 1
         else F.concat_ws("\n\n", *[F.nullif(text(record, p), F.lit("")) for p in texts])).alias("text"))
        for role, texts in layout.turns])


def canonical_turns(records: DataFrame, id_col: str, record_col: str | None = None, order_col: str | None = None,
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The turns of chat records: id, ``turn``, ``part``, ``role``, ``text`` and ``layout``.

    A record is a JSON text in ``record_col`` or, without it, the row itself.
    Only fields that some layout knows count for its fingerprint.  ``turn`` is
    ``order_col``, for conversations spread over rows, and ``part`` the place
    within the record.  Records of unknown layout, broken JSON and empty lists
    of messages give one row without ``part``, so that none goes unnoticed.
    """
    if record_col:
        record = F.try_parse_json(record_col)
    else:
        fields = sorted({c for layout in layouts for c in records.columns if f"$.{c}" in layout.paths()})
        record = F.to_variant_object(F.struct(*map(F.col, fields))) if fields else F.lit(None).cast("variant")
        layouts = tuple(x for x in layouts if {p[2:].split("[")[0] for p in x.paths()} <= {*fields})
    paths = sorted({p for layout in layouts for p in layout.paths()})
    order = F.col(order_col) if order_col else F.lit(None).cast("long")
    read = records.select(F.col(id_col), order.alias("turn"), record.alias("_record"))
    read = read.select("*", fingerprint(F.col("_record"), paths).alias("_fields"))
    turns = name = F.lit(None)
    for layout in layouts:
        chosen = F.col("_fields") == F.xxhash64(F.lit(" ".join(layout.paths())))
        turns = F.when(chosen, _mapped(F.col("_record"), layout)).otherwise(turns)
        name = F.when(chosen, layout.name).otherwise(name)
    return read.select(id_col, "turn", name.alias("layout"), F.posexplode_outer(turns).alias("part", "_turn")).select(
        id_col, "turn", "part", "_turn.role", "_turn.text", "layout")


# Control strings of public chat formats, without their first character.
_ANGLE = r"(?:\|[A-Za-z0-9_]+\||/?s|/?SYS|(?:start|end)_of_turn|bos|eos|pad|unk)>"
_SQUARE = r"/?INST\]"
_CONTROL = rf"(?<=<)(?=\\*{_ANGLE})|(?<=\[)(?=\\*{_SQUARE})"
_ESCAPED = rf"(?<=<)\\(?=\\*{_ANGLE})|(?<=\[)\\(?=\\*{_SQUARE})"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def _escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"\\")


def unescape(text: str) -> str:
    """The text as it was before its control strings were escaped."""
    return re.sub(_ESCAPED, "", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of formatted turns."""
    return [(unescape(re.sub(r"\\([\\n])", lambda m: "\n" if m[1] == "n" else "\\", role)), unescape(text))
            for role, text in _TURN.findall(formatted)]


def format_turns(turns: DataFrame, id_col: str, learned: str = "assistant") -> DataFrame:
    """Training text of conversations, turn by turn, and where it counts for the loss.

    ``turns`` is what ``canonical_turns`` returns.  Every row holds the
    ``formatted`` text of one turn; a conversation's text is that of its rows in
    order of ``position`` (from 0), so a conversation may be longer than one
    row can hold.  ``starts_at``, ``loss_start`` and ``loss_end`` are code points
    from the start of the conversation; the loss covers the texts of the role
    ``learned`` alone and is null elsewhere.

    Turns are ordered by ``turn``, then ``part``; those without a number come
    last, and ties are ordered by their formatted text.  Repeated rows stay.  Missing
    roles and texts count as empty, rows without ``part`` hold no turn, and
    turns without an id form a conversation of their own.
    """
    role = F.replace(F.replace(_escaped(F.col("role")), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    parts = turns.where(F.col("part").isNotNull()).select(
        id_col, "turn", "part", F.concat(F.lit("<|im_start|>"), role, F.lit("\n")).alias("_opening"),
        _escaped(F.col("text")).alias("_text"), (F.col("role") == learned).alias("_learned"))
    # only the formatted text is shuffled, with the place of the text in it
    whole = parts.select(
        id_col, "turn", "part", F.concat("_opening", "_text", F.lit("<|im_end|>\n")).alias("formatted"),
        F.when(F.col("_learned"), F.length("_opening")).alias("_from"), F.length("_text").alias("_size"))
    order = Window.partitionBy(id_col).orderBy(F.asc_nulls_last("turn"), "part", "formatted")
    before = F.sum(F.length("formatted").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = whole.select("*", (F.row_number().over(order) - 1).alias("position"), F.coalesce(before, F.lit(0)).alias("starts_at"))
    start = F.col("starts_at") + F.col("_from")
    return placed.select(id_col, "position", "formatted", "starts_at", start.alias("loss_start"), (start + F.col("_size")).alias("loss_end"))


def conversation_digests(formatted: DataFrame, id_col: str) -> DataFrame:
    """What formatted conversations say when read back, as digests for comparing and checking.

    Returns the id, ``n_turns``, ``turns_sha256`` (role, line feed, text and
    line feed of every turn), ``loss_chars`` and ``loss_sha256`` (the unescaped
    text under the loss mask) and ``formatted_chars``.  Conversations are read
    turn by turn in one sorted pass, so their length does not matter.
    """
    rows = formatted.repartition(id_col).sortWithinPartitions(id_col, "position")
    names = [id_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches):
        current, open_ = None, False
        turns = loss = None
        n = loss_chars = chars = 0
        for batch in batches:
            done = []
            for key, _, text, at, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not open_ or key != current:
                    if open_:
                        done.append((current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    current, open_ = key, True
                    turns, loss, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n += 1
                if start is not None:
                    learned = unescape(text[start - at:end - at])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                chars += len(text)
            if done:
                yield _batch(done, batch.schema.field(0).type)
        if open_:
            yield _batch([(current, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)], batch.schema.field(0).type)

    def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t or id_type) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    kind = formatted.schema[id_col].dataType.simpleString()
    return rows.select(id_col, "position", "formatted", "starts_at", "loss_start", "loss_end").mapInArrow(
        digest, f"`{id_col}` {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                "formatted_chars bigint")
