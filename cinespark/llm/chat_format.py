"""Conversations as training text, with the place of every turn and a loss mask.

A template is any function that renders a list of turns as one text. Nothing else is
known of it. To find where a turn stands, the conversation is rendered up to that turn
and up to the one before: what the longer text adds is the turn. Rendering the turn once
more with a mark for its text tells the text from the markers around it. A template
whose longer text changes what came before rewrites history; such conversations are
told by the turn where that happens.

``INSTRUCT`` is the template used by default. A text that holds its control strings
can't end or start a turn: their first character is escaped, and reading undoes that.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A turn: role and text.
Turn = tuple[str, str]

#: Stands for a turn's text while the markers around it are looked for: private-use characters.
MARK = "\ue0f1\ue0f2\ue0f1"

#: Conversations handled at once in a task.
AT_ONCE = 64


@dataclass(frozen=True)
class Template:
    """``render`` writes turns as one text; ``read`` gives role and text of one rendered turn;
    ``unescape`` gives the text that a piece of rendered text stands for."""

    render: Callable[[list[Turn]], str]
    read: Callable[[str], Turn]
    unescape: Callable[[str], str] = str


# Control strings of the instruct template: <s> </s> [INST] [/INST] [ROLE] [/ROLE]
_NEEDS_ESCAPE = re.compile(r"\\|<(?=/?s>)|\[(?=/?(?:INST|ROLE)\])")
_ESCAPES = {"\\": "\\\\", "<": "\\l", "[": "\\b"}
_ESCAPED = re.compile(r"\\([\\lb])")
_PLAIN = {"\\": "\\", "l": "<", "b": "["}


@lru_cache(maxsize=512)
def escape(text: str) -> str:
    """The text without control strings. ``unescape`` gives it back."""
    return _NEEDS_ESCAPE.sub(lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _PLAIN[m[1]], text)


def _render_instruct(turns: list[Turn]) -> str:
    parts = []
    for role, text in turns:
        if role == "user":
            parts += ["<s>[INST]", escape(text), "[/INST]"]
        elif role == "assistant":
            parts += [escape(text), "</s>"]
        else:
            parts += ["[ROLE]", escape(role), "[/ROLE]", escape(text), "</s>"]
    return "".join(parts)


def _read_instruct(turn: str) -> Turn:
    if turn.startswith("<s>[INST]"):
        return "user", unescape(turn.removeprefix("<s>[INST]").removesuffix("[/INST]"))
    role, text = "assistant", turn.removesuffix("</s>")
    if text.startswith("[ROLE]"):
        role, text = text.removeprefix("[ROLE]").split("[/ROLE]", 1)
    return unescape(role), unescape(text)


INSTRUCT = Template(_render_instruct, _read_instruct, unescape)


def locate_turns(render: Callable[[list[Turn]], str], turns: list[Turn]) -> tuple[str, list[dict], int | None]:
    """The rendered conversation, the span of each turn and of its text in it, and the number of the
    first turn that changes what was rendered before it, or None. After such a turn there are no spans.

    A text that the template doesn't write in one piece has no span of its own.
    """
    before, spans = render([]), []
    for k, (role, text) in enumerate(turns):
        now = render(turns[:k + 1])
        if not now.startswith(before):
            return render(turns), [], k
        start, end = len(before), len(now)
        head, mark, tail = render([*turns[:k], (role, MARK)])[start:].partition(MARK)
        whole = mark and len(head) + len(tail) <= end - start and now.startswith(head, start) and now.endswith(tail)
        spans.append({"role": role, "start": start, "end": end, "text_start": start + len(head) if whole else None,
                      "text_end": end - len(tail) if whole else None})
        before = now
    return before, spans, None


_FORMATTED = """formatted string, rewritten_at int,
    turns array<struct<role: string, start: int, `end`: int, text_start: int, text_end: int, loss: boolean>>"""


def format_conversations(rows: DataFrame, template: Template = INSTRUCT, loss_roles: tuple[str, ...] = ("assistant",),
                         conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``turns`` and ``rewritten_at``.

    ``rows`` holds a turn each. ``turns`` gives role, start and end of each turn in ``formatted``, and
    of its text, in characters; ``loss`` marks the texts to learn from. Turns go by number, null first,
    and by role and text where that is equal; a repeated row is a turn of its own. A null role or text
    is empty. ``rewritten_at`` is the place, from 0, of the first turn that makes the template change
    earlier ones, else null; ``turns`` is then empty, as nothing in the text is sure to be that turn's.
    Rows without a conversation id form one conversation. An empty table gives no rows.

    A conversation is one text and has to fit in a task. Each turn is rendered with all before it, so
    the work grows with the square of a conversation's turns.
    """
    own = F.struct(F.col(f"`{turn}`").alias("turn"), F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
                   F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    grouped = rows.select(F.col(f"`{conv_id}`"), own.alias("__turn")).groupBy(f"`{conv_id}`").agg(
        F.transform(F.sort_array(F.collect_list("__turn")), lambda t: F.struct(t["role"], t["text"])).alias("__said"))

    def one(said: list[dict]) -> tuple:
        formatted, spans, rewritten = locate_turns(template.render, [tuple(t.values()) for t in said])
        return formatted, rewritten, [s | {"loss": s["role"] in loss_roles and s["text_start"] is not None} for s in spans]

    return _map_last(grouped, one, StructType.fromDDL(_FORMATTED))


def read_back(formatted: DataFrame, template: Template = INSTRUCT, keep: list[str] | None = None) -> DataFrame:
    """What formatted conversations say, taken from their text alone: the columns ``keep`` (the first by
    default) and ``said``, an array of role, text and ``learnt``, the text under the loss mask or null."""
    keep = formatted.columns[:1] if keep is None else keep

    def one(row: dict) -> tuple:
        said = []
        for t in row["turns"]:
            role, text = template.read(row["formatted"][t["start"]:t["end"]])
            masked = template.unescape(row["formatted"][t["text_start"]:t["text_end"]]) if t["loss"] else None
            said.append({"role": role, "text": text, "learnt": masked})
        return (said,)

    return _map_last(formatted.select(*[F.col(f"`{c}`") for c in keep], F.struct("formatted", "turns").alias("__row")), one,
                     StructType.fromDDL("said array<struct<role: string, text: string, learnt: string>>"))


def _map_last(rows: DataFrame, one: Callable[..., tuple], fields: StructType) -> DataFrame:
    """``rows`` with ``fields`` in place of the last column, as ``one`` makes them from its value."""
    schema = StructType(rows.schema.fields[:-1] + fields.fields)
    types = [f.type for f in to_arrow_schema(fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(start, AT_ONCE)
                made = zip(*map(one, part.column(part.num_columns - 1).to_pylist()), strict=True)
                columns = [pa.array(values, t) for values, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=schema.names)

    return rows.mapInArrow(run, schema)
