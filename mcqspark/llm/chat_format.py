"""Formatting chats with any template, and finding each turn in the result."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A template turns (role, text) pairs into one string. With ``prompt`` it goes on up to where the
#: assistant's next text would begin.
Template = Callable[[Sequence[tuple[str, str]], bool], str]
Turn = tuple[str, str]


@dataclass(frozen=True)
class MarkedTurns:
    """A template that marks every turn and keeps control strings out of the texts.

    An assistant's turn is ``text</s>``, any other ``[INST] role: text [/INST]``. Inside roles and
    texts a backslash after its first character breaks a control string, and backslashes
    themselves are doubled, so nothing a user writes can end a turn and every text can be restored.
    """

    open: str = "[INST] "
    close: str = " [/INST]"
    end: str = "</s>"
    controls: tuple[str, ...] = ("[INST]", "[/INST]", "</s>", "<s>")
    #: The present chat's turns as marked, since a chat is rendered again for every turn.
    marked: dict[Turn, str] = field(default_factory=dict, compare=False, repr=False)

    def __call__(self, turns: Sequence[Turn], prompt: bool = False) -> str:
        if len(turns) < 2:
            self.marked.clear()
        for turn in set(turns).difference(self.marked):
            self.marked[turn] = self.mark(*turn)
        return "".join(map(self.marked.__getitem__, turns))

    def mark(self, role: str, text: str) -> str:
        """One turn as it stands in a chat."""
        if role == "assistant":
            return self.escape(text) + self.end
        return f"{self.open}{self.escape(role).replace(":", "\\:")}: {self.escape(text)}{self.close}"

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        return re.sub("|".join(map(re.escape, self.controls)), lambda m: m[0][0] + "\\" + m[0][1:], text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def read(self, formatted: str) -> list[Turn]:
        """The turns of a formatted chat."""
        turns, at = [], 0
        while at < len(formatted):
            if formatted.startswith(self.open, at):
                stop = formatted.index(self.close, at)
                role, text = re.match(r"((?:[^\\:]|\\.)*): (.*)", formatted[at + len(self.open):stop], re.S).groups()
                turns.append((self.unescape(role), self.unescape(text)))
                at = stop + len(self.close)
            else:
                stop = formatted.index(self.end, at)
                turns.append(("assistant", self.unescape(formatted[at:stop])))
                at = stop + len(self.end)
        return turns


@dataclass
class Rendered:
    """A formatted chat. ``spans`` holds where each turn stands in ``text``, and ``losses`` where the
    texts of the assistant's turns do. ``rewrites`` lists the turns at which the template changed
    what it had written for earlier ones; such turns have no span of their own, and a chat with any
    has no ``losses``."""

    text: str = ""
    spans: list[tuple[int, int] | None] = field(default_factory=list)
    losses: list[tuple[int, int]] = field(default_factory=list)
    rewrites: list[int] = field(default_factory=list)


def render_turns(turns: Sequence[Turn], template: Template) -> Rendered:
    """Format the turns and locate them, knowing nothing of the template but its output.

    The template renders the chat up to every turn. As long as each output begins with the one
    before, the rest is the new turn. An assistant's text begins where the output that prompts for
    it ends, and is as long as the output grows from an empty text to the real one.
    """
    out = Rendered(template([], False))
    for k, (role, text) in enumerate(turns):
        longer = template(turns[:k + 1], False)
        if longer.startswith(out.text):
            out.spans.append((len(out.text), len(longer)))
            if role == "assistant":
                start = len(template(turns[:k], True))
                size = len(longer) - len(template([*turns[:k], (role, "")], False))
                out.losses.append((start, start + size))
        else:
            out.spans.append(None)
            out.rewrites.append(k)
        out.text = longer
    if out.rewrites:
        out.losses = []
    return out


FORMATTED = ("formatted string, spans array<struct<start:int, stop:int>>, losses array<struct<start:int, stop:int>>, "
             "rewrites array<int>")


def format_chats(turns: DataFrame, template: Template) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted`` and, in characters of it, ``spans``, ``losses`` and
    ``rewrites`` (see :class:`Rendered`). Turns follow their number, null first; of equal numbers
    the role and then the text decides, and repeated rows are repeated turns. A null role or text
    is empty. Rows without a conv_id form one conversation. A conversation is one string, so all its
    turns meet in one task, but no more than one conversation has to.
    """
    chats = (turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                              F.coalesce("text", F.lit("")).alias("text")).alias("turn"))
                  .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(lambda batches: _format(batches, template), f"conv_id {kind}, {FORMATTED}")


def _format(batches: Iterator[pa.RecordBatch], template: Template) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    for batch in batches:
        for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
            chats = [render_turns([(t["role"], t["text"]) for t in turns], template)
                     for turns in part.column("turns").to_pylist()]

            def spans(of: str) -> pa.Array:
                return pa.array([[s and {"start": s[0], "stop": s[1]} for s in getattr(c, of)] for c in chats], span)

            yield pa.record_batch([part.column("conv_id"), pa.array([c.text for c in chats], pa.string()),
                                   spans("spans"), spans("losses"),
                                   pa.array([c.rewrites for c in chats], pa.list_(pa.int32()))],
                                  names=["conv_id", "formatted", "spans", "losses", "rewrites"])


def digest_chats(chats: DataFrame, template: MarkedTurns) -> DataFrame:
    """Read formatted chats back and digest what they hold.

    Per row of :func:`format_chats`: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed,
    text and line feed per turn), ``loss_chars`` and ``loss_sha256`` (of the restored texts under
    ``losses``), ``formatted_chars`` and ``n_rewrites``.
    """
    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(lambda batches: _digest(batches, template), f"conv_id {kind}, {DIGEST}")


DIGEST = ("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
          "n_rewrites long")


def _digest(batches: Iterator[pa.RecordBatch], template: MarkedTurns) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for chat in batch.to_pylist():
            text = chat["formatted"]
            turns = template.read(text)
            learned = "".join(template.unescape(text[s["start"]:s["stop"]]) for s in chat["losses"])
            rows.append({"conv_id": chat["conv_id"], "n_turns": len(turns),
                         "turns_sha256": _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                         "loss_chars": len(learned), "loss_sha256": _sha256(learned),
                         "formatted_chars": len(text), "n_rewrites": len(chat["rewrites"])})
        names = ["conv_id", *re.findall(r"(\w+) (?:long|string)", DIGEST)]
        types = [batch.schema.field("conv_id").type] + [pa.string() if "sha" in n else pa.int64() for n in names[1:]]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, types))))


def _sha256(text: str) -> str:
    return sha256(text.encode("utf-8")).hexdigest()
