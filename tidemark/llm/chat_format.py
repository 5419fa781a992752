"""Writes conversations as training text, in Spark expressions only.

A conversation's turns are collected as structs and sorted.  Adjacent turns of
one role share a header, and everything is joined to one string.  The template
marks each boundary with a control string; where a text holds such a string
itself, a backslash behind its first character hides it, so that the turns can be
read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """The control strings around headers and texts.

    ``others`` are strings that the tokenizer or another template reads as control
    strings; texts may not show them either.
    """

    turn: str = "<|turn|>"
    says: str = "<|says|>"
    more: str = "<|more|>"
    end: str = "<|end|>"
    others: tuple[str, ...] = ("<s>", "</s>", "<|endoftext|>", "[INST]", "[/INST]")

    def __post_init__(self):
        first = {c[:1] for c in self.controls} | {"\\"}
        if "" in first or any(f in c[1:] for f in first for c in self.controls) or any(c[0] == "\\" for c in self.controls):
            raise ValueError("no control string may be empty, hold a backslash or hold another one's first character past its own")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn, self.says, self.more, self.end, *self.others)

    def _gap(self, hidden: str) -> str:
        """Matches ``hidden`` between a control string's first character and the rest of it."""
        rests: dict[str, list[str]] = {}
        for control in self.controls:
            rests.setdefault(control[0], []).append(re.escape(control[1:]))
        return "|".join(rf"(?<={re.escape(first)}){hidden}(?=\\*(?:{'|'.join(rest)}))" for first, rest in rests.items())

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._gap("")), F.lit(r"\\"))

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._gap(r"\\")), F.lit(""))


def _merged(turns: Column) -> Column:
    """Runs ``(role, texts)`` of adjacent turns with one role."""
    def add(runs: Column, turn: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        longer = F.struct(turn["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        return F.when(last["role"] == turn["role"], F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(new)))

    return F.aggregate(turns, F.array().cast("array<struct<role:string,texts:array<string>>>"), add)


def format_conversations(
    turns: DataFrame, template: Template = Template(), conversation: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text", learned: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss``.

    ``loss`` lists the spans (start, length; code points of ``formatted``) of the
    texts whose role is in ``learned``, without any marks.  Turns come in the order of ``turn``,
    nulls last; ties are ordered by role, then text, and repeated rows stay.  Null
    roles and texts count as empty; rows with a null id form one conversation.  Other
    columns are ignored, and no rows give no rows.  A conversation becomes one string,
    so it has to fit into one task.
    """
    said = F.struct(
        F.col(turn).isNull().alias("late"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    runs = turns.groupBy(F.col(conversation)).agg(_merged(F.array_sort(F.collect_list(said))).alias("_runs"))

    def piece(value: Column, loss: Column = F.lit(False)) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def pieces(run: Column) -> Column:
        header = F.concat(F.lit(template.turn), template.escape(run["role"]), F.lit(template.says))
        texts = F.transform(run["texts"], lambda value, at: F.array(
            piece(F.when(at == 0, header).otherwise(F.lit(template.more))), piece(template.escape(value), run["role"].isin(*learned))
        ))
        return F.concat(F.flatten(texts), F.array(piece(F.lit(template.end))))

    def place(state: Column, part: Column) -> Column:
        length = F.char_length(part["text"])
        span = F.array(F.struct(state["at"].alias("start"), length.alias("length")))
        spans = F.when(part["loss"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((state["at"] + length).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    cut = runs.select(F.col(conversation), F.flatten(F.transform("_runs", pieces)).alias("_pieces"))
    return cut.select(
        F.col(conversation), F.array_join(F.col("_pieces.text"), "").alias("formatted"), F.aggregate("_pieces", start, place)["spans"].alias("loss")
    )


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns ``(role, text)`` that a formatted conversation was made of."""
    def cut(text: Column, control: str) -> Column:
        return F.split(text, re.escape(control))

    def run(block: Column) -> Column:
        halves = cut(F.substring_index(block, template.end, 1), template.says)
        return F.transform(cut(halves[1], template.more), lambda text: F.struct(
            template.unescape(halves[0]).alias("role"), template.unescape(text).alias("text")
        ))

    return F.flatten(F.transform(F.filter(cut(formatted, template.turn), lambda block: block != ""), run))


def read_learned(formatted: Column, loss: Column, template: Template = Template()) -> Column:
    """The texts under the loss mask as one string."""
    return F.array_join(F.transform(loss, lambda span: template.unescape(formatted.substr(span["start"] + 1, span["length"]))), "")


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id", template: Template = Template()) -> DataFrame:
    """Counts and digests of what can be read back from formatted conversations."""
    read = formatted.select(
        F.col(conversation), F.char_length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted"), template).alias("_turns"), read_learned(F.col("formatted"), F.col("loss"), template).alias("_learned"),
    )
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        F.col(conversation), F.size("_turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"), "formatted_chars",
    )
