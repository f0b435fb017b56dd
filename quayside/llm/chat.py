"""Format conversations for training: a role state machine, a declared template, loss flags."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Turn:
    """What stands before and after a role's text, and whether the model learns that text."""

    before: str
    after: str
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A declared chat format.

    ``turns`` gives each role its marks.  Any other role is written as ``other`` with its
    name between the first two marks.  ``follows`` lists the roles that may come after
    each role, and after the start; ``ends`` the roles that may come last.  The first
    character of a mark must not occur again in any mark after its first place; then no
    mark can begin in a text and end in the template.
    """

    turns: dict[str, Turn]
    other: tuple[str, str, str]
    follows: dict[str, tuple[str, ...]]
    ends: tuple[str, ...]
    marks: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        marks = tuple(dict.fromkeys([m for t in self.turns.values() for m in (t.before, t.after)] + list(self.other)))
        firsts = {m[0] for m in marks}
        if "\\" in "".join(marks) or any(c in firsts for m in marks for c in m[1:]):
            raise ValueError("a mark holds a backslash or the first character of a mark")
        object.__setattr__(self, "marks", marks)


INSTRUCT = ChatTemplate(
    turns={
        "system": Turn("[SYS]", "[/SYS]"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    },
    other=("[ROLE]", "[TEXT]", "[/TEXT]"),
    follows={START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    ends=("assistant",),
)


def escaped(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """``text`` without any of the template's marks: backslashes are doubled, and one is
    put after the first character of each mark."""
    firsts = "".join(re.escape(c) for c in sorted({m[0] for m in template.marks}))
    rest = "|".join(f"(?<={re.escape(m[0])}){re.escape(m[1:])}" for m in template.marks)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"([{firsts}])(?={rest})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(
    turns: DataFrame, template: ChatTemplate = INSTRUCT, id_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """One row per conversation: ``id``, ``n_turns``, ``segments``, ``follows_rules`` and ``good_turns``.

    ``segments`` are the pieces of the formatted conversation in order, each with its
    ``text`` and its ``loss`` flag.  A state machine over the roles counts the leading
    turns in a permitted order; a conversation with a turn out of order is still formatted
    whole, with ``follows_rules`` false.

    Turns go by number, null first, then by role and text; repeated turns stay.  Null
    roles and texts are empty.  Turns without an id form one conversation.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    chats = (
        turns.select(F.col(id_col).alias("id"), turn.alias("turn"))
        .groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )

    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after])

    def step(state: Column, x: Column) -> Column:
        good = F.array_contains(allowed, F.concat(state["role"], F.lit("\n"), x["role"]))
        return F.struct(
            F.when(good, x["role"]).otherwise("\n").alias("role"), (state["good"] + good.cast("int")).alias("good")
        )

    first = F.struct(F.lit(START).alias("role"), F.lit(0).alias("good"))

    def segments(x: Column) -> Column:
        segment = lambda text, loss=False: F.struct(text.alias("text"), F.lit(loss).alias("loss"))
        name, then, last = (F.lit(m) for m in template.other)
        out = F.array(segment(F.concat(name, escaped(x["role"], template), then)), segment(escaped(x["text"], template)), segment(last))
        for role, t in template.turns.items():
            known = F.array(segment(F.lit(t.before)), segment(escaped(x["text"], template), t.loss), segment(F.lit(t.after)))
            out = F.when(x["role"] == role, known).otherwise(out)
        return out

    return (
        chats.withColumn("state", F.aggregate("turns", first, step))
        .select(
            "id", F.size("turns").cast("long").alias("n_turns"),
            F.flatten(F.transform("turns", segments)).alias("segments"),
            F.col("state.role").isin(*template.ends).alias("follows_rules"), F.col("state.good").cast("long").alias("good_turns"),
        )
    )


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parsed_turns(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation holds."""
    a, b, c = (re.escape(m) for m in template.other)
    known = [f"{re.escape(t.before)}.*?{re.escape(t.after)}" for t in template.turns.values()]
    found = F.regexp_extract_all(text, F.lit("(?s)" + "|".join([*known, f"{a}.*?{b}.*?{c}"])), F.lit(0))

    def parsed(x: Column) -> Column:
        name, then, last = template.other
        inside = F.substr(x, F.lit(len(name) + 1), F.char_length(x) - len(name) - len(last))
        at = F.instr(inside, then)
        out = F.struct(
            unescaped(F.substr(inside, F.lit(1), at - 1)).alias("role"),
            unescaped(F.substr(inside, at + len(then))).alias("text"),
        )
        for role, t in template.turns.items():
            body = F.substr(x, F.lit(len(t.before) + 1), F.char_length(x) - len(t.before) - len(t.after))
            out = F.when(F.startswith(x, F.lit(t.before)), F.struct(F.lit(role).alias("role"), unescaped(body).alias("text"))).otherwise(out)
        return out

    return F.transform(found, parsed)


def chat_digests(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Format every conversation and digest what is read back from the result."""
    chats = format_chats(turns, template).withColumn("formatted", formatted_text(F.col("segments")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"]))
    read = chats.withColumn("back", parsed_turns(F.col("formatted"), template)).withColumn("learned", F.array_join(learned, ""))
    whole = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("id").alias("conv_id"), F.size("back").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "follows_rules", "good_turns",
    )
