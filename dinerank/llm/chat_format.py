"""Chat formatting: conversations as marked text, with the parts that a model learns from.

A template declares the marks around a turn, which roles may follow which, and which roles are
learned. The roles' order is checked by that finite-state machine. Marks inside a text are escaped
so that they can be restored: any `<` and `|` with only backslashes between them get one more.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = ""


@dataclass(frozen=True)
class Template:
    """How turns are written. `follows` maps a state (the last role, or START) to the roles it allows."""

    turn_begin: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    between: str = "\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


CHAT = Template()


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_escaped(role: Column) -> Column:
    """Roles are one line: backslashes and line ends in them are written as two characters."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_unescaped(role: Column) -> Column:
    plain = F.regexp_replace(unescaped(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    return F.replace(plain, F.lit("\\\\"), F.lit("\\"))


def format_chats(turns: DataFrame, template: Template = CHAT, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation: whether its roles are in order, and its segments of text with a loss flag each.

    Turns are ordered by number, then role and text; a NULL number comes first. NULL roles and
    texts are written as empty. An empty or unknown role is out of order. Rows without a
    conversation id form one conversation. Repeated rows are turns each. The segments, joined,
    are the formatted text.
    """
    own = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    allowed = F.create_map(*[x for state, roles in template.follows.items() for x in (F.lit(state), F.array(*map(F.lit, roles)))])
    state = F.lag("role", 1, START).over(Window.partitionBy("key").orderBy("turn", "role", "text"))
    checked = own.withColumn("in_order", F.coalesce(F.array_contains(F.try_element_at(allowed, state), F.col("role")), F.lit(False)))
    gathered = checked.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"), F.every("in_order").alias("valid"))

    def segments(t: Column) -> Column:
        learned = t["role"].isin(*template.learned)
        before = F.concat(F.lit(template.turn_begin), _role_escaped(t["role"]), F.lit(template.role_end))
        parts = ((before, F.lit(False)), (escaped(t["text"]), learned), (F.lit(template.turn_end + template.between), F.lit(False)))
        return F.array(*(F.struct(a.alias("text"), b.alias("loss")) for a, b in parts))

    return gathered.select(F.col("key").alias(key), "valid", F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_back(text: Column, template: Template = CHAT) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    begin, end = template.turn_begin, template.turn_end + template.between
    pieces = F.filter(F.split(text, r"\Q" + begin + r"\E"), lambda x: x != "")
    split = lambda x: F.struct(_role_unescaped(F.substring_index(x, template.role_end, 1)).alias("role"), unescaped(F.substr(x, F.locate(template.role_end, x) + len(template.role_end), F.length(x) - F.locate(template.role_end, x) - len(template.role_end) + 1 - len(end))).alias("text"))
    return F.transform(pieces, split)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
