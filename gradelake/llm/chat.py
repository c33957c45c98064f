"""Chat formatting from a declarative template.

A template says which role may follow which, how a turn is marked, and whose
text the model is trained on.  Each conversation becomes a list of text segments
with a loss flag each.  A finite-state machine over the roles tells whether the
turns come in a valid order; invalid conversations are formatted too, so callers
choose what to do with them.

Control strings are everything between ``<|`` and ``|>``.  Inside texts and
roles, ``<|`` gets a backslash in the middle (and ``<\\|`` one more), so only the
template's own marks can be read as such, and ``read_chat`` gets every text back.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """Marks of a turn: ``start`` role ``\\n`` text ``end``.  ``follows`` maps
    each role, and '' for the beginning, to the roles that may come next."""

    start: str
    end: str
    trained: tuple[str, ...]
    follows: dict[str, tuple[str, ...]]
    last: tuple[str, ...]


CHATML = Template(
    start="<|im_start|>",
    end="<|im_end|>\n",
    trained=("assistant",),
    follows={"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    last=("assistant",),
)
_LINE_BREAK = "<|n|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def valid_order(roles: Column, template: Template) -> Column:
    """Whether an array of roles takes the template's state machine from the
    beginning to an accepted last role.  The state is the last role; null once a
    role came out of turn."""
    moves = F.array(*[F.struct(F.lit(a).alias("f"), F.lit(b).alias("t")) for a, after in template.follows.items() for b in after])
    step = lambda state, role: F.when(F.array_contains(moves, F.struct(state.alias("f"), role.alias("t"))), role)
    return F.coalesce(F.aggregate(roles, F.lit(""), step).isin(*template.last), F.lit(False))


def format_chats(turns: DataFrame, template: Template = CHATML, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, n_turns, valid, segments, formatted) per conversation.

    ``segments`` is an array of (text, loss); ``formatted`` is their whole text.
    Turns go by number, null first, then by role and text; repeated rows are turns
    of their own.  A null role or text is empty, and an empty role is never valid.
    Rows with a null ``conv_id`` form one conversation.  An empty table gives an
    empty result; other columns are ignored.  A conversation is one training
    example, so it has to fit in a row.
    """
    whole = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    chats = turns.select(F.col(conv_id), whole.alias("_turn")).groupBy(conv_id).agg(F.array_sort(F.collect_list("_turn")).alias("turns"))
    segment = lambda content, loss: F.struct(content.alias("text"), loss.alias("loss"))
    marked = lambda t: F.array(
        segment(F.concat(F.lit(template.start), F.replace(escaped(t["role"]), F.lit("\n"), F.lit(_LINE_BREAK)), F.lit("\n")), F.lit(False)),
        segment(escaped(t["text"]), t["role"].isin(*template.trained)),
        segment(F.lit(template.end), F.lit(False)),
    )
    return (
        chats.select(conv_id, F.size("turns").cast("long").alias("n_turns"), valid_order(F.col("turns.role"), template).alias("valid"), F.flatten(F.transform("turns", marked)).alias("segments"))
        .withColumn("formatted", F.array_join("segments.text", ""))
    )


def read_chat(formatted: Column, template: Template = CHATML) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    pieces = F.split(formatted, "\\Q" + template.start + "\\E")
    head = lambda piece: F.substring_index(piece, "\n", 1)

    def turn(piece: Column) -> Column:
        role = unescaped(F.replace(head(piece), F.lit(_LINE_BREAK), F.lit("\n")))
        begin = F.length(head(piece)) + 2
        text = F.substring(piece, begin, F.length(piece) - begin + 1 - len(template.end))
        return F.struct(role.alias("role"), unescaped(text).alias("text"))

    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def trained_texts(segments: Column) -> Column:
    """The texts under the loss mask, in order."""
    return F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"]))


def chat_report(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """Sizes and checksums of all formatted conversations, read back from them."""
    chats = format_chats(turns, template)
    lines = F.array_join(F.transform(read_chat(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(trained_texts(F.col("segments")), "")
    return chats.select(
        "conv_id",
        F.size(read_chat(F.col("formatted"), template)).cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
