"""Chat formatting: conversations as training text with a loss flag for every segment.

A declarative template names the control strings, the roles that are trained on and the turn
orders it allows. Conversations are folded through those rules as a finite-state machine, and
every turn becomes segments: marker and role, text, end marker. Everything is built from Spark
SQL functions.

Control strings inside texts are escaped so that markers are never forged: ``<`` followed by any
number of backslashes and ``|`` gets one more backslash, and reading takes it away again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, which roles are learned, and which turn may follow which."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    # Next state by state and role; a turn without an entry breaks the order.
    moves: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "instructed",
            ("start", "user"): "asked",
            ("instructed", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )
    final_states: tuple[str, ...] = ("answered",)


CHATML = ChatTemplate()
_LINE_BREAK_IN_ROLE = "<|br|>"


def escape(text: Column) -> Column:
    """Text in which no control string can be read; ``unescape`` gives the original back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _written_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(_LINE_BREAK_IN_ROLE))


def _read_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit(_LINE_BREAK_IN_ROLE), F.lit("\n")))


def format_conversations(rows: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (``text``, ``loss``), ``in_order`` and ``end_state``.

    ``rows`` has ``conv_id, turn, role, text``; other columns are ignored. Turns are taken by
    ``turn``, ties by role and text; repeated rows count as turns of their own. A NULL text or role
    is empty. Conversations that break the turn order are formatted too, with ``in_order`` false.
    The segments' texts on end are the training text; those with ``loss`` are learned.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    moves = F.create_map(*[F.lit(x) for (state, role), to in template.moves.items() for x in (f"{state} {role}", to)])
    end_state = F.aggregate(
        "turns",
        F.lit("start"),
        lambda state, t: F.coalesce(F.try_element_at(moves, F.concat_ws(" ", state, t["role"])), F.lit("broken")),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(template.turn_start), _written_role(t["role"]), F.lit("\n")), no),
                segment(escape(t["text"]), t["role"].isin(*template.learned_roles)),
                segment(F.lit(template.turn_end), no),
            ),
        )
    )
    return turns.select("conv_id", segments.alias("segments"), end_state.alias("end_state")).withColumn(
        "in_order", F.col("end_state").isin(*template.final_states)
    )


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns (``role``, ``text``) written in a formatted conversation."""
    written = F.split(formatted, _literal(template.turn_start))
    return F.transform(
        F.slice(written, F.lit(2), F.size(written)),
        lambda t: F.struct(
            _read_role(F.substring_index(t, "\n", 1)).alias("role"),
            unescape(
                F.regexp_replace(F.regexp_replace(t, r"\A[^\n]*\n", ""), _literal(template.turn_end) + r"\z", "")
            ).alias("text"),
        ),
    )


def _literal(text: str) -> str:
    return "".join(f"\\x{{{ord(c):x}}}" for c in text)


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and report, read back from the result, their turns and learned text."""
    formatted = format_conversations(rows).select(
        "conv_id",
        "in_order",
        F.array_join("segments.text", "").alias("formatted"),
        # Each text on its own: the end of one and the beginning of the next may look like an escape together.
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
    )
    turns = formatted.withColumn("turns", read_turns(F.col("formatted")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
        "in_order",
    )
