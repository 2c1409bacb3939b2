"""Chat conversations as training text that reads back to exactly the turns it was made from.

Every turn is rendered between the markers of its role and read back by the same grammar. A turn
whose text holds a marker doesn't read back, so its markers are escaped: a backslash goes behind
their first character, one more where there are some already. Only column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What opens and closes a turn of these roles; a turn of any other role names it.
MARKERS = {"system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
ROLE_OPEN, ROLE_CLOSE = "[ROLE]", "[/ROLE]"

_NAMES = r"(/?(?:SYSTEM_PROMPT|INST|ROLE)\]|/?s>)"
_MARKER = r"([\[<])(\\*)" + _NAMES
_ESCAPED = r"([\[<])\\(\\*)" + _NAMES
_TURN = r"(?s)\[SYSTEM_PROMPT\].*?\[/SYSTEM_PROMPT\]|\[INST\].*?\[/INST\]|.*?</s>"


def escape(text: Column) -> Column:
    """Make every marker in a text plain text."""
    return F.regexp_replace(text, _MARKER, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _rendered(role: Column, text: Column) -> Column:
    """The parts of one turn: what opens it, its text, what closes it."""
    turn = F.array(F.concat(F.lit(ROLE_OPEN), role, F.lit(ROLE_CLOSE)), text, F.lit(MARKERS["assistant"][1]))
    for name, (before, after) in MARKERS.items():
        turn = F.when(role == name, F.array(F.lit(before), text, F.lit(after))).otherwise(turn)
    return turn


def _read_turn(turn: Column) -> Column:
    """The role and text of one rendered turn."""
    end = MARKERS["assistant"][1]
    inside = lambda before, after: F.substr(turn, F.lit(len(before) + 1), F.length(turn) - len(before) - len(after))
    named = inside(ROLE_OPEN, end)
    at = F.instr(named, ROLE_CLOSE)
    found = F.when(
        F.startswith(turn, F.lit(ROLE_OPEN)),
        F.struct(unescape(F.substr(named, F.lit(1), at - 1)).alias("role"), unescape(F.substr(named, at + len(ROLE_CLOSE))).alias("text")),
    ).otherwise(F.struct(F.lit("assistant").alias("role"), unescape(inside("", end)).alias("text")))
    for name in ("system", "user"):
        before, after = MARKERS[name]
        found = F.when(F.startswith(turn, F.lit(before)), F.struct(F.lit(name).alias("role"), unescape(inside(before, after)).alias("text"))).otherwise(found)
    return found


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation in order, each with its ``role`` and ``text``."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), _read_turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Columns ``conv_id, formatted, segments`` for every conversation of ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns go by ``turn``
    (NULL first), ties by role and rendered text; repeated rows are repeated turns. A NULL text or
    role is an empty one, and rows without a ``conv_id`` make one conversation. ``segments`` cuts
    ``formatted`` into pieces with a flag ``loss``, true for what the assistant says, on which a
    model is trained. A turn is rendered, read back and, where that differs, escaped on its own
    row, before the turns of a conversation meet; one conversation is one row of the result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    markers = F.when(role.isin(*MARKERS), F.when(role == "assistant", 1).otherwise(2)).otherwise(3)
    named = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), markers.alias("markers"))
    plain = named.withColumn("parts", _rendered(F.col("role"), F.col("text")))
    whole = F.array_join("parts", "")
    same = (F.regexp_count(whole, F.lit(_MARKER)) == F.col("markers")) & (parse(whole) == F.array(F.struct("role", "text")))
    checked = plain.withColumn("parts", F.when(same, F.col("parts")).otherwise(_rendered(escape(F.col("role")), escape(F.col("text")))))
    again = parse(whole) == F.array(F.struct("role", "text"))
    parts = F.when(again, F.col("parts")).otherwise(F.raise_error(F.lit("a turn doesn't read back from its rendered text")))
    ordered = checked.select("conv_id", F.struct("turn", "role", parts.alias("parts")).alias("said")).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    pieces = F.transform("said", lambda t: F.array(
        F.struct(t.parts[0].alias("text"), F.lit(False).alias("loss")),
        F.struct(t.parts[1].alias("text"), (t.role == "assistant").alias("loss")),
        F.struct(t.parts[2].alias("text"), F.lit(False).alias("loss")),
    ))
    return ordered.select("conv_id", F.flatten(pieces).alias("segments")).select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")
