"""Chat records of different layouts in one template, with a loss mask.

The layout of a table is recognised by a fingerprint: a hash of its nested field paths.
It selects a declared mapping, SQL expressions that turn the record into canonical turns
(conversation, place, role, text). Built-in functions only.

The template marks turns with control strings. Where a text holds one, a backslash is put
after its first character; a text that holds such a backslashed string gets one more. So
no text can end its turn early, and removing one backslash gives back every text exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Mappings by field paths: one row per turn ("rows"), or an array of (role, text).
LAYOUTS = {
    ("role", "text", "turn"): "rows",
    ("messages[].content", "messages[].role"): "transform(messages, m -> struct(m.role as role, m.content as text))",
    ("conversations[].from", "conversations[].value"):
        "transform(conversations, m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end as role, m.value as text))",
    ("prompt", "response"): "array(struct('user' as role, prompt as text), struct('assistant' as role, response as text))",
    ("completion", "prompt"): "array(struct('user' as role, prompt as text), struct('assistant' as role, completion as text))",
    ("instruction", "output"): "array(struct('user' as role, instruction as text), struct('assistant' as role, output as text))",
    ("input", "instruction", "output"):
        "array(struct('user' as role, concat_ws('\\n\\n', instruction, nullif(input, '')) as text), struct('assistant' as role, output as text))",
}

#: Control strings around a turn, by role. Other roles are named inside their turn.
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL = r"(/?s>|/?INST\]|/?ROLE\]|TEXT\])"
TURN = r"(?s)(\[INST\].*?\[/INST\]|<s>.*?</s>|\[ROLE\].*?\[/ROLE\])"


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """Paths of the leaves below a type: ``messages[].role``."""
    if isinstance(kind, T.StructType):
        dot = "." if prefix else ""
        return [path for field in kind for path in field_paths(field.dataType, f"{prefix}{dot}{field.name}")]
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def mapping_for(schema: T.StructType) -> str:
    """The mapping of the layout whose fields a table has all of.

    Of several layouts the one with most fields counts, then the one listed first. Further
    fields are ignored, also those that other layouts know.
    """
    by_print = {fingerprint(layout): mapping for layout, mapping in LAYOUTS.items()}
    paths = field_paths(schema)
    for layout in sorted(LAYOUTS, key=len, reverse=True):
        own = fingerprint([path for path in paths if path in layout])
        if own == fingerprint(layout):
            return by_print[own]
    raise ValueError(f"no chat layout has its fields among {sorted(paths)}")


def canonical_turns(records: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Records of any declared layout as rows ``conv_id, turn, role, text``.

    NULL roles and texts become empty text. A record with a NULL or empty message list has
    no turns.
    """
    mapping, conv = mapping_for(records.schema), F.col(id_column).alias("conv_id")
    if mapping == "rows":
        rows = records.select(conv, F.col("turn").cast("long").alias("turn"), "role", "text")
    else:
        rows = (records.select(conv, F.posexplode(F.expr(mapping)).alias("turn", "said"))
                .select("conv_id", F.col("turn").cast("long").alias("turn"), "said.role", "said.text"))
    return rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def format_chats(turns: DataFrame) -> DataFrame:
    """Canonical turns to ``conv_id, formatted, loss_spans``, a row per conversation.

    Turns follow by ``turn`` (NULL first), then role and text; repeated rows all stay.
    ``loss_spans`` are the places (start from 0, length; in characters of ``formatted``)
    of what an assistant said. A conversation is one record, so its turns must fit in a
    row; NULL ids form one conversation.
    """
    role, text = F.col("role"), escaped(F.col("text"))
    opening = F.concat(F.lit(OTHER[0]), escaped(role), F.lit(OTHER[1]))
    closing = F.lit(OTHER[2])
    for name, (first, last) in MARKS.items():
        opening, closing = F.when(role == name, first).otherwise(opening), F.when(role == name, last).otherwise(closing)
    pieces = turns.select("conv_id", "turn", "role", "text", opening.alias("opening"), text.alias("said"), closing.alias("closing"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    length = F.length("opening") + F.length("said") + F.length("closing")
    before = F.coalesce(F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = pieces.select("conv_id", "role", F.row_number().over(order).alias("at"), F.concat("opening", "said", "closing").alias("piece"),
                           (before + F.length("opening")).alias("start"), F.length("said").alias("length"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "piece", "role", "start", "length"))).alias("pieces"))
    spoken = F.filter("pieces", lambda p: p["role"] == "assistant")
    return whole.select("conv_id", F.array_join("pieces.piece", "").alias("formatted"),
                        F.transform(spoken, lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    def turn(piece: Column) -> Column:
        inner = lambda first, last: F.substring(piece, F.lit(len(first) + 1), F.length(piece) - len(first) - len(last))
        rest = inner(OTHER[0], OTHER[2])
        role, text = F.substring_index(rest, OTHER[1], 1), F.substring(rest, F.locate(OTHER[1], rest) + len(OTHER[1]), F.length(rest))
        for name, (first, last) in MARKS.items():
            own = F.startswith(piece, F.lit(first))
            role, text = F.when(own, name).otherwise(role), F.when(own, inner(first, last)).otherwise(text)
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1)), turn)


def loss_texts(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, as they were said."""
    return F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"].cast("int") + 1, s["length"])))
