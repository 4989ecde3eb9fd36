r"""Chat formatting: records of many layouts become turns, and turns become one training text.

A record is a JSON object.  Its nested field paths, without values and types,
are hashed to a fingerprint, and the fingerprint picks the mapping that turns
the record into ``role`` and ``text`` pairs.  ``LAYOUTS`` declares each mapping
with the paths it is for; callers may pass more.  A record that is no JSON or
has an unknown layout keeps its row, with null turns.  One that is JSON but
larger than a variant can be (128 MiB) is an error, so that no text goes missing
unnoticed.

A turn is written as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>``
and a line feed.  What looks like a control string inside a role or text (also
one of the ``[INST]`` family) gets a backslash after its first character, or one
more if it has some, so reading takes exactly one away.  The loss mask covers
what assistants say and nothing else.  Null roles and texts count as empty, and
line feeds in a role become spaces.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveycat.llm.columns import drop_names, free_name

START, STOP = "<|im_start|>", "<|im_end|>"
_CONTROL = r"(?=\||/?s>|</?SYS>>|/?INST\])"
TURNS = "array<struct<role:string,text:string>>"
PARSED_LENGTH = 20_000_000


def _pair(role: str, field: str) -> str:
    return f"struct('{role}' AS role, variant_get(record, '$.{field}', 'string') AS text)"


def _listed(field: str, role: str, text: str, role_sql: str) -> str:
    items = f"variant_get(record, '$.{field}', 'array<struct<{role}:string,{text}:string>>')"
    return f"transform({items}, t -> struct({role_sql} AS role, t.{text} AS text))"


_FROM = "CASE t.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE t.`from` END"
_TASK = ("struct('user' AS role, concat_ws('\n\n', variant_get(record, '$.instruction', 'string'), "
         "nullif(variant_get(record, '$.input', 'string'), '')) AS text)")
#: Field paths of a layout, as ``field_paths`` writes them, and the SQL that maps ``record`` to its turns.
LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": _listed("messages", "role", "content", "t.role"),
    "OBJECT<messages: ARRAY<>>": f"CAST(array() AS {TURNS})",
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": _listed("conversations", "`from`", "value", _FROM),
    "OBJECT<conversations: ARRAY<>>": f"CAST(array() AS {TURNS})",
    "OBJECT<prompt, response>": f"array({_pair('user', 'prompt')}, {_pair('assistant', 'response')})",
    "OBJECT<prompt, response, system>":
        f"array({_pair('system', 'system')}, {_pair('user', 'prompt')}, {_pair('assistant', 'response')})",
    "OBJECT<completion, prompt>": f"array({_pair('user', 'prompt')}, {_pair('assistant', 'completion')})",
    "OBJECT<instruction, output>": f"array({_TASK}, {_pair('assistant', 'output')})",
    "OBJECT<input, instruction, output>": f"array({_TASK}, {_pair('assistant', 'output')})",
}


def parse_record(text: Column) -> Column:
    """JSON text as a variant, null if it is no JSON.

    ``try_parse_json`` is also null for strings of more than ``PARSED_LENGTH``
    characters, so longer records are read once more without that limit.
    """
    options = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    whole = F.from_json(text, "variant", options)
    oversized = F.from_json(text, "map<string,string>", options).isNotNull()
    error = F.raise_error(F.lit("A chat record is larger than a variant can be")).cast("variant")
    return F.coalesce(F.try_parse_json(text), F.when(F.length(text) > PARSED_LENGTH, F.coalesce(whole, F.when(oversized, error))))


def field_paths(record: Column) -> Column:
    """The nested field names of a variant, sorted, such as ``OBJECT<messages: ARRAY<OBJECT<content, role>>>``."""
    kinds = r"STRING|VOID|BOOLEAN|BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)|DATE|TIMESTAMP|TIMESTAMP_NTZ|BINARY|VARIANT"
    return F.regexp_replace(F.schema_of_variant(record), rf"(: |(?<=ARRAY<))({kinds})(?=[,>])", "")


def to_turns(records: DataFrame, record_col: str = "record", layouts: Mapping[str, str] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout long`` (the fingerprint) and ``turns``, an array of ``role, text``.

    ``record_col`` holds JSON text and is dropped; columns with the new names are replaced.
    """
    rest = [c for c in drop_names(records, ["layout", "turns", record_col]).columns]
    parsed = records.select(*[f"`{c}`" for c in rest], parse_record(F.col(record_col)).alias("record"))
    known = parsed.withColumn("layout", F.when(F.col("record").isNotNull(), F.xxhash64(field_paths(F.col("record")))))
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in layouts.items():
        turns = F.when(F.col("layout") == F.xxhash64(F.lit(paths)), F.expr(mapping).cast(TURNS)).otherwise(turns)
    return known.withColumn("turns", turns).drop("record")


def escape(text: Column) -> Column:
    """The text with one more backslash in each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def format_turns(rows: DataFrame, turns_col: str = "turns") -> DataFrame:
    """``rows`` with ``formatted``, the training text, and ``loss_spans``, an array of ``start, end`` in code points."""
    safe = F.transform(turns_col, lambda t: F.struct(
        F.concat(F.lit(START), F.translate(escape(F.coalesce(t["role"], F.lit(""))), "\n", " "), F.lit("\n")).alias("head"),
        escape(F.coalesce(t["text"], F.lit(""))).alias("body"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learn")))
    tail = STOP + "\n"

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(tail)).alias("at"),
                        F.when(turn["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    first = F.expr("struct(0 AS at, CAST(array() AS array<struct<start:int,end:int>>) AS spans)")
    parts = free_name(rows, "parts")
    return (rows.withColumn(parts, safe)
            .withColumn("formatted", F.array_join(F.transform(parts, lambda t: F.concat(t["head"], t["body"], F.lit(tail))), ""))
            .withColumn("loss_spans", F.aggregate(parts, first, step)["spans"]).drop(parts))


def read_turns(formatted: Column) -> Column:
    """The ``role, text`` pairs of a formatted text."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text")))


def read_loss(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, one after the other."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
