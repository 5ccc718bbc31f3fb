"""Conversations formatted as prefix trees.

Conversations often start with the same turns.  Packed as a tree, a shared
start is written once, followed by each continuation depth-first.  Every
segment carries the position it has in its conversation and the
intervals of its ancestors, which are all that attention may see besides the
segment itself, so training on a pack equals training on its conversations one by one.

Texts, positions and intervals count characters (code points).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PACK_CHARS = 1 << 18
"""A pack is closed when it has this many characters; the next one repeats the path to where it goes on."""

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
_INTERVAL = "struct<start: int, end: int>"
PACK_SCHEMA = (
    "text string, "
    f"segments array<struct<start: int, end: int, position: int, parent: int, ancestors: array<{_INTERVAL}>, loss: {_INTERVAL}>>, "
    "conversations array<struct<id: {id}, segment: int>>"
)


def escape(text: Column) -> Column:
    """Keep texts from containing control strings: a ``|`` after ``<`` gets one more ``|``."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\|+)", r"<$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\|(\|+)", r"<\1", text)


def _escape_role(role: Column) -> Column:
    role = F.replace(escape(role), F.lit("\\"), F.lit("\\\\"))
    return F.replace(role, F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", pack_chars: int = PACK_CHARS) -> DataFrame:
    """Pack conversations into prefix trees; one row per pack.

    ``turns`` has a row per turn: the id, ``turn`` (its order), ``role`` and ``text``.  Equal turn numbers are ordered by role and
    text, NULL numbers come first, and a NULL role or text is empty; repeated rows are turns of their own.  Rows without an id are one conversation.

    A pack has its ``text``, its ``segments`` in depth-first order and its ``conversations``, each with its last segment.  A segment is
    one turn: where it stands, its first ``position``, its ``parent`` segment (-1 at the top), the intervals of its ``ancestors``, and the
    part that the ``loss`` covers (an assistant's words; NULL for other turns).

    Conversations are sorted by their turns, so equal starts stand next to each other however many there are, and no start has to fit into one task.
    """
    id_type = turns.schema[id_col].dataType.simpleString()
    rendered = F.struct(
        F.concat(F.lit(START), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n")).alias("head"),
        escape(F.col("text")).alias("body"),
        F.coalesce(F.col("role") == "assistant", F.lit(False)).alias("learn"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), rendered.alias("made"))))
    conversations = turns.groupBy(F.col(id_col).alias("id")).agg(F.transform(ordered, lambda t: t["made"]).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["head"], t["body"]))
    sorted_rows = conversations.withColumn("path", path).repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    return sorted_rows.select("id", "turns").mapInArrow(_packer(pack_chars), PACK_SCHEMA.format(id=id_type))


def _packer(limit: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema: pa.Schema | None = None
        texts: list[str] = []
        segments: list[dict] = []
        members: list[dict] = []
        path: list[tuple[tuple[str, str], int]] = []  # turns of the last conversation and their segments
        size = 0

        def close() -> pa.RecordBatch:
            nonlocal size
            row = {"text": "".join(texts), "segments": list(segments), "conversations": list(members)}
            for held in (texts, segments, members, path):
                held.clear()
            size = 0
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            schema = schema or _pack_schema(batch.schema.field("id").type)
            for conversation in batch.to_pylist():
                turns = conversation["turns"]
                shared = 0
                while shared < min(len(path), len(turns)) and path[shared][0] == (turns[shared]["head"], turns[shared]["body"]):
                    shared += 1
                del path[shared:]
                for turn in turns[shared:]:
                    parent = path[-1][1] if path else -1
                    above = segments[parent] if path else None
                    ancestors = [dict(x) for x in above["ancestors"]] if above else []
                    if above and ancestors and ancestors[-1]["end"] == above["start"]:
                        ancestors[-1]["end"] = above["end"]
                    elif above:
                        ancestors.append({"start": above["start"], "end": above["end"]})
                    text = f"{turn['head']}{turn['body']}{END}\n"
                    body = size + len(turn["head"])
                    segments.append(
                        {
                            "start": size,
                            "end": size + len(text),
                            "position": above["position"] + above["end"] - above["start"] if above else 0,
                            "parent": parent,
                            "ancestors": ancestors,
                            "loss": {"start": body, "end": body + len(turn["body"])} if turn["learn"] else None,
                        }
                    )
                    texts.append(text)
                    size += len(text)
                    path.append(((turn["head"], turn["body"]), len(segments) - 1))
                members.append({"id": conversation["id"], "segment": path[-1][1]})
                if size >= limit:
                    yield close()
        if members:
            yield close()

    return pack


def _pack_schema(id_type: pa.DataType) -> pa.Schema:
    interval = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    segment = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("parent", pa.int32()), ("ancestors", pa.list_(interval)), ("loss", interval)])
    return pa.schema([("text", pa.string()), ("segments", pa.list_(segment)), ("conversations", pa.list_(pa.struct([("id", id_type), ("segment", pa.int32())])))])


def read_conversations(packs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Read the conversations back from packs.

    Returns one row per conversation: its id, ``turns`` (role and text as they were given), ``learned`` (the texts
    under the loss mask, joined without anything between) and ``formatted`` (all that its last segment can attend to, and that segment).
    """
    id_type = packs.schema["conversations"].dataType.elementType["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in batch.to_pylist():
                text, segments = pack["text"], pack["segments"]
                rows = []
                for member in pack["conversations"]:
                    last = segments[member["segment"]]
                    formatted = "".join(text[x["start"] : x["end"]] for x in [*last["ancestors"], last])
                    learned, at = [], member["segment"]
                    while at >= 0:
                        if loss := segments[at]["loss"]:
                            learned.append(unescape(text[loss["start"] : loss["end"]]))
                        at = segments[at]["parent"]
                    turns = [{"role": _unescape_role(role), "text": unescape(body)} for role, body in _TURN.findall(formatted)]
                    rows.append({"id": member["id"], "turns": turns, "learned": "".join(reversed(learned)), "formatted": formatted})
                turn = pa.struct([("role", pa.string()), ("text", pa.string())])
                id_kind = batch.schema.field("conversations").type.value_type.field("id").type
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("id", id_kind), ("turns", pa.list_(turn)), ("learned", pa.string()), ("formatted", pa.string())]))

    schema = f"id {id_type}, turns array<struct<role: string, text: string>>, learned string, formatted string"
    return packs.select("text", "segments", "conversations").mapInArrow(read, schema).withColumnRenamed("id", id_col)


def conversation_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format all conversations and summarise what is read back from the packs, one row per conversation."""
    back = read_conversations(format_conversations(turns, id_col), id_col)
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        id_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
