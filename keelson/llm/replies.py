"""Chat formatting of quoted mail: who answers whom, in reply order and without quotes.

Messages quote earlier ones with ``>`` before each line, nested quotes with
several. Every quoted line is normalised, hashed and joined with the lines
that messages wrote themselves. A message answers the one that most of its
once-quoted lines come from; where it quotes nothing, a nested quote in a
later message may still tell. Replies form threads, and each message gets the
first message of its thread and its depth below it, found by doubling the
distance followed in each step. Sorted by thread, depth and turn, every
message comes after the one that it answers.

All keys hold the conversation and the turn or line, so a conversation with
very many messages is spread over tasks. Rows that repeat a conversation and
turn count once (the smallest text); rows without either are left out; a null
text is empty. A line written several times belongs to its first writer.
Columns other than those named are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import batch
from keelson.session import ensure_checkpoint_dir

QUOTED = re.compile(r"((?:[ \t]*>)+)[ \t]?(.*)", re.DOTALL)
INTRODUCTION = re.compile(r"\s*(?:On|Am|Le|El)\b.*:\s*$")

PARSED = ("conv_id long, turn long, role string, text string, own array<long>, "
          "quotes array<struct<level: int, line: long>>")
PARSED_ARROW = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                          ("own", pa.list_(pa.int64())),
                          ("quotes", pa.list_(pa.struct([("level", pa.int32()), ("line", pa.int64())])))])


def line_hash(line: str) -> int | None:
    """Hash of a line's words in lower case; None for a blank line."""
    words = line.lower().split()
    return int.from_bytes(blake2b(" ".join(words).encode(), digest_size=8).digest(), "big", signed=True) if words else None


def parse_message(text: str | None) -> tuple[str, list[int], list[dict]]:
    """The message's own text, the hashes of its own lines, and (level, line) of its quoted lines."""
    own, quotes = [], []
    for line in (text or "").split("\n"):
        if found := QUOTED.fullmatch(line):
            if own and INTRODUCTION.fullmatch(own[-1]) and not (quotes and quotes[-1]["at"] == len(own)):
                own.pop()  # "On ... they wrote:" belongs to the quote
            quotes.append({"level": found[1].count(">"), "line": line_hash(found[2]), "at": len(own)})
        else:
            own.append(line)
    return ("\n".join(own).strip(), [h for line in own if (h := line_hash(line)) is not None],
            [{"level": q["level"], "line": q["line"]} for q in quotes if q["line"] is not None])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        parsed = [parse_message(t) for t in part.column("text").to_pylist()]
        yield batch(PARSED_ARROW, *(part.column(c) for c in ("conv_id", "turn", "role")), *map(list, zip(*parsed)))


def thread_depths(parents: DataFrame) -> DataFrame:
    """(conv_id, turn, thread, depth) from (conv_id, turn, parent), where a first message has a null parent."""
    ensure_checkpoint_dir(parents.sparkSession)
    done = parents.where("parent is null").select("conv_id", "turn", F.col("turn").alias("thread"), F.lit(0).alias("depth"))
    open_ = parents.where("parent is not null").select("conv_id", "turn", F.col("parent").alias("above"), F.lit(1).alias("up"))
    done, open_ = done.checkpoint(), open_.checkpoint()
    while not open_.isEmpty():
        # Followed as far as the message above has been followed itself.
        ended = open_.join(done.select("conv_id", F.col("turn").alias("above"), "thread", "depth"), ["conv_id", "above"])
        further = open_.join(open_.select("conv_id", F.col("turn").alias("above"), F.col("above").alias("next"),
                                          F.col("up").alias("more")), ["conv_id", "above"])
        done = done.union(ended.select("conv_id", "turn", "thread", F.col("up") + F.col("depth"))).checkpoint()
        open_ = further.select("conv_id", "turn", F.col("next").alias("above"), (F.col("up") + F.col("more")).alias("up")).checkpoint()
    return done


def reply_order(messages: DataFrame) -> DataFrame:
    """(conv_id, thread, depth, turn, parent, role, text, chat) for (conv_id, turn, role, text).

    ``text`` is free of quotes and ``chat`` is the message between role
    markers, as a chat template has it. The rows are range-partitioned and
    sorted by their first four columns.
    """
    parsed = (messages.where("conv_id is not null and turn is not null")
              .groupBy(F.col("conv_id").cast("long"), F.col("turn").cast("long"))
              .agg(F.min(F.struct(F.coalesce("text", F.lit("")).alias("text"), "role")).alias("m"))
              .select("conv_id", "turn", "m.role", "m.text").mapInArrow(_parse, PARSED))
    ensure_checkpoint_dir(messages.sparkSession)
    parsed = parsed.checkpoint()

    writers = (parsed.select("conv_id", "turn", F.explode("own").alias("line"))
               .groupBy("conv_id", "line").agg(F.min("turn").alias("source")))
    sources = (parsed.select("conv_id", "turn", F.inline("quotes")).join(writers, ["conv_id", "line"])
               .where("source < turn").groupBy("conv_id", "turn", "level", "source").agg(F.count("*").alias("n"))
               .groupBy("conv_id", "turn", "level").agg(F.max(F.struct("n", "source")).alias("s"))
               .select("conv_id", "turn", "level", "s.source"))
    direct = sources.where("level = 1").select("conv_id", "turn", F.col("source").alias("parent"))
    # What one message quotes at neighbouring levels: the inner one was answered by the outer one.
    inner = sources.select("conv_id", F.col("turn").alias("by"), (F.col("level") - 1).alias("level"), F.col("source").alias("parent"))
    told = (sources.select("conv_id", F.col("turn").alias("by"), "level", F.col("source").alias("turn"))
            .join(inner, ["conv_id", "by", "level"]).where("parent < turn")
            .groupBy("conv_id", "turn").agg(F.max("parent").alias("told")))
    parents = (parsed.select("conv_id", "turn").join(direct, ["conv_id", "turn"], "left").join(told, ["conv_id", "turn"], "left")
               .select("conv_id", "turn", F.coalesce("parent", "told").alias("parent"))).checkpoint()
    chat = F.concat(F.lit("<|"), F.coalesce("role", F.lit("user")), F.lit("|>\n"), "text", F.lit("\n<|end|>\n"))
    return (parsed.select("conv_id", "turn", "role", "text").join(parents, ["conv_id", "turn"])
            .join(thread_depths(parents), ["conv_id", "turn"])
            .select("conv_id", "thread", "depth", "turn", "parent", "role", "text", chat.alias("chat"))
            .repartitionByRange("conv_id", "thread", "depth", "turn").sortWithinPartitions("conv_id", "thread", "depth", "turn"))
