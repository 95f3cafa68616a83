"""Conversations from quoting messages, as mail and forum archives hold them.

A line's quote level is its number of leading ``>`` marks.  Every quoted line is a
passage that the answered message says in its own words, so hashed lines find the
original, also if a reply quotes only some of it, answers between the quotes or leaves
out what was quoted before.  Deeper levels only choose between several originals.  The
links order each conversation by reply, and every message keeps only its own words.
Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywatch.functions.ordered import running_total
from skywatch.session import materialize

_QUOTE = r"^(?:>[ \t]?)+"


def _lines(text: Column, level: int) -> Column:
    """The lines of one quote level, without their marks."""
    marks = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _QUOTE, 0), "[^>]", ""))
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: marks(line) == level)
    return F.transform(lines, lambda line: F.regexp_replace(line, _QUOTE, ""))


def own_words(text: Column) -> Column:
    """What a message says itself."""
    return F.trim(F.array_join(_lines(text, 0), "\n"), F.lit(" \n\t\r"))


def _passages(text: Column, level: int) -> Column:
    """Hashes of the lines of one quote level, whatever their letter case and white space; empty lines say nothing."""
    plain = F.transform(_lines(text, level), lambda line: F.trim(F.regexp_replace(F.lower(line), r"\s+", " ")))
    return F.transform(F.filter(plain, lambda line: line != ""), lambda line: F.xxhash64(line))


def _found(replies: DataFrame, originals: DataFrame, keys: dict[str, str], name: str) -> DataFrame:
    """Add ``name``: the least message whose columns equal the reply's, each original column under its reply's name.

    Originals with equal keys are one row, so no pairs of copies arise.  A message is not its own original.
    """
    first = originals.groupBy(*[F.col(o).alias(f"_{r}") for r, o in keys.items()]).agg(
        F.min("message").alias("_least"), F.max("message").alias("_most"))
    other = F.when(F.col("_least") != F.col("message"), F.col("_least")).when(
        F.col("_most") != F.col("message"), F.col("_most"))
    same = [F.col(r) == F.col(f"_{r}") for r in keys]
    return (replies.join(first, same, "left").withColumn(name, other)
            .drop("_least", "_most", *[f"_{r}" for r in keys]))


def link_replies(messages: DataFrame) -> DataFrame:
    """``message``, ``role``, own ``text`` and ``reply_to`` of every message.

    Reads ``message`` (a long number that names it), ``role`` and ``text``; rows without
    ``message`` take no part, those with one ``message`` count once, and other columns are
    ignored.  The original of a reply is, in this order, a message that

    1. says all that the reply quotes and nothing else, and quoted what is quoted at the second level;
    2. says all of it and nothing else;
    3. says the quoted line that the fewest messages say, and quoted what is quoted at the second level;
    4. says that line.

    Of several, the one with the least ``message`` is meant (the greatest, if the reply
    itself is the least).  A message that quotes nothing, or nothing anybody said, starts
    a conversation.
    """
    text = F.col("m.text")
    parsed = materialize(
        messages.where("message is not null").groupBy("message").agg(F.min(F.struct("text", "role")).alias("m"))
        .select("message", "m.role", own_words(text).alias("text"), *[_passages(text, i).alias(f"level{i}") for i in range(3)])
        .withColumns({f"all{i}": F.xxhash64(f"level{i}") for i in range(3)}), "messages")
    said = parsed.select("message", "all1", F.explode(F.array_distinct("level0")).alias("line"))
    speakers = said.groupBy("line").agg(F.count("*").alias("speakers"))
    quoted = parsed.select("message", F.posexplode("level1").alias("place", "line"))
    rarest = (quoted.join(speakers, "line").groupBy("message")
              .agg(F.min(F.struct("speakers", "place", "line")).alias("found")).select("message", "found.line"))
    replies = parsed.where(F.size("level1") > 0).select("message", "all1", "all2").join(rarest, "message", "left")
    replies = _found(replies, parsed, {"all1": "all0", "all2": "all1"}, "whole_in_context")
    replies = _found(replies, parsed, {"all1": "all0"}, "whole")
    replies = _found(replies, said, {"line": "line", "all2": "all1"}, "part_in_context")
    replies = _found(replies, said, {"line": "line"}, "part")
    original = F.coalesce("whole_in_context", "whole", "part_in_context", "part")
    return (parsed.select("message", "role", "text")
            .join(replies.select("message", original.alias("reply_to")), "message", "left"))


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Every message without quotes, placed in its conversation.

    Adds to ``link_replies``: ``conversation`` (its first message), ``depth``
    (replies since then), ``position`` (from 0; answers follow what they answer,
    then by ``message``) and ``turn``, the message as a chat turn in JSON.
    Messages that quote each other in a ring have no first one: they stay in the
    conversation of some message of the ring.
    """
    linked = materialize(link_replies(messages), "replies")
    above = linked.select("message", F.coalesce("reply_to", "message").alias("top"),
                          F.col("reply_to").isNotNull().cast("long").alias("depth"))
    before = None
    for _ in range(linked.count().bit_length() + 1):     # each pass doubles the distance looked up
        above = materialize(above, "above")
        total = above.agg(F.sum("depth")).first()[0]
        if total == before:
            break
        before = total
        higher = above.select(F.col("message").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        above = (above.join(higher, "top")
                 .select("message", F.col("higher").alias("top"), (F.col("depth") + F.col("more")).alias("depth")))
    # A conversation is counted in parts, as one much-quoted message may start most of them.
    part = F.col("depth") * 1024 + F.shiftright("message", 54)
    placed = running_total(above.withColumnRenamed("top", "conversation").withColumn("one", F.lit(1)), "one",
                           ["depth", "message"], part, "place", by=["conversation"])
    return (linked.join(placed, "message")
            .select("conversation", (F.col("place") - 1).alias("position"), "message", "reply_to", "depth", "role", "text",
                    F.to_json(F.struct("role", F.col("text").alias("content"))).alias("turn")))
