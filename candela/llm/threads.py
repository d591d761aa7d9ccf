"""Conversations from messages that quote what they answer.

A reply repeats the message before it, or parts of it, behind ``>`` marks, and
what that one quoted behind two. The quoted passages, their lines and sentences
are matched with those of the original messages by hash, which gives every
message its parent; each thread then reads from its first message to a last
one, without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.staging import stage

QUOTE_MARKS = r"^(?:[ \t]*>)+"
ATTRIBUTION = r"^On .{1,200} wrote:\s*$"

#: Where a sentence or a paragraph ends. Sentences match their quotes even if
#: the lines were wrapped anew.
SENTENCE_END = r"\n\s*\n|(?<=[.!?])\s+|(?<=[。！？])"

#: Ranges of message ids in which postings of a passage are looked up.
ID_RANGES = 200


def _passage(lines: Column, level: int) -> Column:
    """The lines at one quote level, as written, without their marks."""
    return F.array_join(F.transform(F.filter(lines, lambda x: x.level == level), lambda x: x.body), "\n")


def _folded(text: Column) -> Column:
    """Text in lower case with white space folded."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _keys(passage: Column, answered: Column) -> Column:
    """Hashes that a passage shares with its quotes: of its words, of them with
    the passage they answer, and of each line and sentence. Null if it has no
    words."""
    words = _folded(passage)
    whole = F.array(F.xxhash64(F.lit("whole"), words), F.xxhash64(F.lit("answer"), words, _folded(answered)))
    parts = F.transform(F.concat(F.split(passage, "\n"), F.split(passage, SENTENCE_END)), _folded)
    hashes = F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.xxhash64(F.lit("part"), p))
    return F.when(words != "", F.array_distinct(F.concat(whole, hashes)))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """message_id, role, body (own words) and the keys that link messages: own,
    of the own words, and quoted, of the passage they answer. Null text is an
    empty message."""
    lines = F.transform(
        F.filter(F.split(F.coalesce("text", F.lit("")), "\r?\n"), lambda line: ~line.rlike(ATTRIBUTION)),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 0), "[^>]", "")).alias("level"),
            F.regexp_replace(line, QUOTE_MARKS + " ?", "").alias("body"),
        ),
    )
    levels = messages.select("message_id", "role", lines.alias("lines")).select(
        "message_id", "role", *(_passage(F.col("lines"), n).alias(f"level_{n}") for n in range(3))
    )
    return levels.select(
        "message_id",
        "role",
        F.regexp_replace("level_0", r"\A\s+|\s+\z", "").alias("body"),
        _keys(F.col("level_0"), F.col("level_1")).alias("own"),
        _keys(F.col("level_1"), F.col("level_2")).alias("quoted"),
    )


def latest_postings(parsed: DataFrame) -> DataFrame:
    """message_id and found: for each quoted key the latest earlier message
    that has it as its own.

    Keys are looked up within ranges of message ids, and across them by the
    latest posting of each range, so a passage that is posted very often is
    spread over ID_RANGES groups."""
    keys = parsed.select("message_id", "id_range", F.explode("own").alias("key"), F.lit(True).alias("posted")).unionAll(
        parsed.select("message_id", "id_range", F.explode("quoted"), F.lit(False))
    )
    posting = F.max(F.when(F.col("posted"), F.col("message_id")))
    in_range = Window.partitionBy("key", "id_range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    ranges_before = Window.partitionBy("key").orderBy("id_range").rowsBetween(Window.unboundedPreceding, -1)
    before = keys.groupBy("key", "id_range").agg(posting.alias("last")).select(
        "key", "id_range", F.max("last").over(ranges_before).alias("before")
    )
    quotes = keys.withColumn("near", posting.over(in_range)).where(~F.col("posted"))
    found = quotes.join(before.where(F.col("before").isNotNull()), ["key", "id_range"], "left")
    return found.select("message_id", F.coalesce("near", "before").alias("found")).where(F.col("found").isNotNull()).distinct()


def link_replies(parsed: DataFrame) -> DataFrame:
    """Add parent_id, the message that was answered. message_id must grow with
    time, and id_range with it.

    Of the latest postings of what a reply quotes, those with most of its keys
    count first, and others only for keys that these lack. The parent is the
    latest message that counts."""
    matched = (
        latest_postings(parsed)
        .join(parsed.select("message_id", "quoted"), "message_id")
        .join(parsed.select(F.col("message_id").alias("found"), "own"), "found")
        .select("message_id", "found", F.array_intersect("own", "quoted").alias("keys"))
    )
    best_first = F.sort_array(F.collect_list(F.struct(F.size("keys").alias("n"), "found", "keys")), asc=False)
    none = F.struct(F.array().cast("array<bigint>").alias("keys"), F.lit(None).cast("bigint").alias("parent_id"))

    def count(seen: Column, m: Column) -> Column:
        adds = F.size(F.array_except(m["keys"], seen["keys"])) > 0
        return F.struct(
            F.array_union(seen["keys"], m["keys"]).alias("keys"),
            F.when(adds, F.greatest(seen.parent_id, m.found)).otherwise(seen.parent_id).alias("parent_id"),
        )

    parents = matched.groupBy("message_id").agg(best_first.alias("found")).select(
        "message_id", F.aggregate("found", none, count).parent_id.alias("parent_id")
    )
    return parsed.select("message_id", "role", "body").join(parents, "message_id", "left")


def thread_turns(linked: DataFrame, last: DataFrame) -> DataFrame:
    """conversation_id, message_id and back: each message of last, its parent
    and so on to the first one of the thread, counted from 0.

    For all messages only the ancestors at distances 1, 2, 4 and so on are
    written, so a thread of n messages takes n * log2(n) rows. Whole paths are
    put together from these for the messages of last alone."""
    above = [stage(linked.where(F.col("parent_id").isNotNull()).select("message_id", F.col("parent_id").alias("above")), "ancestors")]
    while not above[-1].isEmpty():
        beyond = above[-1].select(F.col("message_id").alias("above"), F.col("above").alias("beyond"))
        above.append(stage(above[-1].join(beyond, "above").select("message_id", F.col("beyond").alias("above")), "ancestors"))
    turns = last.select(F.col("message_id").alias("conversation_id"), "message_id", F.lit(0).cast("bigint").alias("back"))
    for n in reversed(range(len(above) - 1)):
        both = F.array(
            F.struct("message_id", "back"), F.struct(F.col("above").alias("message_id"), (F.col("back") + (1 << n)).alias("back"))
        )
        turns = turns.join(above[n], "message_id", "left").select(
            "conversation_id", F.inline(F.filter(both, lambda t: t.message_id.isNotNull()))
        )
    return turns


def build_conversations(messages: DataFrame) -> DataFrame:
    """One conversation for every message that nobody answers: the messages
    from the first of its thread down to it, as a chat without quotes.

    Takes message_id (growing with time), role and text; other columns are
    ignored. Returns conversation_id (that last message), first_id, n_turns and
    turns, an array of message_id, role and text in reply order. Of rows that
    share a message_id the least (role, text) counts; rows without one are no
    messages.
    """
    chosen = messages.where(F.col("message_id").isNotNull()).groupBy(F.col("message_id").cast("bigint")).agg(
        F.min(F.struct("role", "text")).alias("m")
    )
    parsed = parse_quotes(chosen.select("message_id", "m.role", "m.text")).repartitionByRange(ID_RANGES, "message_id")
    parsed = stage(parsed.withColumn("id_range", F.spark_partition_id()), "messages")
    linked = stage(link_replies(parsed), "replies")
    answered = linked.where(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("message_id")).distinct()
    turns = thread_turns(linked, linked.join(answered, "message_id", "left_anti"))
    return (
        turns.join(linked.select("message_id", "role", "body"), "message_id")
        .groupBy("conversation_id")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("back")).alias("at"), "message_id", "role", F.col("body").alias("text")))).alias("turns"))
        .select(
            "conversation_id",
            F.col("turns")[0].message_id.alias("first_id"),
            F.size("turns").alias("n_turns"),
            F.transform("turns", lambda t: F.struct(t.message_id.alias("message_id"), t.role.alias("role"), t.text.alias("text"))).alias("turns"),
        )
    )
