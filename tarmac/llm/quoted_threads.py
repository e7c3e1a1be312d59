"""Conversations from messages that quote each other.

A line's quote level is the number of ``>`` before it.  What a message says
itself has level 0, what it answers level 1, what that answered level 2.
Normalised passages are hashed: a message's own text together with what it
answers, and every line of its own.  A reply's quotes are hashed alike one
level down.  Holders and quotes of a passage meet in the order of time, and a quote
belongs to the latest holder before it.  Time is cut into periods of about as
many messages each, so that a passage which very many messages hold is spread
over as many tasks as there are periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.staging import staged


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, r"^[>\s]*", 0), r"\s", ""))


def _at_level(lines: str, level: int | Column) -> Column:
    """The lines of one quote level: without marks and blank lines, in lower case, single-spaced."""
    own = F.filter(lines, lambda line: _level(line) == level)
    plain = F.transform(own, lambda line: F.trim(F.lower(F.regexp_replace(F.regexp_replace(line, r"^[>\s]*", ""), r"\s+", " "))))
    return F.filter(plain, lambda line: line != "")


def _passages(said: str, answered: str) -> Column:
    """Hashes of a text with what it answers, and of each of its lines; none for an empty text."""
    whole = F.xxhash64(F.lit("whole"), F.array_join(said, "\n"), F.array_join(answered, "\n"))
    lines = F.transform(said, lambda line: F.xxhash64(F.lit("line"), line))
    return F.when(F.size(said) > 0, F.array_distinct(F.array_append(lines, whole)))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Link replies to the messages they quote, and drop the quotes.

    ``messages`` needs ``message_id`` (bigint, unique), ``sent`` (any order of
    time) and ``text``; other columns are ignored.  Returns ``message_id,
    parent_id, conversation_id, depth, text``: the message replied to (null: none
    found), the message that began the conversation, the number of replies
    between, and the text without quoted lines.  Ordered by conversation_id,
    depth and sent, each conversation reads in reply order.

    What a reply answers is its first quote level that has text: a blank message
    between is passed over.  Of several quoted passages the one that the fewest
    messages hold decides, and of its holders the latest before the reply.  Null
    and empty texts quote nothing; messages without an id are left out.
    """
    periods = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = (messages.where("message_id is not null").select("message_id", "sent", F.col("text").cast("string").alias("text"))
             .repartitionByRange(periods, "sent", "message_id")
             .select("message_id", "sent", F.spark_partition_id().alias("period"), F.split(F.coalesce("text", F.lit("")), "\n").alias("lines")))
    with_text = F.filter("lines", lambda line: line.rlike(r"[^>\s]"))
    answers = lines.withColumn("answers", F.array_min(F.filter(F.transform(with_text, _level), lambda level: level > 0)))
    parsed = staged(answers.select(
        "message_id", "sent", "period", _at_level("lines", 0).alias("said"), _at_level("lines", 1).alias("answered"),
        _at_level("lines", F.col("answers")).alias("quoted"), _at_level("lines", F.col("answers") + 1).alias("quoted_answered"),
        F.array_join(F.filter("lines", lambda line: _level(line) == 0), "\n").alias("text")), "messages")
    parents = _parents(parsed)
    linked = staged(parsed.join(parents, "message_id", "left").select("message_id", "parent_id", "text"), "linked-messages")
    return linked.join(_roots(linked), "message_id").select("message_id", "parent_id", "conversation_id", "depth", "text")


def _parents(parsed: DataFrame) -> DataFrame:
    """``message_id, parent_id`` of the messages that quote an earlier one."""
    place = F.struct("sent", "message_id")
    holds = parsed.select("message_id", "sent", "period", F.explode(_passages("said", "answered")).alias("passage"), place.alias("holder"))
    quotes = parsed.select("message_id", "sent", "period", F.explode(_passages("quoted", "quoted_answered")).alias("passage"),
                           F.lit(None).cast(holds.schema["holder"].dataType).alias("holder"))
    both = staged(holds.unionByName(quotes), "passages")

    # Within a period the latest holder is found row by row; a message's quotes come before what it says itself.
    in_order = Window.partitionBy("passage", "period").orderBy("sent", "message_id", F.col("holder").isNotNull())
    near = both.withColumn("near", F.last("holder", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))).where("holder is null")
    # Before it, each period's last holder is enough.
    by_period = both.groupBy("passage", "period").agg(F.count("holder").alias("held"), F.max("holder").alias("last"))
    passage = Window.partitionBy("passage")
    before = by_period.select(
        "passage", "period", F.sum("held").over(passage).alias("holders"),
        F.max("last").over(passage.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)).alias("far"))
    found = near.join(before, ["passage", "period"]).withColumn("parent", F.coalesce("near", "far")).where("parent is not null")
    return (found.groupBy("message_id").agg(F.max(F.struct((-F.col("holders")).alias("rare"), "parent")).alias("best"))
            .select("message_id", F.col("best.parent.message_id").alias("parent_id")))


def _roots(linked: DataFrame) -> DataFrame:
    """Follow parents to the first message, doubling the steps in each round.

    Only messages that have not reached it take part in the next round.
    """
    reached = linked.select("message_id", F.coalesce("parent_id", "message_id").alias("conversation_id"),
                            F.col("parent_id").isNotNull().cast("int").alias("depth"), F.col("parent_id").isNull().alias("done"))
    while not reached.where("not done").isEmpty():
        ahead = reached.select(F.col("message_id").alias("conversation_id"), F.col("conversation_id").alias("next"),
                               F.col("depth").alias("more"), F.col("done").alias("ends"))
        further = reached.where("not done").join(ahead, "conversation_id").select(
            "message_id", F.col("next").alias("conversation_id"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done"))
        reached = staged(reached.where("done").unionByName(further), "message-roots")
    return reached.drop("done")
