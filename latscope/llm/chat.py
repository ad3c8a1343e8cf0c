"""Chat transcripts from event logs.

A chat service logs what happens to a message: it starts, text is streamed to
it in deltas, it is edited, or it is regenerated from nothing.  The log is
folded by message in the order of its sequence numbers, and the final messages
of each conversation are rendered as

    <s>role
    text</s>

one after the other.  Control strings of common templates inside a text are
escaped by a backslash after their first character, which can be undone
exactly.  The loss mask lists the stretches that a model learns from: the
texts of assistant turns.  Events are folded message by message, so a long
conversation is spread over tasks until its transcript is put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Event kinds: "start" and "edit" set the text, "delta" appends, "regenerate" empties it.
RESETS = ("start", "edit", "regenerate")
LEARNED = "assistant"
TURN_START, TURN_END = "<s>", "</s>\n"
_CONTROL = r"(/?s>|/?INST\]|</?SYS>>|\|[a-z_]+\|>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """The final (conv_id, message, role, text) of each message.

    ``events`` has conv_id, message, seq, kind, role and text.  The role is the
    latest one named.  Null texts are empty; deltas before any start count.
    """
    log = F.sort_array(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))))
    last_reset = F.max(F.when(F.col("kind").isin(*RESETS), F.col("seq")))
    folded = events.groupBy("conv_id", "message").agg(
        log.alias("log"), last_reset.alias("since"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"))
    current = F.filter("log", lambda e: F.col("since").isNull() | (e["seq"] >= F.col("since")))
    return folded.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
                         F.array_join(F.transform(current, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, formatted and loss_mask.

    ``loss_mask`` holds (start, length) in characters, in order.
    """
    head = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns = messages.select("conv_id", "message", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    turn = F.concat("head", "body", F.lit(TURN_END))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.select("conv_id", "message", "role", turn.alias("turn"), F.length("body").alias("length"),
                          (F.coalesce(F.sum(F.length(turn)).over(before), F.lit(0)) + F.length("head")).alias("start"))
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", "turn", "role", "start", "length"))).alias("turns"))
    learned = F.filter("turns", lambda t: t["role"] == LEARNED)
    return whole.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
        .alias("loss_mask"))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a transcript."""
    parts = F.split(formatted, TURN_END, -1)
    body = F.slice(parts, F.lit(1), F.size(parts) - 1)
    return F.transform(body, lambda t: F.struct(
        F.url_decode(F.substring(F.substring_index(t, "\n", 1), len(TURN_START) + 1, 1 << 30)).alias("role"),
        unescape(F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t))).alias("text")))


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_mask, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")


def transcript_digests(events: DataFrame) -> DataFrame:
    """Digests of each conversation's transcript, read back from it."""
    read = render(fold_events(events)).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        parse(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
