"""Reconstruct the final messages of conversations from their event logs.

An event has ``conv_id``, ``turn`` (the message's position in the conversation), ``message_id`` (which identifies a
message within a turn), ``seq`` (the event sequence number), ``kind``, ``role`` and ``text``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    first,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tallylake.llm.corpus import sanitized_text

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

TURNS_PER_PART = 1024

_MESSAGE_KEY = ("conv_id", "part", "turn", "message_id")


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to an event log with one message per row.

    Duplicate rows and rows that share a turn number remain separate messages.
    """
    return turns.select("conv_id", "turn", "role", "text").withColumns(
        {
            "message_id": monotonically_increasing_id(),
            "seq": lit(0),
            "kind": lit(MESSAGE),
        }
    )


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay the event log and return the final messages: ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Events are applied in ``seq`` order. A delta appends to its message's text. A message, edit or
    regenerate event resets the text, and later deltas append to that. A delete removes the message
    until the next reset. The role is the last non-null role among the message's events.

    The log is shuffled once, by conversation and ``part`` (a range of ``turns_per_part`` turns), so a
    very long conversation is spread across tasks to avoid skew. Superseded text is dropped before aggregation.

    Duplicate events are applied once. A null ``seq`` sorts first; ties on ``seq`` put deltas last, then
    sort by kind and text. Events with a null or unknown kind are ignored. Null text becomes an empty
    string, as does the role if no event sets one. A null ID or turn is treated as a regular key
    value. Other columns are ignored, and an empty log returns no messages.
    """
    deduplicated_df = (
        events.filter(col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE))
        .select(
            "conv_id",
            "turn",
            "message_id",
            "seq",
            "kind",
            "role",
            sanitized_text().alias("text"),
        )
        .withColumn("part", floor(col("turn") / turns_per_part))
        .repartition("conv_id", "part")
        .distinct()
        .withColumn(
            "step",
            struct(
                "seq", (col("kind") == DELTA).alias("extends"), "kind", "text", "role"
            ),
        )
    )
    newest_first = Window.partitionBy(*_MESSAGE_KEY).orderBy(desc("step"))
    later_events_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    all_events_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_df = deduplicated_df.select(
        *_MESSAGE_KEY,
        "step",
        first("role", ignorenulls=True).over(all_events_window).alias("role"),
        count_if(col("kind") != DELTA)
        .over(later_events_window)
        .alias("later_restarts"),
    ).filter(col("later_restarts") == 0)
    messages_df = current_df.groupBy(*_MESSAGE_KEY, "role").agg(
        sort_array(collect_list("step")).alias("steps")
    )
    return messages_df.filter(col("steps")[0]["kind"] != DELETE).select(
        "conv_id",
        "part",
        "turn",
        coalesce("role", lit("")).alias("role"),
        array_join("steps.text", "").alias("text"),
    )
