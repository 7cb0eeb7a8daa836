"""Build training text from chat event logs, using only built-in SQL functions.

The event schema is ``conv_id, turn, message_id, seq, kind, role, text``. ``turn`` orders messages in a
conversation and ``seq`` orders events in a message. A ``delta`` appends its text; a
``message``, ``edit`` or ``regenerate`` replaces the text; a ``delete`` removes the message.

A turn is rendered as ``<turn><role>user</role>Hello</turn>`` and a newline. Any of these four tags in
a role or text is escaped by adding a backslash after its ``<``, even if backslashes are already there.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.expressions import let, or_empty, running_sum, substrings
from shelfrank.operators.skew import SkewedRows
from shelfrank.workspace import materialize_with_metrics

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")
LOSS_ROLE = "assistant"
PART_TURNS = 1024

_TURN_START = "<turn><role>"
_ROLE_END = "</role>"
_TURN_END = "</turn>\n"
_MARKER_NAME = "/?(?:turn|role)>"

# Conversations with more events than this are pre-aggregated in blocks of this many sequence numbers.
BLOCK_EVENTS = 16_384


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<(\\*+{_MARKER_NAME})", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(\\*+{_MARKER_NAME})", "<$1")


def format_conversations(
    events: DataFrame, part_turns: int = PART_TURNS, block_events: int = BLOCK_EVENTS
) -> DataFrame:
    """Render each conversation's final messages as ``conv_id, part, n_turns, text, loss_spans, is_long``.

    ``loss_spans`` holds the ``start, end`` offsets of assistant text, in code points. Each conversation
    produces one row unless ``is_long``, in which case it produces one per range of ``part_turns`` turn
    numbers so that no task has to hold all of it. Concatenate those rows by ``part`` for the full text.

    Events are deduplicated and unknown kinds are ignored. A null kind defaults to ``message``, a null
    role or text is treated as empty, a null ``seq`` sorts first and a null ``turn`` sorts last. Messages
    in the same turn are ordered by role and text. Null ids are grouped like any other id.
    """
    events = events.selectExpr(
        "conv_id",
        "xxhash64(conv_id) AS conv_hash",
        f"coalesce(bigint(turn) div {part_turns}, {(1 << 63) - 1}) AS part",
        "turn",
        "message_id",
        "seq",
        "coalesce(kind, 'message') AS kind",
        "role",
        "text",
    ).where(F.col("kind").isin(*EVENT_KINDS))
    is_long_expr = F.expr(
        f"min(part) < max(part) OR count(*) > {block_events} AS is_long"
    )
    long_keys = (
        events.groupBy("conv_hash")
        .agg(is_long_expr)
        .where("is_long")
        .select("conv_hash")
    )
    long_keys, metrics = materialize_with_metrics(long_keys, found="count(*)")
    if not metrics["found"]:
        return _render_parts(events, is_long=False)

    skewed_events = SkewedRows(events, "conv_hash")
    blocks = skewed_events.join(long_keys, "left_semi").withColumn(
        "block", F.expr(f"bigint(seq) div {block_events}")
    )
    short_conversations = _render_parts(
        skewed_events.join(long_keys, "left_anti"), is_long=False
    )
    return short_conversations.union(
        _render_parts(_compact_events(blocks, "block"), is_long=True)
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation back into an array of ``role, text`` structs."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.substr(turn, F.lit(len(_TURN_START) + 1)), _ROLE_END)
        return let(
            fields,
            lambda pair: F.struct(
                unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text")
            ),
        )

    return F.transform(F.array_remove(F.split(text, _TURN_END), ""), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Unescape the text covered by the loss mask and concatenate it without a separator."""
    return F.array_join(F.transform(substrings(text, loss_spans), unescape), "")


def _compact_events(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Compact each message's events into one equivalent event, so partial results can be compacted again."""
    keys = ["conv_id", "part", "turn", "message_id"]
    return (
        events.groupBy(*keys, *extra_keys)
        .agg(
            F.expr("sort_array(collect_set(struct(seq, kind, role, text))) AS history")
        )
        .withColumn(
            "restart",
            F.expr(
                "array_max(transform(history, (event, i) -> if(event.kind = 'delta', 0, i)))"
            ),
        )
        .selectExpr(
            *keys,
            "element_at(history, -1).seq AS seq",
            "history[restart].kind AS kind",
            "try_element_at(array_compact(history.role), -1) AS role",
            "array_join(slice(history.text, restart + 1, size(history)), '') AS text",
        )
    )


def _render_parts(events: DataFrame, is_long: bool) -> DataFrame:
    """Compact events and render conversation parts with a single shuffle."""
    messages = _compact_events(events.repartition("conv_id", "part")).where(
        "kind <> 'delete'"
    )
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("turn", or_empty("role").alias("role"), "text"))
    )
    turns = F.transform(
        sorted_messages,
        lambda message: F.struct(
            F.concat(
                F.lit(_TURN_START), escape(message["role"]), F.lit(_ROLE_END)
            ).alias("head"),
            escape(message["text"]).alias("body"),
            (message["role"] == LOSS_ROLE).alias("learned"),
        ),
    )
    parts = messages.groupBy("conv_id", "part").agg(turns.alias("turns"))
    rendered = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit(_TURN_END))
    )
    turn_ends = running_sum(F.transform("rendered", lambda turn: F.length(turn)))
    return parts.withColumn("rendered", rendered).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("rendered", "").alias("text"),
        F.array_compact(F.zip_with("turns", turn_ends, _loss_span)).alias("loss_spans"),
        F.lit(is_long).alias("is_long"),
    )


def _loss_span(turn: Column, turn_end: Column) -> Column:
    end = turn_end - len(_TURN_END)
    return F.when(
        turn["learned"],
        F.struct((end - F.length(turn["body"])).alias("start"), end.alias("end")),
    )
