"""Reply trees formatted as conversations for chat training.

``best_paths`` walks trees of messages by iterative self-joins. Each round
doubles the distance of every message's jump to an ancestor, so a tree of depth
``d`` takes about ``log2(d)`` joins. Branches are ranked by score, and the jumps
of the chosen leaves are unfolded into their root-to-leaf paths.

``format_conversations`` writes each path with a template that marks the turns::

    ### user: text</turn>
    ### assistant: text</turn>

Control strings inside texts are broken up with backslashes, which reading back
removes, so a text can hold anything. The loss mask covers the assistant's texts.
Null roles and texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airweave.llm.tables import written

_ESCAPE = r"""regexp_replace(regexp_replace(regexp_replace({}, '\\\\', '\\\\\\\\'),
    '#(?=#)', '#\\\\'), '<(?=/turn>)', '<\\\\')"""
_UNESCAPE = r"regexp_replace({}, '(?s)\\\\(.)', '$1')"


def as_reply_chain(conversations: DataFrame) -> DataFrame:
    """Rows of ``conversations(conv_id, turn, role, text)`` as messages that each answer the one before.

    Rows follow by turn; rows of one turn by role and text, repeated rows included.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return conversations.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text").selectExpr(
        "tree_id", "message_id", "nullif(message_id - 1, 0) AS parent_id", "role", "text", "0D AS score"
    )


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every tree: ``tree_id, leaf_id, place, role, text``.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``, with
    distinct ids within a tree. A path scores the mean of its messages' scores
    (null: 0); of equal ones the smaller leaf id wins. A message whose parent is
    missing is a root. Messages on a cycle have no root and are left out.
    """
    messages = written(messages, "chat-messages")
    parents = messages.selectExpr("tree_id AS t", "message_id AS p")
    known = F.expr("tree_id <=> t AND parent_id = p")
    jumps = written(
        messages.join(parents, known, "left").selectExpr(
            "tree_id", "message_id AS node", "p AS up", "coalesce(score, 0D) AS total", "1L AS steps"
        ),
        "chat-jumps",
    )
    # jumps of level k: the ancestor 2^k above, with the score and count of the messages jumped over.
    levels = [jumps]
    n_messages = messages.count()
    while 2 ** (len(levels) - 1) <= n_messages and not jumps.where("up IS NOT NULL").isEmpty():
        above = jumps.selectExpr("tree_id AS t", "node AS n", "up AS up2", "total AS total2", "steps AS steps2")
        jumps = written(
            jumps.join(above, F.expr("tree_id <=> t AND up = n"), "left").selectExpr(
                "tree_id", "node", "up2 AS up", "total + coalesce(total2, 0) AS total", "steps + coalesce(steps2, 0) AS steps"
            ),
            "chat-jumps",
        )
        levels.append(jumps)
    inner = messages.selectExpr("tree_id AS t", "parent_id AS p").where("p IS NOT NULL")
    leaves = jumps.where("up IS NULL").join(inner, F.expr("tree_id <=> t AND node = p"), "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.expr("total / steps").desc(), "node"))
    paths = leaves.withColumn("rank", rank).where(F.col("rank") <= branches)
    paths = paths.selectExpr("tree_id", "node AS leaf_id", "node", "steps AS place")
    for level, jump in reversed(list(enumerate(levels[:-1]))):
        step = jump.where("up IS NOT NULL").selectExpr("tree_id AS t", "node AS n", "up")
        further = paths.join(step, F.expr("tree_id <=> t AND node = n")).selectExpr(
            "tree_id", "leaf_id", "up AS node", f"place - {2**level} AS place"
        )
        paths = written(paths.unionByName(further), "chat-paths")
    texts = messages.selectExpr("tree_id AS t", "message_id AS m", "role", "text")
    return paths.join(texts, F.expr("tree_id <=> t AND node = m")).select("tree_id", "leaf_id", "place", "role", "text")


def format_conversations(paths: DataFrame) -> DataFrame:
    """``tree_id, leaf_id, formatted, loss_spans`` of every path of ``best_paths``.

    ``loss_spans`` are the ``start`` and ``length`` in characters, from 0, of the
    assistant's texts in ``formatted``.
    """
    role = f"regexp_replace({_ESCAPE.format("coalesce(role, '')")}, ':(?= )', ':\\\\\\\\')"
    turns = (
        paths.selectExpr("*", f"concat('### ', {role}, ': ') AS head", f"{_ESCAPE.format("coalesce(text, '')")} AS body")
        .groupBy("tree_id", "leaf_id")
        .agg(F.expr("sort_array(collect_list(struct(place, head, body, role = 'assistant' AS trained))) AS turns"))
    )
    return turns.selectExpr(
        "tree_id",
        "leaf_id",
        r"array_join(transform(turns, t -> concat(t.head, t.body, '</turn>\n')), '') AS formatted",
        """aggregate(turns, struct(0 AS at, CAST(array() AS array<struct<start: int, length: int>>) AS spans),
            (acc, t) -> struct(
                acc.at + length(t.head) + length(t.body) + 8 AS at,
                CASE WHEN t.trained
                    THEN concat(acc.spans, array(struct(acc.at + length(t.head) AS start, length(t.body) AS length)))
                    ELSE acc.spans END AS spans),
            acc -> acc.spans) AS loss_spans""",
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """``formatted`` and its columns ``turns array<struct<role, text>>`` and ``loss_text``, both read back from it."""
    head = "split_part(turn, ': ', 1)"
    return formatted.selectExpr(
        "*",
        f"""transform(
            filter(split(formatted, '</turn>\\n'), turn -> turn != ''),
            turn -> struct(
                {_UNESCAPE.format(f"substring({head}, 5)")} AS role,
                {_UNESCAPE.format(f"substring(turn, length({head}) + 3)")} AS text)) AS turns""",
        f"""array_join(transform(loss_spans,
            s -> {_UNESCAPE.format("substring(formatted, s.start + 1, s.length)")}), '') AS loss_text""",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted, read back and summed up: turns, and what the loss covers."""
    formatted = written(format_conversations(best_paths(as_reply_chain(conversations))), "chat-formatted")
    return read_turns(formatted).selectExpr(
        "tree_id AS conv_id",
        "size(turns)::long AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "length(loss_text)::long AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "length(formatted)::long AS formatted_chars",
    )
