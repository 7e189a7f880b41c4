"""Chat formatting by prefix-target expansion: one training example per assistant turn.

Each turn is formatted as ``<|im_start|>ROLE``, a newline, its text, ``<|im_end|>`` and a newline.
To prevent special token injection, a backslash is inserted wherever ``<`` is followed by zero or
more backslashes and ``|``. All other text is unchanged. Roles are URL-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    get,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from playmart.llm.texts import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = rf"(?s)\Q{TURN_START}\E([^\n]*)\n(.*?)\Q{TURN_END}\E"


def escape(text: Column) -> Column:
    """Escape sequences in ``text`` that could be read as special tokens."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def expand_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``n_turns`` (in the example), ``is_whole`` (whether it includes the
    conversation's last turn), the formatted ``text`` of all preceding turns and the reply, and the
    loss mask: the zero-based code point range [``loss_start``, ``loss_end``) of the reply's text.

    Turns are ordered by ``turn`` with nulls last, then by role and text; duplicate rows are kept
    as separate turns. A null role or text is treated as empty, and rows with a null ``conv_id``
    form one conversation. Other columns are ignored. Nothing is truncated: the last example
    contains the whole conversation, so each conversation must fit in a single row.

    Args:
        keep_unanswered: If a conversation does not end with a reply, emit an extra example with
            all its turns and an empty loss mask, so that no turn is dropped.
    """
    turn = struct(
        isnull("turn").alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    formatted = transform(
        "turns",
        lambda t: concat(_turn_header(t["role"]), escape(t["text"]), lit(TURN_END)),
    )
    exploded = conversations.select(
        "conv_id", "turns.role", formatted.alias("written")
    ).select("conv_id", "written", posexplode("role").alias("n_before", "role"))

    n_turns = col("n_before") + 1
    is_reply = col("role") == target_role
    is_last_turn = n_turns == size("written")
    reply_chars = length(get("written", "n_before")) - length(_turn_header(col("role")))
    examples = exploded.where(is_reply | (is_last_turn & lit(keep_unanswered))).select(
        "conv_id",
        n_turns.alias("n_turns"),
        is_last_turn.alias("is_whole"),
        array_join(F.slice("written", 1, n_turns), "").alias("text"),
        when(is_reply, reply_chars - len(TURN_END)).otherwise(0).alias("loss_chars"),
    )
    loss_end = length("text") - len(TURN_END)
    mask = {"loss_start": loss_end - col("loss_chars"), "loss_end": loss_end}
    return examples.withColumns(mask).drop("loss_chars")


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into the ``role`` and original ``text`` of each turn."""
    roles, texts = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, content: struct(
            url_decode(role).alias("role"), unescape(content).alias("text")
        ),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from examples built with ``keep_unanswered``.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of each role and text followed by a
    newline), ``loss_chars`` and ``loss_sha256`` (of all masked text, unescaped and in order),
    ``formatted_chars`` (across all examples) and ``n_examples``. Context text is not shuffled.
    """
    turns = when(col("is_whole"), parse_turns(col("text")))
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    loss_text = unescape(expr("substring(text, loss_start + 1, loss_end - loss_start)"))
    parsed = examples.select(
        "conv_id",
        turns.alias("turns"),
        struct("n_turns", loss_text.alias("text")).alias("reply"),
        length("text").alias("n_chars"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("loss_text"),
        F.sum("n_chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _turn_header(role: Column) -> Column:
    return concat(lit(TURN_START), url_encode(role), lit("\n"))
