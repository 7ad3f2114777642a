"""Chat formatting: conversations as training windows within a token budget.

Turns are laid out by prefix sums of their token counts: a window takes the
turns that lie inside one stretch of the budget, and a turn that crosses a
stretch border gets a window of its own.  So windows are turn-aligned, need no
sequential packing, and exceed the budget only where a single turn does.
Every window repeats the conversation's system turn and the last turns before
it, as context without loss; each assistant text is a training target once.

A turn is written ``<|turn|>role<|text|>text<|end|>``.  Control strings inside
roles and texts get a backslash after their first bracket, which ``unescape``
takes away again.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.common import read_table

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Strings that templates treat as control tokens: ``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``.
CONTROL = r"(\||/?s>|/?INST\])"

#: Tokens are counted as runs of letters or digits and single other signs.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(TEXT), text, F.lit(END))


def format_windows(turns: DataFrame, budget: int = 512, history_budget: int = 96) -> DataFrame:
    """Training windows of conversations given as rows ``conv_id, turn, role, text``.

    Returns ``conv_id, window`` (rising along the conversation), ``text``,
    ``context_chars`` (length of the repeated context at its start), ``n_turns``
    (turns that are new in this window) and ``loss_spans`` (``start, length`` in
    characters of the assistant texts to learn).

    ``budget`` covers the system turn, up to two earlier turns that fit
    ``history_budget``, and the new turns.  Turns are ordered by ``turn``, then
    role and text; null roles and texts count as empty, repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = F.struct("at", "role", "body", "tokens")
    is_system = F.col("system.role") == "system"
    system_tokens = F.when(is_system, F.col("system.tokens")).otherwise(0)
    step = F.greatest(F.lit(budget - history_budget) - system_tokens, F.lit(1))
    start, last = F.col("total") - F.col("tokens"), F.greatest(F.col("total") - 1, F.col("total") - F.col("tokens"))
    first_block = F.floor(start / F.col("step"))
    laid_out = (
        turns.select(
            "conv_id",
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .withColumn("at", F.row_number().over(order))
        .withColumn("tokens", F.greatest(F.regexp_count("text", F.lit(TOKEN)), F.lit(1)))
        .withColumn("body", escape(F.col("text")))
        .withColumn("total", F.sum("tokens").over(so_far))
        .withColumn("system", F.first(turn).over(so_far))
        .withColumn("before", F.array(F.lag(turn, 2).over(order), F.lag(turn, 1).over(order)))
        .withColumn("step", step)
        .withColumn("window", 2 * first_block + (F.floor(last / F.col("step")) > first_block).cast("int"))
        .withColumn("opens", F.coalesce(F.lag("window").over(order) != F.col("window"), F.lit(True)))
        .select(
            "conv_id",
            "window",
            F.struct("at", escape(F.col("role")).alias("shown_role"), "role", "body").alias("turn"),
            F.when(F.col("opens"), _context(is_system, history_budget)).alias("context"),
        )
    )
    windows = laid_out.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"), F.max("context").alias("context")
    )
    pieces = F.transform("turns", lambda t: _written(t["shown_role"], t["body"]))
    return (
        windows.withColumn("pieces", pieces)
        .withColumn("ends", _running_lengths(F.col("pieces"), F.length("context")))
        .select(
            "conv_id",
            "window",
            F.concat("context", F.array_join("pieces", "")).alias("text"),
            F.length("context").alias("context_chars"),
            F.size("turns").alias("n_turns"),
            F.filter(
                F.transform(
                    "turns",
                    lambda t, i: F.when(
                        t["role"] == "assistant",
                        F.struct(
                            (F.get("ends", i) - len(END) - F.length(t["body"])).alias("start"),
                            F.length(t["body"]).alias("length"),
                        ),
                    ),
                ),
                lambda span: span.isNotNull(),
            ).alias("loss_spans"),
        )
    )


def _context(is_system: Column, history_budget: int) -> Column:
    """The system turn and the last turns before this one, written out; the system turn itself has none."""
    system = F.when(is_system & (F.col("at") > 1), _written(escape(F.col("system.role")), F.col("system.body")))
    near, far = F.get("before", F.lit(1)), F.get("before", F.lit(0))

    def shown(turn: Column, tokens: Column) -> Column:
        again = turn.isNotNull() & (tokens <= history_budget) & ~(is_system & (turn["at"] == 1))
        return F.when(again, _written(escape(turn["role"]), turn["body"]))

    return F.concat_ws("", system, shown(far, far["tokens"] + near["tokens"]), shown(near, near["tokens"]))


def _running_lengths(pieces: Column, start: Column) -> Column:
    """Where each piece ends when all are written one after the other from ``start`` on."""
    return F.aggregate(
        pieces,
        F.array(start),
        lambda ends, piece: F.concat(ends, F.array(F.element_at(ends, -1) + F.length(piece))),
        lambda ends: F.slice(ends, 2, F.greatest(F.size(ends) - 1, F.lit(0))),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """The turns and targets held by each window: ``conv_id, window, turns, targets, formatted_chars``.

    ``turns`` are the new turns as ``role, text``; ``targets`` the texts under
    the loss mask.  Both are parsed from the formatted text and unescaped.
    """
    new = F.expr("substring(text, context_chars + 1)")
    rows = F.transform(
        F.slice(F.split(new, r"<\|end\|>"), 1, F.col("n_turns")),
        lambda row: F.split(F.substring(row, len(TURN) + 1, 2**31 - 1), r"<\|text\|>", 2),
    )
    return windows.select(
        "conv_id",
        "window",
        F.transform(rows, lambda r: F.struct(unescape(r[0]).alias("role"), unescape(r[1]).alias("text"))).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.col("text").substr(s["start"] + 1, s["length"]))).alias("targets"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold: counts and SHA-256 digests of all turns and of all targets."""
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_back(windows).select(
        "conv_id",
        F.struct("window", written.alias("turns"), F.array_join("targets", "").alias("targets")).alias("part"),
        F.size("turns").alias("n"),
        "formatted_chars",
    )
    joined = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"),
        F.sort_array(F.collect_list("part")).alias("parts"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    targets = F.array_join("parts.targets", "")
    return joined.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"),
        F.sha2(targets.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations after formatting them into windows and reading them back."""
    return conversation_digests(format_windows(turns))
