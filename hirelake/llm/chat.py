"""Chat conversations as training windows of a limited number of tokens.

Prefix sums of the turns' tokens decide which turns share a window, so windows
end between turns and are found without walking through a conversation.  Every
window starts with the system turn, repeats as much of the turns before it as
fits, and then has its own turns.  Only assistant turns that appear for the
first time count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import join_nullsafe, text_or_empty

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Turns whose tokens are summed in one task before the sums of such blocks are added up.
BLOCK_TURNS = 256


def escape(text: Column) -> Column:
    r"""Text in which no template mark can occur: ``\`` becomes ``\\`` and ``<|`` becomes ``<\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def count_tokens(text: Column) -> Column:
    """Words, digits and signs of a text, as a measure of its tokens."""
    return F.regexp_count(text, F.lit(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]"))


def _placed(turns: DataFrame, budget: int) -> DataFrame:
    """Turns with their place, the tokens before them and the window that they belong to.

    A conversation is summed in blocks of turns, so that a very long one is
    spread over many tasks.  A turn belongs to the cell of half a budget in
    which it starts.  A turn longer than a cell is always the last to start in
    its cell and gets a window of its own, so all others fit the budget.
    """
    rows = turns.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    order = ["turn", "role", "text"]
    in_block = Window.partitionBy("conv_id", "block").orderBy(*order)
    is_system = (F.col("role") == "system") & (F.col("n") == 1) & (F.col("before_blocks") == 0)
    blocks = rows.groupBy("conv_id", "block").agg(F.count("*").alias("rows"))
    of_conversation = Window.partitionBy("conv_id").orderBy("block")
    before = of_conversation.rowsBetween(Window.unboundedPreceding, -1)
    row_base = blocks.select("conv_id", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before_blocks"))
    numbered = join_nullsafe(rows.withColumn("n", F.row_number().over(in_block)), row_base, ["conv_id", "block"]).select(
        *rows.columns, (F.col("before_blocks") + F.col("n")).alias("place"), is_system.alias("is_system"),
        F.when(is_system, 0).otherwise(F.col("tokens")).alias("own"))
    sums = numbered.groupBy("conv_id", "block").agg(F.sum("own").alias("own"), F.max(F.when(F.col("is_system"), F.col("tokens"))).alias("system"))
    token_base = sums.select(
        "conv_id", "block", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("before_tokens"),
        F.coalesce(F.max("system").over(of_conversation.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)), F.lit(0)).alias("system_tokens"))
    cell_size = F.greatest(F.floor((F.lit(budget) - F.col("system_tokens")) / 2), F.lit(1))
    placed = join_nullsafe(numbered, token_base, ["conv_id", "block"]).select(
        *numbered.columns, "system_tokens", cell_size.alias("cell_size"),
        (F.col("before_tokens") + F.sum("own").over(in_block.rowsBetween(Window.unboundedPreceding, 0)) - F.col("own")).alias("start"))
    return placed.withColumn("cell", F.floor(F.col("start") / F.col("cell_size"))).withColumn(
        "window", F.when(~F.col("is_system"), F.col("cell") * 2 + (F.col("own") > F.col("cell_size")).cast("int")))


def format_windows(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``) as windows of about ``budget`` tokens.

    One row per window: ``conv_id, window`` (increasing with the turns),
    ``formatted``, ``repeated`` (per turn, whether an earlier window has it as
    its own) and ``loss`` (start and end, in code points, of the texts to learn
    from).  Turns are never cut: one that is longer than half the budget stands
    alone and may exceed it.  At most ``history`` tokens are repeated.  NULL
    roles and texts count as empty, equal turns are ordered by role and text,
    repeated rows are turns of their own, other columns are ignored, and a
    conversation of a system turn alone is one window.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text_or_empty("text").alias("text"))
    placed = _placed(turns.withColumn("tokens", count_tokens(F.col("text"))), budget)
    own = placed.where(~F.col("is_system"))
    windows = own.groupBy("conv_id", "window").agg(
        F.min("start").alias("first"), F.max("cell_size").alias("size"),
        F.least(F.lit(history), F.max("cell_size"), F.lit(budget) - F.max("system_tokens") - F.sum("own")).alias("room"))

    # Turns before a window, looked up by the cells that the room for history reaches.
    reach = windows.where("room > 0").select(
        "conv_id", F.col("window").alias("for_window"), "first", "room",
        F.explode(F.sequence(F.floor(F.greatest(F.col("first") - F.col("room"), F.lit(0)) / F.col("size")), F.floor(F.col("first") / F.col("size")))).alias("cell"))
    earlier = join_nullsafe(own, reach, ["conv_id", "cell"]).where("start < first and start >= first - room")
    columns = ["place", "role", "text"]
    repeats = earlier.select("conv_id", F.col("for_window").alias("window"), *columns, F.lit(True).alias("repeated"))

    system = placed.where("is_system").select("conv_id", *columns)
    lead = windows.select("conv_id", "window", F.row_number().over(Window.partitionBy("conv_id").orderBy("window")).alias("number"))
    led = join_nullsafe(system, lead, ["conv_id"], "left").select(
        "conv_id", F.coalesce("window", F.lit(0)).alias("window"), *columns, (F.coalesce("number", F.lit(1)) > 1).alias("repeated"))

    parts = own.select("conv_id", "window", *columns, F.lit(False).alias("repeated")).unionByName(repeats).unionByName(led)
    marked = parts.withColumn("head", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))).withColumn("body", escape(F.col("text")))
    turn = F.struct("place", "repeated", F.concat("head", "body", F.lit(END)).alias("whole"), F.length("head").alias("head"),
                    F.length("body").alias("body"), ((F.col("role") == "assistant") & ~F.col("repeated")).alias("learn"))
    gathered = marked.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    span = "struct<start:int,end:int>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["head"]
        here = F.struct(start.alias("start"), (start + item["body"]).alias("end"))
        spans = F.when(item["learn"], F.array_append(state["spans"], here)).otherwise(state["spans"])
        return F.struct((start + item["body"] + len(END)).alias("at"), spans.alias("spans"))

    return gathered.select(
        "conv_id", "window", F.array_join(F.col("turns.whole"), "").alias("formatted"), F.col("turns.repeated").alias("repeated"),
        F.aggregate("turns", begin, step, lambda state: state["spans"]).alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """Turns and learned text of every conversation, read from the formatted windows.

    Result: ``conv_id, n_turns, turns_sha256`` (of role, line break, text and
    line break of every turn), ``loss_chars, loss_sha256, formatted_chars`` and
    ``n_windows``.  The digests need a conversation's text in one place.
    """
    pieces = F.slice(F.split("formatted", r"<\|turn\|>"), 2, F.size("repeated"))
    own = F.filter(F.arrays_zip(pieces.alias("piece"), F.col("repeated").alias("again")), lambda x: ~x["again"])
    said = F.transform(own, lambda x: F.concat(
        unescape(F.substring_index(x["piece"], TEXT, 1)), F.lit("\n"),
        unescape(F.substring_index(F.substring_index(x["piece"], TEXT, -1), END, 1)), F.lit("\n")))
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"])))
    read = windows.select("conv_id", "window", said.alias("said"), F.array_join(learned, "").alias("learned"), F.length("formatted").alias("chars"))
    whole = read.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", F.array_join("said", "").alias("said"), "learned"))).alias("parts"),
        F.sum(F.size("said")).cast("long").alias("n_turns"), F.sum("chars").cast("long").alias("formatted_chars"), F.count("*").alias("n_windows"))
    learned_text = F.array_join(F.col("parts.learned"), "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join(F.col("parts.said"), ""), 256).alias("turns_sha256"),
        F.length(learned_text).cast("long").alias("loss_chars"), F.sha2(learned_text, 256).alias("loss_sha256"), "formatted_chars", "n_windows")
