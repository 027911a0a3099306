"""Conversations as training texts of bounded length, with a mask for the loss.

Prefix sums of the turns' tokens place every turn on a line that is cut at
equal steps.  Turns between two cuts form a window, and a turn that a cut runs
through forms one of its own, so windows hold whole turns and exceed the
budget only where a single turn does.  Each later window repeats the system
turn and the last turns before it, up to a limit; repeated turns carry no
loss, so every assistant text is a target exactly once.

Texts may contain the template's control strings: a backslash inside every
``<|`` keeps them apart and is taken out again when turns are read back.

Rows of a conversation are ordered by turn, null first, then by role and text;
repeated rows count as turns.  Null roles and texts are empty.  A system turn
of more than half the budget is not repeated.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BUDGET, HISTORY = 1024, 256
START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def estimated_tokens(text: Column) -> Column:
    """Four bytes a token, and four tokens for the template."""
    return (F.octet_length(text) / 4).cast("long") + 4


def template(turn: Column) -> Column:
    return F.concat(F.lit(START), escape(turn["role"]), F.lit(MIDDLE), escape(turn["text"]), F.lit(END))


def spans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Windows as arrays of new turns, with the system turn if it is to be repeated and the last turns before them."""
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", estimated_tokens(F.col("text"))).withColumn("place", F.row_number().over(order))
    system = F.when((F.col("place") == 1) & (F.col("role") == "system") & (F.col("tokens") <= budget // 2),
                    F.struct("role", "text", "tokens"))
    rows = rows.withColumn("end", F.sum("tokens").over(order)).withColumn("system", F.first(system).over(order))
    taken = F.coalesce(F.col("system.tokens"), F.lit(0))
    step = F.lit(budget - history) - taken
    first, last = (F.greatest(F.lit(0), x - taken) for x in (F.col("end") - F.col("tokens"), F.col("end") - 1))
    cut = F.floor(first / step)
    is_system = F.col("system").isNotNull() & (F.col("place") == 1)
    near = W.partitionBy("conv_id").orderBy(F.col("end") - F.col("tokens")).rangeBetween(-history, -1)
    rows = rows.withColumn("before", F.collect_list(F.when(~is_system, F.struct("role", "text"))).over(near))
    return rows.groupBy("conv_id", cut.alias("cut"), (~is_system & (F.floor(last / step) > cut)).alias("alone")).agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"), F.first("system").alias("system"),
        F.min_by("before", "place").alias("before"))


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Windows of every conversation: (conv_id, window, text, n_repeated, loss).

    ``n_repeated`` counts the turns at the start that earlier windows have
    too; ``loss`` lists (start, length), in code points, of the target texts.
    """
    order = W.partitionBy("conv_id").orderBy(F.col("turns")[0]["place"])
    rows = spans(turns, budget, history).select("conv_id", F.row_number().over(order).alias("window"), "turns", "system", "before")
    plain = lambda ts: F.transform(ts, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    none = F.array().cast("array<struct<role:string,text:string>>")
    repeated = F.when(F.col("window") == 1, none).otherwise(F.concat(
        F.when(F.col("system").isNotNull(), plain(F.array("system"))).otherwise(none), "before"))
    rows = rows.select("conv_id", "window", plain(F.col("turns")).alias("turns"), repeated.alias("repeated"))
    parts = rows.select("conv_id", "window", F.size("repeated").alias("n_repeated"), "turns",
                        F.array_join(F.transform("repeated", template), "").alias("head"), F.transform("turns", template).alias("parts"))

    def add(state: Column, x: Column) -> Column:
        size = F.length(x["parts"])
        lead = F.length(escape(x["turns"]["role"])) + len(START + MIDDLE)
        target = F.struct((state["at"] + lead).alias("start"), (size - lead - len(END)).alias("length"))
        return F.struct((state["at"] + size).alias("at"), F.when(x["turns"]["role"] == "assistant", F.concat(
            state["loss"], F.array(target))).otherwise(state["loss"]).alias("loss"))

    begin = F.struct(F.length("head").alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    return parts.select("conv_id", "window", F.concat("head", F.array_join("parts", "")).alias("text"), "n_repeated",
                        F.aggregate(F.arrays_zip("turns", "parts"), begin, add)["loss"].alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted texts back: adds ``turns``, the new (role, text) pairs, and ``targets``, the texts under the mask."""
    pieces = F.split("text", END.replace("|", r"\|"), -1)
    new = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated"))
    halves = F.transform(new, lambda p: F.split(F.substring(p, len(START) + 1, 1 << 30), MIDDLE.replace("|", r"\|"), 2))
    return windows.withColumn("turns", F.transform(halves, lambda h: F.struct(
        unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))).withColumn(
        "targets", F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, from its formatted windows alone: sizes and digests of all turns and of all targets."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    rows = read_windows(windows).select("conv_id", F.struct(
        "window", F.size("turns").alias("n"), lines.alias("lines"), F.array_join("targets", "").alias("loss")).alias("w"),
        F.length("text").alias("size"))
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("ws"), F.sum("size").alias("formatted_chars"))
    joined = lambda f: F.array_join(F.transform("ws", lambda w: w[f]), "")
    return whole.select(
        "conv_id", F.aggregate("ws", F.lit(0).cast("long"), lambda a, w: a + w["n"]).alias("n_turns"),
        F.sha2(joined("lines"), 256).alias("turns_sha256"), F.length(joined("loss")).cast("long").alias("loss_chars"),
        F.sha2(joined("loss"), 256).alias("loss_sha256"), "formatted_chars")
