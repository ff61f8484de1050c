"""Chat formatting from every speaker's point of view.

A dialogue of several parties becomes one training example for each of its speakers: in it
that speaker is the assistant, all others are users who bear their names, and a mask marks
the assistant's words as the only ones to learn from. System turns stay what they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.sources.tables import table_path

SYSTEM = "system"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
ASSISTANT, USER = "assistant", "user name="


def _plain(text: Column) -> Column:
    """Text whose chat marks are broken up, so that nobody can write a turn for somebody else."""
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def perspectives(turns: DataFrame) -> DataFrame:
    """One row for each conversation and speaker, holding the whole dialogue.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. The result has
    ``conv_id``, ``speaker``, ``n_turns``, the rendered ``text``, and ``mask``: the stretches
    of it to learn from, as ``start`` and ``stop`` in characters, from a turn's first
    character to its closing mark.

    Rows without a role are spoken by ``unknown``; a null text is empty; a null turn number
    comes first; exact repeats of a row count once, other rows of one turn follow each other
    by role, then text. Chat marks within a text or role get a space after their ``<``, and
    line breaks in a role become spaces. Conversations in which only the system speaks have
    no perspective and give no row. Nothing ties rows without a ``conv_id`` together, so each
    is a dialogue of its own. A dialogue has to fit a row, as the example made from it does.
    """
    role = F.translate(_plain(F.coalesce("role", F.lit("unknown"))), "\r\n", "  ")
    clean = turns.select("conv_id", "turn", role.alias("role"), _plain(F.coalesce("text", F.lit(""))).alias("text")).distinct()
    alone = F.when(F.col("conv_id").isNull(), F.struct("turn", "role", "text"))
    name = F.when(F.col("role") == SYSTEM, F.lit(SYSTEM)).otherwise(F.concat(F.lit(USER), "role"))
    parts = clean.select("conv_id", alone.alias("alone"), "turn", "role", "text", F.concat(F.lit(OPEN), name, F.lit("\n"), "text", F.lit(CLOSE)).alias("told"))

    # Where each turn ends if nobody is the assistant. A speaker's own turns have another head, which
    # moves the end of the speaker's n-th turn by n times the same difference.
    so_far = Window.partitionBy("conv_id", "alone").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    ended = parts.withColumn("end", F.sum(F.length("told")).over(so_far))
    spoken = F.sort_array(F.collect_list(F.struct("end", "role", "text", "told")))
    dialogues = ended.groupBy("conv_id", "alone").agg(spoken.alias("turns"), F.collect_set("role").alias("cast"))
    each = dialogues.select("conv_id", "turns", F.explode(F.array_remove("cast", SYSTEM)).alias("speaker"))

    moved = len(ASSISTANT) - len(USER) - F.length("speaker")
    own = F.filter("turns", lambda t: t["role"] == F.col("speaker"))

    def stretch(t: Column, n: Column) -> Column:
        stop = t["end"] + (n + 1) * moved - 1  # without the line break
        return F.struct((stop - F.length(t["text"]) - (len(CLOSE) - 1)).alias("start"), stop.alias("stop"))

    def told(t: Column) -> Column:
        return F.when(t["role"] == F.col("speaker"), F.concat(F.lit(f"{OPEN}{ASSISTANT}\n"), t["text"], F.lit(CLOSE))).otherwise(t["told"])

    return each.select("conv_id", "speaker", F.size("turns").cast("bigint").alias("n_turns"),
                       F.array_join(F.transform("turns", told), "").alias("text"), F.transform(own, stretch).alias("mask"))


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue of the folder's ``conversations`` from each speaker's point of view."""
    return perspectives(spark.read.parquet(table_path(folder, "conversations")))
