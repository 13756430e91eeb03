"""Chat transcripts as training text, once from each speaker's point of view.

For every participant of a conversation the whole dialogue is rendered with
that speaker as the assistant and all others as named users. Only the
assistant's own words and end marks are to be learnt from; ``learn`` says so for
every segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import read_table

# Turns of these roles set the scene; nobody answers as them.
NARRATORS = ["system"]


def _escaped(text: Column) -> Column:
    """Text in which no mark can begin: "<|" gets a backslash in between, and "<\\|"
    one more, so that taking one out again gives the text back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render each conversation once for each of its speakers.

    ``turns`` has conv_id, turn, role and text. Returns one row for each turn and
    perspective: conv_id, perspective (the speaker who is the assistant), turn,
    speaker, role, name (of a user), prefix, content, suffix and learn. A rendered
    dialogue is prefix, content and suffix of its rows in the order of ``turn``, and
    of speaker and content where turns have equal numbers. Marks that stand in a
    text or name are escaped, so they cannot forge a turn. ``learn`` marks content and suffix of the assistant's turns. It stays in
    rows, so a conversation of any length is never gathered in one task.

    A missing role is the speaker "unknown", a missing text is empty, and a
    turn without a number stays last. Repeated rows are rendered as often as
    they occur. A conversation of narrators alone has no perspective. Rows
    without a conv_id make up one conversation.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce(F.trim(F.col("role").cast("string")), F.lit("unknown")).alias("speaker"),
        _escaped(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("content"))
    speakers = (said.where(~F.col("speaker").isin(NARRATORS)).select(F.col("conv_id").alias("id"), F.col("speaker").alias("perspective"))
                .distinct())
    own, scene = F.col("speaker") == F.col("perspective"), F.col("speaker").isin(NARRATORS)
    role = F.when(own, "assistant").when(scene, "system").otherwise("user")
    name = F.when(~own & ~scene, F.col("speaker"))
    return (said.join(speakers, said.conv_id.eqNullSafe(speakers.id))
            .select("conv_id", "perspective", "turn", "speaker", role.alias("role"), name.alias("name"),
                    F.concat(F.lit("<|"), role, F.coalesce(F.concat(F.lit(" name="), _escaped(name)), F.lit("")), F.lit("|>\n"))
                    .alias("prefix"), "content", F.lit("<|end|>\n").alias("suffix"), own.alias("learn")))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations, rendered for each of their speakers."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))
