"""Chat formatting with perspective rotation: each dialogue is rendered once with each participant as the assistant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    replace,
    sha2,
    struct,
    unhex,
    when,
)

from leadline.cluster import materialize
from leadline.operators.joins import join_lookup
from leadline.operators.ordering import with_running_total

# ChatML special tokens that delimit a message.
MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>"

# Characters to percent-encode in speaker names. "%" comes first so that distinct names never collide.
NAME_ESCAPE_CHARS = "% \t\n\x0b\x0c\r<"


def render_speaker_perspectives(
    turns: DataFrame, speaker_col: str = "role", system_speaker: str = "system"
) -> DataFrame:
    """Render each dialogue in ChatML once per participant, with that one as assistant and the others as named users.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and ``speaker_col``. The result has one row per ``conv_id``,
    ``perspective`` and ``turn``, with the message's ``role``, ``name``, ``content``, ``trainable`` flag and rendered
    ``text``. Concatenating the texts in order of ``start``, their character offset, gives the rendered dialogue. The
    loss mask uses the same offsets: ``[loss_start, loss_end)`` covers the assistant's content and its end token.
    No task holds a whole dialogue, so the same schema works for dialogues of any length.

    - Turns are ordered by ``turn`` (nulls last), then by speaker and the text's SHA-256. Duplicate rows are dropped.
    - Null text is treated as empty, and long text is not truncated. Special tokens in the text are escaped to
      prevent message injection.
    - ``system_speaker`` keeps the role ``system``, and a null speaker is an unnamed user. Neither counts as a
      participant; a dialogue with no participants is rendered once, with a null perspective and no loss span.
    - Turns with a null ``conv_id`` form one dialogue. Other columns are ignored. Empty input returns an empty result.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    turn_key = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        col(speaker_col).cast("string").alias("speaker"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    key_cols = ["dialogue", "said"]
    contents = turns.select(
        struct("conv_id"), turn_key, _escape_special_tokens(text)
    ).toDF(*key_cols, "content")

    # Compute offsets from lengths only, so the text is shuffled once regardless of the number of perspectives.
    sizes = materialize(
        contents.select(
            *key_cols, F.length("content").cast("long").alias("size")
        ).distinct()
    )
    participant = nullif(col("said.speaker"), lit(system_speaker)).alias("perspective")
    perspectives = materialize(
        sizes.select("dialogue", participant).dropna().distinct()
    )
    is_assistant = coalesce(col("said.speaker") == col("perspective"), lit(False))
    role = (
        when(is_assistant, "assistant")
        .when(col("said.speaker") == system_speaker, "system")
        .otherwise("user")
    )
    messages = join_lookup(sizes, perspectives, ["dialogue"], "left").withColumns(
        {
            "role": role,
            "name": when(role == "user", _escape_name(col("said.speaker"))),
            "trainable": is_assistant,
        }
    )
    header = concat(lit(MESSAGE_START), concat_ws(" name=", "role", "name"), lit("\n"))
    footer = f"{MESSAGE_END}\n"
    length = F.length(header) + col("size") + len(footer)
    end = col("end")
    messages = messages.withColumn("sample", struct("dialogue", "perspective"))
    offsets = materialize(
        with_running_total(messages, ["sample"], ["said"], length, "end")
    )
    content_lookup = contents.select(
        *[col(name).cast(offsets.schema[name].dataType) for name in key_cols], "content"
    )
    rendered = offsets.join(content_lookup.dropDuplicates(key_cols), key_cols)
    return rendered.select(
        "dialogue.conv_id",
        "perspective",
        "said.turn",
        "role",
        "name",
        "content",
        "trainable",
        concat(header, "content", lit(footer)).alias("text"),
        (end - length).alias("start"),
        when(is_assistant, end - len(footer) - col("size")).alias("loss_start"),
        when(is_assistant, end - 1).alias("loss_end"),
    )


def _escape_name(name: Column) -> Column:
    for char in NAME_ESCAPE_CHARS:
        name = replace(name, lit(char), lit(f"%{ord(char):02X}"))
    return name


def _escape_special_tokens(text: Column) -> Column:
    for token in (MESSAGE_START, MESSAGE_END):
        text = replace(text, lit(token), lit(f"[{token.strip('<|>')}]"))
    return text
