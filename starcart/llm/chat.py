"""Build chat fine-tuning examples by prefix-target expansion: one example for every assistant reply.

A conversation is rendered once, and each example is the prefix of that text which ends with its reply.
Everything runs in the JVM, with one shuffle of the turns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as `turn_start`, role, `text_start`, text, `turn_end`.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each
    delimiter and `reserved` string. The escaping is reversible and prevents content from injecting a turn.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<unk>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "control strings need two characters or more and no backslash"
            )
        for (i, left), (j, right) in product(enumerate(self.controls), repeat=2):
            overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if overlaps or (i != j and left in right):
                raise ValueError(
                    f"the control strings {left!r} and {right!r} can overlap"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for token in self.controls:
            text = F.replace(text, F.lit(token), F.lit(f"{token[0]}\\{token[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of turns with unescaped `role` and `text`."""

        def parse_turn(rendered: Column) -> Column:
            role = F.substr(
                F.substring_index(rendered, self.text_start, 1),
                F.lit(len(self.turn_start) + 1),
            )
            text = F.substring_index(rendered, self.text_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    train_on_turn_end: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """Expand rows of `conv_id`, `turn`, `role` and `text` into one example per turn of `target_role`.

    Each example has `conv_id`, a zero-based `example` index, the formatted `text` of all turns through the
    reply, and `is_last`. The loss covers only the reply, from `loss_start` up to `loss_end`, both
    zero-based code point offsets. With `keep_unanswered`, a conversation that does not end with a reply
    gets a final example with all its turns and an empty loss span.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation.
    Other columns are ignored, and empty input yields no examples. Nothing is truncated, so a conversation
    must fit in a single value, as must its last example; the examples are streamed out one at a time.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.text_start),
    )
    rendered = F.concat(
        header, template.escape(F.col("text")), F.lit(template.turn_end)
    )
    turns = turns.repartition("conv_id").withColumn("written", rendered)

    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    turns = turns.select(
        "conv_id",
        "written",
        (F.col("role") == target_role).alias("is_reply"),
        (F.length("written") - F.length(header)).alias("after_head"),
        F.sum(F.length("written"))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("end"),
        F.lead("role").over(turn_window).isNull().alias("is_last"),
    )

    end, is_reply = F.col("end"), F.col("is_reply")
    masked_suffix_length = 0 if train_on_turn_end else len(template.turn_end)
    bounds = F.struct(
        "end",
        F.when(is_reply, end - F.col("after_head")).otherwise(end).alias("loss_start"),
        F.when(is_reply, end - masked_suffix_length).otherwise(end).alias("loss_end"),
        "is_last",
    )
    conversations = turns.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "written")))["written"], ""
        ).alias("whole"),
        F.sort_array(
            F.collect_list(
                F.when(is_reply | (F.col("is_last") & keep_unanswered), bounds)
            )
        ).alias("cuts"),
    )
    return conversations.select(
        "conv_id", "whole", F.posexplode("cuts").alias("example", "cut")
    ).select(
        "conv_id",
        "example",
        F.left("whole", F.col("cut.end").cast("int")).alias("text"),
        "cut.loss_start",
        "cut.loss_end",
        "cut.is_last",
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse examples back into one summary row per conversation, for reconciliation with the input turns.

    `n_turns` and `turns_sha256` (over role, newline, text, newline for each turn) describe the last
    example. `loss_chars` and `loss_sha256` describe the unescaped loss spans of all `n_examples`
    examples in order, and `formatted_chars` is the total length of those examples.
    """
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    parsed = examples.select(
        "conv_id",
        "example",
        F.length("text").alias("chars"),
        template.unescape(F.substr("text", start + 1, end - start)).alias("target"),
        F.when(F.col("is_last"), template.parse(F.col("text"))).alias("turns"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.flatten(F.collect_list("turns")).alias("turns"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("example", "target")))["target"], ""
        ).alias("targets"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("targets").cast("long").alias("loss_chars"),
        F.sha2("targets", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
