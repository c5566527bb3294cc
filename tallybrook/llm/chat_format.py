"""Render conversations as training text with a loss mask and parse them back, using only built-in Spark functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tallybrook.llm.chat_log import TURNS_PER_PART, fold_events


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `open_turn`, role, `close_role`, text, `close_turn`.

    Within roles and texts, these delimiters and the `reserved` special tokens are escaped by inserting a backslash
    after their first character. An occurrence that already has backslashes there gets one more, so escaping is
    reversible and leaves all other text unchanged.
    """

    open_turn: str = "<s>"
    close_role: str = "[SAYS]"
    close_turn: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<unk>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self):
        suffixes = [control[1:] for control in self.controls]
        if not all(suffixes) or {
            "\\",
            *(control[0] for control in self.controls),
        } & set("".join(suffixes)):
            raise ValueError(
                "A control string must go on after its first character, and without any such character."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.open_turn, self.close_role, self.close_turn, *self.reserved

    def _any_control(self, regex_template: str) -> str:
        return "|".join(
            regex_template.format(re.escape(control[0]), re.escape(control[1:]))
            for control in self.controls
        )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._any_control(r"{}(?=\\*{})"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(
            text, "(" + self._any_control(r"{}(?=\\+{})") + r")\\", "$1"
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse rendered text into an array of (role, text) structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            role = substr(
                substring_index(turn, self.close_role, 1), lit(len(self.open_turn) + 1)
            )
            text = substring_index(turn, self.close_role, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.close_turn)), ""), parse_turn
        )

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated."""
        texts = transform(
            loss_spans,
            lambda span: substr(formatted, span.start + 1, span.end - span.start),
        )
        return array_join(transform(texts, self.unescape), "")


def format_chat_log(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay an event log and render its messages in one shuffle. See `chat_log` for nulls, ties and duplicates.

    Returns `conv_id`, `part`, `formatted` and `loss_spans`: the start and exclusive end, in code points, of each
    text from the trained role. Messages are ordered by turn, then id, nulls first. Most conversations have one
    part; a longer one is the concatenation of its parts in ascending order. Text is never truncated.
    """
    messages = fold_events(events, turns_per_part).withColumn(
        "text", template.escape(col("text"))
    )
    header = concat(
        lit(template.open_turn), template.escape(col("role")), lit(template.close_role)
    )
    turns = messages.withColumn(
        "rendered", concat(header, "text", lit(template.close_turn))
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "message_id")
    turns = turns.withColumn(
        "end",
        F.sum(length("rendered")).over(turn_window).cast("int")
        - len(template.close_turn),
    )
    span = struct((col("end") - length("text")).alias("start"), "end")
    entry = struct(
        "end",
        "rendered",
        when(col("role") == template.trained_role, span).alias("loss"),
    )
    parts = turns.groupBy("conv_id", "part").agg(
        sort_array(collect_list(entry)).alias("turns")
    )
    return parts.selectExpr(
        "conv_id",
        "part",
        "array_join(turns.rendered, '') AS formatted",
        "array_compact(turns.loss) AS loss_spans",
    )
