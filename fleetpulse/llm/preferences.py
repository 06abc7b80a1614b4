"""Formatting pairs of conversations for preference training, with built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.documents import cumulative_sums, text_or_empty
from fleetpulse.operators.joins import skew_safe_join

TURNS_PER_PART = 1024
SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around a turn, by default those of ChatML, and the role that the model plays."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    model_role: str = "assistant"

    def render(self, turn: Column) -> Column:
        markers = map(F.lit, (self.before_role, self.after_role, self.after_text))
        return F.concat(
            next(markers), turn["role"], next(markers), turn["text"], next(markers)
        )

    def render_all(self, turns: Column) -> Column:
        return F.array_join(F.transform(turns, lambda turn: self.render(turn)), "")

    def mask(self, turns: Column) -> Column:
        """Where the rendered turns hold what the model says, with the marker that ends it."""

        def span(turn: Column, end: Column) -> Column:
            start = end - F.length(turn["text"]) - len(self.after_text)
            return F.when(
                turn["role"] == self.model_role,
                F.struct(start.alias("start"), end.alias("end")),
            )

        ends = cumulative_sums(
            F.transform(turns, lambda turn: F.length(self.render(turn)))
        )
        return F.array_compact(F.zip_with(turns, ends, span))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair the conversations in two tables of (`conv_id`, `turn`, `role`, `text`) by their id.

    The longest run of first turns that agree in role and text is rendered once, as `prompt`, and
    `n_prompt_turns` counts them. The rest of each side is its completion, `chosen` or `rejected`.
    `chosen_mask` and `rejected_mask` are the spans of the completions that the loss applies to, in
    code points with the end excluded. Equal conversations have empty completions, and one without a
    partner has an empty prompt; `is_trainable` tells whether both masks hold anything.

    A row covers `turns_per_part` turn numbers, so that no conversation is too long for a task.
    Nearly all fit into `part` 0; the texts of a longer one are those of its parts, end to end.

    Repeated rows count once. Turns with equal numbers are ordered by role and text, and those without
    a number come first. A null role is `unknown`, and null ids form one conversation.
    """
    turn = F.struct(
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )
    first, second = (
        turns.select(
            F.struct("conv_id").alias("pair"),
            F.expr(f"greatest(turn, 0) DIV {turns_per_part} AS part"),
            F.lit(side).alias("side"),
            turn.alias("turn"),
        )
        for side, turns in zip(SIDES, (chosen, rejected))
    )
    agree = F.zip_with(
        *SIDES,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    parts = (
        first.union(second)
        .groupBy("pair", "part")
        .agg(
            *(
                F.expr(
                    f"sort_array(collect_set(turn) FILTER (WHERE side = '{side}')) AS {side}"
                )
                for side in SIDES
            )
        )
        .withColumn("first_difference", F.array_position(agree, False).cast("int"))
    )
    forks = parts.groupBy("pair").agg(
        F.expr("min(part) FILTER (WHERE first_difference > 0) AS fork")
    )
    shared = F.expr(
        "CASE WHEN part > fork THEN 0 WHEN part = fork THEN first_difference - 1 ELSE size(chosen) END"
    )
    completions = {side: F.slice(side, shared + 1, F.size(side)) for side in SIDES}
    return (
        skew_safe_join(parts, forks, ["pair"])
        .select(
            "pair.conv_id",
            "part",
            shared.alias("n_prompt_turns"),
            template.render_all(F.slice("chosen", 1, shared)).alias("prompt"),
            *(
                template.render_all(turns).alias(side)
                for side, turns in completions.items()
            ),
            *(
                template.mask(turns).alias(f"{side}_mask")
                for side, turns in completions.items()
            ),
        )
        .withColumn(
            "is_trainable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
        )
    )
