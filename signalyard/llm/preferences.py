"""Format chosen/rejected conversation pairs for preference training.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns on
each side form its completion, with a character-level loss mask.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.joins import lookup_side
from signalyard.operators.projection import evaluate_once

TURNS_PER_CHUNK = 1024

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format ``turn_start role role_end text turn_end separator``; defaults to ChatML."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    learner: str = "assistant"

    def _defused(self, text: Column) -> Column:
        """Escape turn markers by inserting a space, so the text cannot inject a turn."""
        for marker in filter(None, (self.turn_start, self.turn_end)):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def parts(self, turn: Column) -> Column:
        """Return a turn's ``head``, ``body`` (with end marker) and ``learned`` loss flag."""
        head = F.concat(
            F.lit(self.turn_start), self._defused(turn["role"]), F.lit(self.role_end)
        )
        body = F.concat(self._defused(turn["text"]), F.lit(self.turn_end))
        is_target = turn["role"] == self.learner
        return F.struct(
            head.alias("head"), body.alias("body"), is_target.alias("learned")
        )

    def render(self, turns: Column) -> Column:
        """Render an array of ``parts`` structs as a single string."""
        texts = F.transform(
            turns, lambda t: F.concat(t["head"], t["body"], F.lit(self.separator))
        )
        return F.array_join(texts, "")

    def mask(self, turns: Column) -> Column:
        """Return zero-based [start, end) character spans of the rendered ``learned`` bodies."""

        def make_state(offset: Column, spans: Column) -> Column:
            return F.struct(offset.alias("offset"), spans.alias("spans"))

        def step(acc: Column, turn: Column) -> Column:
            start = acc["offset"] + F.length(turn["head"])
            end = start + F.length(turn["body"])
            updated = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["learned"], updated).otherwise(acc["spans"])
            return make_state(end + len(self.separator), spans)

        return F.aggregate(
            turns, make_state(F.lit(0), F.array().cast(_SPANS_SCHEMA)), step
        )["spans"]


def _chunk_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Collect the ordered ``chosen`` and ``rejected`` turn parts for each pair and chunk."""

    def collect_side(exclude: bool) -> Column:
        turn = F.when(
            ~F.col("preferred").eqNullSafe(exclude), F.struct("turn", "role", "text")
        )
        return F.transform(F.sort_array(F.collect_set(turn)), template.parts)

    return turns.groupBy("pair_id", "piece").agg(
        collect_side(exclude=False).alias("chosen"),
        collect_side(exclude=True).alias("rejected"),
    )


def _find_first_divergent_chunks(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Find the first chunk where the two sides differ for each multi-chunk pair."""
    long_pairs = lookup_side(
        turns.where("piece > 0").selectExpr("pair_id AS long_id").distinct()
    )
    long_turns = turns.join(long_pairs, F.expr("pair_id <=> long_id"), "left_semi")
    divergent = _chunk_turns(long_turns, template).where("chosen != rejected")
    return divergent.groupBy(F.col("pair_id").alias("long_id")).agg(
        F.min("piece").alias("fork")
    )


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_piece: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Build one training example per pair from ``pair_id, preferred, turn, role, text`` rows.

    ``preferred`` distinguishes chosen from rejected turns, and both sides use the same ``turn``
    numbering. The output has ``pair_id``, ``piece``, ``prompt_turns``, ``prompt``, the completions
    ``chosen`` and ``rejected``, their loss masks ``chosen_mask`` and ``rejected_mask``, and
    ``usable`` (true when both masks are non-empty). Concatenating the prompt and a completion
    reproduces that side's conversation exactly. To bound row size, conversations are split into
    chunks of ``turns_per_piece`` turn numbers. Rows with ``piece`` 1, 2 and so on continue the
    prompt and both completions.

    A turn with null ``preferred`` belongs to both sides, and a null turn number sorts first. A null
    role becomes ``unknown``, null text becomes empty, and null is a valid pair id. Exact duplicates
    are dropped; distinct rows with the same turn number are ordered by role and text. Identical
    sides produce empty completions, and a missing side produces an empty prompt. Other columns are
    ignored.
    """
    cleaned = turns.select(
        "pair_id",
        "preferred",
        "turn",
        F.floor(F.greatest("turn", F.lit(0)) / turns_per_piece).alias("piece"),
        F.nvl("role", F.lit("unknown")).alias("role"),
        F.nvl("text", F.lit("")).alias("text"),
    )
    divergent = lookup_side(_find_first_divergent_chunks(cleaned, template))
    chunks = _chunk_turns(cleaned, template).join(
        divergent, F.expr("pair_id <=> long_id"), "left"
    )
    matches = F.zip_with(
        "chosen", "rejected", lambda left, right: left.eqNullSafe(right)
    )
    prefix_len = F.array_position(F.array_append(matches, False), False).cast("int") - 1
    prompt_len = F.when(F.col("piece") > F.col("fork"), 0).otherwise(prefix_len)
    pairs = evaluate_once(
        chunks, "pair_id", "piece", "chosen", "rejected", prompt_turns=prompt_len
    )
    completions = {
        side: F.slice(side, F.col("prompt_turns") + 1, F.size(side))
        for side in ("chosen", "rejected")
    }
    return pairs.select(
        "pair_id",
        "piece",
        "prompt_turns",
        template.render(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        *(template.render(parts).alias(side) for side, parts in completions.items()),
        *(
            template.mask(parts).alias(f"{side}_mask")
            for side, parts in completions.items()
        ),
    ).withColumn("usable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0))
