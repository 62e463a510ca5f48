"""Format pairs of conversations, one preferred over the other, for preference training.

The turns that both conversations begin with are rendered once, as the prompt.  What follows
is rendered for each side as its completion, with the character spans a model is trained on:
what the assistant says, up to and with the end mark of its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE, DEFAULT_ROLE = "assistant", "user"
BEGIN_TURN, END_HEAD, END_TURN = "<|", "|>\n", "<|end|>\n"


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    """One row per conversation, with its turns in order; rows that repeat a turn count once."""
    turn = F.struct("turn", F.coalesce("role", F.lit(DEFAULT_ROLE)).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = F.array_sort(F.collect_set(turn))
    return turns.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias(name))


def _head(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN_TURN), turn.role, F.lit(END_HEAD))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t.text, F.lit(END_TURN))), "")


def _trained_spans(turns: Column) -> Column:
    """Where the assistant speaks in the rendered turns: ``begin`` and ``end`` in characters."""
    spans = F.array().cast("array<struct<begin:int,end:int>>")

    def add(seen: Column, turn: Column) -> Column:
        begin = seen.upto + F.char_length(_head(turn))
        end = begin + F.char_length(turn.text) + len(END_TURN)
        own = F.array(F.struct(begin.alias("begin"), end.alias("end")))
        return F.struct(end.alias("upto"), F.when(turn.role == TRAINED_ROLE, F.concat(seen.spans, own)).otherwise(seen.spans).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("upto"), spans.alias("spans")), add, lambda seen: seen.spans)


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One training example for each conversation that both tables have.

    Both need ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.  Turns are
    equal when role and text are.  A null role is a user's, a null text is empty; several texts
    of one turn follow each other in the order of role and text.  If nothing is shared the
    prompt is empty; if one side ends where the other goes on its completion is, and if they
    are equal both are.  A null ``conv_id`` has no counterpart.  A conversation must fit in a row.
    Returns ``conv_id, n_shared_turns, prompt, chosen, chosen_spans, rejected, rejected_spans``.
    """
    same = F.zip_with("good", "bad", lambda a, b: a.eqNullSafe(b))
    first_other = F.array_position(same, F.lit(False))
    shared = F.when(first_other == 0, F.size("good")).otherwise(first_other - 1).cast("int")
    pairs = (_conversations(chosen, "good").join(_conversations(rejected, "bad"), "conv_id")
             .withColumn("n_shared_turns", shared))

    def rest(name: str) -> Column:
        return F.slice(name, F.col("n_shared_turns") + 1, F.size(name))

    return pairs.select(
        "conv_id", "n_shared_turns", _rendered(F.slice("good", F.lit(1), F.col("n_shared_turns"))).alias("prompt"),
        _rendered(rest("good")).alias("chosen"), _trained_spans(rest("good")).alias("chosen_spans"),
        _rendered(rest("bad")).alias("rejected"), _trained_spans(rest("bad")).alias("rejected_spans"))
