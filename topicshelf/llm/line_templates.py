"""Merging the similar lines of each leaf into templates, by counts alone.

Lines vote on their tokens, and each keeps as many of its best supported ones as similar lines must
share. Lines that keep the same tokens form a group, whose differing places become variable fields.
No step depends on the order of the lines or brings a leaf into one task.

So that unrelated lines do not outvote a template, the votes are cast within bands. The places of a
line are dealt into one band more than it may have variable fields, so all lines of a template are
equal in some whole band. A line without a frequent band therefore belongs to no recurring one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from topicshelf.execution import broadcast_if_small
from topicshelf.llm.frames import store
from topicshelf.llm.line_tokens import WILDCARD
from topicshelf.operators.ranking import list_in_order

# The band in which a line votes, pass by pass. The widest finds the most general templates, and
# then those that these had outvoted. The narrowest finds those that common words hide.
VOTING_BANDS = ("widest", "widest", "narrowest")


def group_lines(shapes: DataFrame, min_texts: int) -> DataFrame:
    """The ``group`` of each ``shape`` that lies in one whose ``texts`` add up to ``min_texts``.

    ``shapes`` has a row per distinct line: ``leaf``, ``shape``, ``tokens``, the ``texts`` that have
    it, and in how many places it has to agree with its template, ``needed``.
    """
    waiting = store(_with_frequent_bands(shapes, min_texts))
    settled = []
    for band in VOTING_BANDS:
        chosen = store(_assign_groups_by_vote(waiting, band, min_texts))
        settled.append(_filter_by_support(chosen, ["group"], min_texts))
        waiting = waiting.join(settled[-1], "shape", "left_anti")
    return reduce(lambda a, b: a.union(b), settled).select("shape", "group")


def build_templates(shapes: DataFrame, groups: DataFrame) -> DataFrame:
    """Each ``group`` with its ``template``, and the ``words`` of those tokens that do not vary."""
    places = shapes.join(groups, "shape").select(
        "group", posexplode(arrays_zip("tokens", "words")).alias("place", "at")
    )
    is_constant = F.min(xxhash64("at.tokens")) == F.max(xxhash64("at.tokens"))
    return (
        places.groupBy("group", "place")
        .agg(
            when(is_constant, F.min("at.tokens")).otherwise(WILDCARD).alias("token"),
            when(is_constant, F.min("at.words")).alias("word"),
        )
        .groupBy("group")
        .agg(
            array_join(list_in_order("token", by="place"), " ").alias("template"),
            collect_list("word").alias("words"),
        )
    )


def _with_frequent_bands(shapes: DataFrame, min_texts: int) -> DataFrame:
    """The lines with a frequent band, and which of those the most and the fewest texts share."""
    width = size("tokens")
    count = width - col("needed") + 1

    def band(first: Column) -> Column:
        places = sequence(first, width - 1, count)
        return xxhash64(
            "leaf", first, transform(places, lambda place: get("tokens", place))
        )

    bands = transform(sequence(lit(0), count - 1), band)
    members = shapes.select("shape", "texts", posexplode(bands).alias("first", "band"))
    ranked = struct("support", "first", "band")
    extremes = F.max(ranked)["band"].alias("widest"), F.min(ranked)["band"].alias(
        "narrowest"
    )
    frequent = _filter_by_support(members, ["band"], min_texts)
    return shapes.join(frequent.groupBy("shape").agg(*extremes), "shape")


def _assign_groups_by_vote(lines: DataFrame, band: str, min_texts: int) -> DataFrame:
    """The ``group`` that a line's best supported tokens name. A tie goes to the earlier place."""
    cells = transform("tokens", lambda token, place: xxhash64("leaf", place, token))
    ballots = lines.select("*", posexplode(cells).alias("place", "cell"))
    ranked = sort_array(collect_list(struct(-col("support"), "place", "cell")))
    kept = sort_array(F.slice("cells", 1, "needed"))
    return (
        _filter_by_support(ballots, [band, "cell"], min_texts)
        .groupBy("shape", "texts", "needed")
        .agg(ranked["cell"].alias("cells"))
        .filter(size("cells") >= col("needed"))
        .select("shape", "texts", xxhash64(kept).alias("group"))
    )


def _filter_by_support(rows: DataFrame, keys: list[str], min_texts: int) -> DataFrame:
    """The rows whose keys have a ``support`` of at least ``min_texts``.

    The totals are stored, since a join directly on an aggregate cannot have its hot keys split.
    """
    totals = rows.groupBy(keys).agg(F.sum("texts").alias("support"))
    return rows.join(
        broadcast_if_small(store(totals.filter(col("support") >= min_texts))), keys
    )
