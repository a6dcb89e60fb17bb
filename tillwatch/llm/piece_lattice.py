"""The pieces of words by Viterbi search over a relational lattice.

Every substring up to the longest piece is joined to the piece table, the matches are grouped by word as edges, and
a fold over the word's positions keeps the best path to each.

For a unigram model a path's value is the sum of its scores. The scores of a BPE model are only ranks, and their sum
does not find its segmentation. But BPE always takes the earliest merge that is possible, and every piece is built
by fixed merges, so its segmentation is the path whose merges, in sorted order, come first. That list is the value
here. Adding an edge's merges keeps the order of two such lists, which is all that Viterbi needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    element_at,
    explode,
    flatten,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tillwatch.llm.piece_model import MAX_POSITIONS, PieceModel

# The fold copies its paths at every step, which takes time in the square of a word's length.
MAX_WORD_LENGTH = 64


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece ``ids`` to distinct rows with a normalised ``word`` of 1 to ``LONGEST_WORD`` characters."""
    start = col("start")
    end = col("end")
    length = F.length("word")
    farthest = least(length, start + max(map(len, model.ids)))
    substrings = (
        words.withColumn("start", explode(sequence(lit(0), length - 1)))
        .withColumn("end", explode(sequence(start + 1, farthest)))
        .withColumn("piece", col("word").substr(start + 1, end - start))
    )
    # The broadcast has one row per piece of the vocabulary.
    pieces = broadcast(words.sparkSession.createDataFrame(model.piece_table()))
    edges = substrings.join(pieces, "piece", "left").where(
        col("id").isNotNull() | (end - start == 1)
    )
    # A character that is no piece is still an edge. Its id is its position counted from 1, negated.
    unknown = lit(model.unknown_score()) if model.is_unigram else array()
    edge = struct(
        "start",
        "end",
        coalesce("id", -end).alias("id"),
        coalesce("weight", unknown).alias("weight"),
    )
    lattices = edges.groupBy(*words.columns).agg(collect_list(edge).alias("edges"))
    ids = flatten(
        transform(
            _find_best_path(model),
            lambda piece_id: _apply_byte_fallback(piece_id, model),
        )
    )
    return lattices.select(*words.columns, ids.alias("ids"))


def _find_best_path(model: PieceModel) -> Column:
    """The ids along the path of the greatest value. On a tie, the longer last piece wins.

    Lambdas are interpreted, and there ``concat`` is much slower than the other ways to join arrays.
    """

    def path(value: Column, last_start: Column, ids: Column) -> Column:
        return struct(
            value.alias("value"), (-last_start).alias("tie"), ids.alias("ids")
        )

    def extend(before: Column, edge: Column) -> Column:
        if model.is_unigram:
            value = before["value"] + edge["weight"]
        else:
            merges = transform(
                edge["weight"], lambda key: key - edge["start"] * (MAX_POSITIONS + 1)
            )
            value = sort_array(flatten(array(before["value"], merges)), asc=False)
        return path(value, edge["start"], array_append(before["ids"], edge["id"]))

    def advance(best: Column, position: Column) -> Column:
        arriving = F.filter("edges", lambda edge: edge["end"] == position)
        paths = transform(arriving, lambda edge: extend(best[edge["start"]], edge))
        return array_append(best, array_max(paths))

    nothing = lit(0.0) if model.is_unigram else array().cast("array<long>")
    origin = array(path(nothing, lit(0), array().cast("array<int>")))
    return element_at(
        aggregate(sequence(lit(1), F.length("word")), origin, advance), -1
    )["ids"]


def _apply_byte_fallback(piece_id: Column, model: PieceModel) -> Column:
    """A piece's own id, or for an unknown character the ids of its bytes if the model has those."""
    spelled = array(lit(model.unknown_id))
    if model.byte_ids:
        hex_bytes = regexp_extract_all(
            F.hex(col("word").substr(-piece_id, lit(1))), lit(".."), 0
        )
        spelled = transform(
            hex_bytes, lambda byte: lit(model.byte_ids)[conv(byte, 16, 10).cast("int")]
        )
    return when(piece_id >= 0, array(piece_id)).otherwise(spelled)
