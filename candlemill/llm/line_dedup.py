"""Fuzzy line deduplication with built-in functions only.

Lines get MinHash signatures over their character shingles, the bands of a signature put a line into
buckets, and lines that share a bucket are linked if their shingle sets really are similar. Of each
connected component only the first occurrence stays.

Lines and shingles are known by 64-bit hashes, so that copies collapse in an aggregate and only the
few lines that share a bucket with a different line are ever shuffled as text.
"""

import itertools
import random
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    lit,
    ltrim,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    substring,
    transform,
    when,
    xxhash64,
)

from candlemill.frames import broadcast_if_small, checkpointed, materialize
from candlemill.llm import neighbourhoods
from candlemill.llm.corpus import get_shuffle_partitions
from candlemill.operators.components import star_roots
from candlemill.operators.keys import join_null_safe
from candlemill.storage import scratch_folder

# Shingles are cut from UTF-32, where finding a character doesn't mean counting up to it.
_CHARACTER_BYTES = 4
_DENSIFICATION_ATTEMPTS = 7

# The columns that hold a line's 1,024-bit parity sketch.
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(16)]


@dataclass(frozen=True)
class LineSimilarityConfig:
    """When two lines count as the same, and how hard to look for them.

    They do if their sets of ``shingle_chars``-character shingles have a Jaccard similarity of at
    least ``min_percent``. The default bands find 99.5% of the pairs right at 80%, 99.94% of those
    at 85%, and all copies.
    """

    min_percent: int = 80
    shingle_chars: int = 8
    bands: int = 10
    band_rows: int = 4


def remove_repeated_lines(
    documents: DataFrame, rule: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Give every row ``doc_id``, ``n_lines``, ``n_removed`` and the ``text`` that is left.

    Lines end at line feeds. Of the lines that chains of similar lines connect, the one in the
    document with the smallest id stays, and there the earliest. Blank lines always stay, and a
    line shorter than a shingle matches only its copies. A null or empty text has no lines. Rows
    that share an id are one document and lose the same lines. A row without an id loses nothing
    and displaces nothing.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    texts = documents.select(col("doc_id").cast("long"), text.alias("text"))
    lines = (
        texts.filter(col("doc_id").isNotNull())
        .select("doc_id", posexplode(_split_lines("text")).alias("line_no", "line"))
        .filter(ltrim("line", lit(string.whitespace)) != "")
        .withColumn("node", xxhash64("line"))
    )
    with scratch_folder(documents.sparkSession) as folder:
        entries = materialize(_assign_lsh_buckets(lines, rule), f"{folder}/entries")
        members = neighbourhoods.build_neighbourhoods(
            entries.withColumn("load", lit(1)), folder
        )
        places = materialize(_build_occurrences(lines, members), f"{folder}/places")
        roots = _find_line_components(places, members, rule, folder)
        classed = neighbourhoods.with_class(
            places, broadcast_if_small(roots, roots.count())
        )
        repeats = checkpointed(_find_duplicate_occurrences(classed, folder))

    cuts = repeats.groupBy("doc_id").agg(collect_set("line_no").alias("cuts"))
    split = texts.join(
        broadcast_if_small(cuts, repeats.count()), "doc_id", "left"
    ).select(
        "doc_id",
        _split_lines("text").alias("lines"),
        coalesce("cuts", array()).alias("cuts"),
    )
    numbers = array_except(transform("lines", lambda _, number: number), "cuts")
    kept = split.withColumn(
        "kept", transform(numbers, lambda number: get("lines", number))
    )
    return kept.select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept")).cast("long").alias("n_removed"),
        array_join("kept", "\n").alias("text"),
    )


def _split_lines(name: str) -> Column:
    return when(col(name) == "", array()).otherwise(F.split(name, "\n"))


def _find_duplicate_occurrences(places: DataFrame, folder: str) -> DataFrame:
    """The occurrences that are not the first of their class."""
    classes = places.groupBy("class").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    firsts = materialize(classes.filter("n > 1").drop("n"), f"{folder}/firsts")
    return (
        places.join(broadcast_if_small(firsts, firsts.count()), "class")
        .withColumn(
            "earliest", F.min("line_no").over(Window.partitionBy("doc_id", "class"))
        )
        .filter("doc_id != first OR line_no != earliest")
        .select("doc_id", "line_no")
    )


def _build_occurrences(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Every occurrence of every line, with its text only where that has to be compared."""
    wanted = members.select("node", lit(True).alias("is_wanted")).distinct()
    marked = join_null_safe(
        lines, broadcast_if_small(wanted, members.count()), ["node"], "left"
    )
    return marked.withColumn("line", when(col("is_wanted"), col("line"))).drop(
        "is_wanted"
    )


def _find_line_components(
    places: DataFrame, members: DataFrame, rule: LineSimilarityConfig, folder: str
) -> DataFrame:
    """Rows of ``node`` and ``root`` for the lines that are linked with a different line."""
    candidates = materialize(
        places.select("node", "line").dropna().distinct(), f"{folder}/candidates"
    )
    followers = members.filter("node != leader")
    pairs = followers.select("node", col("leader").alias("node_2"))
    pairs = pairs.join(candidates, "node").join(_suffix_columns(candidates), "node_2")
    roots = star_roots(_verify_pairs(pairs, rule))

    classed = materialize(
        neighbourhoods.with_class(followers, roots), f"{folder}/classed"
    )
    placed = materialize(
        neighbourhoods.assign_cross_class_tiles(classed), f"{folder}/placed"
    )
    sketched = _with_sketches(candidates.join(placed, "node", "left_semi"), rule)
    tiles = materialize(placed.join(sketched, "node"), f"{folder}/tiles")
    tiles = tiles.repartition(get_shuffle_partitions(tiles), "tile")
    # Pairs are tested inside the join, so only the links between classes leave a tile.
    meeting = (col("tile") == col("tile_2")) & (col("class") < col("class_2"))
    are_similar = _are_similar(
        _hash_shingles("line", rule), _hash_shingles("line_2", rule), rule
    )
    is_link = when(_may_be_similar(rule), are_similar)
    linked = tiles.join(_suffix_columns(tiles).hint("merge"), meeting & is_link)
    return star_roots(roots.union(linked.select("class", "class_2").distinct()))


def _shingle_starts(wide: Column, rule: LineSimilarityConfig) -> Column:
    last = greatest(
        octet_length(wide) - _CHARACTER_BYTES * rule.shingle_chars + 1, lit(1)
    )
    return sequence(lit(1), last, lit(_CHARACTER_BYTES))


def _shingle(wide: Column, start: Column, rule: LineSimilarityConfig) -> Column:
    return substring(wide, start, _CHARACTER_BYTES * rule.shingle_chars)


def _hash_shingles(line: str, rule: LineSimilarityConfig) -> Column:
    def hashes(wide: Column) -> Column:
        starts = _shingle_starts(wide, rule)
        return transform(starts, lambda start: xxhash64(_shingle(wide, start, rule)))

    # Passing the line as a lambda's argument encodes it once rather than for every shingle.
    return transform(array(encode(line, "UTF-32")), hashes)[0]


def _assign_lsh_buckets(lines: DataFrame, rule: LineSimilarityConfig) -> DataFrame:
    """Rows of ``node`` and ``bucket``, one for each band of each distinct line.

    This is one-permutation MinHash (Li, Owen and Zhang, 2012): a shingle is hashed once, and each
    coordinate is the least hash in a bin of its own. Shingles flow from the generator straight into
    the partial aggregate, where each updates a single minimum. An empty bin borrows from others in
    a fixed random order (Shrivastava, 2017), and a band that finds nothing to borrow is left out.
    """
    wide = col("wide")
    bins = rule.bands * rule.band_rows
    hashed = (
        lines.select("node", encode("line", "UTF-32").alias("wide"))
        .withColumn("start", explode(_shingle_starts(wide, rule)))
        .withColumn("hash", xxhash64(_shingle(wide, col("start"), rule)))
        .selectExpr(
            "node", "hash >>> 32 AS rank", f"((hash & 65535) * {bins}) >> 16 AS bin"
        )
    )
    names = [f"least_{number}" for number in range(bins)]
    least = (
        expr(f"min(rank) FILTER (WHERE bin = {n}) AS {names[n]}") for n in range(bins)
    )
    signed = hashed.groupBy("node").agg(*least)

    draw = random.Random(0)
    filled = [
        coalesce(name, *draw.choices(names, k=_DENSIFICATION_ATTEMPTS))
        for name in names
    ]
    bands = array(
        *(xxhash64(*band) for band in itertools.batched(filled, rule.band_rows))
    )
    empty_band = array(xxhash64(lit(None)))
    return signed.select(
        "node", explode(array_except(bands, empty_band)).alias("bucket")
    )


def _with_sketches(lines: DataFrame, rule: LineSimilarityConfig) -> DataFrame:
    """Add to distinct lines the ``size`` of their shingle set and that set's parity sketch.

    Every shingle flips one bit of the sketch, so two sets differ in at least as many shingles as
    their sketches do in bits (Sandes et al., "Bitmap Filter", 2020).
    """
    spread = lines.repartition(get_shuffle_partitions(lines), "node")
    shingles = spread.withColumn(
        "hash", explode(array_distinct(_hash_shingles("line", rule)))
    )
    bits = shingles.select(
        "node", pmod("hash", 64 * len(_SKETCH_COLUMNS)).cast("int").alias("bit")
    )
    flip = "bit_xor(shiftleft(1L, bit % 64))"
    sketch = (
        expr(f"coalesce({flip} FILTER (WHERE bit >> 6 = {word}), 0) AS {name}")
        for word, name in enumerate(_SKETCH_COLUMNS)
    )
    return spread.join(
        bits.groupBy("node").agg(count("*").alias("size"), *sketch), "node"
    )


def _suffix_columns(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"{name}_2" for name in rows.columns))


def _verify_pairs(pairs: DataFrame, rule: LineSimilarityConfig) -> DataFrame:
    """The pairs of ``node`` and ``node_2`` whose lines are similar."""
    sets = (
        array_distinct(_hash_shingles(f"line{n}", rule)).alias(f"set{n}")
        for n in ("", "_2")
    )
    judged = (
        pairs.select("node", "node_2", *sets)
        .withColumns({"size": size("set"), "size_2": size("set_2")})
        .withColumn("verdict", array(_are_similar(col("set"), col("set_2"), rule)))
    )
    # Filters are not pushed through a generator, so this one builds no set again.
    judged = judged.withColumn("is_link", explode_outer("verdict"))
    return judged.filter("is_link").select("node", "node_2")


def _meets_jaccard_threshold(differing: Column, rule: LineSimilarityConfig) -> Column:
    """The Jaccard threshold, given the number of shingles that only one of two sets has."""
    both = col("size").cast("long") + col("size_2")
    return (100 + rule.min_percent) * differing.cast("long") <= (
        100 - rule.min_percent
    ) * both


def _may_be_similar(rule: LineSimilarityConfig) -> Column:
    """False only if the sketches of two lines prove them to be below the threshold."""
    flips = (
        bit_count(col(name).bitwiseXOR(col(f"{name}_2"))) for name in _SKETCH_COLUMNS
    )
    return _meets_jaccard_threshold(
        greatest(F.abs(col("size") - col("size_2")), sum(flips)), rule
    )


def _are_similar(
    shingles: Column, others: Column, rule: LineSimilarityConfig
) -> Column:
    shared = size(array_intersect(shingles, others))
    return _meets_jaccard_threshold(col("size") + col("size_2") - 2 * shared, rule)
