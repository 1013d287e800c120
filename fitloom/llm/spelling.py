"""Group misspellings under much more frequent words at edit distance 1.

Words of each length are indexed in a k-d tree over their letter counts. The upper levels are broadcast and partition
the vocabulary into cells. Each word is indexed in one cell, and queries the cells for its own length and the next
shorter one whose bounding boxes are within one edit. The lower levels are built in the task that searches a cell.
Oversized cells, which anagrams can cause, are split into tiles of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.hashing import uniform
from fitloom.llm.kd_tree import KdTree
from fitloom.llm.one_edit import code_points, letter_counts, pairs_one_edit_apart
from fitloom.llm.words import ascii_lower
from fitloom.runtime.batches import core_count, group_indices_by_value, shared
from fitloom.runtime.bounded import join_lookup, collect_single_row
from fitloom.runtime.storage import materialize, release

LETTER_PATTERN = r"[A-Za-z\xC0-\xFF]"

# Longer words are excluded from the sample to bound its size. Each longer length gets a single cell.
_MAX_SAMPLED_LENGTH = 64
_MIN_SAMPLES_PER_CELL = 8
_TILES_PER_TASK = 4
_TILE_KEYS = ("cell", "piece", "lane")
_ROUTES_SCHEMA = "word string, n bigint, cell bigint, is_resident boolean"
_MATCHES_SCHEMA = "word string, n_near bigint, form string, form_n bigint"

_UpperTrees = dict[int, tuple[np.ndarray, KdTree]]


def extract_letter_runs(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return a (`doc_id`, `word`) row per maximal run of at least `min_length` Latin letters, with A-Z lowercased.

    Null or empty text yields no rows. Long texts are not truncated, and input rows are not deduplicated.
    """
    runs = F.explode(
        F.regexp_extract_all("text", F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0)
    ).alias("word")
    return documents.select("doc_id", runs).withColumn(
        "word", ascii_lower(F.col("word"))
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    tile_letters: int = 1 << 18,
    sample_words: int = 100_000,
) -> DataFrame:
    """Map each distinct `word` with at least `min_length` code points and `min_count` rows to its canonical spelling.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. Each output row has the
    `word`, its count `n` and its neighbour count `n_near`. `form` is its most frequent neighbour, provided that
    neighbour's count `form_n` is at least `dominance` times `n`; otherwise both are null. `root` is the word reached by
    following `form` links transitively. The upper trees are fitted on about `sample_words` words, and each side of a
    tile holds about `tile_letters` letters. Every word is indexed and searched, so neither setting affects the result.

    Ties between equally frequent forms are broken by ascending code-point order. Null and empty words are ignored,
    each row counts as one occurrence, and long words are not truncated. Other columns are ignored regardless of name.
    Empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, so dominance must exceed 1"
        )
    counts = (
        occurrences.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = materialize(counts.filter(F.col("n") >= min_count), free_shuffles=True)
    routes = _route_to_cells(
        vocabulary, _build_upper_trees(vocabulary, tile_letters, sample_words)
    )

    best_match = F.min(
        F.struct((-F.col("form_n")).alias("rarity"), "form", "form_n")
    ).alias("best")
    matches = (
        _search_cells(routes, tile_letters)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best_match)
    )
    canonical = F.when(F.col("best.form_n") >= dominance * F.col("n"), F.col("best"))
    fields = {
        "n_near": F.zeroifnull("n_near"),
        "form": canonical["form"],
        "form_n": canonical["form_n"],
    }
    words = materialize(
        vocabulary.join(matches, "word", "left").withColumns(fields).drop("best")
    )
    release(vocabulary, routes)
    with_roots = words.join(_resolve_roots(words), "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def _build_upper_trees(
    vocabulary: DataFrame, tile_letters: int, sample_words: int
) -> _UpperTrees:
    """Build an alphabet and a k-d tree for each word length. Each leaf is a cell of roughly one tile in size."""
    fraction = min(1.0, sample_words / max(vocabulary.count(), 1))
    sampled = vocabulary.filter(
        (uniform("cells", F.col("word")) < fraction)
        & (F.length("word") <= _MAX_SAMPLED_LENGTH)
    )
    trees = {}
    for length, _, words in _group_by_length(sampled.select("word").toArrow()["word"]):
        alphabet = np.unique(words)
        cell_samples = max(_MIN_SAMPLES_PER_CELL, int(fraction * tile_letters / length))
        trees[length] = alphabet, KdTree.build(
            letter_counts(words, alphabet), cell_samples, cover_space=True
        )
    return trees


def _route_to_cells(vocabulary: DataFrame, upper_trees: _UpperTrees) -> DataFrame:
    """Emit an index row (`is_resident`) for each word's own `cell`, and a query row for every cell within one edit."""
    with shared(vocabulary.sparkSession, upper_trees) as trees:

        def find_leaves(
            words: np.ndarray, length: int, *tolerances: int
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            if length in trees.value:
                alphabet, tree = trees.value[length]
                yield from tree.search(letter_counts(words, alphabet), *tolerances)
            else:
                yield np.arange(len(words)), np.zeros(len(words), np.int64)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for word_length, rows, words in _group_by_length(batch["word"]):
                    for length, surplus, deficit in (
                        (word_length, 0, 0),
                        (word_length, 1, 1),
                        (word_length - 1, 1, 0),
                    ):
                        word_indices, leaf_ids = map(
                            np.concatenate,
                            zip(*find_leaves(words, length, surplus, deficit)),
                        )
                        routed = batch.take(rows[word_indices]).append_column(
                            "cell", pa.array(length << 32 | leaf_ids)
                        )
                        yield routed.append_column(
                            "is_resident", pa.repeat(not surplus, len(word_indices))
                        )

        return materialize(vocabulary.mapInArrow(route_batches, _ROUTES_SCHEMA))


def _search_cells(routes: DataFrame, tile_letters: int) -> DataFrame:
    """Split cells into tiles and return the matches found in each tile.

    Within a cell, index rows are hashed into `piece` buckets and query rows into `lane` buckets. Each side is
    replicated across the other's buckets, giving one tile per (`piece`, `lane`) pair.
    """
    sides = {"piece": F.col("is_resident"), "lane": ~F.col("is_resident")}
    index_buckets, query_buckets = (
        F.ceil(F.sum(F.when(side, F.length("word"))) / tile_letters)
        for side in sides.values()
    )
    sizes = routes.groupBy("cell").agg(
        index_buckets.alias("pieces"),
        query_buckets.alias("lanes"),
        (index_buckets * query_buckets).alias("tiles"),
    )
    layout = materialize(sizes.dropna())
    num_tiles = collect_single_row(
        layout.agg(F.zeroifnull(F.sum("tiles")).alias("tiles"))
    )["tiles"]

    tiled = join_lookup(routes, layout, "cell", frequency="tiles").dropna(
        subset="pieces"
    )
    for bucket_col, is_hashed_side in sides.items():
        num_buckets = F.col(f"{bucket_col}s")
        hash_bucket = F.when(
            is_hashed_side, F.array(F.pmod(F.xxhash64("word"), num_buckets))
        )
        tiled = tiled.withColumn(
            bucket_col,
            F.explode(hash_bucket.otherwise(F.sequence(F.lit(0), num_buckets - 1))),
        )
    num_partitions = max(core_count(routes.sparkSession), num_tiles // _TILES_PER_TASK)
    by_tile = (
        tiled.drop("pieces", "lanes")
        .repartition(num_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
    )
    return by_tile.applyInArrow(_search_tile, _MATCHES_SCHEMA)


def _search_tile(tile: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour of each word that has a match in this tile."""
    tile = tile.sort_by([("n", "descending"), ("word", "ascending")])
    is_index_row = tile["is_resident"].to_numpy()
    index_rows = np.flatnonzero(is_index_row)
    query_rows = np.flatnonzero(~is_index_row)
    n_near = np.zeros(len(tile), np.int64)
    best_match = np.full(len(tile), len(tile))
    for _, rows, words in (
        _group_by_length(tile["word"].take(query_rows)) if len(index_rows) else ()
    ):
        for query_pos, index_pos in pairs_one_edit_apart(
            words, code_points(tile["word"].take(index_rows))
        ):
            pairs = np.stack([query_rows[rows[query_pos]], index_rows[index_pos]])
            np.add.at(n_near, pairs.ravel(), 1)
            np.minimum.at(best_match, pairs.ravel(), pairs[::-1].ravel())
    matched = np.flatnonzero(n_near)
    forms = tile.take(best_match[matched])
    return pa.table(
        {
            "word": tile["word"].take(matched),
            "n_near": n_near[matched],
            "form": forms["word"],
            "form_n": forms["n"],
        }
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` that has a `form`, by breadth-first traversal from the roots.

    Counts drop by at least the dominance factor at each level, so few iterations are needed. Each word has a bounded
    number of neighbours, so no join has a hot key, however many variants share a root.
    """
    variants = words.filter(F.isnotnull("form")).select("word", "form")
    frontier = words.filter(F.isnull("form")).select(
        "word", F.col("word").alias("root")
    )
    resolved = frontier.limit(0)
    while not frontier.isEmpty():
        frontier = materialize(
            variants.join(frontier.toDF("form", "root"), "form").select("word", "root")
        )
        resolved = resolved.union(frontier)
    return resolved


def _group_by_length(
    words: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the length, row indices and code points for each group of equal-length words."""
    for length, rows in group_indices_by_value(pc.utf8_length(words).to_numpy()):
        yield length, rows, code_points(words.take(rows))
