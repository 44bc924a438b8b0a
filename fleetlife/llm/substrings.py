"""Substring deduplication: remove passages that exactly or nearly duplicate a passage in an earlier document.

1. Summarise every text by its compact windows under each of several hash functions.
2. Join each window to the earliest occurrence of its min-hash, or the earliest few. This resolves most duplicates.
3. Treat a passage and its source as a candidate pair where the joined intervals of enough hash functions overlap.
4. Verify candidates by the Jaccard similarity of their shingle sets, regardless of shingle order.
5. Compare the few unresolved passages by content hash, so that no exact duplicate is missed. A passage can share
   all its min-hashes without equalling any candidate if parts of it appeared earlier in other documents.
6. Search the residual text, since its source may not be among the earliest occurrences. Match each document that may
   still contain a duplicate against all earlier documents with its min-hashes, in tiles of many documents and sources.
   Within a tile, prune most pairs with a similarity bound and repeat steps 3 and 4 for the rest.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    octet_length,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlife.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    ranges,
    find_true_runs,
    iter_text_blocks,
)
from fleetlife.llm.compact_windows import compact_windows
from fleetlife.llm.corpus import Corpus, Scratch, hint_shuffle_hash, select_id_and_text
from fleetlife.llm.leftovers import find_seen_shingle_positions, find_residual_docs
from fleetlife.llm.packets import Columns, find_duplicate_key_rows
from fleetlife.llm.passages import compare_passages
from fleetlife.llm.shortlist import CandidateIndex
from fleetlife.llm.tiles import TILE, assign_tiles
from fleetlife.llm.words import Words, compute_shingles
from fleetlife.sources.workspace import materialise

# Sources are fetched in pages of this many shingles, so a frequently matched source is read once for all its matches.
_PAGE_SIZE = 128

# For a hot min-hash, try several early occurrences first, so fewer documents need comparing with all of them.
_CROWD, _EARLIEST_OF_CROWD = 500, 8

# Maximum distance, in passage widths, at which a min-hash and an anchor are still searched for together.
_REACH_FACTOR = 2

# A document's sources are verified in batches of this size, so that row size does not grow with the corpus.
_SOURCE_BATCH_SIZE = 64

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_FOUND_SPANS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "stop": pa.int32()}
)

# The range of start positions of a window's passages.
_START_RANGE_EXPRS = ("centre - far AS start", "centre - near + 1 AS stop")

_Pages = dict[tuple[int, int], bytes]


@dataclass(frozen=True)
class DedupConfig:
    """Duplicate thresholds and MinHash settings for the near-duplicate search.

    A passage of at least ``words`` words duplicates another if their sets of ``shingle``-word shingles have a Jaccard
    similarity of at least ``percent``; see ``compare_passages``. A pair goes to verification if ``votes`` of
    ``hashes`` min-hashes match.
    """

    words: int = 50
    shingle: int = 5
    percent: int = 80
    hashes: int = 6
    votes: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle <= self.words
            and 1 <= self.votes <= self.hashes
            and 0 < self.percent <= 100
        ):
            raise ValueError(f"inconsistent settings: {self}")

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.words - self.shingle + 1


def find_duplicate_spans(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return each ``doc_id`` with the ``spans`` that duplicate text in a document with a lower id.

    Spans are zero-based word positions with an exclusive ``stop``. Every exact duplicate of at least ``config.words``
    words is found, ignoring whitespace and ASCII case. Near duplicates are found with high probability.
    Duplicates within one document are ignored, and documents without duplicates are omitted.
    Rows with a null id are dropped, and rows sharing an id count once.
    """
    return _find_duplicate_spans(Corpus.of(docs), config)


def remove_duplicate_spans(
    docs: DataFrame, config: DedupConfig = DedupConfig(), report: bool = False
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text``, keeping each passage's first occurrence.

    Other texts, including nulls, and other columns are unchanged. A fully duplicated document is left with no words.
    If ``report`` is set, add ``removed_spans`` and ``n_removed_words``, replacing any columns with those names.
    """
    corpus = Corpus.of(docs)
    rows = corpus.docs.selectExpr("doc_id", "struct(*) AS row")
    joined = rows.join(
        hint_shuffle_hash(_find_duplicate_spans(corpus, config)), "doc_id", "left"
    )
    deduped_text = arrow_udf(_remove_spans, "string")(
        expr("if(spans IS NULL, NULL, row.text)"), "spans"
    )
    row = col("row").withField("text", coalesce(deduped_text, "row.text"))
    if report:
        spans = f"coalesce(spans, CAST(array() AS {_SPANS_TYPE}))"
        n_words = expr(
            f"aggregate({spans}, 0L, (total, span) -> total + span.stop - span.start)"
        )
        row = row.withField("removed_spans", expr(spans)).withField(
            "n_removed_words", n_words
        )
    return joined.select(inline(array(row)))


def find_covered_intervals(
    intervals: DataFrame, by: Sequence[str], min_depth: int
) -> DataFrame:
    """Return the maximal ranges ``[start, stop)`` covered by at least ``min_depth`` intervals in each group."""
    return _merge_adjacent_intervals(_aggregate_overlaps(intervals, by, min_depth))


def _aggregate_overlaps(
    intervals: DataFrame, by: Sequence[str], min_depth: int, *aggregates: str
) -> DataFrame:
    """Compute each group's aggregates and the ``parts`` covered by ``min_depth`` intervals, sorted on both endpoints.

    With starts and stops sorted independently, stop ``i`` closes a part that opens at start ``i + min_depth - 1``.
    """
    endpoint_exprs = [
        f"sort_array(collect_list({endpoint})) AS {endpoint}"
        for endpoint in ("start", "stop")
    ]
    groups = (
        intervals.groupBy(*by)
        .agg(*map(expr, [*aggregates, *endpoint_exprs]))
        .where(f"size(start) >= {min_depth}")
    )
    shifted = groups.withColumn(
        "start", expr(f"slice(start, {min_depth}, size(start))")
    )
    parts = expr("filter(arrays_zip(start, stop), part -> part.start < part.stop)")
    return shifted.withColumn("parts", parts).drop("start", "stop")


def _merge_adjacent_intervals(groups: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``parts`` from ``_aggregate_overlaps`` into rows of ``start`` and ``stop``."""
    first_parts = "filter(parts, (part, i) -> coalesce(get(parts, i - 1).stop < part.start, true))"
    last_parts = "filter(parts, (part, i) -> coalesce(part.stop < get(parts, i + 1).start, true))"
    merged_expr = f"inline(zip_with({first_parts}, {last_parts}, (head, tail) -> struct(head.start AS start, tail.stop AS stop)))"
    return groups.selectExpr("*", merged_expr).drop("parts")


def _find_duplicate_spans(corpus: Corpus, config: DedupConfig) -> DataFrame:
    with Scratch(corpus.docs.sparkSession) as scratch:
        match_params = (config.shingle, config.width, config.percent)
        seen_positions = scratch.store(
            find_seen_shingle_positions(corpus, *match_params)
        )
        windows = scratch.store(_find_shared_windows(corpus, config))
        with Scratch(scratch.spark) as step_scratch:
            verified = _verify_earliest_matches(
                corpus.texts, windows, config, step_scratch
            )
            spans = scratch.store(
                _merge_spans(
                    verified, _find_exact_duplicates(verified, config, step_scratch)
                )
            )

        residual_docs = scratch.store(
            find_residual_docs(
                seen_positions.join(hint_shuffle_hash(spans), "doc_id", "left"),
                *match_params,
            )
        )
        residual_spans = _find_residual_duplicates(
            corpus,
            windows,
            residual_docs.join(spans, "doc_id", "left"),
            config,
            scratch,
        )
        return materialise(_merge_spans(spans, *residual_spans))


def _verify_earliest_matches(
    texts: DataFrame, windows: DataFrame, config: DedupConfig, scratch: Scratch
) -> DataFrame:
    """Run ``_verify_candidates`` with the earliest occurrences as sources. Only the result stays on disk."""
    with Scratch(scratch.spark) as step_scratch:
        starts = windows.selectExpr("doc_id", *_START_RANGE_EXPRS).repartition("doc_id")
        suspects = step_scratch.store(
            _listed(
                find_covered_intervals(starts, ["doc_id"], config.hashes), "suspects"
            )
        )
        with Scratch(scratch.spark) as match_scratch:
            batch_id = expr(
                f"dense_rank() OVER (PARTITION BY doc_id ORDER BY source) div {_SOURCE_BATCH_SIZE}"
            )
            candidates = step_scratch.store(
                _find_candidates(
                    _find_earliest_matches(windows, match_scratch), config
                ).withColumn("lot", batch_id)
            )
        inputs = texts.join(
            _build_verification_batches(
                candidates, _fetch_source_pages(texts, candidates, config, step_scratch)
            ),
            "doc_id",
            "left",
        )
        inputs = inputs.join(hint_shuffle_hash(suspects), "doc_id", "left").where(
            "lot IS NOT NULL OR suspects IS NOT NULL"
        )
        return scratch.store(_verify_candidates(inputs, config))


def _merge_spans(span_arrays: DataFrame, *extra_spans: DataFrame) -> DataFrame:
    """Merge ``spans`` arrays with additional single-span rows into sorted, non-overlapping spans per document."""
    spans = find_covered_intervals(
        reduce(
            DataFrame.unionByName,
            extra_spans,
            span_arrays.selectExpr("doc_id", "inline(spans)"),
        ),
        ["doc_id"],
        1,
    )
    return _listed(spans, "spans").withColumn("spans", sort_array("spans"))


def _find_shared_windows(corpus: Corpus, config: DedupConfig) -> DataFrame:
    """Return the compact windows that share their ``min_hash`` with another window."""
    position_cols = ("centre", "far", "near")

    def extract_windows(block: pa.RecordBatch) -> Columns:
        shingles, bounds = compute_shingles(block["text"], config.shingle)
        doc_ids, parts = block["doc_id"].to_numpy(), []
        for seed in range(config.hashes):
            hashes = splitmix64(shingles + seed)
            centre, far, near = compact_windows(hashes, bounds, config.width)
            rows = np.searchsorted(bounds, centre, "right") - 1
            parts.append(
                np.stack(
                    [
                        hashes[centre].view(np.int64),
                        doc_ids[rows],
                        centre - bounds[rows],
                        far,
                        near,
                    ]
                )
            )
        windows = np.concatenate(parts, axis=1)
        return windows[:, np.argsort(windows[1], kind="stable")].copy()

    shards = corpus.shards(rows_per_word=2 * config.hashes / (config.width + 1))
    windows = find_duplicate_key_rows(
        corpus.texts, shards, extract_windows, ["min_hash", "doc_id", *position_cols]
    )
    return windows.withColumns({name: col(name).cast("int") for name in position_cols})


def _find_earliest_matches(windows: DataFrame, scratch: Scratch) -> DataFrame:
    """Match each window's passages to the earliest sources of its min-hash, with their offset in each ``source``."""
    groups = windows.groupBy("min_hash").agg(
        expr("min(doc_id) < max(doc_id) AS shared"), expr("count(*) AS size")
    )
    quotas = groups.where("shared").selectExpr(
        "min_hash", f"if(size < {_CROWD}, 1, {_EARLIEST_OF_CROWD}) AS quota"
    )
    # A constant rank limit lets each task shuffle only its own earliest occurrences, however skewed the key is.
    rank = row_number().over(Window.partitionBy("min_hash").orderBy("doc_id", "centre"))
    earliest = windows.withColumn("rank", rank).where(f"rank <= {_EARLIEST_OF_CROWD}")
    selected = earliest.join(hint_shuffle_hash(quotas), "min_hash").where(
        "rank <= quota"
    )
    sources = scratch.store(
        selected.selectExpr("min_hash", "doc_id AS source", "centre AS source_centre")
    )
    return _aggregate_votes(windows.join(hint_shuffle_hash(sources), "min_hash"))


def _aggregate_votes(joined: DataFrame) -> DataFrame:
    """Aggregate min-hash matches to one row per window and earlier source, with the minimum and maximum shift."""
    earlier_matches = joined.where("source < doc_id")
    pairs = earlier_matches.selectExpr(
        "doc_id",
        "source",
        "min_hash",
        *_START_RANGE_EXPRS,
        "source_centre - centre AS shift",
    )
    votes = pairs.repartition("doc_id", "source").groupBy(
        "doc_id", "source", "min_hash", "start", "stop"
    )
    return votes.agg(F.min("shift").alias("low"), F.max("shift").alias("high")).drop(
        "min_hash"
    )


def _find_residual_duplicates(
    corpus: Corpus,
    windows: DataFrame,
    residual_docs: DataFrame,
    config: DedupConfig,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Yield materialised DataFrames of additional spans for the documents from ``find_residual_docs``.

    Any earlier document that shares a min-hash can be a source.
    """
    max_distance = _REACH_FACTOR * config.width
    near_anchor = f"exists(anchors, anchor -> abs(anchor.place - centre) <= {max_distance} AND centre < anchor.before)"
    overlaps_residual = "exists(starts, stretch -> stretch.start <= centre - near AND centre - far < stretch.stop)"
    # An anchor between two nearby anchors is redundant: it brings no additional window into range.
    same_bucket = "get(anchors, {0}).place div {1} = anchor.place div {1} AND get(anchors, {0}).before = anchor.before"
    is_inner = " AND ".join(
        same_bucket.format(neighbour, max_distance) for neighbour in ("i - 1", "i + 1")
    )
    outer_anchors = residual_docs.withColumn(
        "anchors", expr(f"filter(anchors, (anchor, i) -> ({is_inner}) IS NOT TRUE)")
    )
    query_windows = windows.join(hint_shuffle_hash(outer_anchors), "doc_id").where(
        f"{overlaps_residual} AND {near_anchor}"
    )
    query_windows = scratch.store(query_windows.select(*windows.columns))
    query_hashes = scratch.store(
        query_windows.groupBy("min_hash").agg(F.max("doc_id").alias("last"))
    )
    source_windows = scratch.store(
        windows.join(hint_shuffle_hash(query_hashes), "min_hash")
        .where("doc_id < last")
        .drop("last")
    )
    doc_windows = _listed(source_windows, "holders").where(
        f"size(holders) >= {config.votes}"
    )
    doc_windows = doc_windows.join(
        _listed(query_windows, "voters").join(residual_docs.drop("starts"), "doc_id"),
        "doc_id",
        "full",
    )
    docs = corpus.texts.join(hint_shuffle_hash(doc_windows), "doc_id").withColumn(
        "size", octet_length("text")
    )
    docs = scratch.store_by_document(docs)

    unique_sources = scratch.store(_deduplicate_sources(docs, config))
    sources_by_doc = scratch.store_by_document(_listed(unique_sources, "holders"))
    sizes = docs.select("doc_id", "size")
    docs = docs.drop("size", "holders")
    query_cols = [
        f"if(asks, {name}, NULL) AS {name}" for name in ("voters", "anchors", "spans")
    ]
    for assignments in assign_tiles(
        query_windows, unique_sources, sizes, config.votes, corpus.n_bytes, scratch
    ):
        assigned_docs = docs.join(
            hint_shuffle_hash(assignments.join(sources_by_doc, "doc_id", "left")),
            "doc_id",
        )
        tiles = assigned_docs.selectExpr("*", "inline(seats)").selectExpr(
            *TILE,
            "asks",
            "doc_id",
            "text",
            "if(asks, NULL, holders) AS holders",
            *query_cols,
        )
        new_spans = tiles.groupBy(*TILE).applyInArrow(
            lambda tile: _search_tile(tile, config),
            from_arrow_schema(_FOUND_SPANS_SCHEMA),
        )
        yield scratch.store(new_spans)


def _deduplicate_sources(docs: DataFrame, config: DedupConfig) -> DataFrame:
    """Return ``min_hash``, ``doc_id`` and ``centre`` of source windows that overlap enough to reach the vote threshold.

    Windows in ``holders`` with the same surrounding shingles are equivalent sources, so only the first is kept.
    """
    # Words missing from a duplicate increase the distance between an anchor and the min-hash in its source.
    max_distance = (_REACH_FACTOR + 1) * config.width
    schema = pa.schema(
        {
            "min_hash": pa.int64(),
            "doc_id": pa.int64(),
            "centre": pa.int32(),
            "content": pa.int64(),
        }
    )

    def fingerprint_windows(block: pa.RecordBatch) -> pa.RecordBatch:
        shingles, bounds = compute_shingles(block["text"], config.shingle)
        windows = block["holders"].flatten()
        rows = np.arange(len(block)).repeat(block["holders"].value_lengths())
        min_hash, centre, far, near = (
            windows.field(name).to_numpy()
            for name in ("min_hash", "centre", "far", "near")
        )
        positions = bounds[rows] + centre
        size = len(shingles) + 1
        starts = positions - far
        stops = positions - near + 1
        depth = np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
        )
        n_covered = sizes_to_offsets(depth >= config.votes)
        has_min_votes = n_covered[starts] < n_covered[stops]
        rows = rows[has_min_votes]
        positions = positions[has_min_votes]
        lows = np.maximum(positions - max_distance, bounds[rows])
        highs = np.minimum(positions + max_distance + 1, bounds[rows + 1])
        digests = [
            xxhash.xxh3_64_digest(shingles[low:high])
            for low, high in zip(lows.tolist(), highs.tolist())
        ]
        content_hashes = np.frombuffer(b"".join(digests), np.int64)
        return pa.record_batch(
            [
                min_hash[has_min_votes],
                block["doc_id"].take(rows),
                centre[has_min_votes],
                content_hashes,
            ],
            schema=schema,
        )

    source_docs = docs.where("holders IS NOT NULL").select("doc_id", "text", "holders")
    fingerprints = source_docs.mapInArrow(
        lambda batches: map(fingerprint_windows, iter_text_blocks(batches)),
        from_arrow_schema(schema),
    )
    groups = fingerprints.groupBy("min_hash", "content")
    return groups.agg(expr("min(struct(doc_id, centre)) AS first")).select(
        "min_hash", "first.*"
    )


def _search_tile(tile: pa.Table, config: DedupConfig) -> pa.Table:
    """Compare a tile's query documents with its sources and return duplicate word spans not already in ``spans``."""
    queries, sources = [], []
    for block in iter_text_blocks(tile.sort_by("doc_id").to_batches()):
        shingles, bounds = compute_shingles(block["text"], config.shingle)
        metadata = block.drop_columns("text").to_struct_array()
        for row, doc_shingles in zip(metadata, np.split(shingles, bounds[1:-1])):
            (queries if row["asks"].as_py() else sources).append((row, doc_shingles))
    if not sources:
        return _FOUND_SPANS_SCHEMA.empty_table()
    shingles_by_side = (
        [shingles for _, shingles in side] for side in (queries, sources)
    )
    index = CandidateIndex(
        *shingles_by_side, config.shingle, config.width, config.percent
    )
    source_ids = np.array([row["doc_id"].as_py() for row, _ in sources])
    new_spans = []
    for row, doc_shingles in queries:
        doc_id, known_mask = row["doc_id"].as_py(), np.zeros(
            len(doc_shingles) + config.shingle - 1, bool
        )
        for span in row["spans"].as_py() or ():
            known_mask[span["start"] : span["stop"]] = True
        # A source that bridges two spans may start matching the later one anywhere within a passage width of the earlier.
        positions, before = (
            np.array(row["anchors"].values.field(name), np.int64)
            for name in ("place", "before")
        )
        anchors = ranges(
            positions,
            np.where(
                before <= positions,
                np.minimum(before + config.width, len(doc_shingles)) - positions,
                1,
            ),
        )
        duplicate_mask = known_mask.copy()
        for source_idx in index.promising(
            doc_shingles, anchors, source_ids.searchsorted(doc_id), duplicate_mask
        ):
            source, source_shingles = sources[source_idx]
            for start, stop, low, high in _find_pair_candidates(
                row["voters"].values, source["holders"].values, config
            ):
                passages = (
                    doc_shingles[start:stop],
                    source_shingles[max(start + low, 0) : stop + high],
                )
                for match_start, match_stop in compare_passages(
                    *passages, config.width, config.percent
                )[0]:
                    duplicate_mask[
                        start + match_start : start + match_stop + config.shingle - 1
                    ] = True
        new_spans += [
            {"doc_id": doc_id, "start": start, "stop": stop}
            for start, stop in find_true_runs(duplicate_mask & ~known_mask)
        ]
    return pa.Table.from_pylist(new_spans, _FOUND_SPANS_SCHEMA)


def _find_pair_candidates(
    query_windows: pa.StructArray, source_windows: pa.StructArray, config: DedupConfig
) -> list[tuple[int, ...]]:
    """Return ``(start, stop, low, high)`` candidates for one document and source; a task-local ``_find_candidates``."""
    min_hash, centre, far, near = (
        query_windows.field(name).to_numpy()
        for name in ("min_hash", "centre", "far", "near")
    )
    source_hashes, source_centres = (
        source_windows.field(name).to_numpy() for name in ("min_hash", "centre")
    )
    order = np.lexsort((source_centres, source_hashes))
    left, right = (
        source_hashes[order].searchsorted(min_hash, side) for side in ("left", "right")
    )
    if not (has_match := left < right).any():
        return []
    centre = centre[has_match]
    far = far[has_match]
    near = near[has_match]
    low = (source_centres[order[left[has_match]]] - centre).min()
    high = (source_centres[order[right[has_match] - 1]] - centre).max()
    size = centre.max() + 2 * config.width + 1
    depth = np.cumsum(
        np.bincount(centre - far, minlength=size)
        - np.bincount(centre - near + 1, minlength=size)
    )
    candidate_mask = np.zeros(size, bool)
    for start, stop in find_true_runs(depth >= config.votes):
        candidate_mask[max(start - config.width, 0) : stop + 2 * config.width] = True
    return [
        (start, stop, int(low), int(high))
        for start, stop in find_true_runs(candidate_mask)
    ]


def _build_verification_batches(candidates: DataFrame, pages: DataFrame) -> DataFrame:
    """Collect the ``candidates`` and their required ``pages`` for each document and source batch (``lot``).

    Partitioning by document alone avoids shuffling the pages again when they are joined to its text.
    """
    by = ["doc_id", "lot"]
    inputs = {"candidates": candidates, "pages": pages}
    candidate_structs, page_structs = (
        df.select(*by, struct(*df.drop(*by).columns).alias(name))
        for name, df in inputs.items()
    )
    grouped = (
        candidate_structs.unionByName(page_structs, allowMissingColumns=True)
        .repartition("doc_id")
        .groupBy(*by)
    )
    return grouped.agg(*(collect_list(name).alias(name) for name in inputs))


def _find_candidates(matches: DataFrame, config: DedupConfig) -> DataFrame:
    """Return shingle ranges ``[start, stop)`` that may duplicate ``source`` at an offset from ``low`` to ``high``."""
    overlaps = _aggregate_overlaps(
        matches,
        ["doc_id", "source"],
        config.votes,
        "min(low) AS low",
        "max(high) AS high",
    )
    # The votes may cover only part of a duplicate, so pad the range by one passage on each side.
    padded_bounds = f"greatest(part.start - {config.width}, 0) AS start, part.stop + {2 * config.width} AS stop"
    return _merge_adjacent_intervals(
        overlaps.withColumn(
            "parts", expr(f"transform(parts, part -> struct({padded_bounds}))")
        )
    )


def _fetch_source_pages(
    texts: DataFrame, candidates: DataFrame, config: DedupConfig, scratch: Scratch
) -> DataFrame:
    """Fetch the pages of source shingles referenced by each document's candidates."""
    first_page = f"greatest(start + low, 0) div {_PAGE_SIZE}"
    last_page = f"(stop + high) div {_PAGE_SIZE}"
    page_refs = candidates.selectExpr(
        "doc_id",
        "lot",
        "source",
        f"explode(sequence({first_page}, {last_page})) AS page",
    )
    requests = page_refs.groupBy(col("source").alias("doc_id")).agg(
        collect_set("page").alias("pages")
    )

    def extract_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "source": row["doc_id"],
                        "page": page,
                        "shingles": shingles[page * _PAGE_SIZE :][
                            :_PAGE_SIZE
                        ].tobytes(),
                    }
                    for row, shingles in _iter_rows_with_shingles(block, config)
                    for page in row["pages"]
                ]
            )

    pages = texts.join(hint_shuffle_hash(requests), "doc_id").mapInArrow(
        extract_pages, "source long, page long, shingles binary"
    )
    return page_refs.distinct().join(scratch.store(pages), ["source", "page"])


def _verify_candidates(inputs: DataFrame, config: DedupConfig) -> DataFrame:
    """Return each document's verified ``spans`` and its unresolved passages.

    Passages in ``suspects`` that equal no candidate are returned as positions (``starts``) and hashes (``contents``).
    """
    unresolved_columns = {
        "starts": pa.list_(pa.int32()),
        "contents": pa.list_(pa.int64()),
    }
    schema = pa.schema(
        {"doc_id": pa.int64(), "spans": _SPANS_ARROW_TYPE} | unresolved_columns
    )
    weights = splitmix64(np.arange(1, config.width + 1)).view(np.int64) | 1

    def verify_row(row: dict, shingles: np.ndarray) -> dict:
        pages = {
            (page["source"], page["page"]): page["shingles"]
            for page in row["pages"] or ()
        }
        spans = []
        unresolved_mask = np.zeros(len(shingles), bool)
        for suspect in row["suspects"] or ():
            unresolved_mask[suspect["start"] : suspect["stop"]] = True
        for candidate in row["candidates"] or ():
            similar_spans, exact_spans = _compare_candidate(
                shingles[candidate["start"] : candidate["stop"]],
                candidate,
                pages,
                config,
            )
            spans += similar_spans
            for start, stop in exact_spans:
                unresolved_mask[start : stop - config.words + 1] = False
        starts = np.flatnonzero(unresolved_mask).astype(np.int32)
        content_hashes = np.correlate(shingles, weights)[starts] if len(starts) else []
        return {
            "doc_id": row["doc_id"],
            "spans": spans,
            "starts": starts,
            "contents": content_hashes,
        }

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield pa.RecordBatch.from_pylist(
                [verify_row(*args) for args in _iter_rows_with_shingles(block, config)],
                schema,
            )

    return inputs.mapInArrow(
        verify_batches,
        f"doc_id long, spans {_SPANS_TYPE}, starts array<int>, contents array<long>",
    )


def _compare_candidate(
    shingles: np.ndarray, candidate: dict, pages: _Pages, config: DedupConfig
) -> list[list[tuple[int, int]]]:
    """Compare a candidate's shingles with its source and return two lists of word spans: all matches and exact matches."""
    start = candidate["start"]
    source_start = max(candidate["start"] + candidate["low"], 0)
    source_shingles = _read_pages(
        pages,
        candidate["source"],
        source_start,
        candidate["stop"] + candidate["high"] - source_start,
    )
    return [
        [
            (start + match_start, start + match_stop + config.shingle - 1)
            for match_start, match_stop in matches
        ]
        for matches in compare_passages(
            shingles, source_shingles, config.width, config.percent
        )
    ]


def _find_exact_duplicates(
    verified: DataFrame, config: DedupConfig, scratch: Scratch
) -> DataFrame:
    """Return the unresolved passages whose content hash appears in an earlier document.

    The first occurrence is always among the unresolved passages.
    """
    passages = verified.selectExpr(
        "doc_id", "inline(arrays_zip(starts, contents)) AS (start, content)"
    )
    doc_id_bounds = passages.groupBy("content").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = passages.join(
        hint_shuffle_hash(scratch.store(doc_id_bounds.where("first < last"))), "content"
    ).where("first < doc_id")
    return duplicates.selectExpr("doc_id", "start", f"start + {config.words} AS stop")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span and its trailing whitespace. Return null for rows whose ``spans`` is null."""
    results = []
    for block in iter_text_blocks([pa.record_batch({"text": texts, "spans": spans})]):
        words = Words.of(block["text"])
        for row, row_spans in enumerate(block["spans"].to_pylist()):
            if row_spans is None:
                results.append(None)
                continue
            starts = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]],
                words.offsets[row + 1],
            )
            boundaries = [
                words.offsets[row],
                *(starts[position] for span in row_spans for position in span.values()),
                starts[-1],
            ]
            results.append(
                b"".join(
                    words.data[start:stop]
                    for start, stop in zip(boundaries[::2], boundaries[1::2])
                )
            )
    return pa.array(results, pa.binary()).view(pa.string())


def _listed(df: DataFrame, name: str, *by: str) -> DataFrame:
    """Group by document and ``by``, collecting the other columns into a struct array bounded by the text length."""
    return df.groupBy("doc_id", *by).agg(
        collect_list(struct(*df.drop("doc_id", *by).columns)).alias(name)
    )


def _iter_rows_with_shingles(
    block: pa.RecordBatch, config: DedupConfig
) -> Iterator[tuple[dict, np.ndarray]]:
    shingles, bounds = compute_shingles(block["text"], config.shingle)
    return zip(block.drop_columns("text").to_pylist(), np.split(shingles, bounds[1:-1]))


def _read_pages(pages: _Pages, source_id: int, start: int, size: int) -> np.ndarray:
    """Read ``size`` shingles of a source from ``start``, padding with zeros outside its text."""
    page_numbers = range(start // _PAGE_SIZE, (start + size) // _PAGE_SIZE + 1)
    data = b"".join(
        pages.get((source_id, page_number), b"").ljust(8 * _PAGE_SIZE, b"\0")
        for page_number in page_numbers
    )
    return np.frombuffer(data, np.int64, size, 8 * (start % _PAGE_SIZE))
