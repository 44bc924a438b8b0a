import re
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlife.llm import substrings, tiles
from fleetlife.llm.compact_windows import cartesian_nodes, compact_windows
from fleetlife.llm.corpus import Scratch
from fleetlife.llm.passages import compare_passages
from fleetlife.llm.shortlist import CandidateIndex
from fleetlife.llm.substrings import (
    DedupConfig,
    find_covered_intervals,
    remove_duplicate_spans,
    find_duplicate_spans,
)
from fleetlife.sources import files
from tests.helpers import get_query_plan, rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    lower_words,
    generate_words,
    split_words,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**32 - 1), unique=True, max_size=80),
    st.integers(1, 9),
    st.integers(0, 80),
)
def test_windows_match_cartesian_tree_nodes_meeting_min_width(values, width, boundary):
    def build_tree(left, right):
        if right - left < width:
            return []
        centre = values.index(min(values[left:right]))
        return [
            (left, centre, right),
            *build_tree(left, centre),
            *build_tree(centre + 1, right),
        ]

    boundary = min(boundary, len(values))
    hashes = np.array(values, np.uint64) << 32
    bounds = np.array([0, boundary, len(values)])
    assert sorted(zip(*cartesian_nodes(hashes, bounds, width))) == sorted(
        build_tree(0, boundary) + build_tree(boundary, len(values))
    )
    windows = zip(*compact_windows(hashes, bounds, width))
    minima = [
        (pos, values[centre])
        for centre, far, near in windows
        for pos in range(centre - far, centre - near + 1)
    ]
    starts = [*range(boundary - width + 1), *range(boundary, len(values) - width + 1)]
    assert minima == [(start, min(values[start : start + width])) for start in starts]


def find_repeated_shingle_starts(texts, size):
    """For each text, return the start positions of ``size``-word shingles that occur in an earlier text."""
    seen, starts = set(), []
    for words in map(lower_words, texts):
        shingles = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        starts.append(
            {start for start, shingle in enumerate(shingles) if shingle in seen}
        )
        seen.update(shingles)
    return starts


def jaccard_similarity(*passages):
    left, right = (
        {tuple(words[start : start + 5]) for start in range(len(words) - 4)}
        for words in passages
    )
    return len(left & right) / len(left | right)


def spans_to_positions(spans):
    return {pos for start, stop in spans for pos in range(start, stop)}


def test_removes_all_exact_duplicates_and_keeps_unique_text(
    spark, sample_texts, many_shards
):
    texts = [*EDGE_CASE_TEXTS, *sample_texts, *EDGE_CASE_TEXTS]
    docs_df = documents(spark, texts)
    result = remove_duplicate_spans(docs_df, report=True)
    assert result.columns == [*docs_df.columns, "removed_spans", "n_removed_words"]
    result = collect_by_key(result)
    for (i, text), passage_starts, shingle_starts in zip(
        enumerate(texts),
        find_repeated_shingle_starts(texts, 50),
        find_repeated_shingle_starts(texts, 5),
    ):
        removed = spans_to_positions(result[i].removed_spans)
        assert removed >= spans_to_positions(
            (start, start + 50) for start in passage_starts
        )
        for start, stop in result[i].removed_spans:
            assert stop - start >= 50 and len(
                shingle_starts & set(range(start, stop))
            ) >= 0.8 * (stop - start - 4)
        assert split_words(result[i].text) == [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        assert result[i].n_removed_words == len(removed) and (
            removed or result[i].text == text
        )
    assert sum(row.n_removed_words > 0 for row in result.values()) > 20


def test_detects_near_duplicates_and_ignores_short_matches(spark):
    passage = generate_words("passage", 90)
    replaced = [*passage[:30], "new", *passage[31:]]
    variants = [
        passage,
        [*passage[:45], "new", *passage[46:]],
        [*passage[:45], "new", *passage[45:]],
    ]
    variants += [
        passage[:45] + passage[46:],
        passage[:49],
        passage[20:70],
        [*replaced[:60], "new", *replaced[61:]][20:69],
    ]
    texts = [
        generate_words(f"before {i}", 20) + variant + generate_words(i, 30)
        for i, variant in enumerate(variants)
    ]
    self_repeating_text = generate_words("own", 60) * 2
    spans = dict(
        rows(find_duplicate_spans(documents(spark, [*texts, self_repeating_text])))
    )
    assert spans == {1: [(20, 110)], 2: [(20, 111)], 3: [(20, 109)], 5: [(20, 70)]}


def test_detects_near_duplicates_with_contiguous_insertions_or_deletions(spark):
    texts, expected = [], {}
    cases = [(90, n, 0, True) for n in range(3, 11)] + [
        (90, 0, n, True) for n in range(3, 11)
    ]
    cases += [
        (60, 3, 0, True),
        (90, 13, 0, False),
        (90, 0, 11, False),
        (60, 10, 0, False),
    ]
    for i, (size, n_inserted, n_deleted, is_duplicate) in enumerate(cases):
        passage = generate_words(f"passage {i}", size)
        variant = (
            passage[: size // 2]
            + generate_words(f"added {i}", n_inserted)
            + passage[size // 2 + n_deleted :]
        )
        assert (jaccard_similarity(passage, variant) >= 0.8) == is_duplicate
        texts += [
            generate_words(f"lead {i}", 7) + passage,
            generate_words(f"before {i}", 20)
            + variant
            + generate_words(f"after {i}", 30),
        ]
        if is_duplicate:
            expected[len(texts) - 1] = [(20, 20 + len(variant))]
    assert dict(rows(find_duplicate_spans(documents(spark, texts)))) == expected


def test_detects_swapped_halves_and_keeps_unique_text_between_duplicates(spark):
    short = generate_words("halves", 90)
    long = generate_words("long", 600)
    texts = [
        short,
        long,
        short[45:] + short[:45],
        long[:300] + generate_words("between", 60) + long[300:],
    ]
    assert dict(rows(find_duplicate_spans(documents(spark, texts)))) == {
        2: [(0, 90)],
        3: [(0, 300), (360, 660)],
    }


def brute_force_repeated_positions(words, earlier_texts):
    """Return word positions in near-duplicate passages of 50+ words that start and end with a shared shingle."""
    shingles = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    positions = set()
    for source in earlier_texts:
        source_positions = {
            tuple(source[pos : pos + 5]): pos for pos in range(len(source) - 4)
        }
        shared = [
            (pos, source_positions[shingle])
            for pos, shingle in enumerate(shingles)
            if shingle in source_positions
        ]
        for (start, source_start), (last, source_last) in combinations(shared, 2):
            if (
                last + 5 - start >= 50
                and jaccard_similarity(
                    words[start : last + 5], source[source_start : source_last + 5]
                )
                >= 0.8
            ):
                positions.update(range(start, last + 5))
    return positions


def test_variants_match_their_source_despite_earlier_partial_match(spark):
    cases = [(60, [20], [40])] * 12 + [
        (60, [2], [40]),
        (80, [66, 72], [58]),
        (120, range(3, 120, 12), [60]),
    ] * 3
    texts, expected = [], []
    for i, (size, first_edits, last_edits) in enumerate(cases):
        passage, variants = generate_words(f"family {i}", size), []
        for n, edit_positions in enumerate((first_edits, [], [], last_edits)):
            edited = [
                f"new-{i}-{n}" if pos in edit_positions else word
                for pos, word in enumerate(passage)
            ]
            variants.append(
                generate_words(f"before {i} {n}", 10 * (i % 3))
                + edited
                + generate_words(f"after {i} {n}", 15 * (i % 2))
            )
            expected.append(brute_force_repeated_positions(variants[-1], variants[:-1]))
        assert len(expected[-1]) == size
        texts += variants
    spans = dict(rows(find_duplicate_spans(documents(spark, texts))))
    assert [spans_to_positions(spans.get(i, [])) for i in range(len(texts))] == expected


def test_detects_near_duplicate_made_of_high_frequency_shingles(spark):
    passage = generate_words("crowded", 60)
    partial_copies = [
        generate_words(f"part {i}", 50) + passage[i % 5 * 10 :][:20] for i in range(200)
    ]
    spans_df = find_duplicate_spans(
        documents(
            spark, [*partial_copies, passage, [*passage[:30], "new", *passage[31:]]]
        )
    )
    assert rows(spans_df) == [(len(partial_copies) + 1, [(0, 60)])]


def test_detects_duplicate_whose_fragments_all_occur_in_earlier_documents(spark):
    passage = generate_words("parts", 60)
    partial_copies = [
        generate_words(start, 60)
        + passage[start : start + 15]
        + generate_words(f"after {start}", 60)
        for start in range(0, 60, 5)
    ]
    texts = partial_copies + [
        generate_words(f"lead {i}", 10) + passage for i in range(40)
    ]
    spans_df = find_duplicate_spans(
        documents(spark, texts), DedupConfig(hashes=12, votes=12)
    )
    assert rows(spans_df) == [
        (len(partial_copies) + i, [(10, 70)]) for i in range(1, 40)
    ]


def test_deduplicates_ids_and_handles_empty_input(spark):
    text = " ".join(generate_words("copy", 60))
    assert rows(
        remove_duplicate_spans(documents(spark, [text] * 4, [2, 2, 1, None])),
        "doc_id",
        "text",
    ) == [(1, text), (2, "")]
    assert remove_duplicate_spans(documents(spark, [])).count() == 0


def test_searches_all_similar_documents_without_materializing_all_pairs(
    spark, monkeypatch
):
    # Each variant has unique words at regular intervals, so only the last text is a duplicate (of the one before it).
    passage = generate_words("template", 60)
    texts = [
        [f"own-{i}" if pos % 10 == 9 else word for pos, word in enumerate(passage)]
        for i in range(300)
    ]
    texts += [
        [
            f"late-{i}" if pos in (14, 29, 44) else word
            for pos, word in enumerate(passage)
        ]
        for i in range(300)
    ]
    texts.append([*texts[-1][:22], "new", *texts[-1][23:]])
    assert brute_force_repeated_positions(texts[-1], texts[-3:-1]) == set(range(60))
    pair_counts, original_store = [], Scratch.store

    def store_spy(scratch, df):
        stored_df = original_store(scratch, df)
        if {"doc_id", "source"} <= set(df.columns):
            pair_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_spy)
    monkeypatch.setattr(tiles, "_MOST_BYTES", 100_000)
    assert rows(find_duplicate_spans(documents(spark, texts))) == [(600, [(0, 60)])]
    assert max(pair_counts) < 10 * len(texts)


def test_finds_earliest_matches_for_hot_key_without_materializing_all_rows(
    spark, monkeypatch
):
    # MinHash 0 is a hot key, 1 occurs in three documents, and 2 occurs three times in one document.
    exprs = [
        "greatest((id - 997) div 3, 0) AS min_hash",
        "least(id, 1003) AS doc_id",
        "int(id + 9) AS centre",
    ]
    windows_df = spark.range(1_006).selectExpr(*exprs, "9 AS far", "0 AS near")
    row_counts = []
    original_store = Scratch.store

    def store_spy(scratch, df):
        row_counts.append((stored_df := original_store(scratch, df)).count())
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_spy)
    with Scratch(spark) as scratch:
        matches = rows(
            substrings._find_earliest_matches(windows_df, scratch),
            "doc_id",
            "source",
            "low",
        )
    pairs = [
        (doc_id, source) for doc_id in range(1_000) for source in range(min(doc_id, 8))
    ]
    assert matches == [
        (doc_id, source, source - doc_id)
        for doc_id, source in [*pairs, (1001, 1000), (1002, 1000)]
    ]
    assert sum(row_counts) == 8 + 1


def test_candidate_index_prunes_comparisons_without_losing_recall():
    rng = np.random.default_rng(0)
    width = 12
    n_compared = 0

    def mark_duplicates(mask, target, source):
        for start, stop in compare_passages(target, source, width, 80)[0]:
            mask[start : stop + 4] = True

    for n_distinct in [8, 40, 10_000] * 10:
        template = rng.choice(rng.integers(1 << 62, size=n_distinct), 60)
        variants = [
            np.where(rng.random(60) < 0.1, rng.integers(1 << 62, size=60), template)
            for _ in range(31)
        ]
        target, *sources = (variant[rng.random(60) > 0.03] for variant in variants)
        expected_mask, actual_mask = np.zeros((2, len(target) + 4), bool)
        for source in sources:
            mark_duplicates(expected_mask, target, source)
        for source_idx in CandidateIndex([target], sources, 5, width, 80).promising(
            target, np.arange(len(target)), 30, actual_mask
        ):
            mark_duplicates(actual_mask, target, sources[source_idx])
            n_compared += 1
        assert actual_mask.tolist() == expected_mask.tolist()
    assert 0 < n_compared < 30 * 30 / 2


def test_first_pass_tables_are_deleted_before_second_pass_ends(spark, monkeypatch):
    written_tables = []
    columns_on_disk = []
    original_store = Scratch.store

    def store_spy(scratch, df):
        stored_df = original_store(scratch, df)
        written_tables.append((stored_df.inputFiles()[0], df.columns))
        columns_on_disk.append(
            {
                column
                for path, columns in written_tables
                if files.exists(spark, path)
                for column in columns
            }
        )
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_spy)
    assert rows(
        find_duplicate_spans(documents(spark, [generate_words("copy", 60)] * 2))
    ) == [(1, [(0, 60)])]
    large_table_columns = {"source_centre", "shingles", "contents"}
    assert (
        large_table_columns <= set().union(*columns_on_disk)
        and not large_table_columns & columns_on_disk[-1]
    )


def test_second_pass_iteration_shuffles_text_only_to_group_by_tile(spark, monkeypatch):
    plans, original_store = [], Scratch.store

    def store_spy(scratch, df):
        plans.append(get_query_plan(df))
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", store_spy)
    passage = generate_words("crowded", 60)
    partial_copies = [
        generate_words(f"part {i}", 50) + passage[i % 5 * 10 :][:20] for i in range(200)
    ]
    spans_df = find_duplicate_spans(
        documents(
            spark, [*partial_copies, passage, [*passage[:30], "new", *passage[31:]]]
        )
    )
    assert rows(spans_df) == [(201, [(0, 60)])] and "FlatMapGroupsInArrow" in plans[-1]
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plans[-1])) == 1


def test_covered_intervals_match_per_position_counts(spark):
    samples = np.random.default_rng(0).integers((40, 30, 9), size=(300, 3)).tolist()
    intervals = [(group, start, start + size) for group, start, size in samples]
    counts = np.zeros((40, 40), int)
    for group, start, stop in intervals:
        counts[group, start:stop] += 1
    intervals_df = spark.createDataFrame(intervals, "id int, start int, stop int")
    for depth in (1, 3):
        groups, edges = np.nonzero(np.diff(counts >= depth, prepend=False))
        assert rows(find_covered_intervals(intervals_df, ["id"], depth)) == list(
            zip(groups[::2], edges[::2], edges[1::2])
        )
