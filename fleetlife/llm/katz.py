"""Fit a Katz backoff trigram model to a corpus.

    P(w | context) = discounted count(context, w) / count(context)  if that n-gram was seen,
                     backoff(context) * P(w | context[1:])          otherwise.

No n-grams are pruned, and each backoff weight normalises its context's probabilities to sum to 1.
Out-of-vocabulary words share a single probability, the mass discounted from the known words.

N-grams are sharded by their last two words (Brants et al., 2007), which spreads even the most frequent
word across all shards. Only the ``MAX_SHORT_IDS`` most frequent words are broadcast; the rest are joined.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct

from fleetlife.llm.arrays import (
    sizes_to_offsets,
    lookup_indices,
    row_hashes,
    run_starts,
    iter_text_blocks,
)
from fleetlife.llm.corpus import Corpus, Scratch
from fleetlife.llm.ngrams import (
    END,
    MAX_DISCOUNTED_COUNT,
    MAX_SHORT_IDS,
    Discounts,
    counts_of_counts,
    distinct_rows,
    rare_words,
    partition_trigrams,
    to_word_ids,
    word_hashes,
)
from fleetlife.llm.packets import (
    PACKET_SCHEMA,
    ShardRouter,
    unpack_packets,
    pack_columns,
    unpack_columns,
)
from fleetlife.llm.sharded import ShardedTables
from fleetlife.sources import files


@dataclass(frozen=True)
class KatzParameters:
    """Model parameters stored alongside the tables. Words seen at least ``frequent_from`` times have short ids."""

    n_tokens: int
    n_words: int
    unknown: float
    frequent_from: int
    discounts: tuple[Discounts, Discounts, Discounts]
    shards: ShardRouter
    n_buckets: int

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return discounted unigram probabilities, using ``unknown`` for zero counts."""
        return np.where(
            counts > 0,
            self.discounts[0].kept(counts) / max(self.n_tokens, 1),
            self.unknown,
        )


@dataclass(frozen=True)
class KatzModel:
    """A saved model with two tables: ``words`` (``count``, ``backoff``) and ``shards`` (``ngrams``, ``backoffs``)."""

    parameters: KatzParameters
    words: DataFrame
    shards: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load the model that ``fit_katz`` saved to ``folder``."""
        raw_params = json.loads(files.read_bytes(spark, f"{folder}/parameters.json"))
        nested_params = {
            "discounts": tuple(Discounts(**d) for d in raw_params["discounts"]),
            "shards": ShardRouter(**raw_params["shards"]),
        }
        tables = ShardedTables(spark, raw_params["n_buckets"])
        ngrams, backoffs = (
            tables.read(f"{folder}/{t}", f"shard int, {t} binary")
            for t in ("ngrams", "backoffs")
        )
        shards = ngrams.join(backoffs.hint("merge"), "shard")
        return cls(
            KatzParameters(**raw_params | nested_params),
            spark.read.parquet(f"{folder}/words"),
            shards,
        )


class NgramShard:
    """A decoded shard: sorted bigrams ``(second, third)`` and their preceding ``first`` words, grouped by bigram."""

    def __init__(self, payload: bytes):
        self.second, self.third, sizes, self.first, self.trigram_counts = (
            unpack_columns(payload)
        )
        self.bigram = np.repeat(np.arange(len(sizes)), sizes)
        self.bigram_counts = np.add.reduceat(
            self.trigram_counts, sizes_to_offsets(sizes)[:-1]
        )


def fit_katz(docs: DataFrame, folder: str) -> KatzModel:
    """Fit a model on all n-grams in ``docs`` and save it to ``folder``, which must be new or empty.

    Each text is tokenised into words, with A-Z lowercased, plus an end token; a null text has only the end token.
    Rows with a null id are dropped and the rest are deduplicated by id. With an empty corpus, every word is unknown.
    """
    spark, corpus = docs.sparkSession, Corpus.of(docs)
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    shards = corpus.shards()
    tables = ShardedTables.of(spark, shards.count)
    with Scratch(spark) as scratch:
        vocabulary = scratch.store(_count_words(corpus.texts))
        # Safe to collect: distinct counts sum to at most n_tokens, so there are fewer than sqrt(2 * n_tokens).
        count_histogram = dict(vocabulary.groupBy("count").agg(F.count("*")).collect())
        frequent_from = _frequent_from(count_histogram)
        frequent_words = broadcast_frequent_words(vocabulary, frequent_from)
        ngrams = tables.write(
            _count_ngrams(corpus.texts, frequent_words, shards), f"{folder}/ngrams"
        )

        histograms = [
            [
                count_histogram.get(count, 0)
                for count in range(1, MAX_DISCOUNTED_COUNT + 2)
            ],
            *_sum_counts_of_counts(ngrams),
        ]
        discounts = tuple(map(Discounts.good_turing, histograms))
        n_tokens = sum(count * n for count, n in count_histogram.items())
        total_discount = sum(
            discounts[0].given_up(count) * n
            for count, n in sorted(count_histogram.items())
        )
        unknown_prob = total_discount / n_tokens if n_tokens else 1.0
        n_words = sum(count_histogram.values())
        parameters = KatzParameters(
            n_tokens,
            n_words,
            unknown_prob,
            frequent_from,
            discounts,
            shards,
            tables.n_buckets,
        )

        enriched_ngrams = with_rare_words(ngrams, vocabulary, tables, scratch).drop(
            "tallies"
        )
        tables.write(
            _compute_bigram_backoffs(enriched_ngrams, frequent_words, parameters),
            f"{folder}/backoffs",
        )
        _compute_unigram_backoffs(
            enriched_ngrams, frequent_words, parameters
        ).write.parquet(f"{folder}/words")
    files.write_bytes(
        spark, f"{folder}/parameters.json", json.dumps(asdict(parameters)).encode()
    )
    return KatzModel.load(spark, folder)


def broadcast_frequent_words(words: DataFrame, min_count: int) -> Broadcast:
    """Broadcast the frequent words (at most ``MAX_SHORT_IDS``) as columns ordered by id, plus a lookup ``index``."""
    table = words.where(f"count >= {min_count} OR word = {END}").toArrow()
    columns = {
        name: table[name].to_numpy() if len(table) else np.zeros(1, np.int64)
        for name in table.column_names
    }
    order = np.lexsort([columns["word"], -columns["count"], columns["word"] != END])
    columns = {name: column[order] for name, column in columns.items()}
    return words.sparkSession.sparkContext.broadcast(
        columns | {"index": pd.Index(columns["word"])}
    )


def with_rare_words(
    shards: DataFrame, words: DataFrame, tables: ShardedTables, scratch: Scratch
) -> DataFrame:
    """Replace each shard's ``rare`` ids with the matching rows of ``words``, dropping unmatched ids."""
    matched = shards.selectExpr("shard", "explode(rare) AS word").join(words, "word")
    rare_by_shard = matched.groupBy("shard").agg(
        collect_list(struct(*words.columns)).alias("rare")
    )
    return shards.drop("rare").join(
        tables.write(rare_by_shard, scratch.new_path()).hint("merge"), "shard", "left"
    )


def lookup_word_values(
    ids: np.ndarray,
    name: str,
    frequent_words: Broadcast,
    rare: pa.ListScalar,
    default: float = 0,
) -> np.ndarray:
    """Look up column ``name`` for each id in the broadcast or the shard's ``rare`` words, or else use ``default``."""
    is_rare = ids >= MAX_SHORT_IDS
    values = np.where(
        is_rare, default, frequent_words.value[name].take(ids, mode="clip")
    )
    if rare.is_valid:
        indices = lookup_indices(rare.values.field("word").to_numpy(), ids[is_rare])
        values[is_rare] = np.append(rare.values.field(name).to_numpy(), default)[
            indices
        ]
    return values


def _count_words(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.concatenate(
                [word_hashes(block["text"])[0] for block in iter_text_blocks([batch])]
            )
            hashes.sort()
            starts = run_starts(hashes)
            yield pa.record_batch(
                {"word": hashes[starts], "count": np.diff(starts, append=len(hashes))}
            )

    return (
        texts.mapInArrow(count_per_batch, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _frequent_from(count_histogram: dict[int, int]) -> int:
    """Return the lowest count threshold at which all qualifying words, plus the end token, get short ids."""
    n_words = 1
    for count in sorted(count_histogram, reverse=True):
        if (n_words := n_words + count_histogram[count]) > MAX_SHORT_IDS:
            return count + 1
    return 1


def _count_ngrams(
    texts: DataFrame, frequent_words: Broadcast, shards: ShardRouter
) -> DataFrame:
    """Return each shard's packed ``ngrams``, ``rare`` words, and bigram and trigram counts of counts (``tallies``)."""

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            tokens = to_word_ids(
                word_hashes(block["text"])[0], frequent_words.value["index"]
            )
            shard_ids, trigrams, inverse = partition_trigrams(tokens, shards)
            yield shards.scatter(shard_ids, [*trigrams, np.bincount(inverse)])

    def merge_counts(packets: pa.Table) -> pa.Table:
        *trigrams, counts = unpack_packets(packets)
        (second, third, first), inverse = distinct_rows(trigrams)
        counts = np.bincount(inverse, counts).astype(np.int64)
        starts = run_starts(second, third)
        # The first token of a text has no two-word context, so it counts only as a bigram.
        histograms = [
            counts_of_counts(np.add.reduceat(counts, starts)),
            counts_of_counts(counts[second != END]),
        ]
        payload = pack_columns(
            [
                second[starts],
                third[starts],
                np.diff(starts, append=len(first)),
                first,
                counts,
            ]
        )
        row = {
            "ngrams": [payload],
            "rare": [rare_words(second, third)],
            "tallies": [histograms],
        }
        return pa.table({"shard": packets["shard"][:1]} | row)

    schema = "shard int, ngrams binary, rare array<long>, tallies array<array<long>>"
    return shards.deliver(
        texts.mapInArrow(emit_partial_counts, PACKET_SCHEMA)
    ).applyInArrow(merge_counts, schema)


def _sum_counts_of_counts(ngrams: DataFrame) -> list[list[int]]:
    def build_sum_expr(order: int) -> str:
        return f"array({', '.join(f'coalesce(sum(tallies[{order}][{i}]), 0)' for i in range(MAX_DISCOUNTED_COUNT + 1))})"

    return list(ngrams.selectExpr(build_sum_expr(0), build_sum_expr(1)).first())


def _compute_bigram_backoffs(
    enriched_ngrams: DataFrame, frequent_words: Broadcast, parameters: KatzParameters
) -> DataFrame:
    """Compute each shard's bigram backoff weights by shuffling every trigram to the shard of its first two words."""
    shards, (_, bigram_discounts, trigram_discounts) = (
        parameters.shards,
        parameters.discounts,
    )

    def route_by_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams in (
            NgramShard(payload.as_py())
            for batch in batches
            for payload in batch["ngrams"]
        ):
            is_trigram = ngrams.second[ngrams.bigram] != END
            bigram_idx = ngrams.bigram[is_trigram]
            context = ngrams.first[is_trigram], ngrams.second[bigram_idx]
            yield shards.scatter(
                shards.of(*context),
                [
                    *context,
                    ngrams.trigram_counts[is_trigram],
                    ngrams.bigram_counts[bigram_idx],
                ],
            )

    def compute_weights(shard: pa.Table, packets: pa.Table) -> pa.Table:
        ngrams = NgramShard(shard["ngrams"][0].as_py())
        weights = np.ones(len(ngrams.third))
        if len(packets):
            *context, trigram_counts, bigram_counts = unpack_packets(packets)
            context = lookup_indices(
                row_hashes(ngrams.second, ngrams.third), row_hashes(*context)
            )
            leftover_mass = np.bincount(
                context, trigram_discounts.given_up(trigram_counts), len(weights)
            )
            lower_order_mass = np.bincount(
                context, bigram_discounts.kept(bigram_counts), len(weights)
            )
            word_counts = lookup_word_values(
                ngrams.third, "count", frequent_words, shard["rare"][0]
            )
            weights = np.where(
                ngrams.third == END,
                1.0,
                (leftover_mass / ngrams.bigram_counts)
                / ((word_counts - lower_order_mass) / word_counts),
            )
        return pa.table(
            {
                "shard": shard["shard"],
                "backoffs": [pack_columns([weights.view(np.int64)])],
            }
        )

    context_packets = shards.deliver(
        enriched_ngrams.select("ngrams").mapInArrow(route_by_context, PACKET_SCHEMA)
    )
    return (
        enriched_ngrams.groupBy("shard")
        .cogroup(context_packets)
        .applyInArrow(compute_weights, "shard int, backoffs binary")
    )


def _compute_unigram_backoffs(
    enriched_ngrams: DataFrame, frequent_words: Broadcast, parameters: KatzParameters
) -> DataFrame:
    """Compute each word's ``count`` and ``backoff`` weight from per-shard sums over the bigrams it starts."""

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for payload, rare in (
            row for batch in batches for row in zip(batch["ngrams"], batch["rare"])
        ):
            ngrams = NgramShard(payload.as_py())
            terms = {
                "count": ngrams.bigram_counts,
                "left": parameters.discounts[1].given_up(ngrams.bigram_counts),
                "taken": parameters.word_probabilities(
                    lookup_word_values(ngrams.third, "count", frequent_words, rare)
                ),
            }
            starts = run_starts(ngrams.second)
            sums = {
                name: np.add.reduceat(values, starts) for name, values in terms.items()
            }
            yield pa.record_batch(
                {
                    "word": lookup_word_values(
                        ngrams.second[starts], "word", frequent_words, rare
                    )
                }
                | sums
            )

    partial_sums = enriched_ngrams.mapInArrow(
        emit_partial_sums, "word long, count long, left double, taken double"
    )
    agg_exprs = (
        "sum(count) AS count",
        "sum(left) / sum(count) / (1 - sum(taken)) AS backoff",
    )
    return partial_sums.groupBy("word").agg(*map(expr, agg_exprs))
