"""Score texts with a saved Katz model.

Documents are hash-partitioned into blocks. Each block sends one lookup request per distinct trigram to the
model's shards, which respond with counts and backoff weights. The model is never shuffled, and a frequent
trigram costs its shard only one request per block.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetlife.llm.arrays import sizes_to_offsets, lookup_indices, row_hashes
from fleetlife.llm.corpus import Corpus, Scratch
from fleetlife.llm.katz import (
    KatzModel,
    NgramShard,
    KatzParameters,
    broadcast_frequent_words,
    with_rare_words,
    lookup_word_values,
)
from fleetlife.llm.ngrams import (
    END,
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
from fleetlife.sources.workspace import materialise


def score_texts(model: KatzModel, docs: DataFrame, waves: int = 3) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` per document.

    ``score`` is the model's log10 probability of the whole text, including the end token, and is always finite.
    ``base_score`` is the same under a unigram baseline with add-one smoothing. Null texts are treated as empty.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    Blocks are processed in ``waves`` sequential passes, which lowers peak shuffle space without affecting results.
    """
    spark = docs.sparkSession
    corpus = Corpus.of(docs)
    parameters = model.parameters
    block_shards = corpus.shards()
    tables = ShardedTables.of(spark, block_shards.count)
    with Scratch(spark) as scratch:
        frequent_words = broadcast_frequent_words(model.words, parameters.frequent_from)
        blocks = tables.write(
            _build_token_blocks(corpus.texts, block_shards, frequent_words),
            scratch.new_path(),
        )
        enriched_blocks = with_rare_words(blocks, model.words, tables, scratch)
        scores = []
        for wave in range(waves):
            wave_filter = f"shard % {waves} = {wave}"
            responses = _lookup_ngrams(
                model,
                _build_lookup_requests(blocks.filter(wave_filter), parameters.shards),
                block_shards,
            )
            scores.append(
                scratch.store(
                    _score_blocks(
                        enriched_blocks.filter(wave_filter),
                        responses,
                        block_shards,
                        frequent_words,
                        parameters,
                    )
                )
            )
        return materialise(reduce(DataFrame.union, scores))


def _build_token_blocks(
    texts: DataFrame, block_shards: ShardRouter, frequent_words: Broadcast
) -> DataFrame:
    """Return one row per block with its packed ``documents`` (ids, lengths and tokens) and ``rare`` words."""

    def encode_block(block: pa.Table) -> pa.Table:
        hashes, lengths = word_hashes(block["text"].combine_chunks())
        tokens = to_word_ids(hashes, frequent_words.value["index"])
        documents = pack_columns([block["doc_id"].to_numpy(), lengths, tokens])
        return pa.table(
            {
                "shard": block["shard"][:1],
                "documents": [documents],
                "rare": [rare_words(tokens)],
            }
        )

    sharded_texts = texts.withColumn(
        "shard", expr(f"int(pmod(xxhash64(doc_id), {block_shards.count}))")
    )
    return sharded_texts.groupBy("shard").applyInArrow(
        encode_block, "shard int, documents binary, rare array<long>"
    )


def _build_lookup_requests(blocks: DataFrame, model_shards: ShardRouter) -> DataFrame:
    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, documents in (
            row for batch in batches for row in zip(batch["shard"], batch["documents"])
        ):
            shard_ids, trigrams, _ = partition_trigrams(
                unpack_columns(documents.as_py())[2], model_shards
            )
            yield model_shards.scatter(
                shard_ids,
                [
                    np.full(len(shard_ids), block_id.as_py()),
                    np.arange(len(shard_ids)),
                    *trigrams,
                ],
            )

    return blocks.select("shard", "documents").mapInArrow(emit_requests, PACKET_SCHEMA)


def _lookup_ngrams(
    model: KatzModel, requests: DataFrame, block_shards: ShardRouter
) -> DataFrame:
    """Return the request id, bigram and trigram counts, and bigram backoff for each request with a known bigram."""

    def lookup_in_shard(shard: pa.Table, packets: pa.Table) -> pa.Table:
        if not len(shard) or not len(packets):
            return packets[:0]
        ngrams, [backoffs] = NgramShard(shard["ngrams"][0].as_py()), unpack_columns(
            shard["backoffs"][0].as_py()
        )
        block_ids, request_ids, second, third, first = unpack_packets(packets)
        bigram_idx = lookup_indices(
            row_hashes(ngrams.second, ngrams.third), row_hashes(second, third)
        )
        block_ids, request_ids, first, bigram_idx = (
            column[bigram_idx >= 0]
            for column in (block_ids, request_ids, first, bigram_idx)
        )
        candidates = np.flatnonzero(
            np.bincount(bigram_idx, minlength=len(backoffs))[ngrams.bigram]
        )
        trigram_idx = lookup_indices(
            row_hashes(ngrams.bigram[candidates], ngrams.first[candidates]),
            row_hashes(bigram_idx, first),
        )
        counts = (
            ngrams.bigram_counts[bigram_idx],
            np.append(ngrams.trigram_counts[candidates], 0)[trigram_idx],
        )
        return pa.table(
            block_shards.scatter(
                block_ids, [request_ids, *counts, backoffs[bigram_idx]]
            )
        )

    requests_by_shard = model.parameters.shards.deliver(requests)
    return (
        model.shards.groupBy("shard")
        .cogroup(requests_by_shard)
        .applyInArrow(lookup_in_shard, PACKET_SCHEMA)
    )


def _score_blocks(
    blocks: DataFrame,
    responses: DataFrame,
    block_shards: ShardRouter,
    frequent_words: Broadcast,
    parameters: KatzParameters,
) -> DataFrame:
    def score_block(block: pa.Table, packets: pa.Table) -> pa.Table:
        (doc_ids, lengths, tokens), rare = (
            unpack_columns(block["documents"][0].as_py()),
            block["rare"][0],
        )
        bigram_counts, trigram_counts, bigram_backoffs = _align_responses_to_tokens(
            packets, partition_trigrams(tokens, parameters.shards)[2]
        )
        word_counts = lookup_word_values(tokens, "count", frequent_words, rare)
        word_backoffs = np.where(
            word_counts > 0,
            lookup_word_values(tokens, "backoff", frequent_words, rare),
            1.0,
        )
        counts = [
            word_counts,
            bigram_counts,
            np.where(np.roll(tokens, 1) == END, 0, trigram_counts),
        ]
        per_token = {
            "n_known": (word_counts > 0).astype(np.int64),
            "base_score": np.log10(
                (word_counts + 1) / (parameters.n_tokens + parameters.n_words + 1)
            ),
            "score": np.log10(
                _compute_probabilities(
                    parameters, counts, [word_backoffs, bigram_backoffs]
                )
            ),
        }
        sums = {
            name: np.add.reduceat(values, sizes_to_offsets(lengths)[:-1])
            for name, values in per_token.items()
        }
        return pa.table({"doc_id": doc_ids, "n_tokens": lengths} | sums)

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return (
        blocks.groupBy("shard")
        .cogroup(block_shards.deliver(responses))
        .applyInArrow(score_block, schema)
    )


def _align_responses_to_tokens(
    packets: pa.Table, request_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's bigram count, trigram count and bigram backoff weight.

    A missing response means an unseen bigram, whose weight is 1.
    """
    bigram_counts = np.zeros_like(request_ids)
    trigram_counts = np.zeros_like(request_ids)
    weights = np.ones(len(request_ids))
    if len(packets):
        matched_ids, *values = unpack_packets(packets)
        (
            bigram_counts[matched_ids],
            trigram_counts[matched_ids],
            weights.view(np.int64)[matched_ids],
        ) = values
    return bigram_counts[request_ids], trigram_counts[request_ids], weights[request_ids]


def _compute_probabilities(
    parameters: KatzParameters, counts: list[np.ndarray], backoffs: list[np.ndarray]
) -> np.ndarray:
    """Recursively compute each token's Katz probability from the counts and backoffs of the n-grams ending at it.

    The context of an n-gram is the (n-1)-gram ending at the previous token.
    """
    *lower_order_counts, ngram_counts = counts
    if not lower_order_counts:
        return parameters.word_probabilities(ngram_counts)
    discounted_probs = parameters.discounts[len(lower_order_counts)].kept(
        ngram_counts
    ) / np.maximum(np.roll(lower_order_counts[-1], 1), 1)
    return np.where(
        ngram_counts > 0,
        discounted_probs,
        np.roll(backoffs[-1], 1)
        * _compute_probabilities(parameters, lower_order_counts, backoffs[:-1]),
    )
