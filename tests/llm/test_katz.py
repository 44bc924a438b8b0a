import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from fleetlife.llm import jobs, katz
from fleetlife.llm.katz import KatzModel, fit_katz
from fleetlife.llm.katz_scoring import score_texts
from tests.helpers import rows
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_key, documents, lower_words

START, END = " start", " end"


class ReferenceKatz:
    """Pure-Python reference implementation of the Katz backoff trigram model, using word tuples."""

    def __init__(self, texts):
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for offset in range(len(context) + 1):
                    self.followers[context[offset:]][word] += 1
        self.tallies = Counter(
            (len(context), n)
            for context, counts in self.followers.items()
            for n in counts.values()
        )
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }
        self.backoff = cache(self.backoff)

    @staticmethod
    def events(text):
        tokens = [START, *lower_words(text), END]
        return [
            (tuple(tokens[max(i - 2, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    def discounted(self, context_length, count):
        if count > 5:
            return count - 0.01
        n = [self.tallies[context_length, r] for r in range(7)]
        cutoff_correction = 6 * n[6] / n[1]
        discount = (
            (count + 1) * n[count + 1] / (count * n[count]) - cutoff_correction
        ) / (1 - cutoff_correction)
        return discount * count if 0 < discount < 1 else count - 0.5

    def backoff(self, context):
        seen = self.followers.get(context, ())
        leftover_mass = 1 - sum(self.probability(context, word) for word in seen)
        return (
            leftover_mass
            / (1 - sum(self.probability(context[1:], word) for word in seen))
            if context
            else leftover_mass
        )

    def probability(self, context, word):
        if count := self.followers.get(context, {}).get(word):
            return self.discounted(len(context), count) / self.totals[context]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))


def test_scores_match_reference_model(
    spark, sample_texts, tmp_path, many_shards, monkeypatch
):
    # Limit the number of short IDs so that most words exercise the rare-word code path.
    monkeypatch.setattr(katz, "_frequent_from", lambda spectrum: 4)
    texts = [*EDGE_CASE_TEXTS, *sample_texts, *EDGE_CASE_TEXTS * 3]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    scores = collect_by_key(jobs.score_with_language_model(spark, str(tmp_path)))

    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    reference = ReferenceKatz(
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    )
    unigram_counts = reference.followers[()]
    total = reference.totals[()]
    for i, text in enumerate(texts):
        token_counts = [unigram_counts[word] for _, word in reference.events(text)]
        assert tuple(scores[i])[:5] == (
            i,
            held_out[i],
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        base_score = sum(
            math.log10((count + 1) / (total + len(unigram_counts) + 1))
            for count in token_counts
        )
        assert (scores[i].base_score, scores[i].score) == pytest.approx(
            (base_score, reference.score(text)), rel=1e-9
        )


def test_saved_model_is_normalised_in_every_context(spark, tmp_path):
    train_texts = ["a b c a b", "b b a", "c", "", "a c c b a b c", *["a b a"] * 7]
    fit_katz(documents(spark, train_texts), str(tmp_path / "model"))
    contexts = ["", "a", "a b", "b b", "c a", "new a", "a new"]
    words = ["a", "b", "c", "new"]
    texts = sorted(
        {f"{context} {word}".strip() for context in contexts for word in [*words, ""]}
    )
    scores = collect_by_key(
        score_texts(
            KatzModel.load(spark, str(tmp_path / "model")),
            documents(spark, texts),
            waves=1,
        )
    )
    text_probs = {text: 10 ** scores[i].score for i, text in enumerate(texts)}
    reference = ReferenceKatz(train_texts)

    def get_prefix_prob(text):
        return text_probs[text] / reference.probability(*reference.events(text)[-1])

    for context in contexts:
        continuation_prob = sum(
            get_prefix_prob(f"{context} {word}".strip()) for word in words
        )
        assert continuation_prob + text_probs[context] == pytest.approx(
            get_prefix_prob(context), rel=1e-12
        )


def test_handles_empty_tables_and_duplicate_ids(spark, tmp_path):
    model = fit_katz(documents(spark, []), str(tmp_path / "model"))
    scores = score_texts(
        model, documents(spark, ["a b", "a b", None, "c"], [1, 1, 2, None]), waves=1
    )
    assert rows(scores) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
    assert score_texts(model, documents(spark, []), waves=1).count() == 0
    with pytest.raises(FileExistsError):
        fit_katz(documents(spark, []), str(tmp_path / "model"))
