"""Toxicity of documents, learned from document labels and located in sentences.

A document is a bag of sentences and is toxic when at least one is.  A logistic
model scores each sentence from its hashed words and their beginnings, which
inflected forms share, and a noisy-or joins them:
p(document) = 1 - product(1 - p(sentence)).  Sentences without a telling word add
nothing to it, so length alone makes no document toxic.  Only documents carry labels; the
gradient of the bag's likelihood finds out which sentences earned them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import hash_runs, text_slices, words_of

#: Labelled documents the model is fitted on, at most for each label; taken in the order of a hash of their id.
FITTED_PER_LABEL = 2000
#: Documents of a label are taken whole, long ones too, until they have so many characters together.
FITTED_CHARS = 40_000_000
#: A word takes part if its log-odds by document are so many standard errors above 0.
LEAST_ERRORS = 3.3
#: Pull of the weights towards 0 and of the bias towards clean.
SHRINK = 1e-4
THRESHOLD = 0.7
#: Lengths in bytes of the word beginnings that are features beside the whole words.
BEGINNINGS = (4, 5, 6)
_LETTERS = np.array([chr(c).isalnum() if c < 0x80 else True for c in range(256)])
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


class Model(NamedTuple):
    """Weights of hashed words (sorted) and the bias of sentences that have any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Hashed words and beginnings of texts with the ``sentence`` of each, and the sentences' documents and bytes."""

    words: np.ndarray
    sentence: np.ndarray
    document: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def sentences_of(texts: pa.Array) -> Sentences:
    """Sentences end at a full stop, an exclamation or question mark or a line's end."""
    w = words_of(texts, _LETTERS)
    document = np.repeat(np.arange(len(texts)), np.diff(w.bounds))
    stops = np.cumsum(_STOPS[w.data])
    key = stops[w.starts] if len(w.starts) else np.empty(0, np.int64)
    new = np.r_[True, (key[1:] != key[:-1]) | (document[1:] != document[:-1])] if len(key) else np.empty(0, bool)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(key)] - 1 if len(first) else first
    of, features, sentence = np.cumsum(new) - 1, [w.hashes], [np.cumsum(new) - 1]
    for size in BEGINNINGS:
        longer = np.flatnonzero(w.ends - w.starts > size)
        features.append(hash_runs(w.data, w.starts[longer], w.starts[longer] + size) + np.uint64(size))
        sentence.append(of[longer])
    return Sentences(np.concatenate(features), np.concatenate(sentence), document[first], w.starts[first] - w.offsets[document[first]], w.ends[last] - w.offsets[document[first]])


def log_clean(s: Sentences, model: Model) -> np.ndarray:
    """Log of the probability that each sentence is not toxic, beyond what the bias alone gives: 0 without telling words."""
    z = np.full(len(s.document), model.bias)
    if len(model.words):
        near = np.zeros(1 << 16, bool)  # most words end here, before the search
        near[(model.words >> np.uint64(48)).astype(np.int64)] = True
        maybe = np.flatnonzero(near[(s.words >> np.uint64(48)).astype(np.int64)])
        at = np.minimum(np.searchsorted(model.words, s.words[maybe]), len(model.words) - 1)
        known = model.words[at] == s.words[maybe]
        z += np.bincount(s.sentence[maybe[known]], model.weights[at[known]], minlength=len(z))
    return np.minimum(np.logaddexp(0, model.bias) - np.logaddexp(0, z), 0)


def _words_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, label) batches to (word, toxic, clean): the number of documents of either label in a slice that have the word."""
    for batch in batches:
        for part in text_slices(batch):
            s, n = sentences_of(part.column("text")), part.num_rows
            vocabulary, word = np.unique(s.words, return_inverse=True)
            pairs = np.unique(word * n + s.document[s.sentence])
            toxic = part.column("label").to_numpy()[pairs % n] == 1
            counts = [np.bincount(pairs[of] // n, minlength=len(vocabulary)) for of in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), *map(pa.array, counts)], ["word", "toxic", "clean"])


def telling_words(sample: DataFrame, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Words (sorted) that toxic documents have more often than chance explains, with the log-odds of that.

    ``sample`` holds (text, label) rows, ``n_toxic`` and ``n_clean`` of them with either label.
    """
    counts = (sample.select("text", "label").mapInArrow(_words_by_label, "word long, toxic long, clean long")
              .groupBy("word").agg((F.sum("toxic") + 0.5).alias("n"), (F.sum("clean") + 0.5).alias("m")).where("n > 0.5"))
    odds = F.log(F.col("n") / (n_toxic + 1)) - F.log(F.col("m") / (n_clean + 1))
    found = counts.where(odds > LEAST_ERRORS * F.sqrt(1 / F.col("n") + 1 / F.col("m"))).select("word", odds.alias("odds")).toArrow()
    words = found.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], found.column("odds").to_numpy()[order]


def _telling_sentences(vocabulary):
    """(id, text, label) batches to (id, label, words, sentences): places in ``vocabulary`` of a document's telling words, and the sentence of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for part in text_slices(batch):
                s = sentences_of(part.column("text"))
                at = np.minimum(np.searchsorted(known, s.words), max(len(known) - 1, 0))
                use = np.flatnonzero(known[at] == s.words) if len(known) else np.empty(0, np.int64)
                use = use[np.argsort(s.sentence[use], kind="stable")]
                bounds = pa.array(np.searchsorted(s.document[s.sentence[use]], np.arange(part.num_rows + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (at[use], s.sentence[use])]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), *lists], ["id", "label", "words", "sentences"])

    return run


def fit(sample: DataFrame, n_toxic: int, n_clean: int, rounds: int = 200, rate: float = 0.1) -> Model:
    """The model that maximises the likelihood of the labels of ``sample`` (id, text, label), both labels weighing the same.

    At first nothing tells which sentence of a toxic document is to blame, so
    the words start at their log-odds by document and only the telling ones take part.
    Texts are read in tasks; the driver gets the places of their telling words.
    """
    vocabulary, w = telling_words(sample, n_toxic, n_clean)
    sent = sample.sparkSession.sparkContext.broadcast(vocabulary)
    kind = sample.schema["id"].dataType.simpleString()
    found = (sample.select("id", "text", "label").mapInArrow(_telling_sentences(sent), f"id {kind}, label int, words array<int>, sentences array<int>")
             .orderBy("id", "label", "words").select("label", "words", "sentences").toArrow())
    labels, words = found.column("label").to_numpy(), found.column("words").combine_chunks()
    of = np.repeat(np.arange(len(labels)), pc.list_value_length(words).to_numpy())
    numbers = pc.list_flatten(found.column("sentences")).to_numpy()
    word = pc.list_flatten(words).to_numpy()
    new = np.r_[True, (of[1:] != of[:-1]) | (numbers[1:] != numbers[:-1])][:len(of)]
    sentence, document, bias = np.cumsum(new) - 1, of[new], -7.0
    share = np.where(labels == 1, 0.5 / n_toxic, 0.5 / n_clean)
    squares, bias_squares = np.full(len(w), 1e-6), 1e-6
    for _ in range(rounds):
        z = np.bincount(sentence, w[word], minlength=len(document)) + bias
        clean = -np.logaddexp(0, z)
        bag = np.minimum(np.bincount(document, clean, minlength=len(labels)), -1e-12)
        toward = np.where(labels == 1, np.exp(bag) / -np.expm1(bag), -1.0) * share
        slope = toward[document] * np.exp(z + clean)
        by_word = np.bincount(word, slope[sentence], minlength=len(w)) - SHRINK * w
        by_bias = slope.sum() - SHRINK * (bias + 7.0)
        squares += by_word ** 2
        bias_squares += by_bias ** 2
        w += rate * by_word / np.sqrt(squares)
        bias += rate * by_bias / np.sqrt(bias_squares)
    return Model(vocabulary, w, bias)


def fit_on_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                  per_label: int = FITTED_PER_LABEL, max_chars: int = FITTED_CHARS) -> Model:
    """A model from at most ``per_label`` documents of either label, fewer if they reach ``max_chars`` characters before.

    Rows without a label of 0 or 1, an id or a text are left out.  If the sample lacks
    either label nothing can be learned, and the model finds every document clean.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    chosen = [marked.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_label) for label in (0, 1)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = rows.join(F.broadcast(chosen[0].union(chosen[1])), "id").withColumn("place", F.xxhash64("id")).persist()
    left, last, taken = {0: max_chars, 1: max_chars}, {}, {0: 0, 1: 0}
    for label, place, size in sample.select("label", "place", F.length("text")).orderBy("place").collect():
        if left[label] > 0 or place == last.get(label):
            last[label] = place
            taken[label] += 1
        left[label] -= size
    if len(last) < 2:
        sample.unpersist()
        return Model(np.empty(0, np.uint64), np.empty(0), -40.0)
    within = F.col("place") <= F.when(F.col("label") == 1, last[1]).otherwise(last[0])
    model = fit(sample.where(within), taken[1], taken[0])
    sample.unpersist()
    return model


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                s, n = sentences_of(part.column("text")), part.num_rows
                clean = log_clean(s, model.value)
                score = np.clip(-np.expm1(np.bincount(s.document, clean, minlength=n)), 0, 1)
                worst = np.full(n, -1)
                order = np.lexsort((-clean, s.document))
                worst[s.document[order]] = order  # the last of a document's sentences is its likeliest
                found = worst >= 0
                span = [pa.array(np.where(found, x[worst], 0) if len(x) else np.zeros(n, int), pa.int64(), mask=~found) for x in (s.starts, s.ends)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(score), *span], ["id", "score", "worst_start", "worst_end"])

    return run


def _clean(model, column: str, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column):
                s = sentences_of(part.column(column))
                score = -np.expm1(np.bincount(s.document, log_clean(s, model.value), minlength=part.num_rows))
                yield part.filter(pa.array(score < threshold))

    return run


def without_toxic(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, in one pass without a shuffle."""
    return docs.mapInArrow(_clean(docs.sparkSession.sparkContext.broadcast(model), text_col, threshold), docs.schema)


def toxicity_scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, worst_start, worst_end) for every row of ``docs``.

    The last two are the UTF-8 byte span of the sentence likeliest to be toxic.  Null, empty and
    wordless texts score 0 and have no such sentence.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(model)
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_scored(sent), f"id {kind}, score double, worst_start long, worst_end long")
    return scored.withColumnRenamed("id", id_col)
