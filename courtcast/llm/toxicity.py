"""A toxicity classifier on averaged subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Each character n-gram has an embedding. A text is represented by the mean of its n-gram embeddings,
which a linear softmax layer maps to a toxicity probability. The embeddings and output layer are
trained jointly with NumPy on a bounded sample of labelled texts. Scoring covers every word of every
text and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.execution import register_module_by_value, repartition_small_scan
from courtcast.llm.batches import release_freed_memory, slice_by_bytes
from courtcast.llm.columns import text_of
from courtcast.llm.subwords import SubwordBags
from courtcast.operators.columns import named
from courtcast.sources.parquet import checkpoint_step, temporary_steps

register_module_by_value(__name__)

DEFAULT_THRESHOLD = 0.3
_BATCH_BYTES = 2 << 20
_SLICE_BYTES = 4 << 20
_OUTPUT_RATE, _BIAS_RATE = 0.02, 0.1
_MOMENTUM, _VARIANCE_DECAY = 0.9, 0.99
_SUPPOSED_CLEAN_TEXTS, _FOCUS = 3, 4


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters.

    The training sample is capped at ``max_examples`` whole texts and ``max_example_bytes`` in total.
    These limits bound training memory, which is about ten times the sample's size in bytes.
    """

    gram_lengths: tuple[int, ...] = (3, 4, 5)
    n_buckets: int = 1 << 20
    dimensions: int = 8
    steps: int = 100
    learning_rate: float = 200.0
    max_examples: int = 20_000
    max_example_bytes: int = 24 << 20
    seed: int = 0


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model with one ``embeddings`` row per entry in ``buckets``; unseen buckets are zero."""

    settings: ToxicitySettings
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return the clean and toxic class probabilities for each text.

        Averaging commutes with the output layer, and there are fewer classes than dimensions, so the
        embeddings are projected before they are averaged.
        """
        bucket_logits = np.zeros((2, self.settings.n_buckets))
        bucket_logits[:, self.buckets] = (self.embeddings @ self.output).T
        return _softmax(
            np.column_stack([bags.average(logits) for logits in bucket_logits])
            + self.bias
        )

    def score(self, text: Column) -> Column:
        """Return the toxicity probability. Texts that are null or have no words use only the bias."""
        ngram_params = self.settings.gram_lengths, self.settings.n_buckets

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in slice_by_bytes(texts, _SLICE_BYTES):
                    yield pa.array(
                        self.probabilities(SubwordBags.of(texts[chunk], *ngram_params))[
                            :, 1
                        ]
                    )

        return toxicity(F.make_valid_utf8(text))


class _AdamOptimizer:
    """Updates parameters in place, with one adaptive step size per row."""

    def __init__(self, parameters: np.ndarray, learning_rate: float | np.ndarray):
        self._parameters = parameters
        self._rate = learning_rate
        self._mean = self._square = self._steps = 0

    def descend(self, gradient: np.ndarray, pace: float) -> None:
        self._steps += 1
        self._mean += (1 - _MOMENTUM) * (gradient - self._mean)
        squared_norm = (gradient**2).sum(axis=-1, keepdims=True)
        self._square += (1 - _VARIANCE_DECAY) * (squared_norm - self._square)
        bias_correction = (1 - _VARIANCE_DECAY**self._steps) ** 0.5 / (
            1 - _MOMENTUM**self._steps
        )
        self._parameters -= (
            pace
            * bias_correction
            * self._rate
            / (np.sqrt(self._square) + 1e-9)
            * self._mean
        )


def _compute_bucket_toxicity(
    batches: list[tuple[SubwordBags, np.ndarray]], n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed buckets and a weight for each, based on its smoothed toxic text rate."""
    toxic_counts, clean_counts = np.zeros((2, n_buckets), np.float32)
    for bags, labels in batches:
        toxic_counts += bags.text_counts(labels, n_buckets)
        clean_counts += bags.text_counts(~labels, n_buckets)
    buckets = np.flatnonzero(toxic_counts + clean_counts)
    toxic_rate = toxic_counts / (toxic_counts + clean_counts + _SUPPOSED_CLEAN_TEXTS)
    return buckets, toxic_rate[buckets, None] ** _FOCUS


def fit(
    texts: pa.Array, is_toxic: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Train the embeddings and output layer jointly by minimising cross-entropy over mini-batches.

    A few words can make a long text toxic, and the model could overfit to its other rare words. To
    limit this, each n-gram's learning rate increases with the toxic rate of the texts containing it.
    """
    n_buckets = settings.n_buckets
    batches = []
    for chunk in slice_by_bytes(texts, _BATCH_BYTES):
        release_freed_memory()
        bags = SubwordBags.of(texts[chunk], settings.gram_lengths, n_buckets)
        batches.append((bags, is_toxic[chunk]))
    buckets, bucket_weights = _compute_bucket_toxicity(batches, n_buckets)
    release_freed_memory()

    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((len(buckets), settings.dimensions), np.float32)
    output = (
        rng.standard_normal((settings.dimensions, 2), np.float32)
        / settings.dimensions**0.5
    )
    bias = np.log(np.bincount(is_toxic, minlength=2) + [_SUPPOSED_CLEAN_TEXTS, 1.0])
    model = ToxicityModel(settings, buckets, embeddings, output, bias)
    learning_rates = settings.learning_rate * bucket_weights, _OUTPUT_RATE, _BIAS_RATE
    optimizers = list(map(_AdamOptimizer, (embeddings, output, bias), learning_rates))
    for step, (bags, labels) in zip(range(settings.steps), cycle(batches)):
        errors = (model.probabilities(bags) - np.column_stack([~labels, labels])) / len(
            labels
        )
        bucket_errors = np.float32(
            [bags.spread(error, n_buckets)[buckets] for error in errors.T]
        ).T
        gradients = (
            bucket_errors @ output.T,
            embeddings.T @ bucket_errors,
            errors.sum(axis=0),
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.descend(gradient, pace=1 - step / settings.steps)
        del bucket_errors, gradients
    return model


@temporary_steps()
def _sample(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> pa.Table:
    """Sample distinct labelled texts in hash order until the row or byte limit is reached."""
    deduped_labels = (
        labels.dropna().groupBy("doc_id").agg(F.max("is_toxic").alias("is_toxic"))
    )
    hash_ordered = deduped_labels.orderBy(F.xxhash64(F.lit(settings.seed), "doc_id"))
    sampled_labels = hash_ordered.limit(settings.max_examples)
    examples = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "is_toxic", F.octet_length("text").alias("bytes"))
        .withColumn("draw", F.xxhash64("text", "is_toxic"))
        .filter(F.col("bytes") <= settings.max_example_bytes)
    )
    examples = checkpoint_step(examples.distinct())
    sizes = (
        examples.select("draw", "bytes")
        .orderBy("draw")
        .limit(settings.max_examples)
        .toArrow()
    )
    sampled_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"]) <= settings.max_example_bytes
    ]
    is_sampled = (
        F.col("draw") <= int(sampled_hashes[-1])
        if len(sampled_hashes)
        else F.lit(False)
    )
    return examples.filter(is_sampled).toArrow().sort_by("draw")


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model using only the text of documents labelled 0 or 1 in ``labels``.

    Null ids and labels are ignored, an id with conflicting labels is toxic, null text is treated as
    empty, and examples are deduplicated. With no examples, the model scores every text 0.25.
    """
    doc_id = named(id_column).alias("doc_id")
    texts = documents.select(doc_id, text_of(text_column).alias("text"))
    doc_labels = labels.select(
        doc_id, named(label_column).cast("boolean").alias("is_toxic")
    )
    sample = _sample(texts, doc_labels, settings)
    examples = sample["text"].combine_chunks(), sample["is_toxic"].to_numpy()
    del sample
    model = fit(*examples, settings)
    # Training allocates many times the model's size, which the driver would otherwise never release.
    del examples
    release_freed_memory()
    return model


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) to every row.

    Null and empty texts are also scored. Existing columns with these names are overwritten.
    """
    scored = repartition_small_scan(documents).withColumn(
        "score", model.score(named(text_column))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, with no columns added."""
    return documents.filter(model.score(named(text_column)) < threshold)
