"""Distributed training of the network on all documents using federated averaging.

Each round trains on a different shard of the documents. Every task starts from the round's weights,
runs Adagrad on its partition, and returns its weights; Spark averages them (McMahan et al.,
"Communication-Efficient Learning of Deep Networks from Decentralized Data", 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.batches import slices, text_column
from gaugelake.llm.common.ragged import Ragged
from gaugelake.llm.masked_lm.network import Architecture, WindowNetwork
from gaugelake.llm.masked_lm.vocabulary import Vocabulary, build_vocabulary

# Weights are averaged block by block in two stages: within each group of tasks, then across groups.
_BLOCK_WEIGHTS, _TASKS_AT_ONCE = 1 << 14, 256
_BLOCKS = "block long, examples long, weights binary"
# Number of weights updated at a time, small enough to stay in the CPU cache throughout the update.
_CACHED_WEIGHTS = 1 << 15


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    An epoch covers every document in ``rounds`` rounds. Each token in turn is masked and predicted
    from its context; a ``masked_share`` below 1 trains on a random sample of the tokens instead.
    A small corpus needs several epochs.
    """

    vocabulary_size: int = 8192
    min_frequency: float = 1e-6
    architecture: Architecture = Architecture()
    epochs: int = 1
    rounds: int = 3
    masked_share: float = 1.0
    batch_tokens: int = 4096
    learning_rate: float = 0.05


@dataclass(frozen=True)
class MaskedModel:
    """A vocabulary and the network over its ids: a few megabytes, plus a Spark table of counts."""

    vocabulary: Vocabulary
    network: WindowNetwork


def train_masked_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Build a vocabulary and train on the ``text`` of every row, treating null as empty.

    Task retries are deterministic, but a different partitioning gives a slightly different model.
    If the corpus has no tokens, the model assigns probability 1 to every token.
    """
    vocabulary = build_vocabulary(docs, config.vocabulary_size, config.min_frequency)
    network = WindowNetwork.untrained(vocabulary.counts, config.architecture)
    shard = F.pmod(F.xxhash64("text"), F.lit(config.rounds))
    for round_index in range(config.epochs * config.rounds):
        texts = docs.where(shard == round_index % config.rounds).select(
            text_column().alias("text")
        )
        model = MaskedModel(vocabulary.head(), network)
        network = _train_round(texts, model, config, seed=round_index)
    return MaskedModel(vocabulary, network)


def _train_round(
    texts: DataFrame, model: MaskedModel, config: TrainingConfig, seed: int
) -> WindowNetwork:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.network.weights.copy()
        n_examples = 0
        network = replace(model.network, weights=weights)
        accumulator = np.ones_like(weights)
        for windows, targets in _masked_batches(batches, model, config, seed):
            _adagrad_step(
                weights,
                accumulator,
                network.gradient(windows, targets),
                config.learning_rate,
            )
            n_examples += len(targets)
        if n_examples:
            blocks = Ragged(
                weights, np.r_[: len(weights) : _BLOCK_WEIGHTS, len(weights)]
            )
            columns = [
                np.arange(len(blocks)),
                np.full(len(blocks), n_examples),
                blocks.to_binary(),
            ]
            yield pa.record_batch(columns, ["block", "examples", "weights"])

    blocks = (
        texts.mapInArrow(train_partition, _BLOCKS)
        .withColumn("team", F.floor(F.spark_partition_id() / _TASKS_AT_ONCE))
        .groupBy("block", "team")
        .applyInArrow(_average_weights, _BLOCKS)
        .groupBy("block")
        .applyInArrow(_average_weights, _BLOCKS)
        .collect()
    )
    weights = np.frombuffer(b"".join(row.weights for row in sorted(blocks)), np.float32)
    return replace(model.network, weights=weights) if blocks else model.network


def _masked_batches(
    batches: Iterator[pa.RecordBatch],
    model: MaskedModel,
    config: TrainingConfig,
    seed: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield mini-batches of context windows and target token ids, shuffled within each slice."""
    rng = np.random.default_rng(seed)
    for batch in batches:
        for row_slice in slices(batch["text"]):
            ids, _ = model.vocabulary.encode(batch["text"][row_slice])
            windows = model.network.windows(ids)
            masked_indices = np.flatnonzero(
                rng.random(len(windows)) < config.masked_share
            )
            rng.shuffle(masked_indices)
            for start in range(0, len(masked_indices), config.batch_tokens):
                batch_indices = masked_indices[start : start + config.batch_tokens]
                yield windows.take(batch_indices, axis=0), ids.values.take(
                    batch_indices
                )


def _adagrad_step(
    weights: np.ndarray, accumulator: np.ndarray, gradient: np.ndarray, lr: float
) -> None:
    """Apply one Adagrad update in place. ``accumulator`` sums each weight's squared gradients."""
    for start in range(0, len(weights), _CACHED_WEIGHTS):
        chunk = slice(start, start + _CACHED_WEIGHTS)
        step = np.square(gradient[chunk])
        accumulator[chunk] += step
        np.divide(gradient[chunk], np.sqrt(accumulator[chunk], out=step), out=step)
        step *= lr
        weights[chunk] += step


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average the replicas of one weight block, weighted by their number of training examples."""
    weighted_sum, n_examples = 0.0, 0
    for batch in batches:
        counts = batch["examples"].to_numpy()
        replicas = Ragged.from_binary(batch["weights"], np.float32).values
        weighted_sum += counts @ replicas.reshape(len(batch), -1)
        n_examples += counts.sum()
        block = batch["block"][:1]
    mean = (weighted_sum / n_examples).astype(np.float32)
    yield pa.record_batch(
        {"block": block, "examples": [n_examples], "weights": [mean.tobytes()]}
    )
