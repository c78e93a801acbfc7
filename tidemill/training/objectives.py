"""Training objectives for word vectors. Each yields a block's gradients and losses in small batches.

A row of ``weights`` holds a word's input vector followed by its output vector. In a text block,
``tokens`` index these rows. Rare words and the padding around each article use ``PADDING_ID``,
which indexes a trailing row of zeros that is never updated.
"""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from tidemill.functions.matrices import rowwise_dot, sigmoid, sum_rows_by

PADDING_ID = -1
WINDOW_RADIUS = 5
OFFSETS = [offset for offset in range(-WINDOW_RADIUS, WINDOW_RADIUS + 1) if offset]
NEGATIVE_SAMPLES = 5
SHARED_NOISE_WORDS = 128
TOKENS_PER_STEP = 512
CELLS_PER_STEP = 1024

# Offset the logits by the prior log-odds of a positive sample, so no updates are spent learning that bias.
PRIOR_LOG_ODDS = -math.log(NEGATIVE_SAMPLES)

Arrays = Mapping[str, np.ndarray]


class Step(NamedTuple):
    """A sparse gradient (row indexes may repeat), with the total loss and example count."""

    rows: np.ndarray
    gradient: np.ndarray
    loss: float
    examples: float


class _TokenBatch:
    """A batch of consecutive centre words with their context windows and shared negative samples."""

    def __init__(self, text: np.ndarray, noise: np.ndarray, weights: np.ndarray):
        self.rows = np.concatenate([text, noise])
        self.inputs, self.outputs = map(
            np.ascontiguousarray, np.hsplit(weights[self.rows], 2)
        )
        self.input_gradient, self.output_gradient = np.zeros_like(
            self.inputs
        ), np.zeros_like(self.outputs)
        self.present = (text != PADDING_ID).astype(weights.dtype)
        self.centre = self.at(0)
        self.noise = slice(len(text), None)

    def at(self, offset: int) -> slice:
        """Return the slice of positions at ``offset`` from the centre words."""
        return slice(WINDOW_RADIUS + offset, len(self.present) - WINDOW_RADIUS + offset)

    def attract(
        self, hidden: np.ndarray, positions: slice, counts: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Accumulate output gradients for the positives at ``positions``; return the ``hidden`` gradient and logistic loss."""
        probs = sigmoid(rowwise_dot(hidden, self.outputs[positions]) + PRIOR_LOG_ODDS)
        error = ((probs - 1) * counts)[:, None]
        self.output_gradient[positions] += error * hidden
        return error * self.outputs[positions], -counts @ np.log(probs + 1e-7)

    def repel(self, hidden: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Like :meth:`attract`, but for the shared negatives, weighted to total ``NEGATIVE_SAMPLES`` samples."""
        probs = sigmoid(hidden @ self.outputs[self.noise].T + PRIOR_LOG_ODDS)
        loss_weights = counts * (NEGATIVE_SAMPLES / SHARED_NOISE_WORDS)
        error = probs * loss_weights[:, None]
        self.output_gradient[self.noise] += error.T @ hidden
        return error @ self.outputs[self.noise], -loss_weights @ np.log(
            1 + 1e-6 - probs
        ).sum(axis=1)

    def step(self, loss: float, num_examples: float) -> Step:
        return Step(
            self.rows,
            np.hstack([self.input_gradient, self.output_gradient]),
            loss,
            num_examples,
        )


def _runs(
    block: Arrays, weights: np.ndarray, random: np.random.Generator
) -> Iterator[tuple[int, _TokenBatch]]:
    """Split a block's tokens into batches, each with negatives from the block's corpus-wide ``noise`` sample."""
    tokens = block["tokens"]
    for start in range(WINDOW_RADIUS, len(tokens) - WINDOW_RADIUS, TOKENS_PER_STEP):
        noise = random.choice(block["noise"], SHARED_NOISE_WORDS)
        yield start, _TokenBatch(
            tokens[start - WINDOW_RADIUS : start + TOKENS_PER_STEP + WINDOW_RADIUS],
            noise,
            weights,
        )


def skip_gram(
    block: Arrays, weights: np.ndarray, random: np.random.Generator
) -> Iterator[Step]:
    """Skip-gram with negative sampling: each word predicts its context words (Mikolov et al. 2013)."""
    for _, batch in _runs(block, weights, random):
        centres = batch.inputs[batch.centre]
        pair_masks = [
            batch.present[batch.centre] * batch.present[batch.at(offset)]
            for offset in OFFSETS
        ]
        positive_terms = [
            batch.attract(centres, batch.at(offset), mask)
            for offset, mask in zip(OFFSETS, pair_masks)
        ]
        gradients, losses = zip(*positive_terms, batch.repel(centres, sum(pair_masks)))
        batch.input_gradient[batch.centre] = sum(gradients)
        yield batch.step(sum(losses), sum(pair_masks).sum())


def bag_of_words(
    block: Arrays, weights: np.ndarray, random: np.random.Generator
) -> Iterator[Step]:
    """CBOW with negative sampling: the sum of the context vectors predicts the centre word."""
    for _, batch in _runs(block, weights, random):
        context = sum(batch.inputs[batch.at(offset)] for offset in OFFSETS)
        mask = batch.present[batch.centre]
        gradient, loss = map(
            sum,
            zip(batch.attract(context, batch.centre, mask), batch.repel(context, mask)),
        )
        for offset in OFFSETS:
            batch.input_gradient[batch.at(offset)] += gradient
        yield batch.step(loss, mask.sum())


def global_context(
    block: Arrays, weights: np.ndarray, random: np.random.Generator
) -> Iterator[Step]:
    """Margin ranking loss of a word against negatives, given its window and article (after Huang et al. 2012).

    The local score preserves word order through a learned gate per offset, stored in the block's last
    rows. The global score uses the article's mean vector, weighted by each word's ``idf``.
    """
    tokens = block["tokens"]
    articles = block["articles"]
    dim = weights.shape[1] // 2
    gate_rows = np.arange(len(weights) - 1 - len(OFFSETS), len(weights) - 1)
    idf = np.append(block["idf"], 0)[tokens]
    idf_weights = (idf / np.maximum(np.bincount(articles, idf), 1e-9)[articles]).astype(
        weights.dtype
    )[:, None]
    article_vectors = sum_rows_by(
        articles, idf_weights * weights[tokens, :dim], articles[-1] + 1
    ).astype(weights.dtype)
    article_gradient = np.zeros_like(article_vectors)

    for start, batch in _runs(block, weights, random):
        gates, mask = 1 + weights[gate_rows, :dim], batch.present[batch.centre]
        batch_articles = articles[start : start + len(mask)]
        local_context = sum(
            gate * batch.inputs[batch.at(offset)]
            for gate, offset in zip(gates, OFFSETS)
        )
        context = local_context / len(OFFSETS) + article_vectors[batch_articles]
        positives = batch.outputs[batch.centre]
        negatives = batch.outputs[batch.noise]
        hinge_loss = np.maximum(
            1 - rowwise_dot(context, positives)[:, None] + context @ negatives.T, 0
        )
        negative_weights = (hinge_loss > 0) * mask[:, None] / SHARED_NOISE_WORDS
        positive_weights = negative_weights.sum(axis=1, keepdims=True)
        gradient = negative_weights @ negatives - positive_weights * positives
        batch.output_gradient[batch.centre], batch.output_gradient[batch.noise] = (
            -positive_weights * context,
            negative_weights.T @ context,
        )
        np.add.at(article_gradient, batch_articles, gradient)
        for gate, offset in zip(gates, OFFSETS):
            batch.input_gradient[batch.at(offset)] += gate * gradient / len(OFFSETS)
        yield batch.step((hinge_loss * negative_weights).sum(), mask.sum())
        gate_gradient = np.stack(
            [
                (gradient * batch.inputs[batch.at(offset)]).sum(axis=0)
                for offset in OFFSETS
            ]
        )
        yield Step(
            gate_rows, np.pad(gate_gradient / len(OFFSETS), [(0, 0), (0, dim)]), 0, 0
        )
    yield Step(
        tokens,
        np.pad(idf_weights * article_gradient[articles], [(0, 0), (0, dim)]),
        0,
        0,
    )


def log_cooccurrence(
    block: Arrays, weights: np.ndarray, random: np.random.Generator
) -> Iterator[Step]:
    """GloVe objective: fit dot products plus biases to log co-occurrence weights (Pennington et al. 2014).

    Each half of a row ends in its bias. A cell represents both orderings of its two ``words`` and has a
    ``target`` and a loss weight (``trust``). The loss is half the weighted squared error.
    """
    for start in range(0, len(block["target"]), CELLS_PER_STEP):
        cells = slice(start, start + CELLS_PER_STEP)
        rows = block["words"][cells].T
        target = block["target"][cells]
        loss_weights = block["trust"][cells]
        inputs, outputs = np.split(weights[rows], 2, axis=2)
        contexts = outputs[::-1]
        predicted = (
            np.einsum("sij,sij->si", inputs[..., :-1], contexts[..., :-1])
            + inputs[..., -1]
            + contexts[..., -1]
        )
        error = loss_weights * (predicted - target)
        inputs[..., -1] = outputs[..., -1] = 1
        gradient = np.concatenate(
            [error[..., None] * contexts, (error[..., None] * inputs)[::-1]], axis=2
        )
        loss = (error * (predicted - target)).sum() / 2
        yield Step(
            rows.ravel(), gradient.reshape(rows.size, -1), loss, 2 * loss_weights.sum()
        )
