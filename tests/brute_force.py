"""NumPy reference implementations of the text jobs, for tables that fit in memory."""

from collections import Counter

import numpy as np
import regex

from tests.comparison import read_rows


def unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_softmax(features: np.ndarray, labels: np.ndarray, l2_penalty: float):
    """Minimize mean log loss plus ``l2_penalty`` times the squared weights with Newton's method; return the predictor."""
    inputs = np.column_stack([features, np.ones(len(features))])
    one_hot = np.eye(labels.max() + 1)[labels]
    weights = np.zeros((one_hot.shape[1], inputs.shape[1]))
    ridge = np.tile([2 * l2_penalty] * features.shape[1] + [1e-10], len(weights))
    for _ in range(12):
        probs = softmax(inputs @ weights.T)
        gradient = ((probs - one_hot).T @ inputs).ravel() / len(
            inputs
        ) + ridge * weights.ravel()
        hessian_blocks = [
            [
                (inputs.T * (prob_i * ((i == j) - prob_j))) @ inputs
                for j, prob_j in enumerate(probs.T)
            ]
            for i, prob_i in enumerate(probs.T)
        ]
        weights -= np.linalg.solve(
            np.block(hessian_blocks) / len(inputs) + np.diag(ridge), gradient
        ).reshape(weights.shape)
    return lambda rows: softmax(rows @ weights[:, :-1].T + weights[:, -1])


class Corpus:
    def __init__(self, tables: str):
        articles = read_rows(tables, "articles")
        self.texts = {
            row["article_id"]: regex.findall(r"\p{L}+", (row["body"] or "").lower())
            for row in articles
        }
        self.counts = Counter(word for text in self.texts.values() for word in text)
        self.frequent = sorted(
            word for word, count in self.counts.items() if count >= 5
        )

    def pair_counts(self, vocab: list[str], window_size: int) -> np.ndarray:
        """Return the co-occurrence matrix for ``vocab``; the last row and column aggregate out-of-vocabulary words."""
        word_to_id = {word: i for i, word in enumerate(vocab)}
        padded = (
            [word_to_id.get(word, len(vocab)) for word in text] + [-1] * window_size
            for text in self.texts.values()
        )
        tokens = np.array([token for text in padded for token in text], int)
        counts = np.zeros((len(vocab) + 1,) * 2)
        for distance in range(1, window_size + 1):
            left = tokens[:-distance]
            right = tokens[distance:]
            np.add.at(counts, (left, right), (left >= 0) & (right >= 0))
        return counts + counts.T

    def cosine_lift(self, vectors: dict[str, list[float]]) -> float:
        """Return the mean cosine similarity of the 1,000 most correlated word pairs minus the mean over all pairs."""
        counts = self.pair_counts(list(vectors), 5)
        total = counts.sum()
        marginals = counts.sum(axis=1)[:-1]
        scaled_stds = np.sqrt(marginals * (total - marginals))
        correlations = (
            total * counts[:-1, :-1] - np.outer(marginals, marginals)
        ) / np.outer(scaled_stds, scaled_stds)
        embeddings = np.array(list(vectors.values()))
        off_diagonal = ~np.eye(len(vectors), dtype=bool)
        normalized = unit(embeddings - embeddings.mean(axis=0))
        similarities = (normalized @ normalized.T)[off_diagonal]
        return (
            similarities[
                np.argpartition(-correlations[off_diagonal], 1000)[:1000]
            ].mean()
            - similarities.mean()
        )
