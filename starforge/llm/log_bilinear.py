"""A log-bilinear model for next-symbol prediction, trained with noise-contrastive estimation (Mnih and Teh, 2012)."""

from dataclasses import dataclass

import numpy as np

_BATCH_CONTEXTS = 256
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LogBilinear:
    """Predicts an embedding from the previous two symbols and scores each symbol by its dot product with it.

    A context is encoded as `first * n_symbols + second`. `mixing` holds one weight matrix per context position.
    """

    vectors: np.ndarray
    mixing: np.ndarray
    biases: np.ndarray

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context symbols by position, the predicted embeddings and the logits for all symbols."""
        context_symbols = np.stack(np.divmod(contexts, len(self.vectors)))
        predicted = (self.vectors[context_symbols] @ self.mixing).sum(axis=0)
        return context_symbols, predicted, predicted @ self.vectors.T + self.biases

    def log_probabilities(self, contexts: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log-probability given each context, using a log-softmax over all symbols."""
        log_probs = np.empty((len(contexts), len(self.vectors)), np.float32)
        for start in range(0, len(contexts), _BATCH_CONTEXTS):
            logits = self._forward(contexts[start : start + _BATCH_CONTEXTS])[2]
            logits -= logits.max(axis=1, keepdims=True)
            log_probs[start : start + _BATCH_CONTEXTS] = logits - np.log(
                np.exp(logits).sum(axis=1, keepdims=True)
            )
        return log_probs

    @classmethod
    def train(
        cls, counts: np.ndarray, dimensions: int, steps: int, noise_ratio: int = 25
    ) -> "LogBilinear":
        """Fit the model to `counts[context, symbol]` with Adam, initialising biases from the unigram distribution.

        Each step samples contexts in proportion to their counts and learns to distinguish their observed next symbols
        from `noise_ratio` times as much unigram noise. Since full counts are available, the noise term uses its
        expectation instead of samples. Each context is smoothed with unigram pseudocounts to avoid overfitting rare
        contexts, and has a learned offset in place of its normalising constant.
        """
        rng = np.random.default_rng(0)
        n_symbols = counts.shape[1]
        noise = counts.sum(axis=0, dtype=np.float64) + 0.1
        noise = (noise / noise.sum()).astype(np.float32)
        model = cls(
            rng.normal(0, 0.1, (n_symbols, dimensions)).astype(np.float32),
            rng.normal(0, 0.1, (2, dimensions, dimensions)).astype(np.float32),
            np.log(noise),
        )
        parameters = model.vectors, model.mixing, model.biases
        first_moments, second_moments = (
            [np.zeros_like(param) for param in parameters] for _ in range(2)
        )
        weights = counts.sum(axis=1, dtype=np.float64) + 1e-9
        batches = rng.choice(
            len(counts), (steps, _BATCH_CONTEXTS), p=weights / weights.sum()
        )
        offsets = np.zeros((len(counts), 1), np.float32)
        for step, contexts in enumerate(batches, 1):
            observed = counts[contexts] + 2 * noise
            observed /= observed.sum(axis=1, keepdims=True)
            *gradients, grad_offsets = model._gradients(
                contexts, offsets[contexts], observed, noise_ratio * noise
            )
            offsets[contexts] += np.clip(grad_offsets, -1, 1)
            step_size = (
                _LEARNING_RATE
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, grad, first_moment, second_moment in zip(
                parameters, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                param += step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
        return model

    def _gradients(
        self,
        contexts: np.ndarray,
        offsets: np.ndarray,
        observed: np.ndarray,
        noise: np.ndarray,
    ) -> list[np.ndarray]:
        """Compute gradients of the NCE log-likelihood of `observed` versus `noise`, which needs no normalisation."""
        context_symbols, predicted, logits = self._forward(contexts)
        prob_real = 0.5 + 0.5 * np.tanh((logits + offsets - np.log(noise)) / 2)
        grad_logits = observed - (observed + noise) * prob_real
        grad_predicted = grad_logits @ self.vectors
        grad_vectors = grad_logits.T @ predicted
        np.add.at(
            grad_vectors,
            context_symbols,
            grad_predicted @ self.mixing.transpose(0, 2, 1),
        )
        grad_mixing = self.vectors[context_symbols].transpose(0, 2, 1) @ grad_predicted
        return [
            grad_vectors,
            grad_mixing,
            grad_logits.sum(axis=0),
            grad_logits.sum(axis=1, keepdims=True),
        ]
