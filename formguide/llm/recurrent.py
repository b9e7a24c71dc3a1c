"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

The network processes windows of words. Each word's input concatenates its word embedding, the mean of
its character n-gram embeddings and a few precomputed features. A window's logit comes from its pooled
hidden states, and a text's logit from the mean of its windows' odds. One strongly positive passage can
still outweigh thousands of others, but having more windows does not inflate a long text's score.
"""

from collections.abc import Iterator

import numpy as np

from formguide.llm.word_inputs import EVIDENCE_SIZE, PADDING, WordInputs
from formguide.session import register_pickle_by_value

Weights = dict[str, np.ndarray]

EMBEDDING_ROWS = 2**14
EMBEDDING_SIZE = 4
STATE_SIZE = 8
_WINDOW_BATCH_SIZE = 1024
_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise small random weights. The leading axes of the GRU weights are direction and gate."""
    specs = {
        "words": ((EMBEDDING_ROWS, EMBEDDING_SIZE), 0.01),
        "grams": ((EMBEDDING_ROWS, EMBEDDING_SIZE), 0.01),
        "input": ((2, 3, 2 * EMBEDDING_SIZE + EVIDENCE_SIZE, STATE_SIZE), 0.3),
        "input_bias": ((2, 3, 1, STATE_SIZE), 0.3),
        "recurrent": ((2, 3, STATE_SIZE, STATE_SIZE), 0.1),
        "attention": ((2 * STATE_SIZE,), 0.3),
        "output": ((2 * STATE_SIZE,), 0.3),
    }
    weights = {
        name: rng.normal(0, scale, shape).astype(np.float32)
        for name, (shape, scale) in specs.items()
    }
    return weights | {"output_bias": np.full(1, -2, np.float32)}


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def compute_text_logits(weights: Weights, inputs: WordInputs) -> np.ndarray:
    """Return the log-odds of each text."""
    gates = _embed_words(weights, inputs) @ weights["input"] + weights["input_bias"]
    logits = []
    for start in range(0, inputs.windows.shape[1], _WINDOW_BATCH_SIZE):
        windows = inputs.windows[:, start : start + _WINDOW_BATCH_SIZE]
        passes = map(
            _forward_steps,
            gates,
            weights["recurrent"],
            (windows[order] for order in _DIRECTIONS),
        )
        logits.append(
            _attention_pool(
                weights,
                _concat_hidden_states(
                    [[step[0] for step in steps] for steps in passes]
                ),
                windows,
            )[0]
        )
    return np.logaddexp.reduceat(
        np.concatenate(logits).astype(float), inputs.first_windows
    ) - np.log(_sizes(inputs))


def compute_gradients(
    weights: Weights, inputs: WordInputs, labels: np.ndarray
) -> Weights:
    """Return the gradient of the mean cross-entropy loss over texts with respect to every weight."""
    windows = inputs.windows
    embeddings = _embed_words(weights, inputs)
    gates = embeddings @ weights["input"] + weights["input_bias"]
    windows_by_direction = (windows[order] for order in _DIRECTIONS)
    passes = [
        list(steps)
        for steps in map(
            _forward_steps, gates, weights["recurrent"], windows_by_direction
        )
    ]
    states = _concat_hidden_states([[step[0] for step in steps] for steps in passes])
    logits, attention, word_logits = _attention_pool(weights, states, windows)

    n_windows = _sizes(inputs)
    log_sums = np.logaddexp.reduceat(logits, inputs.first_windows)
    errors = (
        sigmoid(log_sums - np.log(n_windows, dtype=log_sums.dtype))
        - labels.astype(log_sums.dtype)
    ) / len(labels)
    d_logits = np.repeat(errors, n_windows) * np.exp(
        logits - np.repeat(log_sums, n_windows)
    )
    d_word_logits = attention * d_logits
    d_scores = d_word_logits * (word_logits - (logits - weights["output_bias"]))
    d_states = (
        d_word_logits[..., None] * weights["output"]
        + d_scores[..., None] * weights["attention"]
    )

    grads = {name: np.zeros_like(values) for name, values in weights.items()}
    grads["output"], grads["attention"] = (
        np.tensordot(grad, states, 2) for grad in (d_word_logits, d_scores)
    )
    grads["output_bias"] += d_logits.sum()
    step_inputs = embeddings[windows.ravel()]
    d_inputs = 0
    for direction, (order, d_output) in enumerate(
        zip(_DIRECTIONS, np.split(d_states, 2, axis=-1))
    ):
        d_gates, grads["recurrent"][direction] = _backprop_through_time(
            passes[direction], weights["recurrent"][direction], d_output[order]
        )
        d_gates = d_gates[:, order].reshape(3, -1, STATE_SIZE)
        grads["input"][direction], grads["input_bias"][direction] = (
            step_inputs.T @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
        )
        d_inputs = d_inputs + (
            d_gates
            @ weights["input"][direction, :, : 2 * EMBEDDING_SIZE].swapaxes(1, 2)
        ).sum(axis=0)

    d_words, d_ngram_means = np.split(
        _segment_sum(d_inputs, windows.ravel(), len(embeddings)), 2, axis=1
    )
    grads["words"] += _segment_sum(
        d_words, inputs.words % EMBEDDING_ROWS, EMBEDDING_ROWS
    )
    d_ngrams = np.repeat(
        d_ngram_means / (len(inputs.grams) * inputs.lengths[:, None]),
        inputs.lengths,
        axis=0,
    )
    for ngrams in inputs.grams:
        grads["grams"] += _segment_sum(
            d_ngrams, ngrams % EMBEDDING_ROWS, EMBEDDING_ROWS
        )
    return grads


def _sizes(inputs: WordInputs) -> np.ndarray:
    return np.diff(inputs.first_windows, append=inputs.windows.shape[1])


def _embed_words(weights: Weights, inputs: WordInputs) -> np.ndarray:
    ngram_embeddings = sum(
        weights["grams"].take(ngrams % EMBEDDING_ROWS, axis=0)
        for ngrams in inputs.grams
    )
    ngram_means = np.add.reduceat(
        ngram_embeddings, inputs.lengths.cumsum() - inputs.lengths
    )
    ngram_means /= len(inputs.grams) * inputs.lengths[:, None]
    return np.hstack(
        [weights["words"][inputs.words % EMBEDDING_ROWS], ngram_means, inputs.evidence]
    )


def _forward_steps(
    gates: np.ndarray, recurrent: np.ndarray, windows: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hidden state of all windows at each time step, followed by the values needed for backpropagation."""
    state = np.zeros((windows.shape[1], STATE_SIZE), gates.dtype)
    for word_ids in windows:
        input_proj = gates.take(word_ids, axis=1)
        hidden_proj = state @ recurrent
        update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
        state, prev_state = candidate + update * (state - candidate), state
        yield state, prev_state, update, reset, candidate, hidden_proj[2]


def _backprop_through_time(
    steps: list, recurrent: np.ndarray, d_output: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients with respect to each time step's gate inputs and to the recurrent weights."""
    d_gates = np.empty((3, *d_output.shape), d_output.dtype)
    d_recurrent = np.zeros_like(recurrent)
    d_state = 0
    recurrent_transposed = np.ascontiguousarray(recurrent.swapaxes(1, 2))
    for t in reversed(range(len(steps))):
        _, prev_state, update, reset, candidate, candidate_hidden_proj = steps[t]
        d_state = d_state + d_output[t]
        d_gates[0, t] = d_state * (prev_state - candidate) * update * (1 - update)
        d_gates[2, t] = d_state * (1 - update) * (1 - candidate * candidate)
        d_gates[1, t] = d_gates[2, t] * candidate_hidden_proj * reset * (1 - reset)
        d_hidden_proj = d_gates[:, t].copy()
        d_hidden_proj[2] *= reset
        d_recurrent += prev_state.T @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ recurrent_transposed).sum(axis=0)
    return d_gates, d_recurrent


def _concat_hidden_states(passes: list[list[np.ndarray]]) -> np.ndarray:
    return np.concatenate(
        [np.stack(states[order]) for states, order in zip(passes, _DIRECTIONS)], axis=-1
    )


def _attention_pool(
    weights: Weights, states: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-window logits, per-word attention weights and per-word logits."""
    scores = np.where(windows == PADDING, -1e4, states @ weights["attention"])
    word_logits = states @ weights["output"]
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (
        (attention * word_logits).sum(axis=0) + weights["output_bias"],
        attention,
        word_logits,
    )


def _segment_sum(
    values: np.ndarray, segment_ids: np.ndarray, n_segments: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(segment_ids, column, n_segments) for column in values.T], axis=1
    ).astype(values.dtype)


register_pickle_by_value(__name__)
