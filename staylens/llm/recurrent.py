"""A small gated recurrent word model in NumPy.

The network reads word ids and predicts the next one.  Its output layer is
factored: first the word's class, then the word within its class, so a
prediction costs two short softmaxes instead of one over the vocabulary.
The last class holds all words beyond the vocabulary; what happens inside it is
up to the caller.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Words in a class, and words (without the open class) in the vocabulary.
CLASS_SIZE = 32
VOCABULARY = 32 * CLASS_SIZE

#: Id of every word beyond the vocabulary; its class is the last one.
OTHER = VOCABULARY

#: Id of the mark that ends a text, and from which a text starts.
END = 0

HIDDEN = 16

Parameters = dict[str, np.ndarray]


def initial(counts: np.ndarray) -> Parameters:
    """Parameters that predict each word by its share, whatever came before.

    ``counts`` has the (positive) weights of the vocabulary's words and, last, of
    all others together.
    """
    rng = np.random.default_rng(11)
    share = np.log(counts / counts.sum())
    words = share[:VOCABULARY].reshape(-1, CLASS_SIZE)
    classes = np.logaddexp.reduce(words, axis=1)
    draw = lambda *shape: (rng.standard_normal(shape) * HIDDEN ** -0.5).astype(np.float32)
    return {
        "input": 0.5 * draw(VOCABULARY + 1, 3 * HIDDEN),
        "state": draw(HIDDEN, 3 * HIDDEN),
        "class": np.zeros((HIDDEN, len(classes) + 1), np.float32),
        "class_bias": np.append(classes, share[VOCABULARY]).astype(np.float32),
        "word": np.zeros((len(classes), HIDDEN, CLASS_SIZE), np.float32),
        "word_bias": (words - classes[:, None]).astype(np.float32),
    }


def _step(p: Parameters, ids: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The state after reading one word in each sequence."""
    given, kept = p["input"].take(ids, 0), state @ p["state"]
    gates = given[:, :2 * HIDDEN] + kept[:, :2 * HIDDEN]
    gates *= np.float32(0.5)
    np.tanh(gates, gates)
    gates *= np.float32(0.5)
    gates += np.float32(0.5)
    update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    fresh = reset * kept[:, 2 * HIDDEN:]
    fresh += given[:, 2 * HIDDEN:]
    np.tanh(fresh, fresh)
    after = state - fresh
    after *= update
    after += fresh
    return after, (state, kept, update, reset, fresh)


def _softmax(x: np.ndarray, wanted: np.ndarray, whole: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of the wanted column of each row; all probabilities too,
    if ``whole``.  States lie between -1 and 1, so no score can overflow."""
    found = x[np.arange(len(x)), wanted]
    np.exp(x, x)
    total = x @ np.ones(x.shape[1], np.float32)
    return found - np.log(total), x / total[:, None] if whole else None


def _predict(p: Parameters, states: np.ndarray, targets: np.ndarray, gradients: Parameters | None = None):
    """Natural log probability of each target; with ``gradients``, also the
    gradient of their negative sum by the states (and, added there, by the
    output layer's parameters)."""
    kind = targets // CLASS_SIZE
    scores = states @ p["class"]
    scores += p["class_bias"]
    found, error = _softmax(scores, kind, gradients is not None)
    back = None
    if gradients is not None:
        error[np.arange(len(kind)), kind] -= 1
        gradients["class"] += states.T @ error
        gradients["class_bias"] += error.sum(0)
        back = error @ p["class"].T
    order = np.argsort(kind.astype(np.int8), kind="stable")
    edges = np.searchsorted(kind[order], np.arange(VOCABULARY // CLASS_SIZE + 1))
    order = order[:edges[-1]]
    held, word = states.take(order, 0), targets[order] % CLASS_SIZE
    inside = np.empty(len(order), np.float32)
    for c, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        if a == b:
            continue
        scores = held[a:b] @ p["word"][c]
        scores += p["word_bias"][c]
        inside[a:b], error = _softmax(scores, word[a:b], gradients is not None)
        if gradients is not None:
            error[np.arange(b - a), word[a:b]] -= 1
            gradients["word"][c] += held[a:b].T @ error
            gradients["word_bias"][c] += error.sum(0)
            back[order[a:b]] += error @ p["word"][c].T
    found[order] += inside
    return found, back


def _strands(lengths: np.ndarray, most: int) -> list[np.ndarray]:
    """Deal texts out to strands of about equal length, longest text first."""
    count = int(np.clip(lengths.sum() // lengths.max(), 1, most))
    order = np.argsort(-lengths, kind="stable")
    heap = [(0, k) for k in range(count)]
    owners = np.empty(len(lengths), np.int64)
    for text, size in zip(order.tolist(), lengths[order].tolist()):
        held, k = heap[0]
        owners[text] = k
        heapq.heapreplace(heap, (held + size, k))
    return [np.flatnonzero(owners == k) for k in range(count)]


def log_likelihood(p: Parameters, ids: np.ndarray, begin: np.ndarray, window: int = 64, together: int = 256) -> np.ndarray:
    """Natural log probability of each whole text.

    Text i is ``ids[begin[i]:begin[i + 1]]`` and must end with ``END``.  Texts are
    joined to strands that run side by side.  The state passes from window to
    window and starts anew after each ``END``, so a text's length changes neither
    the result nor the memory needed.
    """
    total = np.zeros(len(begin) - 1)
    if not len(total):
        return total
    strands = _strands(np.diff(begin), together)
    # Positions of each strand's words; a shorter strand ends in padding (-1).
    where = [np.concatenate([np.arange(begin[i], begin[i + 1]) for i in texts]) for texts in strands]
    grid = np.full((max(map(len, where)), len(where)), -1)
    for k, positions in enumerate(where):
        grid[:len(positions), k] = positions
    found = np.zeros(len(ids))
    state, last = np.zeros((len(where), HIDDEN), np.float32), np.full(len(where), END)
    for t in range(0, len(grid), window):
        part = grid[t:t + window]
        words = ids[part]
        states = np.empty((*part.shape, HIDDEN), np.float32)
        for s in range(len(part)):
            state[last == END] = 0
            state, _ = _step(p, last, state)
            states[s] = state
            last = words[s]
        real = part >= 0
        if real.all():
            found[part.reshape(-1)] = _predict(p, states.reshape(-1, HIDDEN), words.reshape(-1))[0]
        else:
            found[part[real]] = _predict(p, states[real], words[real])[0]
    return np.add.reduceat(found, begin[:-1])


def train(p: Parameters, ids: np.ndarray, window: int = 32, together: int = 256, rate: float = 0.01) -> Parameters:
    """One pass of truncated backpropagation over texts joined end to end.

    The stream is cut into ``together`` strands that run side by side.  The state
    passes from window to window, gradients stay inside one, and ``END`` sets the
    state back to zero.  Returns new parameters.
    """
    p = {k: v.copy() for k, v in p.items()}
    together = int(np.clip(len(ids) // (64 * window), 1, together))  # a short stream still gets some 64 windows
    steps = len(ids) // together
    strands = ids[:steps * together].reshape(together, steps).T
    state, last = np.zeros((together, HIDDEN), np.float32), np.full(together, END)
    mean = {k: np.zeros_like(v) for k, v in p.items()}
    spread = {k: np.zeros_like(v) for k, v in p.items()}
    for turn, t in enumerate(range(0, steps, window), 1):
        targets = strands[t:t + window]
        inputs = np.concatenate([last[None], targets[:-1]])
        states, notes = [], []
        for read in inputs:
            state, note = _step(p, read, state * (read != END)[:, None])
            states.append(state)
            notes.append(note)
        last = targets[-1]
        g = {k: np.zeros_like(v) for k, v in p.items()}
        _, back = _predict(p, np.concatenate(states), targets.reshape(-1), g)
        back = back.reshape(len(inputs), together, HIDDEN)
        later = np.zeros((together, HIDDEN), np.float32)
        read_errors = []
        for s in range(len(inputs) - 1, -1, -1):
            before, kept, update, reset, fresh = notes[s]
            error = back[s] + later
            to_fresh = error * (1 - update) * (1 - fresh * fresh)
            to_reset = to_fresh * kept[:, 2 * HIDDEN:] * reset * (1 - reset)
            to_update = error * (before - fresh) * update * (1 - update)
            read_errors.append(np.concatenate([to_update, to_reset, to_fresh], axis=1))
            by_kept = np.concatenate([to_update, to_reset, to_fresh * reset], axis=1)
            g["state"] += before.T @ by_kept
            later = (error * update + by_kept @ p["state"].T) * (inputs[s] != END)[:, None]
        words = inputs[::-1].reshape(-1)
        order = np.argsort(words, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(words[order]) != 0])
        g["input"][words[order][first]] = np.add.reduceat(np.concatenate(read_errors)[order], first)
        scale = np.float32(1 / targets.size)
        for k in p:  # Adam
            step = g[k] * scale
            mean[k] += np.float32(0.1) * (step - mean[k])
            spread[k] += np.float32(0.01) * (step * step - spread[k])
            p[k] -= np.float32(rate / (1 - 0.9 ** turn)) * mean[k] / (np.sqrt(spread[k] / np.float32(1 - 0.99 ** turn)) + np.float32(1e-6))
    return p
