"""A bidirectional gated recurrent encoder with attention pooling, in numpy.

Sequences are rows of indices into a table of input vectors, so the input
projection is computed once per distinct input.  Rows are sorted by length, so
the ones with an input at some place come first: each step runs over those, without padding.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_encoder(rng: np.random.Generator, inputs: int, hidden: int) -> Weights:
    """Weights of both directions: ``w`` for inputs, ``u`` for states, ``b``; ``v`` attends."""
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[-2]), shape).astype(np.float32)
    return {
        "w": draw(2, inputs, 3 * hidden),
        "u": draw(2, hidden, 3 * hidden),
        "b": np.zeros((2, 3 * hidden), dtype=np.float32),
        "v": np.zeros(2 * hidden, dtype=np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(weights: Weights, way: int, table, index, length, states, tape: list | None) -> None:
    """Fill ``states`` with one direction's hidden states; keep what the backward pass needs."""
    u, hidden = weights["u"][way], weights["u"].shape[1]
    projected = table @ weights["w"][way] + weights["b"][way]
    state = np.zeros((len(index), hidden), dtype=np.float32)
    places = range(int(length[0]) if len(length) else 0)
    for place in places if way == 0 else reversed(places):
        count = int(np.searchsorted(-length, -place))
        at = slice(count), place
        inputs, before = projected.take(index[at], axis=0), state[:count]
        recurrent = before @ u
        gates = _sigmoid(inputs[:, : 2 * hidden] + recurrent[:, : 2 * hidden])
        keep, reset = gates[:, :hidden], gates[:, hidden:]
        fresh = np.tanh(inputs[:, 2 * hidden :] + reset * recurrent[:, 2 * hidden :])
        if tape is not None:
            tape.append((count, at, before.copy(), recurrent, keep, reset, fresh))
        state[:count] = fresh + keep * (before - fresh)
        states[*at, way * hidden : (way + 1) * hidden] = state[:count]


def encode(weights: Weights, table: np.ndarray, index: np.ndarray, length: np.ndarray, tape: dict | None = None):
    """One vector per sequence; ``tape``, if given, receives what ``backward`` needs.

    Row ``i`` reads ``table[index[i, :length[i]]]``; every length is at least one.
    """
    order = np.argsort(-length, kind="stable")
    index, length = np.asfortranarray(index[order]), length[order]
    # Rows by places, but stored place by place, as they are filled.
    states = np.zeros((*index.shape[::-1], weights["v"].shape[0]), dtype=np.float32).swapaxes(0, 1)
    tapes: list[list | None] = [None, None] if tape is None else [[], []]
    for way in (0, 1):
        _run(weights, way, table, index, length, states, tapes[way])
    energy = np.where(np.arange(index.shape[1]) < length[:, None], states @ weights["v"], -np.inf)
    share = np.exp(energy - energy.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    pooled = np.empty((len(index), states.shape[2]), dtype=np.float32)
    pooled[order] = np.einsum("nt,nth->nh", share, states)
    if tape is not None:
        tape.update(order=order, index=index, table=table, states=states, share=share, tapes=tapes)
    return pooled


def scatter(index: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sum the rows of ``values`` that share an index."""
    return np.stack([np.bincount(index, weights=column, minlength=rows) for column in values.T], axis=1)


def backward(weights: Weights, tape: dict, slope: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradients of the weights and of the input table, from those of the pooled vectors."""
    slope, share, states = slope[tape["order"]], tape["share"], tape["states"]
    hidden = weights["u"].shape[1]
    by_step = np.einsum("nh,nth->nt", slope, states)
    energy = share * (by_step - (share * by_step).sum(axis=1, keepdims=True))
    out = {k: np.zeros_like(x, dtype=np.float64) for k, x in weights.items()}
    out["v"] = np.einsum("nt,nth->h", energy, states)
    inward = share[:, :, None] * slope[:, None, :] + energy[:, :, None] * weights["v"]
    table_slope = np.zeros(tape["table"].shape)
    for way in (0, 1):
        u, carried = weights["u"][way], np.zeros((len(slope), hidden))
        places, gradients = [], []
        for count, at, before, recurrent, keep, reset, fresh in reversed(tape["tapes"][way]):
            at_state = carried[:count] + inward[*at, way * hidden : (way + 1) * hidden]
            at_fresh = at_state * (1 - keep) * (1 - fresh**2)
            at_keep = at_state * (before - fresh) * keep * (1 - keep)
            at_reset = at_fresh * recurrent[:, 2 * hidden :] * reset * (1 - reset)
            at_recurrent = np.concatenate([at_keep, at_reset, at_fresh * reset], axis=1)
            carried[:count] = at_state * keep + at_recurrent @ u.T
            out["u"][way] += before.T @ at_recurrent
            places.append(tape["index"][at])
            gradients.append(np.concatenate([at_keep, at_reset, at_fresh], axis=1))
        projected = scatter(np.concatenate(places), np.concatenate(gradients), len(tape["table"]))
        out["w"][way] = tape["table"].T @ projected
        out["b"][way] = projected.sum(axis=0)
        table_slope += projected @ weights["w"][way].T
    return out, table_slope
