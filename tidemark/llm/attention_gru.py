"""A small bidirectional gated recurrent network with attention pooling.

It reads windows of word vectors and gives each window one logit.  Forward
pass, gradients and training are plain numpy over many windows at once.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def initial_parameters(inputs: int, hidden: int, random: np.random.Generator) -> Parameters:
    """Weights of both directions (``f`` and ``b``) and of the pooling."""
    draw = lambda *shape: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    p = {"A": draw(2 * hidden, hidden), "a": draw(hidden), "o": draw(2 * hidden), "o0": np.zeros(1, np.float32)}
    for way in "fb":
        p |= {f"W{way}": draw(inputs, 3 * hidden), f"c{way}": np.zeros(3 * hidden, np.float32), f"U{way}": draw(hidden, 2 * hidden), f"V{way}": draw(hidden, hidden)}
    return p


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _states(gates: np.ndarray, present: np.ndarray, gate: np.ndarray, candidate: np.ndarray, kept: list | None) -> np.ndarray:
    """Hidden states of one direction; ``gates`` (step, window, 3 * hidden)
    are the inputs' part of update gate, reset gate and candidate."""
    steps, windows, width = gates.shape
    n = width // 3
    state = np.zeros((windows, n), np.float32)
    out = np.empty((steps, windows, n), np.float32)
    for t in range(steps):
        both = _sigmoid(gates[t, :, : 2 * n] + state @ gate)
        update, reset = both[:, :n] * present[t, :, None], both[:, n:]
        new = np.tanh(gates[t, :, 2 * n :] + (reset * state) @ candidate)
        if kept is not None:
            kept.append((state, both, new))
        state = state + update * (new - state)
        out[t] = state
    return out


def _pool(p: Parameters, states: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, ...]:
    hidden = np.tanh(states @ p["A"])
    weight = np.exp(hidden @ p["a"]) * present
    weight /= weight.sum(0) + 1e-9
    pooled = np.einsum("tn,tnh->nh", weight, states)
    return hidden, weight, pooled, pooled @ p["o"] + p["o0"]


def logits(p: Parameters, forward: np.ndarray, backward: np.ndarray, present: np.ndarray) -> np.ndarray:
    """One logit per window from its words' gate inputs ``x @ W + c`` of each
    direction (step, window, 3 * hidden); ``present`` is 0 after its last word."""
    states = np.concatenate([_states(forward, present, p["Uf"], p["Vf"], None), _states(backward[::-1], present[::-1], p["Ub"], p["Vb"], None)[::-1]], 2)
    return _pool(p, states, present)[-1]


def gradients(p: Parameters, x: np.ndarray, present: np.ndarray, target: np.ndarray) -> tuple[Parameters, np.ndarray, float]:
    """Gradients of the mean logistic loss: of the parameters and of ``x``
    (step, window, inputs); and the loss."""
    kept: dict[str, list] = {"f": [], "b": []}
    out = {}
    for way, turn in (("f", 1), ("b", -1)):
        out[way] = _states(x[::turn] @ p[f"W{way}"] + p[f"c{way}"], present[::turn], p[f"U{way}"], p[f"V{way}"], kept[way])[::turn]
    states = np.concatenate([out["f"], out["b"]], 2)
    hidden, weight, pooled, logit = _pool(p, states, present)
    loss = float(np.mean(np.logaddexp(0, logit) - target * logit))

    d_logit = (_sigmoid(logit) - target) / len(target)
    d_pooled = d_logit[:, None] * p["o"]
    grads = {"o": pooled.T @ d_logit, "o0": d_logit.sum(keepdims=True)}
    d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
    d_score = weight * (d_weight - (weight * d_weight).sum(0))
    d_hidden = d_score[..., None] * p["a"] * (1 - hidden**2)
    grads |= {"a": np.einsum("tn,tnh->h", d_score, hidden), "A": np.einsum("tni,tnj->ij", states, d_hidden)}
    d_states = weight[..., None] * d_pooled + d_hidden @ p["A"].T
    d_x = np.zeros_like(x)
    n = len(p["Uf"])
    for way, turn, part in (("f", 1, slice(0, n)), ("b", -1, slice(n, None))):
        d_out, inputs, here = d_states[::turn, :, part], x[::turn], present[::turn]
        d_gates = np.empty((*here.shape, 3 * n), np.float32)
        grads |= {f"U{way}": np.zeros_like(p[f"U{way}"]), f"V{way}": np.zeros_like(p[f"V{way}"])}
        d_state = np.zeros_like(d_out[0])
        for t in reversed(range(len(here))):
            state, both, new = kept[way][t]
            gate, reset = both[:, :n], both[:, n:]
            d_state = d_state + d_out[t]
            update = gate * here[t, :, None]
            d_new = d_state * update * (1 - new**2)
            d_update = d_state * (new - state) * here[t, :, None] * gate * (1 - gate)
            d_mixed = d_new @ p[f"V{way}"].T
            d_reset = d_mixed * state * reset * (1 - reset)
            d_both = np.concatenate([d_update, d_reset], 1)
            grads[f"U{way}"] += state.T @ d_both
            grads[f"V{way}"] += (reset * state).T @ d_new
            d_gates[t] = np.concatenate([d_both, d_new], 1)
            d_state = d_state * (1 - update) + d_mixed * reset + d_both @ p[f"U{way}"].T
        grads |= {f"W{way}": np.einsum("tni,tnj->ij", inputs, d_gates), f"c{way}": d_gates.sum((0, 1))}
        d_x += (d_gates @ p[f"W{way}"].T)[::turn]
    return grads, d_x, loss


class Adam:
    """Adam's update rule over named arrays; ``rates`` are exceptions by name."""

    def __init__(self, rate: float, **rates: float):
        self.rate, self.rates, self.steps, self.first, self.second = rate, rates, 0, {}, {}

    def step(self, p: Parameters, grads: Parameters) -> None:
        self.steps += 1
        for name, grad in grads.items():
            first = self.first[name] = 0.9 * self.first.get(name, 0) + 0.1 * grad
            second = self.second[name] = 0.99 * self.second.get(name, 0) + 0.01 * grad**2
            p[name] -= self.rates.get(name, self.rate) * (first / (1 - 0.9**self.steps)) / (np.sqrt(second / (1 - 0.99**self.steps)) + 1e-8)
