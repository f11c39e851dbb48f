"""A model of words, bit by bit, that mixes predictions from hashed contexts by gated logistic weights."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tally.llm.word_hashes import mixed

#: Bytes before the current one that each predictor sees; a shorter past is padded with blanks.
ORDERS = (1, 2, 3, 4, 6)
END = 32
#: Step of the mixing weights against the mean error of a batch, and bytes in a batch.
RATE = 0.2
BATCH = 20_000


class Contexts:
    """The bytes of a list of words, each word closed by a blank, and the distinct contexts they occur in.

    A key is the 56-bit hash of a context, followed by the byte that comes
    next. `keys` are in order, and `place` leads from (order, byte) to them.
    """

    def __init__(self, words: list[bytes]) -> None:
        text = np.frombuffer(b" ".join([*words, b""]), np.uint8)
        self.length = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.starts = np.cumsum(self.length) - self.length
        inside = np.arange(text.size) - np.repeat(self.starts, self.length)
        past, keys = np.zeros(text.size, np.uint64), []
        for back in range(1, max(ORDERS) + 1):
            before = np.full(text.size, END, np.uint8)
            before[back:] = np.where(inside[back:] >= back, text[:-back], END)
            past = past << np.uint64(8) | before
            if back in ORDERS:
                keys.append(mixed(past ^ np.uint64(back << 56)) & ~np.uint64(255) | text)
        # A hash table finds the few distinct keys much faster than sorting all.
        found = pa.array(np.concatenate(keys)).dictionary_encode()
        distinct = found.dictionary.to_numpy()
        order = np.argsort(distinct)
        rank = np.empty(order.size, np.int32)
        rank[order] = np.arange(order.size, dtype=np.int32)
        self.keys, self.place = distinct[order], rank[found.indices.to_numpy()].reshape(len(ORDERS), -1)

    def occurrences(self, counts: np.ndarray) -> np.ndarray:
        """How often each key occurs in `counts` occurrences of each word."""
        each = np.tile(np.repeat(counts, self.length), len(ORDERS))
        return np.bincount(self.place.ravel(), each, self.keys.size).astype(np.int64)


def path_totals(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each of the sorted distinct `keys`, how often its context was followed by a byte with the same first 0 to 8 bits."""
    before = np.concatenate([[0], np.cumsum(counts)])
    totals = np.empty((keys.size, 9), np.float32)
    for known in range(9):
        rest = np.uint64((1 << 8 - known) - 1)
        totals[:, known] = before[np.searchsorted(keys, keys | rest, "right")] - before[np.searchsorted(keys, keys & ~rest)]
    return totals


class Mixer:
    """Gated weights: one set for each bit of a byte and number of predictors that know their context."""

    def __init__(self, weights: np.ndarray | None = None) -> None:
        self.weights = np.full((8, len(ORDERS) + 1, len(ORDERS)), 0.3) if weights is None else weights

    def batches(self, found: Contexts, totals: np.ndarray, less: int):
        """(first word, end, inputs, sets of weights, chance of the bits) batch by batch, with `less` occurrences of each word taken out.

        Inputs are positive where a predictor favours the bit that comes.
        """
        likely, known = np.empty((len(totals), 8), np.float32), np.empty((len(totals), 8), np.int8)
        row_sets = np.arange(8, dtype=np.int32) * (len(ORDERS) + 1)
        for at in range(0, len(totals), BATCH):
            part = totals[at:at + BATCH]
            same, other = np.maximum(part[:, 1:] - less, 0), part[:, :-1] - part[:, 1:]
            likely[at:at + BATCH], known[at:at + BATCH] = np.log((same + 0.05) / (other + 0.05)), same + other > 0
        first, ends = 0, found.starts + found.length
        while first < ends.size:
            end = max(first + 1, int(np.searchsorted(ends, found.starts[first] + BATCH, "right")))
            span = slice(found.starts[first], ends[end - 1])
            place, weights = found.place[:, span], self.weights.reshape(-1, len(ORDERS)).T.astype(np.float32)
            inputs, sets = [likely[p] for p in place], sum(known[p] for p in place) + row_sets
            total = sum(x * np.take(w, sets) for x, w in zip(inputs, weights))
            yield first, end, inputs, sets, 1 / (1 + np.exp(-np.clip(total, -18, 18)))
            first = end

    def learn(self, found: Contexts, totals: np.ndarray, counts: np.ndarray) -> None:
        """Go through the words online: after each batch, move every used set of weights against its mean coding error.

        A word's own occurrence is left out of the counts that predict it, so
        the weights learn how far contexts can be trusted for new words.
        """
        size = self.weights.shape[0] * self.weights.shape[1]
        for first, end, inputs, sets, chance in self.batches(found, totals, less=1):
            weight = np.repeat(np.sqrt(counts[first:end].astype(np.float64)), found.length[first:end])[:, None]
            error = (1 - chance) * weight
            share = np.maximum(np.bincount(sets.ravel(), np.broadcast_to(weight, sets.shape).ravel(), size), 1e-9)
            for k in range(len(ORDERS)):
                step = np.bincount(sets.ravel(), (error * inputs[k]).ravel(), size) / share
                self.weights[:, :, k] += RATE * step.reshape(self.weights.shape[:2])

    def log10_chances(self, found: Contexts, totals: np.ndarray) -> np.ndarray:
        """The log10 probability of every word, its end included."""
        costs = [np.log10(chance).sum(axis=1, dtype=np.float64) for *_, chance in self.batches(found, totals, less=0)]
        return np.add.reduceat(np.concatenate(costs), found.starts) if costs else np.zeros(0)
