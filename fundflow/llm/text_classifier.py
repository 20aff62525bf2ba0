"""A recurrent classifier of whole texts that learns from one label per text.

A word enters the network as its own vector and as the sum of those of its character n-grams, so spellings that
training never saw still carry meaning. The network scores overlapping windows that cover the whole text. The
text's odds are the mean of its windows' odds: one clear passage decides, wherever it stands, while a long text is
not condemned by one faint one.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from fundflow.llm import recurrent
from fundflow.llm.batches import sizes_to_offsets, concat_ranges
from fundflow.llm.words import NOT_ALPHANUMERIC, Words, byte_grams, split_words

_WINDOW_BATCH_SIZE = 256
_MIN_DOC_FREQUENCY = 3


@dataclass(frozen=True)
class NetworkSettings:
    """The shape of the network and the course of its training."""

    window_words: int = 32
    stride_words: int = 24
    gram_bytes: int = 5
    #: The size of a word's vector, and of the vector of its characters.
    vector_size: int = 6
    units: int = 10
    #: So many words, and so many n-grams, get a vector at most. This bounds the size of the model.
    most_features: int = 100_000
    epochs: int = 3
    least_steps: int = 150
    batch_texts: int = 24
    learning_rate: float = 0.02
    vector_learning_rate: float = 1.0
    seed: int = 0


@dataclass
class _Bags:
    """Word ``i`` has the features ``members[offsets[i]:offsets[i + 1]]``, at least one."""

    members: np.ndarray
    offsets: np.ndarray

    def of(self, words: np.ndarray) -> "_Bags":
        sizes = self.offsets[words + 1] - self.offsets[words]
        return _Bags(
            self.members[concat_ranges(self.offsets[words], sizes)],
            sizes_to_offsets(sizes),
        )


class TextClassifier:
    """A network trained on some texts and their labels, 0 or 1.

    ``log_prior_ratio`` is added to all log odds afterwards, to undo a sample that favours one label.
    """

    def __init__(
        self,
        texts: list[bytes],
        labels: np.ndarray,
        settings: NetworkSettings,
        log_prior_ratio: float = 0.0,
    ):
        if not 0 < settings.stride_words <= settings.window_words:
            raise ValueError("windows must advance, and leave no word out")
        self.settings = settings
        random = np.random.default_rng(settings.seed)
        words = split_words(texts, NOT_ALPHANUMERIC)
        self.vocabularies, self.vectors = zip(
            *(self._start(bags, words, labels) for bags in self._features(words))
        )
        self.weights = recurrent.initial_weights(
            2 * settings.vector_size, settings.units, random
        )
        self.weights["bias"] += math.log(
            (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
        )
        if texts:
            self._train(words, labels, random)
        self.weights["bias"] += log_prior_ratio

    def score(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Per text: the chance of label 1, its number of windows, and the word at which the likeliest one starts."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        table = self._word_vectors(self._known_features(words))
        starts, ends, offsets = self._windows(words, np.arange(len(texts)))
        logits = np.empty(len(starts))
        for first in range(0, len(starts), _WINDOW_BATCH_SIZE):
            part = slice(first, first + _WINDOW_BATCH_SIZE)
            logits[part] = self._read(
                table, self._codes(words, starts[part], ends[part])
            ).logits
        peaks = np.lexsort(
            (-logits, np.repeat(np.arange(len(texts)), np.diff(offsets)))
        )[offsets[:-1]]
        return {
            "score": recurrent.sigmoid(_log_mean_odds(logits, offsets)[0]),
            "n_windows": np.diff(offsets),
            "peak_word": starts[peaks] - words.offsets[:-1],
        }

    def _features(self, words: Words) -> list[_Bags]:
        """Each distinct word as itself, and as the n-grams of its bytes with a space on either side."""
        size = self.settings.gram_bytes
        framed = [(b" %b " % word).ljust(size) for word in words.distinct.to_pylist()]
        lengths = np.fromiter(map(len, framed), np.int64, len(framed))
        grams = byte_grams(b"".join(framed), size)[
            concat_ranges(sizes_to_offsets(lengths)[:-1], lengths - size + 1)
        ]
        return [
            _Bags(words.hashes(), np.arange(len(framed) + 1)),
            _Bags(grams, sizes_to_offsets(lengths - size + 1)),
        ]

    def _known_features(self, words: Words) -> list[_Bags]:
        """The features by their numbers. All unknown ones are number 0, whose vector stays zero."""
        pairs = zip(self.vocabularies, self._features(words))
        return [
            _Bags(known.get_indexer(bags.members) + 1, bags.offsets)
            for known, bags in pairs
        ]

    def _start(
        self, bags: _Bags, words: Words, labels: np.ndarray
    ) -> tuple[pd.Index, np.ndarray]:
        """The features that get a vector, and their first vectors.

        One label for hundreds of words is a weak signal. So a vector starts with the feature's log odds ratio, if a
        likelihood-ratio test says that it is no accident among so many features, and otherwise at zero.
        """
        numbers, features = pd.factorize(bags.members)
        numbered = _Bags(numbers, bags.offsets)
        counts = np.zeros((2, len(features)))
        for label, start, end in zip(labels, words.offsets, words.offsets[1:]):
            counts[label, numbered.of(words.codes[start:end]).members] += 1
        shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        chosen = np.argsort(-counts.sum(axis=0), kind="stable")[
            : self.settings.most_features
        ]
        chosen = chosen[counts[:, chosen].sum(axis=0) >= _MIN_DOC_FREQUENCY]
        counts = counts[:, chosen]

        surprise = (
            counts * np.log(np.maximum(counts, 1) / (shares * counts.sum(axis=0)))
        ).sum(axis=0)
        rates = np.log(counts / shares + 2)
        vectors = np.zeros((self.settings.vector_size, len(chosen) + 1), np.float32)
        vectors[0, 1:] = np.where(
            surprise > math.log(len(chosen) + 1), (rates[1] - rates[0]) / 4, 0
        )
        return pd.Index(features[chosen]), vectors

    def _word_vectors(self, features: list[_Bags]) -> np.ndarray:
        """A column per word, and a last one of zeros for the places after a text's end."""
        rows = [
            np.append(
                np.add.reduceat(row[bags.members], bags.offsets[:-1]), np.float32(0)
            )
            for vectors, bags in zip(self.vectors, features)
            for row in vectors
        ]
        return np.stack(rows)

    def _windows(
        self, words: Words, texts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the windows start and end, and which are each text's. A text's last window ends with the text."""
        size = self.settings.window_words
        stride = self.settings.stride_words
        first = words.offsets[texts]
        end = words.offsets[texts + 1]
        slack = np.maximum(end - first - size, 0)
        counts = -(-slack // stride) + 1
        within = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * stride,
            np.repeat(slack, counts),
        )
        starts = np.repeat(first, counts) + within
        return (
            starts,
            np.minimum(starts + size, np.repeat(end, counts)),
            sizes_to_offsets(counts),
        )

    def _codes(self, words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The words of some windows by position and window, -1 where there is none."""
        places = starts + np.arange(self.settings.window_words)[:, None]
        codes = np.full(places.shape, -1)
        codes[places < ends] = words.codes[places[places < ends]]
        return codes

    def _read(self, table: np.ndarray, codes: np.ndarray) -> recurrent.ForwardPass:
        present = codes >= 0
        present[0] = True
        return recurrent.forward(
            self.weights, table.take(codes, axis=1).swapaxes(0, 1), present
        )

    def _train(
        self, words: Words, labels: np.ndarray, random: np.random.Generator
    ) -> None:
        settings = self.settings
        features = self._known_features(words)
        optimiser = recurrent.Adam(self.weights)
        size = min(settings.batch_texts, len(labels))
        steps = max(settings.least_steps, settings.epochs * len(labels) // size)
        turns = np.concatenate(
            [
                random.permutation(len(labels))
                for _ in range(steps * size // len(labels) + 1)
            ]
        )
        for step, batch in enumerate(turns[: steps * size].reshape(steps, size)):
            starts, ends, offsets = self._windows(words, batch)
            codes = self._codes(words, starts, ends)
            present = codes >= 0
            codes[present], used = pd.factorize(codes[present])
            bags = [own.of(used) for own in features]
            run = self._read(self._word_vectors(bags), codes)

            logits, shares = _log_mean_odds(run.logits, offsets)
            errors = (recurrent.sigmoid(logits) - labels[batch]) / size
            by_logit = (np.repeat(errors, np.diff(offsets)) * shares).astype(np.float32)
            gradients, by_input = recurrent.backward(self.weights, run, by_logit)

            remaining = 1 - step / steps
            optimiser.step(gradients, settings.learning_rate * remaining)
            by_word = np.stack(
                [
                    np.bincount(codes[present], row[present])
                    for row in by_input.swapaxes(0, 1)
                ]
            )
            for vectors, own, rows in zip(self.vectors, bags, np.split(by_word, 2)):
                changes = (rows * settings.vector_learning_rate * remaining).astype(
                    np.float32
                )
                for row, change in zip(vectors, changes):
                    np.subtract.at(
                        row, own.members, np.repeat(change, np.diff(own.offsets))
                    )
                vectors[:, 0] = 0


def _log_mean_odds(
    logits: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The logarithm of each text's mean odds, and each window's share in them."""
    counts = np.diff(offsets)
    total = np.logaddexp.reduceat(logits, offsets[:-1])
    return total - np.log(counts), np.exp(logits - np.repeat(total, counts))
