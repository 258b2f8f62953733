"""The model's arithmetic on batches of tokens, for use inside tasks.

As in Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models" (2011), features are hashed
into one table of weights, and the softmax is factored by classes (Goodman, 2001)::

    P(word | history) = P(class | history) * P(subclass | class, history) * P(word | subclass, history)

Words are binned by frequency into subclasses, and within its subclass a word is chosen by a tree of further softmaxes.
Each common word is a leaf of it. Rare words are hashed to leaves, and those that collide share theirs by their counts.
With all weights at zero this is exactly the smoothed unigram model; the weights learn what the history adds to it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.words import (
    sizes_to_bounds,
    combine_hashes,
    mix64,
    positions_in_runs,
    find_run_bounds,
    split_words,
)

_START, END = np.uint64(1), np.uint64(2)
_BATCH_TOKENS = 2048
_DECISIONS_PER_BLOCK = 1000
_MAX_LOGIT = 30
_ALIGNMENT = 128
RARE_BUCKETS = 1 << 20


@dataclass(frozen=True)
class ModelShape:
    """The model has ``2 ** hash_bits`` rows of ``classes`` weights, whatever the size of the corpus.

    Each of the ``features`` lists the distances of the earlier tokens that it reads: by default the bigram and trigram
    histories and two skips. ``smoothing`` is added to every count, and is the count of an unknown word.
    """

    classes: int = 32
    hash_bits: int = 17
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    smoothing: float = 0.1

    def __post_init__(self):
        if self.classes < 2 or self.classes % 2 or self.hash_bits < 10:
            raise ValueError(
                "the model needs an even number of classes and at least 10 hash bits"
            )

    def zero_weights(self) -> np.ndarray:
        """Weights travel at half precision; tasks compute at single precision."""
        return np.zeros((1 << self.hash_bits, self.classes), np.float16)


class Tokens(NamedTuple):
    """The hashed words of several texts, each text followed by ``END``, and the bounds of the texts."""

    hashes: np.ndarray
    bounds: np.ndarray


def tokenise(texts: pa.Array) -> Tokens:
    words = split_words(texts)
    return Tokens(
        np.insert(words.hashes(), words.bounds[1:], END),
        sizes_to_bounds(words.per_text + 1),
    )


class Vocabulary:
    """The commonest tokens with their counts, and the tree of choices that leads to every token.

    ``tokens`` are in descending order of ``counts``, and ``rare`` is the smoothed count of the others by hash bucket.
    The leaves are the tokens, then the buckets, then the unknown word; all but the tokens lie in the last subclass. A
    slot is a node's number times ``classes``, plus the choice taken there.
    """

    def __init__(
        self, shape: ModelShape, tokens: np.ndarray, counts: np.ndarray, rare: pd.Series
    ):
        self.shape = shape
        self.tokens = pd.Index(tokens)
        self.counts = np.append(counts, 0)
        self.buckets = rare.index
        masses = np.concatenate([counts + shape.smoothing, rare, [shape.smoothing]])
        last = shape.classes**2 - 1

        # Bins hold equal sums of square roots of counts, but no token skips a bin.
        roots = np.sqrt(counts)
        even = (last * (np.cumsum(roots) - roots) / max(roots.sum(), 1)).astype(
            np.int64
        )
        subclasses = np.pad(
            np.minimum(even, np.arange(len(counts))),
            (0, len(rare) + 1),
            constant_values=last,
        )
        self.leaf_slots, self.node_slots = _build_tree(subclasses, shape.classes)

        leaves, slots = self.paths(np.arange(len(masses)))
        shares = np.bincount(
            slots, masses[leaves], len(self.node_slots) * shape.classes
        ).reshape(-1, shape.classes)
        of_node = shares.sum(axis=1, keepdims=True)
        self.priors = (shares / np.where(of_node > 0, of_node, 1)).astype(np.float32)

    def find(self, tokens: Tokens) -> np.ndarray:
        """Each token's place here, or -1, which stands for the unknown word in ``counts`` and among the leaves."""
        return self.tokens.get_indexer(tokens.hashes.view(np.int64))

    def leaves_if_seen(self, tokens: Tokens, places: np.ndarray) -> np.ndarray:
        """The ``places`` that were found, with each other token at the leaf that it has if it occurred in training."""
        leaves, rare = places.copy(), places < 0
        buckets = self.buckets.get_indexer(
            tokens.hashes[rare].view(np.int64) % RARE_BUCKETS
        )
        leaves[rare] = np.where(buckets < 0, -1, len(self.tokens) + buckets)
        return leaves

    def paths(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every choice between these leaves and the root, the position of its leaf in ``leaves``, and its slot."""
        owners = [np.arange(len(leaves))]
        slots = [self.leaf_slots[leaves]]
        while len(slots[-1]):
            nodes = slots[-1] // self.shape.classes
            below_root = np.flatnonzero(nodes > 0)
            owners.append(owners[-1].take(below_root))
            slots.append(self.node_slots.take(nodes.take(below_root)))
        return np.concatenate(owners), np.concatenate(slots, dtype=np.int64)


def _build_tree(subclasses: np.ndarray, classes: int) -> list[np.ndarray]:
    """The slots that the leaves and the nodes hang in, for leaves in ascending ``subclasses``.

    Node 0 chooses the class, and node 1 + c the subclass within class c. The members of a subclass are gathered under
    new nodes, ``classes`` at a time, until one is left.
    """
    leaves = len(subclasses)
    members = np.arange(leaves)
    slots = np.concatenate([np.zeros(leaves + 1, np.int64), np.arange(classes)])
    while len(members):
        sizes = np.diff(find_run_bounds(subclasses))
        alone = np.repeat(sizes == 1, sizes)
        slots[members[alone]] = classes + subclasses[alone]
        taken = positions_in_runs(sizes)[~alone] % classes
        slots[members[~alone]] = (
            len(slots) - leaves + np.cumsum(taken == 0) - 1
        ) * classes + taken
        subclasses = subclasses[~alone][taken == 0]
        members = len(slots) + np.arange(len(subclasses))
        slots = np.pad(slots, (0, len(subclasses)))
    return np.split(slots.astype(np.int32), [leaves])


class _DecisionBatch(NamedTuple):
    """A batch of softmax decisions. ``owners`` has the number in the batch of each one's token."""

    owners: np.ndarray
    rows: np.ndarray
    nodes: np.ndarray
    taken: np.ndarray

    def odds(
        self,
        weights: np.ndarray,
        priors: np.ndarray,
        block: slice,
        out: np.ndarray | None = None,
    ) -> np.ndarray:
        """For each choice of the block, a row that is proportional to its probabilities."""
        odds = _take_rows(weights, self.rows[0, block], out)
        for rows in self.rows[1:, block]:
            odds += _take_rows(weights, rows)
        np.exp(odds.clip(-_MAX_LOGIT, _MAX_LOGIT, out=odds), out=odds)
        odds *= _take_rows(priors, self.nodes[block])
        return odds


def _take_rows(
    table: np.ndarray, rows: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """The rows are known to exist, and in its checking mode ``take`` would go through a buffer."""
    return table.take(rows, axis=0, out=out, mode="clip")


def make_aligned_copy(table: np.ndarray) -> np.ndarray:
    """The table at single precision, placed so that a row spans as few of the processor's cache lines as it can."""
    space = np.empty(table.size + _ALIGNMENT, np.float32)
    start = -space.ctypes.data % _ALIGNMENT // space.itemsize
    placed = space[start : start + table.size].reshape(table.shape)
    placed[:] = table
    return placed


def _iter_blocks(choices: int) -> Iterator[slice]:
    """Stretches of a batch whose working arrays stay in the processor's cache."""
    return (
        slice(start, start + _DECISIONS_PER_BLOCK)
        for start in range(0, choices, _DECISIONS_PER_BLOCK)
    )


def _iter_decision_batches(
    vocabulary: Vocabulary,
    tokens: Tokens,
    leaves: np.ndarray,
    wanted: np.ndarray | slice = slice(None),
) -> Iterator[_DecisionBatch]:
    shape = vocabulary.shape
    in_text = positions_in_runs(np.diff(tokens.bounds))
    contexts = np.empty((len(shape.features), len(leaves)), np.uint64)
    for number, distances in enumerate(shape.features):
        contexts[number] = number + 1
        for distance in distances:
            earlier = np.where(
                in_text >= distance, np.roll(tokens.hashes, distance), _START
            )
            contexts[number] = combine_hashes(contexts[number], earlier)

    contexts = contexts[:, wanted]
    leaves = leaves[wanted]
    for start in range(0, len(leaves), _BATCH_TOKENS):
        owners, slots = vocabulary.paths(leaves[start : start + _BATCH_TOKENS])
        nodes = slots // shape.classes
        rows = np.empty((len(contexts), len(slots)), np.uint64)
        for context, out in zip(contexts[:, start : start + _BATCH_TOKENS], rows):
            keys = combine_hashes(context, np.uint64(0)).take(owners)
            keys += nodes.view(np.uint64)
            np.right_shift(mix64(keys), 64 - shape.hash_bits, out=out)
        yield _DecisionBatch(
            owners, rows.view(np.int64), nodes, slots - nodes * shape.classes
        )


def compute_context_gains(
    vocabulary: Vocabulary,
    weights: np.ndarray,
    tokens: Tokens,
    leaves: np.ndarray,
    wanted: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """For each ``wanted`` token, the log10 of its probability after its history over its unigram probability."""
    gains = [np.zeros(0)]
    classes = vocabulary.shape.classes
    for choices in _iter_decision_batches(vocabulary, tokens, leaves, wanted):
        ratios = np.empty(len(choices.taken), np.float32)
        for block in _iter_blocks(len(ratios)):
            odds = choices.odds(weights, vocabulary.priors, block)
            of_taken = odds.take(
                np.arange(0, odds.size, classes) + choices.taken[block]
            )
            ratios[block] = of_taken * (1 / np.einsum("ij->i", odds))
        ratios /= vocabulary.priors.take(choices.nodes * classes + choices.taken)
        gains.append(np.bincount(choices.owners, np.log10(ratios, dtype=np.float64)))
    return np.concatenate(gains)


def run_gradient_descent(
    vocabulary: Vocabulary,
    weights: np.ndarray,
    visits: np.ndarray,
    tokens: Tokens,
    rate: float,
) -> None:
    """Take mini-batch gradient steps on the log-likelihood of the tokens, and count the ``visits`` of each row.

    As in AdaGrad, a row's steps shrink with the root of its visits, so frequent features settle while rare ones learn.
    """
    writers = np.empty(len(weights), np.int32)
    space = weights[:0]
    classes = vocabulary.shape.classes
    for choices in _iter_decision_batches(
        vocabulary, tokens, vocabulary.leaves_if_seen(tokens, vocabulary.find(tokens))
    ):
        if len(space) < len(choices.taken):
            space = np.empty((2 * len(choices.taken), classes), np.float32)
        gradients = space[: len(choices.taken)]
        for block in _iter_blocks(len(gradients)):
            odds = choices.odds(weights, vocabulary.priors, block, gradients[block])
            odds *= (1 / np.einsum("ij->i", odds)).repeat(classes).reshape(-1, classes)
        gradients.reshape(-1)[
            np.arange(0, gradients.size, classes) + choices.taken
        ] -= 1
        for rows in choices.rows:
            np.add.at(visits, rows, 1)
            sizes = -rate / np.sqrt(visits.take(rows) + 8, dtype=np.float32)
            for block in _iter_blocks(len(rows)):
                steps = sizes[block].repeat(classes).reshape(-1, classes)
                steps *= gradients[block]
                _scatter_add_rows(weights, rows[block], steps, writers)


def _scatter_add_rows(
    weights: np.ndarray, rows: np.ndarray, steps: np.ndarray, writers: np.ndarray
) -> None:
    """Add the steps to rows that may repeat. ``writers`` is working space with a place for every row of weights.

    Scattered additions are paid for one by one. So each row's last step is written with the row as a whole, and in its
    other steps two neighbouring weights are added as one complex number.
    """
    whole_row = f"V{weights.strides[0]}"
    numbers = np.arange(len(rows), dtype=np.int32)
    stepped = _take_rows(weights, rows)
    stepped += steps
    weights.view(whole_row).put(rows, stepped.view(whole_row))
    writers.put(rows, numbers)

    others = np.flatnonzero(writers.take(rows) != numbers)
    pairs = weights.shape[1] // 2
    places = np.repeat((rows.take(others) - numbers[: len(others)]) * pairs, pairs)
    places += np.arange(len(places))
    np.add.at(
        weights.view(np.complex64).reshape(-1),
        places,
        steps.take(others, axis=0).view(np.complex64).ravel(),
    )
