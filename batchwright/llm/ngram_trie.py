"""Store one language model shard as an Elias-Fano trie in memory-mapped Arrow files.

The layout follows Pibiri and Venturini, "Handling Massive N-Gram Datasets Efficiently" (2019). The
first level is the shard's sorted vocabulary, and each subsequent level extends its parent n-grams
by one preceding word. Each of these levels has three arrays:

- pointers: the start offset of each parent's children, a non-decreasing sequence.
- labels: each child's vocabulary index plus the last label before its sibling group, which keeps
  this sequence monotonic too. A child is found by a successor search for that base plus the index.
- scores: one quantised log probability per child.

Scores depend on counts from all shards, so they are written later to a separate file.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from batchwright.llm.arrays import (
    unique_with_inverse,
    find_run_starts,
    lengths_to_offsets,
)
from batchwright.llm.elias_fano import EliasFano, PackedInts
from batchwright.llm.ngrams import NOTHING
from batchwright.llm.tasks import create_shared, open_shared

# Quantisation steps per unit of log10 probability. A quantised score takes about 12 bits.
STEPS_PER_DECADE = 256

# Frequent words have ids below this limit and use a direct array lookup instead of a hash lookup.
_SMALL_IDS = 1 << 19


def quantise_log_probabilities(log_probabilities: np.ndarray | float) -> np.ndarray:
    return np.rint(np.multiply(log_probabilities, STEPS_PER_DECADE)).astype(np.int64)


class Trie:
    """Read-only view of a shard. Out-of-vocabulary words map to ``NOTHING`` at index 0."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self._arrays = arrays
        self.words = arrays["vocabulary"]
        self._vocabulary = pd.Index(self.words)

    def edges(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent index and word id of each node at ``level``, which must be above 0."""
        pointers = EliasFano(self._arrays[f"pointers_{level}"]).decode()
        labels = EliasFano(self._arrays[f"labels_{level}"]).decode()
        parents = np.repeat(np.arange(len(pointers) - 1), np.diff(pointers))
        return parents, self.words[labels[1:] - labels[pointers[parents]]]

    def look_up(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's unigram count and the score of its longest stored n-gram."""
        nodes = self._labels_of(windows[:, 0])
        counts = PackedInts(self._arrays["counts"])[nodes]
        scores = PackedInts(self._arrays["scores_0"])[nodes]
        matched_rows = np.arange(len(windows))
        for level in range(1, windows.shape[1]):
            children = self._children(
                level, nodes, self._labels_of(windows[matched_rows, level])
            )
            matched_rows = matched_rows[children >= 0]
            nodes = children[children >= 0]
            scores[matched_rows] = PackedInts(self._arrays[f"scores_{level}"])[nodes]
        return counts, scores

    def _labels_of(self, word_ids: np.ndarray) -> np.ndarray:
        labels = self._small_labels[np.minimum(word_ids, _SMALL_IDS).view(np.int64)]
        large_indices = np.flatnonzero(labels < 0)
        labels[large_indices] = np.maximum(
            self._vocabulary.get_indexer(word_ids[large_indices]), 0
        )
        return labels

    @cached_property
    def _small_labels(self) -> np.ndarray:
        """Lookup table from small word id to label, with a trailing -1 sentinel for larger ids."""
        small_ids = self.words[self.words < _SMALL_IDS]
        labels = np.zeros(_SMALL_IDS + 1, np.int64)
        labels[small_ids], labels[-1] = np.arange(len(small_ids)), -1
        return labels

    def _children(
        self, level: int, parents: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the child index for each (parent, label) pair, or -1 if there is none.

        Pairs are deduplicated and searched in file order.
        """
        edges, inverse = unique_with_inverse(parents * len(self._vocabulary) + labels)
        parents, labels = np.divmod(edges, len(self._vocabulary))
        is_first = np.diff(parents, prepend=-1) > 0
        parents = parents[is_first]
        parent_indices = np.cumsum(is_first) - 1
        pointers = EliasFano(self._arrays[f"pointers_{level}"])
        stored_labels = EliasFano(self._arrays[f"labels_{level}"])
        bases = stored_labels[pointers[parents]]
        ends = pointers[parents + 1]
        positions, is_equal = stored_labels.successor(bases[parent_indices] + labels)
        is_child = is_equal & (labels > 0) & (positions <= ends[parent_indices])
        return np.where(is_child, positions - 1, -1)[inverse]


def write_trie(
    folder: str,
    name: str,
    windows: np.ndarray,
    counts: np.ndarray,
    extra_ids: np.ndarray,
) -> list[np.ndarray]:
    """Write every suffix n-gram of the windows to a trie and return the node counts per level."""
    codes, words = pd.factorize(
        np.concatenate([np.uint64([NOTHING]), extra_ids, windows.ravel()])
    )
    vocabulary, ranks = np.unique(words, return_inverse=True)
    labels = ranks[codes[1 + len(extra_ids) :]].reshape(windows.shape)
    nodes = labels[:, 0]
    size = len(vocabulary)
    arrays = {"vocabulary": vocabulary}
    counts_by_level = [np.bincount(nodes, counts, size)]
    for level in range(1, windows.shape[1]):
        active_rows = np.flatnonzero(labels[:, level])
        labels = labels.take(active_rows, axis=0)
        counts = counts[active_rows]
        edge_keys = nodes[active_rows] * len(vocabulary) + labels[:, level]
        edges, nodes = unique_with_inverse(edge_keys)
        parents, words = np.divmod(edges, len(vocabulary))
        pointers = np.append(0, np.cumsum(np.bincount(parents, minlength=size)))
        max_labels = np.zeros(size, np.int64)
        unique_parents = parents[find_run_starts(parents)]
        max_labels[unique_parents] = words[pointers[unique_parents + 1] - 1]
        arrays |= {
            f"pointers_{level}": EliasFano.encode(pointers),
            f"labels_{level}": EliasFano.encode(
                np.append(0, lengths_to_offsets(max_labels)[parents] + words)
            ),
        }
        size = len(edges)
        counts_by_level.append(np.bincount(nodes, counts, size))
    _write_arrays(folder, name, arrays)
    return [level.astype(np.int64) for level in counts_by_level]


def write_scores(
    folder: str, name: str, word_counts: np.ndarray, scores: Sequence[np.ndarray]
) -> None:
    """Write a trie's word counts and the quantised log probabilities of each level's nodes."""
    arrays = {
        f"scores_{level}": quantise_log_probabilities(arr)
        for level, arr in enumerate(scores)
    }
    arrays["counts"] = word_counts
    _write_arrays(
        folder, name, {key: PackedInts.encode(arr) for key, arr in arrays.items()}
    )


@contextmanager
def open_trie(*paths: str) -> Iterator[Trie]:
    """Open a trie backed by memory-mapped files. Object store files are read instead of mapped."""
    with ExitStack() as stack:
        rows = (
            pa.ipc.open_file(stack.enter_context(open_shared(p))).get_batch(0)
            for p in paths
        )
        yield Trie(
            {
                name: row[name].values.to_numpy()
                for row in rows
                for name in row.schema.names
            }
        )


def _write_arrays(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    row = pa.record_batch(
        {k: pa.ListArray.from_arrays([0, len(a)], a) for k, a in arrays.items()}
    )
    with create_shared(folder, name) as file, pa.ipc.new_file(
        file, row.schema
    ) as writer:
        writer.write_batch(row)
