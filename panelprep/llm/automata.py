"""Find word pairs at edit distance 1 by composing a word acceptor with an edit transducer and with itself.

Automata are stored as arrays of arcs, and each step is vectorized over all states at the same depth.
"""

from typing import NamedTuple

import numpy as np

from panelprep.llm import arrays

LABEL_BITS = 21
# Arc types of the single-edit transducer. Both of its states copy any code point; edit arcs lead to the second, the
# only final state. An insertion is a deletion with the sides swapped, so each pair is accepted in one direction only.
COPY, REPLACE, DELETE = range(3)


class Acceptor(NamedTuple):
    """A minimal acyclic automaton with one initial state per word list.

    The arcs of state ``s`` are stored from ``bounds[s]`` to ``bounds[s + 1]``, sorted by label. Summing the ``skipped``
    word counts along a path gives the rank of that word in its list.
    """

    initial: np.ndarray
    final: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray

    @classmethod
    def of(
        cls, code_points: np.ndarray, word_bounds: np.ndarray, list_bounds: np.ndarray
    ) -> "Acceptor":
        """Build an acceptor from words given as code points. Each word list must be sorted and deduplicated."""
        final, parents, labels, skipped, num_lists = (
            *_build_trie(code_points, word_bounds, list_bounds),
            len(list_bounds) - 1,
        )
        bounds = np.searchsorted(parents, np.arange(len(final) + 1))
        states, nodes = _find_equivalent_states(
            final, bounds, parents, labels, num_lists
        )
        degrees = bounds[nodes + 1] - bounds[nodes]
        arcs = arrays.ranges(bounds[nodes], degrees)
        return cls(
            states[:num_lists],
            final[nodes],
            arrays.lengths_to_bounds(degrees),
            labels[arcs],
            states[arcs + num_lists],
            skipped[arcs],
        )

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arcs of ``states`` as parallel arrays of indices into ``states`` and arc indices."""
        return _expand_rows(self.bounds, states)


class Composition(NamedTuple):
    """The composition of acceptor, transducer and acceptor, trimmed to the states that can reach a final state.

    Before the edit, both sides share one acceptor state, which keeps its ID. States after the edit are state pairs.
    Each arc stores its input label, the transducer action and the skipped word count for each side.
    """

    final: np.ndarray
    bounds: np.ndarray
    targets: np.ndarray
    labels: np.ndarray
    actions: np.ndarray
    skipped: np.ndarray
    other_skipped: np.ndarray

    @classmethod
    def of(cls, acceptor: Acceptor) -> "Composition":
        size = len(acceptor.final)
        all_arcs = np.arange(len(acceptor.labels))
        sources = arrays.bounds_to_row_indices(acceptor.bounds)
        arc_keys = np.append(
            sources << LABEL_BITS | acceptor.labels, np.iinfo(np.int64).max
        )

        def encode_state_pair(
            left_state: np.ndarray, right_state: np.ndarray
        ) -> np.ndarray:
            return (left_state + 1) * size + right_state

        def build_arcs(
            source: np.ndarray,
            target: np.ndarray,
            action: int,
            left_arc: np.ndarray,
            right_arc: np.ndarray | None,
        ):
            right_skipped = (
                np.zeros_like(left_arc)
                if right_arc is None
                else acceptor.skipped[right_arc]
            )
            return (
                source,
                target,
                acceptor.labels[left_arc],
                np.full(len(left_arc), action),
                acceptor.skipped[left_arc],
                right_skipped,
            )

        num_later_siblings = acceptor.bounds[sources + 1] - all_arcs - 1
        lower_arc = np.repeat(all_arcs, num_later_siblings)
        higher_arc = arrays.ranges(all_arcs + 1, num_later_siblings)
        arc_batches = [
            build_arcs(sources, acceptor.targets, COPY, all_arcs, all_arcs),
            build_arcs(
                sources,
                encode_state_pair(acceptor.targets, sources),
                DELETE,
                all_arcs,
                None,
            ),
            build_arcs(
                sources[lower_arc],
                encode_state_pair(
                    acceptor.targets[lower_arc], acceptor.targets[higher_arc]
                ),
                REPLACE,
                lower_arc,
                higher_arc,
            ),
        ]
        visited = frontier = _distinct(
            np.concatenate([targets for _, targets, *_ in arc_batches[1:]])
        )
        while len(frontier):
            pair_idx, left_arc = acceptor.arcs_of(frontier // size - 1)
            lookup_keys = (
                frontier[pair_idx] % size << LABEL_BITS | acceptor.labels[left_arc]
            )
            right_arc = np.searchsorted(arc_keys, lookup_keys)
            matched = np.flatnonzero(arc_keys[right_arc] == lookup_keys)
            next_states = encode_state_pair(
                acceptor.targets[left_arc[matched]],
                acceptor.targets[right_arc[matched]],
            )
            arc_batches.append(
                build_arcs(
                    frontier[pair_idx[matched]],
                    next_states,
                    COPY,
                    left_arc[matched],
                    right_arc[matched],
                )
            )
            next_states = _distinct(next_states)
            insert_idx = np.searchsorted(visited, next_states)
            is_new = visited[np.minimum(insert_idx, len(visited) - 1)] != next_states
            frontier = next_states[is_new]
            visited = np.insert(visited, insert_idx[is_new], next_states[is_new])
        final = visited[
            acceptor.final[visited // size - 1] & acceptor.final[visited % size]
        ]
        return cls._trimmed(size, final, *map(np.concatenate, zip(*arc_batches)))

    @classmethod
    def _trimmed(
        cls,
        size: int,
        final: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        *arc_fields,
    ) -> "Composition":
        target_order = np.argsort(targets)
        sorted_targets, reaches_final, frontier = (
            targets[target_order],
            np.zeros(len(targets), bool),
            final,
        )
        while len(frontier):
            starts, ends = (
                np.searchsorted(sorted_targets, frontier, side)
                for side in ("left", "right")
            )
            arcs = target_order[arrays.ranges(starts, ends - starts)]
            frontier = _distinct(sources[arcs[~reaches_final[arcs]]])
            reaches_final[arcs] = True
        live_arcs = np.flatnonzero(reaches_final)
        live_arcs = live_arcs[np.argsort(sources[live_arcs])]
        states = _distinct(np.concatenate([np.arange(size), targets[live_arcs]]))
        bounds = np.append(np.searchsorted(sources[live_arcs], states), len(live_arcs))
        is_final = arrays.lookup_indices(states, final) >= 0
        return cls(
            is_final,
            bounds,
            np.searchsorted(states, targets[live_arcs]),
            *(field[live_arcs] for field in arc_fields),
        )

    def accepted_pairs(
        self,
        initial: np.ndarray,
        word_offsets: np.ndarray,
        edit_position_limits: np.ndarray,
    ) -> np.ndarray:
        """Traverse from all ``initial`` states at once and return the accepted word ID pairs as a ``(2, n)`` array.

        For each initial state, word IDs start at its entry in ``word_offsets``, and the words of a pair must first
        differ before its entry in ``edit_position_limits``.
        """
        state = initial
        left_id = word_offsets
        right_id = word_offsets
        remaining = edit_position_limits
        deleted_label = np.full(len(initial), -1)
        pairs = [np.empty((2, 0), np.int64)]
        while len(state):
            pairs.append(np.stack([left_id, right_id])[:, self.final[state]])
            path, arc = _expand_rows(self.bounds, state)
            # Deleting any character in a run of repeats gives the same word, so only allow deleting the last one.
            is_allowed = (remaining[path] > 0) & (
                self.labels[arc] != deleted_label[path]
            )
            path, arc = path[is_allowed], arc[is_allowed]
            state = self.targets[arc]
            left_id = left_id[path] + self.skipped[arc]
            right_id = right_id[path] + self.other_skipped[arc]
            remaining = np.where(
                self.actions[arc] == COPY, remaining[path] - 1, np.iinfo(np.int32).max
            )
            deleted_label = np.where(self.actions[arc] == DELETE, self.labels[arc], -1)
        return np.hstack(pairs)


def _build_trie(
    code_points: np.ndarray, word_bounds: np.ndarray, list_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a trie breadth-first. Returns the final-node mask and each non-root node's parent, label and skip count."""
    lengths = np.diff(word_bounds)
    words = np.arange(len(word_bounds) - 1)
    nodes = arrays.bounds_to_row_indices(list_bounds)
    first_words = list_bounds[:-1]
    level_start = 0
    final_nodes, levels = [], []
    for depth in range(lengths.max(initial=0) + 1):
        has_next_char = lengths[words] > depth
        final_nodes.append(nodes[~has_next_char])
        words = words[has_next_char]
        nodes = nodes[has_next_char]
        labels = code_points[word_bounds[words] + depth].astype(np.int64)
        run_bounds = arrays.find_run_bounds(nodes, labels)
        parents = nodes[run_bounds[:-1]]
        child_first_words = words[run_bounds[:-1]]
        levels.append(
            (
                parents,
                labels[run_bounds[:-1]],
                child_first_words - first_words[parents - level_start],
            )
        )
        level_start += len(first_words)
        nodes = level_start + arrays.bounds_to_row_indices(run_bounds)
        first_words = child_first_words
    final = np.zeros(level_start, bool)
    final[np.concatenate(final_nodes)] = True
    return final, *map(np.concatenate, zip(*levels))


def _find_equivalent_states(
    final: np.ndarray,
    bounds: np.ndarray,
    parents: np.ndarray,
    labels: np.ndarray,
    num_roots: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize a trie (Revuz, 1992), returning each node's state and a representative node for each state.

    Working bottom-up, nodes of the same height are merged if they have the same final flag and outgoing arcs.
    """
    states = np.empty(len(final), np.int64)
    pending_children = np.diff(bounds)
    ready = np.flatnonzero(pending_children == 0)
    representatives = [np.empty(0, np.int64)]
    num_states = 0
    while len(ready):
        degrees = bounds[ready + 1] - bounds[ready]
        arcs = arrays.ranges(bounds[ready], degrees)
        arc_bounds = arrays.lengths_to_bounds(degrees)
        signatures = np.insert(
            states[arcs + num_roots] << LABEL_BITS | labels[arcs],
            arc_bounds[:-1],
            final[ready],
        )
        class_ids, distinct_signatures = arrays.numbered(
            arrays.to_binary_array(signatures, arrays.lengths_to_bounds(degrees + 1))
        )
        states[ready] = num_states + class_ids
        num_states += len(distinct_signatures)
        representatives.append(np.empty(len(distinct_signatures), np.int64))
        representatives[-1][class_ids] = ready
        parent_nodes, child_counts = np.unique(
            parents[ready[ready >= num_roots] - num_roots], return_counts=True
        )
        pending_children[parent_nodes] -= child_counts
        ready = parent_nodes[pending_children[parent_nodes] == 0]
    return states, np.concatenate(representatives)


def _expand_rows(bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = bounds[rows + 1] - bounds[rows]
    return np.repeat(np.arange(len(rows)), lengths), arrays.ranges(
        bounds[rows], lengths
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[arrays.find_run_bounds(values)[:-1]]
