"""Compile templates with optional and variable regions into a single word-level automaton."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcart.llm.batches import expand_group_indices
from starcart.llm.words import Words

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_START = 0
_ANY_WORD = 0
_OTHER_WORD = 1
_FIRST_WORD = 2


class Template(NamedTuple):
    """A text pattern and its `label`. Matching ignores case and punctuation; all words outside markup are required.

    - `<<beginOptional>>...<<endOptional>>` is optional as a whole, and can be nested.
    - `<<var;name="x";match="one|or two">>` matches one of the given alternatives.
    - `<<var;name="x";words="1,8">>` matches any one to eight words.
    - `<<var;name="x";words="1,">>` matches one or more words non-greedily, up to the first position where the rest
      of the template matches. It must be followed by literal text.
    """

    label: str
    markup: str


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return Words.of(texts, _SEPARATORS, lower=True)


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) with one state for each word of each template.

    An unbounded wildcard is a loop on any word. Simulating it would make every run scan the rest of its text,
    so a run instead stops at the loop's entry state and is joined to the next run that starts from its exit state.
    """

    def __init__(self, templates: Sequence[Template]):
        self._vocabulary: dict[bytes, int] = {}
        self._loops: dict[int, int] = {}
        self._symbols, self._edges, accepting = [_ANY_WORD], [], {}
        for template_id, template in enumerate(templates):
            accepting |= dict.fromkeys(self._compile(template), template_id)
        self._accepts = np.array(
            [accepting.get(state, -1) for state in range(len(self._symbols))]
        )
        self._alphabet = _FIRST_WORD + len(self._vocabulary)
        transitions = sorted(
            (source * self._alphabet + self._symbols[target], target)
            for source, target in self._edges
        )
        self._move_keys, self._targets = (
            np.array(transitions, np.int64).reshape(-1, 2).T.copy()
        )
        self._is_fixed = np.array(self._symbols) != _ANY_WORD
        self._origins = np.array([_START, *self._loops.values()])
        self._can_begin = np.isin(
            self._origins * self._alphabet + np.arange(self._alphabet)[:, None],
            self._move_keys,
        )
        self._ends_leg = (self._accepts >= 0) | np.isin(
            np.arange(len(self._symbols)), list(self._loops)
        )

    def matches(self, words: Words) -> np.ndarray:
        """Return one column per match, with rows for first word, template index, last word and literal word count.

        Matches may overlap, but one contained in another of the same template is dropped. If several prefixes
        reach the same end through an unbounded wildcard, the one closest to that end is kept.
        """
        segments = self._legs(words)
        for entry_state, exit_state in reversed(self._loops.items()):
            segments = _join_across_wildcard(
                segments, entry_state, exit_state, words.offsets
            )
        _, first, prefix_end, state, last, n_literals = segments
        template_id = self._accepts[state]
        word_count = words.offsets[-1]
        end_group = np.unique(template_id * word_count + last, return_inverse=True)[1]
        max_prefix_end = np.zeros_like(prefix_end)
        np.maximum.at(max_prefix_end, end_group, prefix_end)
        return _keep_outermost_matches(
            np.stack([first, template_id, last, n_literals])[
                :, prefix_end == max_prefix_end[end_group]
            ],
            word_count,
        )

    def _legs(self, words: Words) -> np.ndarray:
        """Find the match segments from the start state or a loop exit to an accepting state or a loop entry.

        The rows are initial state, first word, last word before segments are joined, final state, last word and
        literal word count. A run starts at each word an initial state can consume, and all runs advance in lockstep.
        """
        vocab_idx = pc.index_in(
            words.spellings(), pa.array(self._vocabulary, pa.large_binary())
        )
        symbols = (
            vocab_idx.fill_null(_OTHER_WORD - _FIRST_WORD).to_numpy() + _FIRST_WORD
        )
        starts = np.flatnonzero(self._can_begin.any(axis=1)[symbols])
        start_idx, origin_idx = np.nonzero(self._can_begin[symbols[starts]])
        starts = starts[start_idx]
        origins = self._origins[origin_idx]
        text_ends = words.offsets[words.offsets.searchsorted(starts, "right")]
        run = np.arange(len(starts))
        state = origins
        n_literals = np.zeros(len(starts), np.int64)
        segments, length = [np.empty((6, 0), np.int64)], 0
        while len(run):
            keys = (
                state * self._alphabet
                + [symbols[starts[run] + length], np.full(len(run), _ANY_WORD)]
            ).ravel()
            lower_bounds = self._move_keys.searchsorted(keys)
            key_idx, offset = expand_group_indices(
                self._move_keys.searchsorted(keys, "right") - lower_bounds
            )
            parent_idx = key_idx % len(run)
            state = self._targets[lower_bounds[key_idx] + offset]
            run = run[parent_idx]
            n_literals = n_literals[parent_idx] + self._is_fixed[state]
            # Deduplicate by (run, state), keeping the path that has matched the most literal words.
            order = np.argsort(-n_literals, kind="stable")
            unique_idx = order[
                np.unique((run * len(self._accepts) + state)[order], return_index=True)[
                    1
                ]
            ]
            run = run[unique_idx]
            state = state[unique_idx]
            n_literals = n_literals[unique_idx]
            last = starts[run] + length
            segments.append(
                np.stack([origins[run], starts[run], last, state, last, n_literals])[
                    :, self._ends_leg[state]
                ]
            )
            length += 1
            has_next = last + 1 < text_ends[run]
            run = run[has_next]
            state = state[has_next]
            n_literals = n_literals[has_next]
        return np.concatenate(segments, axis=1)

    def _compile(self, template: Template) -> set[int]:
        """Add the template to the automaton and return its accepting states."""
        frontier, optional_stack = {_START}, []
        for index, part in enumerate(_MARKUP.split(template.markup)):
            attrs = dict(re.findall(r'(\w+)="([^"]*)"', part))
            if index % 2 == 0:
                frontier = self._add_wording(frontier, part)
            elif part.startswith("beginOptional"):
                optional_stack.append(frontier)
            elif part == "endOptional" and optional_stack:
                frontier = frontier | optional_stack.pop()
            elif (
                part.startswith("var;")
                and "words" in attrs
                and self._follow_words(frontier)
            ):
                min_words, max_words = attrs["words"].split(",")
                frontier = (
                    self._add_gap(frontier, int(min_words), int(max_words))
                    if max_words
                    else self._add_loop(frontier, int(min_words))
                )
            elif part.startswith("var;") and re.fullmatch(
                r"[^*+?{}()\[\]\\]+", attrs.get("match", "")
            ):
                frontier = set().union(
                    *(
                        self._add_wording(frontier, literal)
                        for literal in attrs["match"].split("|")
                    )
                )
            else:
                raise ValueError(
                    f"template {template.label}: <<{part}>> is not understood in this place"
                )
        if optional_stack or not self._follow_words(frontier):
            raise ValueError(
                f"template {template.label} has a region without an end or no mandatory word"
            )
        return frontier

    def _follow_words(self, states: set[int]) -> bool:
        return states.isdisjoint([_START, *self._loops.values()])

    def _add_wording(self, frontier: set[int], literal: str) -> set[int]:
        for word in tokenize_words(pa.array([literal])).spellings().to_pylist():
            frontier = self._add_state(
                frontier,
                self._vocabulary.setdefault(word, _FIRST_WORD + len(self._vocabulary)),
            )
        return frontier

    def _add_gap(self, frontier: set[int], min_words: int, max_words: int) -> set[int]:
        states_by_length = [frontier]
        for _ in range(max_words):
            states_by_length.append(self._add_state(states_by_length[-1], _ANY_WORD))
        return set().union(*states_by_length[min_words:])

    def _add_loop(self, frontier: set[int], min_words: int) -> set[int]:
        """Add an unbounded wildcard. Its entry is a lookahead, so the run from its exit may start on the same word."""
        (entry_state,) = self._add_state(
            self._add_gap(frontier, min_words, min_words), _ANY_WORD
        )
        (exit_state,) = self._add_state(set(), _ANY_WORD)
        self._loops[entry_state] = exit_state
        return {exit_state}

    def _add_state(self, sources: set[int], symbol: int) -> set[int]:
        state = len(self._symbols)
        self._symbols.append(symbol)
        self._edges += [(source, state) for source in sources]
        return {state}


def _join_across_wildcard(
    segments: np.ndarray, entry_state: int, exit_state: int, offsets: np.ndarray
) -> np.ndarray:
    """Join each segment entering the loop to the next one exiting it in the same text, taking the longest on ties."""
    origin, first, _, state, last, n_literals = segments
    heads = np.flatnonzero(state == entry_state)
    tails = np.flatnonzero(origin == exit_state)
    tails = tails[np.lexsort([-n_literals[tails], -last[tails], first[tails]])]
    next_tail = first[tails].searchsorted(last[heads])
    in_same_text = next_tail < first[tails].searchsorted(
        offsets[offsets.searchsorted(first[heads], "right")]
    )
    heads = heads[in_same_text]
    tails = tails[next_tail[in_same_text]]
    joined = np.vstack(
        [
            segments[:3, heads],
            state[tails],
            last[tails],
            n_literals[heads] + n_literals[tails],
        ]
    )
    return np.hstack(
        [segments[:, (state != entry_state) & (origin != exit_state)], joined]
    )


def _keep_outermost_matches(matches: np.ndarray, word_count: int) -> np.ndarray:
    first, template_id, last, _ = matches
    matches = matches[:, np.lexsort([-last, first, template_id])]
    running_max_end = np.maximum.accumulate(matches[1] * word_count + matches[2])
    matches = matches[:, np.diff(running_max_end, prepend=-1) > 0]
    return matches[:, np.lexsort(matches[1::-1])]
