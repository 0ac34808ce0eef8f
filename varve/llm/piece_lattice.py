"""Segment text into pieces in a single Viterbi pass driven by an Aho-Corasick automaton."""

from __future__ import annotations

import math
from array import array
from collections import deque
from collections.abc import Callable
from itertools import pairwise
from typing import Any

from varve.llm.piece_model import NORMAL, UNKNOWN, PieceModel

_UNKNOWN_PENALTY = 10.0
_NO_PIECE = -1


class BoundedCache(dict):
    """Caches up to `max_size` results. Evicts the newest, since frequent keys tend to appear early."""

    def __init__(self, compute: Callable[[Any], Any], max_size: int):
        self._compute, self._limit = compute, max_size

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self._limit:
            for _ in range(1 + self._limit // 8):
                self.popitem()
        self[key] = value = self._compute(key)
        return value


class PieceAutomaton:
    """Aho-Corasick automaton that finds all pieces ending at each character.

    `outputs` has a linked list for each state: (id, length, score, link to the next shorter piece).
    """

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        self.moves: list[dict[str, int]] = [{}]
        terminals = {}
        for piece, (piece_id, score) in pieces.items():
            state = 0
            for char in piece:
                state = self.moves[state].setdefault(char, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
            terminals[state] = (piece_id, len(piece), score)

        self.fallbacks = [0] * len(self.moves)
        self.outputs: list[tuple | None] = [None] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            state = queue.popleft()
            suffix_output = self.outputs[self.fallbacks[state]]
            self.outputs[state] = (
                (*terminals[state], suffix_output)
                if state in terminals
                else suffix_output
            )
            for char, child in self.moves[state].items():
                fallback = self.fallbacks[state]
                while fallback and char not in self.moves[fallback]:
                    fallback = self.fallbacks[fallback]
                self.fallbacks[child] = self.moves[fallback].get(char, 0)
                queue.append(child)


class Segmenter:
    """Encodes a span of normalised text as a model's piece ids.

    A unigram model uses the path with the highest total score. For a BPE model, two pieces may be
    adjacent only if applying the merges to their concatenation reproduces the same pair. Exactly
    one path satisfies that rule, and it matches the BPE encoding of the whole text, so merges never
    need to run on the text itself.
    """

    def __init__(self, model: PieceModel, pair_cache_size: int = 500_000):
        entries = enumerate(zip(model.pieces, model.scores, model.kinds))
        normal_pieces = {
            text: (n, score) for n, (text, score, kind) in entries if kind == NORMAL
        }
        self._model = model
        self._automaton = PieceAutomaton(normal_pieces)
        self._scores = {piece: score for piece, (_, score) in normal_pieces.items()}
        self._letters = {piece for piece in normal_pieces if len(piece) == 1}
        self._unknown_score = min(self._scores.values(), default=0) - _UNKNOWN_PENALTY
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._byte_ids = model.byte_ids()
        self._may_follow = BoundedCache(self._survives_merging, pair_cache_size)

    def __call__(self, text: str) -> bytes:
        """Return the piece ids of `text` as packed 32-bit integers."""
        automaton = self._automaton
        known_chars = self._letters
        is_valid_pair = self._may_follow
        transitions = automaton.moves
        fallbacks = automaton.fallbacks
        outputs = automaton.outputs
        is_bpe, state = self._model.by_merging, 0
        # For each prefix of the text, track the last piece of its best path and the path's score.
        pieces = [_NO_PIECE]
        lengths = [0]
        path_scores = [0.0]
        for char in text:
            while (next_state := transitions[state].get(char)) is None and state:
                state = fallbacks[state]
            state = next_state or 0
            arc, best_score = outputs[state], -math.inf
            if char not in known_chars:
                # Ids past the end of the vocabulary encode out-of-vocabulary characters.
                arc = (len(self._model.pieces) + ord(char), 1, self._unknown_score, arc)
            while arc:
                piece, length, score, arc = arc
                if is_bpe:
                    if is_valid_pair[pieces[-length] << 32 | piece]:
                        break
                elif path_scores[-length] + score > best_score:
                    best_score = path_scores[-length] + score
                    best_arc = (piece, length)
            else:
                piece, length = best_arc
                path_scores.append(best_score)
            pieces.append(piece)
            lengths.append(length)

        path, end = [], len(text)
        while end:
            path.append(pieces[end])
            end -= lengths[end]
        path.reverse()
        return array(
            "i", path if known_chars.issuperset(text) else self._spelled(path)
        ).tobytes()

    def _spelled(self, path: list[int]) -> list[int]:
        """Map out-of-vocabulary characters to byte fallback ids if available, else the unknown id."""
        ids = []
        for piece_id in path:
            if piece_id < len(self._model.pieces):
                ids.append(piece_id)
            elif self._byte_ids:
                ids.extend(
                    self._byte_ids[byte] for byte in self._text_of(piece_id).encode()
                )
            else:
                ids.append(self._unknown_id)
        return ids

    def _text_of(self, piece_id: int) -> str:
        pieces = self._model.pieces
        if piece_id >= len(pieces):
            return chr(piece_id - len(pieces))
        return "" if piece_id == _NO_PIECE else pieces[piece_id]

    def _survives_merging(self, packed_pair: int) -> bool:
        left, right = map(self._text_of, divmod(packed_pair, 1 << 32))
        symbols = list(left + right)
        get_score = self._scores.get
        no_merge = -math.inf
        scores = [
            get_score(first + second, no_merge) for first, second in pairwise(symbols)
        ]
        while scores and (best_score := max(scores)) > no_merge:
            idx = scores.index(best_score)
            symbols[idx] += symbols.pop(idx + 1)
            del scores[idx]
            if idx > 0:
                scores[idx - 1] = get_score(symbols[idx - 1] + symbols[idx], no_merge)
            if idx < len(scores):
                scores[idx] = get_score(symbols[idx] + symbols[idx + 1], no_merge)
        return symbols == ([left, right] if left else [right])
