"""Cut a text anywhere, encode its parts apart and still get the pieces of the whole text.

A cut may fall inside a piece.  The pieces that could cover it are the cut's
states, and a part gets a matrix: for each state of its left cut and each of
its right cut, the best score of the pieces between them.  Such matrices
combine by taking maxima of sums, which finds the true state of every cut.
Each part is then encoded on its own, between the pieces that cover its cuts.

For a unigram model the score is the sum of the pieces' scores; of several
equally good encodings, any may be chosen at a cut.  A BPE model
merges pairs instead; there a piece may follow another if the model leaves the
two apart, and a text has just one such sequence of pieces.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import sentencepiece

BLANK = "▁"  # stands for a blank in normalised text
#: A model's last normaliser settings count: no character map, no blank in front, all blanks kept.
AS_IT_IS = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
UNKNOWN_PENALTY = 10.0  # what an unknown character scores below the worst piece

State = tuple[int, int]  # where a piece starts and ends


class PieceScan:
    """Scores and encodes parts of normalised text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model + AS_IT_IS)
        special = (self.model.is_byte, self.model.is_control, self.model.is_unknown, self.model.is_unused)
        ids = [i for i in range(self.model.get_piece_size()) if not any(test(i) for test in special)]
        pieces = [self.model.id_to_piece(i) for i in ids]
        whole = self.model.encode(pieces, num_threads=1)
        self.scores = {piece: self.model.get_score(i) for i, piece, own in zip(ids, pieces, whole) if own == [i]}
        self.unknown = min(map(self.model.get_score, ids), default=0.0) - UNKNOWN_PENALTY
        self.longest = max(map(len, self.scores), default=1)
        self.words_apart = not any(BLANK in piece.lstrip(BLANK) for piece in self.scores)
        self.apart: dict[tuple[str, str], bool] = {}
        try:
            self.model.nbest_encode("a", nbest_size=2)
            self.merges = False
        except RuntimeError:  # only unigram models know second-best encodings
            self.merges = True

    def _gain(self, before: str, piece: str) -> float:
        """The score of ``piece`` after ``before``, which is empty where nothing limits it."""
        if not self.merges:
            return self.scores.get(piece, self.unknown)
        if before not in self.scores or piece not in self.scores:
            return 0.0
        pair = before, piece
        if pair not in self.apart:
            self.apart[pair] = self.model.encode(before + piece, out_type=str) == [before, piece]
        return 0.0 if self.apart[pair] else -np.inf

    def states(self, text: str, cut: int) -> list[State]:
        """The pieces of ``text`` that start before ``cut`` and end there or later."""
        return [(start, end) for start in range(max(cut - self.longest, 0), cut)
                for end in range(cut, min(start + self.longest, len(text)) + 1)
                if end == start + 1 or text[start:end] in self.scores]

    def _extend(self, text: str, ends: dict[int, dict[str, np.ndarray]], start: int, cut: int) -> dict[State, np.ndarray]:
        """Follow all pieces from ``start`` up to those that cover ``cut``."""
        found = {}
        for at in range(start, cut):
            before = ends.pop(at, None)
            if not before:
                continue
            for end in range(at + 1, min(at + self.longest, len(text)) + 1):
                piece = text[at:end]
                if end > at + 1 and piece not in self.scores:
                    continue
                best = np.max([scores + self._gain(last, piece) for last, scores in before.items()], axis=0)
                if end < cut:
                    ends[end][piece] = best
                else:
                    found[at, end] = best
        return found

    def _gaps(self, text: str, left: int, right: int) -> tuple[int, int] | None:
        """The first and last place between the cuts that no piece crosses."""
        is_gap = lambda at: text[at] == BLANK != text[at - 1]
        inside = range(left + self.longest, right)
        first = next(filter(is_gap, inside), None) if self.words_apart else None
        return None if first is None else (first, next(filter(is_gap, reversed(inside))))

    def matrix(self, text: str, left: int, right: int) -> np.ndarray:
        """Best scores from each state of the cut ``left`` to each of the cut ``right``.

        Between two gaps all paths run alike and add the same to every entry, so
        that stretch is left out.
        """
        entries = self.states(text, left) if left else [(0, 0)]
        ends: dict[int, dict[str, np.ndarray]] = defaultdict(dict)
        for row, (start, end) in enumerate(entries):
            ends[end][text[start:end]] = np.where(np.arange(len(entries)) == row, 0.0, -np.inf)
        exits = self.states(text, right)
        gaps = self._gaps(text, left, right)
        if not gaps:
            found = self._extend(text, ends, left, right)
            return np.stack([found.get(state, np.full(len(entries), -np.inf)) for state in exits], axis=1)
        into = np.max([*self._extend(text[:gaps[0]], ends, left, gaps[0]).values()], axis=0)
        fresh = defaultdict(dict, {gaps[1]: {"": np.zeros(1)}})
        out = self._extend(text, fresh, gaps[1], right)
        return into[:, None] + np.array([out[state][0] if state in out else -np.inf for state in exits])

    def encode(self, text: str, left: int, right: int, entry: int, leave: int) -> list[int]:
        """The ids of the pieces after the left cut's true state, up to that of the right cut."""
        start = self.states(text, left)[entry][1] if left else 0
        return self.model.encode(text[start:self.states(text, right)[leave][1]])


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state of each part's right cut on the best path through all parts of a text."""
    scores, origins = np.zeros(1), []
    for matrix in matrices:
        paths = scores[:, None] + matrix
        origins.append(paths.argmax(axis=0))
        scores = paths.max(axis=0)
        scores -= scores.max()  # keeps sums small in long texts
    state = int(scores.argmax())
    states = [state]
    for origin in reversed(origins[1:]):
        state = int(origin[state])
        states.append(state)
    return states[::-1]
