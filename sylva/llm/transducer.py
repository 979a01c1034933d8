"""Token counts from a BPE vocabulary compiled to a deterministic transducer.

Byte-pair encoding always splits the prefix of a text that ends at a token border the way
it splits the whole text, so the last token of every prefix is fixed by the few characters
before it. A transducer state holds just that: the longest text suffix that a piece may
still extend and, for each of its borders, the token that ends there and its token count
relative to now. Each transition carries the change in the token count.

States are compiled when a text first reaches them and kept for the life of the worker, up
to a bound; beyond it the table starts afresh. Texts are laid out in equal chunks which all
run at once from the start state. Each chunk then gets a map from the states in which it may be
entered to those in which it is left. A parallel prefix scan composes the maps, which gives the
true entry states, and chunks entered in another state than the first run took run once more.
"""

from __future__ import annotations

import numpy as np

NO_TOKEN = ""
RESET_CLASSES = 6  # 0 unassigned, 1 known single character, 2-5 characters of 1-4 fallback bytes
TEXT_END = RESET_CLASSES


class _TableFull(Exception):
    pass


class TokenTransducer:
    """Counts the tokens of texts as greedy BPE over scored pieces with byte fallback does.

    `pieces` maps each piece to its score: the adjacent pair whose joined text has the highest
    score merges first, the leftmost of equals. A space is read as `space`, and a non-empty
    text starts with one more. `max_cells` bounds the transition table.
    """

    def __init__(self, pieces: dict[str, float], space: str = "▁", max_cells: int = 48_000_000,
                 chunk: int = 1024):
        self.pieces, self.space, self.max_cells, self.chunk = pieces, space, max_cells, chunk
        self.stems = {p[:k] for p in pieces for k in range(1, len(p))}
        self.bigrams = {p[k:k + 2] for p in pieces for k in range(len(p) - 1)}
        self.joining = {c for pair in self.bigrams for c in pair}
        self._splits: dict[str, list[str]] = {}
        self._reset()

    def _reset(self) -> None:
        self.class_of = np.zeros(0x110000, np.int32)
        self.chars: list[str | None] = [None] * (TEXT_END + 1)
        self.width = 64
        start = ("", ((NO_TOKEN, 0),))
        self.states, self.ids = [start], {start: 0}
        self.next = np.full((256, self.width), -1, np.int32)
        self.added = np.zeros((256, self.width), np.int8)
        self._fill_resets(slice(None))

    def _fill_resets(self, rows) -> None:
        self.next[rows, :TEXT_END + 1] = 0
        self.added[rows, :TEXT_END + 1] = [0, 1, 1, 2, 3, 4, 0]

    def split(self, text: str) -> list[str]:
        """The tokens of a short text, by repeated merging."""
        if text not in self._splits:
            parts = list(text)
            while len(parts) > 1:
                scores = [self.pieces.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                best = max(scores)
                if best == -np.inf:
                    break
                k = scores.index(best)
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            if len(self._splits) > 500_000:
                self._splits.clear()
            self._splits[text] = parts
        return self._splits[text]

    def _classes(self, codes: np.ndarray) -> np.ndarray:
        classes = self.class_of[codes]
        if not classes.all():
            for code in np.unique(codes[classes == 0]).tolist():
                char = self.space if code == 32 else chr(code) if not 0xD800 <= code < 0xE000 else "?"
                if char in self.joining:
                    self.class_of[code] = len(self.chars)
                    self.chars.append(char)
                elif char in self.pieces:
                    self.class_of[code] = 1
                else:
                    self.class_of[code] = 1 + len(char.encode())
            if self.class_of[ord(self.space)] != self.class_of[32]:
                self.class_of[[32, ord(self.space)]] = self.class_of[[32, ord(self.space)]].max()
            if len(self.chars) > self.width:
                self._grow(len(self.next), 2 * len(self.chars))
            classes = self.class_of[codes]
        return classes

    def _grow(self, rows: int, width: int) -> None:
        if rows * width > self.max_cells and len(self.states) > 1:
            raise _TableFull
        for name, empty in (("next", -1), ("added", 0)):
            old = getattr(self, name)
            new = np.full((rows, width), empty, old.dtype)
            new[:old.shape[0], :old.shape[1]] = old
            setattr(self, name, new)
        self._fill_resets(slice(None))
        self.width = width

    def _compile(self, state: int, klass: int) -> None:
        """Add the transition of one state on one character."""
        suffix, borders = self.states[state]
        char = self.chars[klass]
        longer = suffix + char
        for k, border in enumerate(borders):
            token = longer[k:]
            if border is None or len(token) > 1 and token not in self.pieces:
                continue
            before, count = border
            if before and before[-1] + token[0] in self.bigrams:
                if self.split(before + token) == [before, token]:
                    break
            elif self.split(token) == [token]:
                break
        else:
            raise ValueError(f"no token ends at {longer!r}")
        tokens = 1 if token in self.pieces else len(token.encode())
        change = count + tokens
        keep = next(k for k in range(len(longer) + 1) if k == len(longer) or longer[k:] in self.stems)
        moved = [b and (b[0], b[1] - change) for b in borders] + [(token, 0)]
        moved = [b if k == len(longer) or longer[k:] in self.stems else None
                 for k, b in enumerate(moved)][keep:]
        if keep < len(longer) and moved[0] and moved[0][0] and moved[0][0][-1] + longer[keep] not in self.bigrams:
            moved[0] = (NO_TOKEN, moved[0][1])
        target = (longer[keep:], tuple(moved))
        if target not in self.ids:
            if len(self.states) == len(self.next):
                self._grow(len(self.next) * 5 // 4, self.width)
            self.ids[target] = len(self.states)
            self.states.append(target)
        self.next[state, klass], self.added[state, klass] = self.ids[target], change

    def _step(self, states: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cells = states * self.width + classes
        after = self.next.ravel()[cells]
        if after.min(initial=0) < 0:
            for cell in np.unique(cells[after < 0]).tolist():
                self._compile(*divmod(cell, self.width))
            after = self.next.ravel()[cells]
        return after, self.added.ravel()[cells]

    def _run(self, classes: np.ndarray) -> np.ndarray:
        """Token count changes at every character, over chunks that run side by side."""
        rows = -(-len(classes) // self.chunk)
        padded = np.full(rows * self.chunk, TEXT_END, np.int32)
        padded[:len(classes)] = classes
        steps = np.ascontiguousarray(padded.reshape(rows, self.chunk).T)
        path, added = np.empty(steps.shape, np.int32), np.empty(steps.shape, np.int8)
        states = np.zeros(rows, np.int32)
        for k in range(self.chunk):
            states, added[k] = self._step(states, steps[k])
            path[k] = states
        entries = self._entries(steps, path)
        chunks = np.flatnonzero(entries)
        states = entries[chunks]
        for k in range(self.chunk):
            if not len(chunks):
                break
            states, added[k, chunks] = self._step(states, steps[k, chunks])
            differs = states != path[k, chunks]
            chunks, states = chunks[differs], states[differs]
        return added.T.ravel()[:len(classes)]

    def _exits(self, steps: np.ndarray, path: np.ndarray, chunks: np.ndarray, states: np.ndarray) -> np.ndarray:
        """The state in which each chunk is left when entered in the given one; `path` is that from the start state."""
        left, running = path[-1, chunks], np.arange(len(chunks))
        for k in range(self.chunk):
            states, _ = self._step(states, steps[k, chunks[running]])
            differs = states != path[k, chunks[running]]  # once met, the paths stay together
            running, states = running[differs], states[differs]
            if not len(running):
                return left
        left[running] = states
        return left

    def _entries(self, steps: np.ndarray, path: np.ndarray) -> np.ndarray:
        """The state in which each chunk is entered."""
        rows = steps.shape[1]
        # Equal chunks, as in long runs of one character, share a map.
        kinds: dict[bytes, int] = {}
        kind = np.array([kinds.setdefault(chunk.tobytes(), len(kinds)) for chunk in steps.T])
        example = np.unique(kind, return_index=True)[1]
        before, after = np.divmod(np.unique(kind[:-1] * rows + kind[1:]), rows)
        # All maps together: kind and entry state in one number, and the exit state.
        keys = new = np.arange(len(kinds), dtype=np.int64) << 32
        exits = left = path[-1, example].astype(np.int64)
        while True:
            first, last = np.searchsorted(before, new >> 32), np.searchsorted(before, new >> 32, "right")
            count = last - first
            follower = after[np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)]
            new = np.setdiff1d((follower << 32) + np.repeat(left, count), keys)
            if not len(new):
                break
            left = self._exits(steps, path, example[new >> 32], (new & 0xFFFFFFFF).astype(np.int32)).astype(np.int64)
            keys, exits = np.concatenate([keys, new]), np.concatenate([exits, left])
            order = np.argsort(keys)
            keys, exits = keys[order], exits[order]
        # Each chunk's map by the places of the states among those in which it and the next one may be entered.
        first = np.searchsorted(keys, np.arange(len(kinds) + 1) << 32)
        place = np.arange(np.diff(first).max())
        pair = np.minimum(first[kind[:-1], None] + place, first[kind[:-1] + 1, None] - 1)
        maps = np.searchsorted(keys, (kind[1:, None] << 32) + exits[pair]) - first[kind[1:], None]
        reach = 1
        while reach < len(maps):  # each map then covers twice as many chunks
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
            reach *= 2
        return (keys[first[kind] + np.concatenate([[0], maps[:, 0]])] & 0xFFFFFFFF).astype(np.int32)

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text; an empty text has none."""
        lengths = np.array([len(t) + 2 if t else 1 for t in texts], np.int64)
        if not len(lengths):
            return lengths
        joined = "".join(f" {t}\n" if t else "\n" for t in texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(lengths)
        while True:
            try:
                classes = self._classes(codes)
                classes[ends - 1] = TEXT_END
                added = self._run(classes)
                break
            except _TableFull:
                limit, self.max_cells = self.max_cells, max(self.max_cells, 2 * self.next.size)
                self._reset()
                self.max_cells = limit if len(self.states) > 1 else self.max_cells
        return np.add.reduceat(added, ends - lengths, dtype=np.int64)
