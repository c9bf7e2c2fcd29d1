"""The forward pass of many short strings at once, over the prefix tree of a piece vocabulary.

All strings advance together: first every position follows the tree as far as
pieces go, then the best score is found for all first positions, all second
ones and so on. The cost of a numpy call is so shared by thousands of strings.
"""

from __future__ import annotations

import numpy as np

#: No character has this number; it stands between strings.
BETWEEN = 0x1FFFFF


class PieceTree:
    def __init__(self, known: dict[str, tuple[int, float]]):
        nodes = {"": 0}
        for piece in known:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        keys = np.array([nodes[x[:-1]] << 21 | ord(x[-1]) for x in nodes if x], np.int64)
        order = np.argsort(keys)
        self.keys, self.next = keys[order], order + 1
        self.ids, self.scores = np.full(len(nodes), -1, np.int32), np.zeros(len(nodes))
        for piece, (number, score) in known.items():
            self.ids[nodes[piece]], self.scores[nodes[piece]] = number, score
        self.single = np.zeros(BETWEEN + 1, bool)
        self.single[[BETWEEN, *(ord(x) for x in known if len(x) == 1)]] = True

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and tree node of all pieces in the strings."""
        at, node, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        length = 0
        while len(at):
            key = node << 21 | codes[at + length]
            slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[slot] == key
            at, node, length = at[hit], self.next[slot[hit]], length + 1
            whole = self.ids[node] >= 0
            found.append((at[whole], at[whole] + length, node[whole]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def best_ways(self, strings: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray, list[str]]:
        """For each string its best ids, their score, and what the second best loses.

        Strings with a character that is no piece are left out and returned last. Ties go to the longer last piece.
        """
        sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        codes = np.frombuffer("\0".join([*strings, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        codes[np.cumsum(sizes) - 1] = BETWEEN
        plain = np.logical_and.reduceat(self.single[codes], np.cumsum(sizes) - sizes) if strings else np.zeros(0, bool)
        left_out = [strings[i] for i in np.flatnonzero(~plain)]
        codes, sizes = codes[np.repeat(plain, sizes)], sizes[plain]
        if not len(sizes):
            return [], np.zeros(0), np.zeros(0), left_out
        ends = np.cumsum(sizes) - 1
        begins = ends + 1 - sizes

        start, end, node = self._edges(codes)
        depth = end - np.repeat(begins, sizes)[end]
        order = np.argsort((depth * len(codes) + end) * len(codes) + start)
        start, end, node, depth = start[order], end[order], node[order], depth[order]
        best, loss = np.zeros(len(codes)), np.zeros(len(codes))
        came, piece = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int32)
        steps = np.searchsorted(depth, np.arange(1, sizes.max() + 1))
        for low, high in zip(steps[:-1], steps[1:]):
            total = best[start[low:high]] + self.scores[node[low:high]]
            first = np.flatnonzero(np.append(True, np.diff(end[low:high]) != 0))
            here, top = end[low:high][first], np.maximum.reduceat(total, first)
            is_top = total == np.repeat(top, np.diff(np.append(first, high - low)))
            chosen = np.minimum.reduceat(np.where(is_top, np.arange(high - low), high), first)
            total[chosen] = -np.inf
            best[here], loss[here] = top, top - np.maximum.reduceat(total, first)
            came[here], piece[here] = start[low:high][chosen], self.ids[node[low:high][chosen]]

        least, at, who, walked = np.full(len(sizes), np.inf), ends, np.arange(len(sizes)), []
        counts = np.zeros(len(sizes), np.int64)
        while len(who):
            least[who] = np.minimum(least[who], loss[at])
            walked.append((who, piece[at]))
            counts[who] += 1
            at = came[at]
            more = at > begins[who]
            at, who = at[more], who[more]
        stops = np.cumsum(counts)
        ids = np.zeros(stops[-1], np.int32)
        for back, (who, last) in enumerate(walked, 1):
            ids[stops[who] - back] = last
        data, cuts = ids.tobytes(), (stops * 4).tolist()
        return [data[a:b] for a, b in zip([0, *cuts], cuts)], best[ends], least, left_out
