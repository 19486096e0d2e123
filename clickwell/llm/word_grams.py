"""Byte n-grams of words, counted and looked up with arrays.

The language models here read a text word by word: a word's bytes are
predicted from the bytes before them, starting at a word-start mark, and white
space ends the word. A word's score then does not depend on its neighbours, so
each distinct word of a batch is scored once, however often it occurs.

An n-gram is held in 64 bits: its bytes, the predicted one on top, below a tag
byte with their number. Dropping the oldest byte is a shift; dropping the
predicted one is a mask.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Context bytes that fit beside the predicted byte and the tag.
MOST_CONTEXT = 6
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[32, *range(9, 14)]] = True
_LONG_WORD = 256


def tagged(code: np.ndarray, n_bytes: int) -> np.ndarray:
    return code | np.uint64(n_bytes << 56)


def shorter(code: np.ndarray, n_bytes: int) -> np.ndarray:
    """Grams of ``n_bytes`` without their oldest byte."""
    return tagged((code & np.uint64((1 << 56) - 1)) >> np.uint64(8), n_bytes - 1)


def context(code: np.ndarray, n_bytes: int) -> np.ndarray:
    """Grams of ``n_bytes`` without the predicted byte."""
    return tagged(code & np.uint64((1 << 8 * (n_bytes - 1)) - 1), n_bytes - 1)


def find(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Positions of ``codes`` in the ascending ``table``; -1 where absent."""
    if not len(table):
        return np.full(len(codes), -1)
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return np.where(table[at] == codes, at, -1)


def summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes, ascending, with the sums of their counts."""
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, dtype=int)
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


class Words:
    """The words of some texts (UTF-8), with each distinct word held once.

    ``keys``: 64-bit hashes of the distinct words, ascending; ``of_token``: for
    each token, its word's position in ``keys``; ``bounds``: text ``i`` has the
    tokens from ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: list[bytes]):
        joined = b" " + b" ".join(texts) + b" " * 9
        data = np.frombuffer(joined, dtype="uint8")
        spaces = _SPACES[data]
        starts, ends = np.flatnonzero(spaces[:-1] > spaces[1:]), np.flatnonzero(spaces[:-1] < spaces[1:])
        starts += 1
        ends += 1
        text_starts = 1 + np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.bounds = np.searchsorted(starts, text_starts)
        self.keys, first, self.of_token = self._distinct(joined, starts, ends)
        self._data, self._starts, self._ends = data, starts[first], ends[first]
        #: Predicted bytes of each distinct word, its closing space included.
        self.sizes = self._ends - self._starts + 1

    @classmethod
    def _distinct(cls, joined: bytes, starts: np.ndarray, ends: np.ndarray, at_once: int = 1 << 18) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes of the words, a token that has each, and each token's
        hash by position. Words are hashed some at a time, to save memory."""
        parts = [np.unique(cls._hashes(joined, starts[at:at + at_once], ends[at:at + at_once]), return_index=True, return_inverse=True)
                 for at in range(0, max(1, len(starts)), at_once)]
        keys, first, position = np.unique(np.concatenate([part[0] for part in parts]), return_index=True, return_inverse=True)
        tokens = np.concatenate([part[1] + n * at_once for n, part in enumerate(parts)])[first]
        bounds = np.cumsum([0, *(len(part[0]) for part in parts)])
        return keys, tokens, np.concatenate([position[bound:][part[2]].astype("int32") for bound, part in zip(bounds, parts, strict=False)])

    @staticmethod
    def _hashes(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        eight = np.ndarray((len(joined) - 7,), dtype="<u8", buffer=joined, strides=(1,))
        length = ends - starts
        hashes = length.astype("uint64") * np.uint64(0x9E3779B97F4A7C15)
        left = np.arange(len(starts))
        for at in range(0, _LONG_WORD, 8):
            left = left[length[left] > at] if at else left
            if not len(left):
                break
            missing = np.maximum(8 - (length[left] - at), 0).astype("uint64") * np.uint64(8)
            block = (eight[starts[left] + at] << missing) >> missing
            mixed = (hashes[left] ^ block) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            hashes[left] = mixed ^ (mixed >> np.uint64(29))
        if (length > _LONG_WORD).any():
            from xxhash import xxh64_intdigest

            for i in np.flatnonzero(length > _LONG_WORD):
                hashes[i] = xxh64_intdigest(joined[starts[i]:ends[i]])
        return hashes

    def per_text(self, of_word: np.ndarray) -> np.ndarray:
        """Sums over each text's tokens of a value per distinct word."""
        if of_word.ndim > 1:
            return np.stack([self.per_text(column) for column in of_word.T], axis=1)
        return self.per_text_of_tokens(of_word[self.of_token])

    def per_text_of_tokens(self, of_token: np.ndarray) -> np.ndarray:
        """Sums over each text's tokens of a value per token."""
        sums = np.concatenate([[0.0], np.cumsum(of_token, dtype="float64")])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def repeated(self, within: int = 64) -> np.ndarray:
        """Which tokens repeat, with the word before them, a pair of words that
        their text has among the ``within`` words before."""
        size = np.diff(self.bounds)
        text = np.repeat(np.arange(len(size)), size)
        follows = np.flatnonzero(text[1:] == text[:-1]) + 1
        pairs = self.of_token[follows - 1].astype("int64") * len(self.keys) + self.of_token[follows]
        by_pair = np.argsort(pairs, kind="stable")
        pairs, at = pairs[by_pair], follows[by_pair]
        result = np.zeros(len(self.of_token), dtype=bool)
        result[at[1:]] = (pairs[1:] == pairs[:-1]) & (at[1:] - at[:-1] <= within) & (text[at[1:]] == text[at[:-1]])
        return result

    def phrases(self, mean_words: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of consecutive runs of words, the first token of each run, and
        the runs' bounds per text, like ``bounds``. A run ends after a word whose
        hash is a multiple of ``mean_words``, so equal passages are cut alike."""
        keys = self.keys[self.of_token]
        begins = np.concatenate([[True], keys[:-1] % np.uint64(mean_words) == 0])[:len(keys)]
        begins[self.bounds[:-1][self.bounds[:-1] < len(keys)]] = True
        first = np.flatnonzero(begins)
        # Odd numbers from 1 on within each run tell its words' places apart; all in one array.
        mixed = np.arange(1, 2 * len(keys) + 1, 2, dtype="uint64")
        mixed -= np.repeat(2 * first.astype("uint64"), np.diff(np.append(first, len(keys))))
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= keys
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        hashes = np.add.reduceat(mixed, first) if len(first) else keys
        return hashes, first, np.searchsorted(first, self.bounds)

    def spelled(self, at_once: int = 1 << 13, of: np.ndarray | None = None) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Groups of distinct words (those at ``of``, or all) with all their predicted bytes: the words,
        each byte's preceding seven bytes and itself in one number, the number
        of context bytes since the word start, and where each word begins."""
        all_starts, all_ends = (self._starts, self._ends) if of is None else (self._starts[of], self._ends[of])
        for at in range(0, len(all_starts), at_once):
            starts, ends = all_starts[at:at + at_once], all_ends[at:at + at_once]
            length = ends - starts + 2  # the space before, the word, the space after
            offsets = np.cumsum(length) - length
            place = np.arange(length.sum()) - np.repeat(offsets, length)
            spelling = np.full(len(place) + 7, 32, dtype="uint8")
            spelling[7:] = self._data[np.repeat(starts - 1, length) + place]
            spelling[7 + offsets] = 32
            spelling[7 + offsets + length - 1] = 32
            eight = np.ndarray((len(place),), dtype="<u8", buffer=spelling.tobytes(), strides=(1,))
            predicted = place > 0
            yield slice(at, at + len(starts)), eight[predicted], place[predicted], offsets - np.arange(len(offsets))

    def gram_counts(self, weights: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """All grams with up to ``order`` context bytes, and their counts in
        texts where each distinct word occurs ``weights`` times."""
        found, used = [], np.flatnonzero(weights)
        weights = weights[used]
        for words, eight, place, starts in self.spelled(of=used):
            length = np.diff(np.append(starts, len(eight)))
            weight = np.repeat(weights[words], length)
            # Count each byte with its longest context; shorter ones follow by dropping bytes.
            for k in range(order, -1, -1):
                here = place == k if k < order else place >= k
                found.append((k, *summed(tagged(eight[here] >> np.uint64(8 * (7 - k)), k + 1), weight[here])))
        codes, counts, longer = [], [], (np.zeros(0, dtype="uint64"), np.zeros(0, dtype="int64"))
        for k in range(order, -1, -1):
            own = [(c, n) for level, c, n in found if level == k]
            longer = summed(np.concatenate([longer[0], *(c for c, _ in own)]), np.concatenate([longer[1], *(n for _, n in own)]))
            codes.append(longer[0])
            counts.append(longer[1])
            longer = (shorter(longer[0], k + 1), longer[1])
        return np.concatenate(codes), np.concatenate(counts)


class BackoffTable:
    """Log probabilities of one or more models under one set of grams.

    ``values[g]`` holds each model's log probability of gram ``g``'s last byte
    after its other bytes. If a gram is absent, ``backoffs[c]`` of its context
    is added and the next shorter context decides; ``unseen`` is the value of a
    byte that no gram has."""

    def __init__(self, order: int, grams: np.ndarray, values: np.ndarray, contexts: np.ndarray, backoffs: np.ndarray, unseen: np.ndarray):
        by_gram, by_context = np.argsort(grams), np.argsort(contexts)
        self.order, self.unseen = order, unseen
        self.grams, self.values = grams[by_gram], values[by_gram]
        self.contexts, self.backoffs = contexts[by_context], backoffs[by_context]

    def of_words(self, words: Words) -> np.ndarray:
        """Log probability of each distinct word, one column per model."""
        result = np.zeros((len(words.keys), self.values.shape[1]))
        for some, eight, place, starts in words.spelled():
            total = np.zeros((len(eight), self.values.shape[1]), dtype="float32")
            left = np.arange(len(eight))
            for k in range(self.order, -1, -1):
                able = place[left] >= k
                waiting, tried = left[~able], left[able]
                codes = tagged(eight[tried] >> np.uint64(8 * (7 - k)), k + 1)
                at = find(self.grams, codes)
                known = at >= 0
                total[tried[known]] += self.values[at[known]]
                missed = tried[~known]
                if k:
                    at = find(self.contexts, context(codes[~known], k + 1))
                    total[missed[at >= 0]] += self.backoffs[at[at >= 0]]
                else:
                    total[missed] += self.unseen
                left = np.concatenate([waiting, missed])
            result[some] = np.add.reduceat(total, starts, axis=0)
        return result
