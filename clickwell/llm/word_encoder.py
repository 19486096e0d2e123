"""Token ids of texts, encoding each distinct word once.

Tokenizers that lower-case, drop white space and split there and at punctuation
encode every word on its own, so the ids of a text are those of its words in
order. Corpora repeat most
words, hence each Python worker keeps a dictionary from word to ids and hands
only unseen words to the tokenizer.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable

#: Words kept per worker before the dictionary starts anew; about 200 bytes each.
CACHED_WORDS = 800_000


#: Signs that are a token by themselves after letters and digits.
SIGNS = (b",", b".")


_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """``encode`` gives each text's ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.ids: dict[bytes, bytes] = {}

    def encode(self, texts: Iterable[bytes]) -> list[bytes]:
        # bytes.split() cuts at ASCII white space only; other white space stays
        # inside a word, where the tokenizer itself deals with it.
        split = [text.split() for text in texts]
        if len(self.ids) > CACHED_WORDS:
            self.ids.clear()
        self._learn(set().union(*split).difference(self.ids))
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]

    def _learn(self, new: set[bytes]) -> None:
        """Add words to the dictionary.

        Many words have the ids of one that occurs more often: capitals don't
        matter to a tokenizer that lower-cases, and a comma or full stop after
        letters and digits is a token by itself. Words with other signs stay whole:
        signs in a row belong together, and special tokens are written with them."""
        letters = [word for word in new if word.isalnum()]
        signed = [word for word in new.difference(letters) if word.endswith(SIGNS) and word[:-1].isalnum()]
        lower, bodies = [word.lower() for word in letters], [word[:-1].lower() for word in signed]
        plain = list(new.difference(letters, signed).union(lower, bodies, SIGNS).difference(self.ids))
        encoded = self.tokenizer.encode_batch_fast([word.decode("utf-8", "replace") for word in plain], add_special_tokens=False)
        self.ids.update(zip(plain, [array("I", e.ids).tobytes() for e in encoded], strict=True))
        self.ids.update(zip(letters, map(self.ids.__getitem__, lower), strict=True))
        signs = {sign[0]: self.ids[sign] for sign in SIGNS}
        self.ids.update(zip(signed, [self.ids[body] + signs[word[-1]] for word, body in zip(signed, bodies, strict=True)], strict=True))


def word_encoder(tokenizer_file: str) -> WordEncoder:
    """This Python worker's encoder for the file, made at first use."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def groups_by_size(rows: Iterable[tuple], text_at: int = 1, most_bytes: int = 4 << 20) -> Iterable[list[tuple]]:
    """Consecutive rows, cut so that each group holds about ``most_bytes`` of text."""
    group, held = [], 0
    for row in rows:
        group.append(row)
        held += len(row[text_at]) + 64
        if held >= most_bytes:
            yield group
            group, held = [], 0
    if group:
        yield group


def text_rows(batches, *columns: str) -> Iterable[tuple]:
    """Rows of Arrow batches as tuples; binary columns arrive as bytes."""
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns), strict=True)
