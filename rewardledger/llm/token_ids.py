"""Token ids of many texts at once, equal to those of the tokenizers library.

A byte-level BPE tokenizer never merges across a space that a visible character follows. So a text's ids are those
of its space-led words in a row, and a batch of texts needs each different word encoded only once. Texts in which
this doesn't hold (two spaces in a row, a space at the end, or an added token such as ``<|endoftext|>``) are encoded whole.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A space before another white-space or control character, or at the end.
GLUED = r"\x20(?:[\x00-\x20\x7F-\x{A0}\p{Z}]|\z)"
#: Texts are encoded in groups of about this many bytes.
GROUP_BYTES = 4 << 20
#: Marks for words that were met once, by their hash.
PLACES = 1 << 23
#: New words are encoded in lines of this many.
LINE = 200


class TextEncoder:
    """Encodes texts with a tokenizer file of the tokenizers library.

    It remembers ``limit`` new words, and as many older ones. Those that occur again move on, so frequent words are never lost.
    """

    def __init__(self, path: str, limit: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.met = bytearray(PLACES)
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values(), default=-1) + 1
        self.starts_word = np.zeros(self.size, bool)
        self.starts_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def learn(self, words: list[str]) -> list[bytes]:
        """The ids of words that a space leads."""
        lines = [words[k : k + LINE] for k in range(0, len(words), LINE)]
        found = []
        for encoding in self.tokenizer.encode_batch_fast([" " + " ".join(line) for line in lines], add_special_tokens=False):
            ids = np.array(encoding.ids, "<u4")
            at = [*(4 * np.flatnonzero(self.starts_word[ids])).tolist(), 4 * len(ids)]
            raw = ids.tobytes()
            found += [raw[a:b] for a, b in zip(at, at[1:])]
        return found

    def group(self, texts: pa.Array) -> Iterator[np.ndarray]:
        odd = pc.match_substring_regex(texts, GLUED)
        for token in self.added:
            odd = pc.or_(odd, pc.match_substring(texts, token))
        odd = odd.to_numpy(zero_copy_only=False)
        words = pc.split_pattern(pc.replace_with_mask(texts, pa.array(odd), pa.scalar("", texts.type)), " ")
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # An empty word stands only before a text's first space, or is a whole empty text.
        ids = [self.known.get(w) if w else b"" for w in different]
        if missing := [k for k, found in enumerate(ids) if found is None]:
            for k in missing:
                ids[k] = self.older.get(different[k])
            new = [k for k in missing if ids[k] is None]
            for k, found in zip(new, self.learn([different[k] for k in new]), strict=True):
                ids[k] = found
            if len(self.known) + len(missing) > self.limit:
                self.known, self.older, self.met = {}, self.known, bytearray(PLACES)
            for k in missing:
                # Most words never come back, so a word is remembered when it is met again.
                place = hash(different[k]) % PLACES
                if self.met[place]:
                    self.known[different[k]] = ids[k]
                self.met[place] = 1
        firsts = coded.indices.to_numpy()[bounds[:-1]].tolist()
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        ends = np.cumsum(sizes)
        pool = np.frombuffer(b"".join(ids), "<u4")
        codes = coded.indices.to_numpy()
        counts = sizes[codes]
        # The first word of a text has no space before it, so it has ids of its own.
        counts[bounds[:-1]] = 0
        done = np.concatenate([[0], np.cumsum(counts)])
        place = np.repeat(((ends - sizes)[codes] - done[:-1]).astype(np.int32), counts)
        place += np.arange(len(place), dtype=np.int32)
        ids = pool[place]
        for k, (a, b) in enumerate(zip(done[bounds[:-1]], done[bounds[1:]], strict=True)):
            if odd[k]:
                yield self.whole(texts[k].as_py())
            elif first := different[firsts[k]]:
                yield np.concatenate([self.whole(first), ids[a:b]])
            else:
                yield ids[a:b]

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; a null text has none."""
        group = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                # Only the group at hand is copied.
                yield from self.group(pc.fill_null(texts[a:b].cast(pa.large_string()), ""))
        pa.default_memory_pool().release_unused()


@functools.lru_cache(1)
def encoder(path: str, words: int = 500_000) -> TextEncoder:
    """The encoder of this process: later tasks of the same Python worker find its words learnt."""
    return TextEncoder(path, words)
