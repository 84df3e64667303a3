"""Byte-pair token ids of whole Arrow text columns.

Tokens never cross from a word into the white space after it, so a text's ids
are those of its words, each with the white space before it. Most words of a
column repeat, and each distinct one is encoded once.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import tiktoken

from orderlens.llm.words import Words, span_hashes, split_words

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that isn't ASCII; a text that holds some is encoded as a whole.
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: The token between texts, whose id follows those of the rank file. A text that
#: holds it is encoded as a whole too.
ADDED = "<|endoftext|>"


class Tokens:
    """Encodes columns with a rank file of base64 tokens and their ids."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={ADDED: max(ranks.values()) + 1})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]

    def _encode(self, text: bytes, added: bool = False) -> np.ndarray:
        text = text.decode("utf-8", "replace")
        return np.array(self.encoding.encode(text, allowed_special="all") if added else self.encoding.encode_ordinary(text), np.uint32)

    def _distinct(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some spans, one after the other, and where each span's begin.
        Each span is white space and a word, so all are encoded as one text; a
        line break goes before one that begins a text, and is taken out after."""
        spans = [data[a:b].tobytes() for a, b in zip(starts, ends)]
        bare = np.array([s[:1] not in (b" ", b"\t", b"\n", b"\v", b"\f", b"\r") for s in spans], bool)
        spans = [b"\n" + s if x else s for s, x in zip(spans, bare)]
        ids = self._encode(b"".join(spans))
        at = np.append(0, np.cumsum(self.sizes[ids]))  # bytes before each id
        bounds = np.searchsorted(at, np.append(0, np.cumsum([len(s) for s in spans])))
        keep = np.ones(len(ids), bool)
        keep[bounds[:-1][bare]] = False
        return ids[keep], bounds - np.append(0, np.cumsum(bare))

    def encode_words(self, words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the ``chosen`` words in lower case (A-Z) after a space, one
        word after the other, and where each word's begin."""
        spans = [b" " + words.data[a:b].tobytes().lower() for a, b in zip(words.starts[chosen], words.ends[chosen])]
        ids = self._encode(b"".join(spans))
        at = np.append(0, np.cumsum(self.sizes[ids]))
        bounds = np.searchsorted(at, np.append(0, np.cumsum([len(s) for s in spans])))
        if (np.diff(bounds) < 1).any() or (at[bounds] != np.append(0, np.cumsum([len(s) for s in spans]))).any():
            # White space that isn't ASCII has joined two words.
            each = [self._encode(s) for s in spans]
            return np.concatenate(each), np.append(0, np.cumsum([len(e) for e in each]))
        return ids, bounds

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's
        begin; null counts as empty."""
        texts = texts.fill_null("")
        words = split_words(texts)
        before = np.append(0, words.ends[:-1])[:len(words.ends)]
        sizes = pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        offsets = np.append(0, np.cumsum(sizes))
        first = words.bounds[:-1][words.counts > 0]
        before[first] = offsets[:-1][words.counts > 0]
        _, one, which = np.unique(span_hashes(words.data, before, words.ends), return_index=True, return_inverse=True)
        ids, bounds = self._distinct(words.data, before[one], words.ends[one])
        counts = np.diff(bounds)[which]
        ends = np.cumsum(counts)
        flat = ids[np.repeat(bounds[which] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
        edges = np.append(0, ends)[words.bounds]

        # White space after the last word, and texts with other white space or the added token.
        last = np.where(words.counts > 0, words.ends[words.bounds[1:] - 1] if len(words.ends) else 0, offsets[:-1])
        added = pa.compute.match_substring(texts, ADDED).to_numpy(zero_copy_only=False)
        whole = added | pa.compute.match_substring_regex(texts, WIDE_SPACE).to_numpy(zero_copy_only=False)
        special = np.flatnonzero(whole | (last < offsets[1:]))
        if not len(special):
            return flat, edges
        parts, lengths, done = [], np.diff(edges), 0
        for t in special:
            parts.append(flat[edges[done]:edges[t] if whole[t] else edges[t + 1]])
            own = self._encode(words.data[offsets[t] if whole[t] else last[t]:offsets[t + 1]].tobytes(), added[t])
            parts.append(own)
            lengths[t] = len(own) + (0 if whole[t] else lengths[t])
            done = t + 1
        return np.concatenate([*parts, flat[edges[done]:]]), np.append(0, np.cumsum(lengths))
