"""Vectorized byte-pair encoding (BPE) of a batch of words in a single trie traversal.

Removing the last token of an encoding gives the encoding of the remaining prefix. Each trie node
therefore only needs its last token: the one token ending there that is compatible with the preceding
token, meaning that BPE would not merge across their boundary. Words with a common prefix share this
state, and all nodes at the same depth are processed together with array operations.
"""

import json
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from feedhouse.llm.batches import lengths_to_offsets, get_value_offsets
from feedhouse.llm.tokens.text_encoder import ID_TYPE, bytes_to_token

# Symbols are bytes. If the vocabulary has an end-of-word suffix, this offset is added to a word's last byte.
_END_OF_WORD_OFFSET = 256
_ALPHABET_SIZE = 2 * _END_OF_WORD_OFFSET

# These only limit memory use: the number of words per trie and of token pairs cached per long word.
_WORDS_PER_TRIE = 1 << 16
_PAIR_CACHE_SIZE = 1 << 14

# Vectorization only pays off with many nodes per depth, so up to _SMALL_BATCH_WORDS words
# longer than _SHORT_WORD_LENGTH are encoded individually.
_SMALL_BATCH_WORDS = 200
_SHORT_WORD_LENGTH = 32


@lru_cache(maxsize=1)
def trie_encoder(definition: str) -> "TrieEncoder":
    """Return the encoder for a tokenizer's JSON definition, cached per process."""
    return TrieEncoder(json.loads(definition)["model"])


class TrieEncoder:
    """Byte-level BPE encoder with merges indexed for last-token lookup. Encoding accumulates no state."""

    def __init__(self, model: dict):
        if model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("Subword prefixes and ignore_merges are not supported.")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._end = _END_OF_WORD_OFFSET if suffix else 0
        self._size = max(vocab.values()) + 1

        symbols, merges = {}, []
        for byte in range(256):
            symbols[vocab[bytes_to_token(bytes([byte]))]] = chr(byte)
            symbols[vocab[bytes_to_token(bytes([byte])) + suffix]] = chr(
                byte + self._end
            )
        reachable = set(symbols)
        for merge in model["merges"]:
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = vocab[parts[0]], vocab[parts[1]], vocab["".join(parts)]
            if token in symbols or left not in symbols or right not in symbols:
                raise ValueError(
                    f"The merge {parts} must make a new token from two earlier ones."
                )
            symbols[token] = symbols[left] + symbols[right]
            merges.append((left, right, token))

        (left_ids, right_ids, merged_ids), ranks = np.array(merges, np.int64).reshape(
            -1, 3
        ).T, np.arange(len(merges))
        self._merges = pd.Index(left_ids * self._size + right_ids)
        self._rank, self._left, self._right = np.full((3, self._size), -1)
        self._rank[merged_ids], self._left[merged_ids], self._right[merged_ids] = (
            ranks,
            left_ids,
            right_ids,
        )
        # Some tokens are unreachable because an earlier merge always consumes part of them.
        for (left, right, token), is_compatible in zip(
            merges, self._stay_apart(left_ids, right_ids, ranks)
        ):
            if is_compatible and left in reachable and right in reachable:
                reachable.add(token)
        self._endings = _SuffixMatcher(
            {symbols[token]: token for token in reachable}, self._size
        )

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token IDs of each word. Words must be distinct and non-empty."""
        word_array = pa.array(words, pa.binary())
        packed = np.empty(len(words), object)
        sorted_indices = pc.sort_indices(word_array).to_numpy()
        lengths = pc.binary_length(word_array).to_numpy()
        is_long = lengths > np.sort(lengths)[:-_SMALL_BATCH_WORDS].max(
            initial=_SHORT_WORD_LENGTH
        )
        for index in np.flatnonzero(is_long):
            packed[index] = self._walk_alone(words[index])
        sorted_indices = sorted_indices[~is_long[sorted_indices]]
        for start in range(0, len(sorted_indices), _WORDS_PER_TRIE):
            batch_indices = sorted_indices[start : start + _WORDS_PER_TRIE]
            packed[batch_indices] = self._walk(word_array.take(batch_indices)).to_numpy(
                zero_copy_only=False
            )
        return packed.tolist()

    def _walk(self, words: pa.Array) -> pa.Array:
        """Encode sorted words by traversing their trie breadth-first.

        `last_ids[p]` is the last token of the prefix ending at position p.
        """
        offsets = get_value_offsets(words).astype(np.int64)
        symbols = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1]).astype(
            np.int16
        )
        symbols[offsets[1:] - 1] += self._end
        last_ids = np.empty(len(symbols), ID_TYPE)
        positions = offsets[:-1]
        ends = offsets[1:]
        depth = 1
        nodes = np.zeros(len(words), np.int64)
        states = np.zeros(1, np.int64)
        while len(positions):
            is_new_node = (
                np.diff(nodes * _ALPHABET_SIZE + symbols[positions], prepend=-1) != 0
            )
            node_positions = positions[is_new_node]
            states = self._endings.follow(
                states[nodes[is_new_node]], symbols[node_positions]
            )
            nodes = np.cumsum(is_new_node) - 1
            last_ids[positions] = self._last_tokens(
                states, node_positions, depth, last_ids
            )[nodes]
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            nodes = nodes[has_next]
            depth = depth + 1
        return self._read_back(last_ids, offsets)

    def _last_tokens(
        self,
        states: np.ndarray,
        positions: np.ndarray,
        depth: int,
        last_ids: np.ndarray,
    ) -> np.ndarray:
        """Find each node's last token, trying the longest candidate first.

        A token that spans the whole prefix or a single symbol needs no compatibility check.
        """
        tokens = self._endings.longest[states]
        length = self._endings.length
        pending = np.flatnonzero(length[tokens] < depth)
        while len(pending := pending[length[tokens[pending]] > 1]):
            candidates = tokens[pending]
            codes, pairs = pd.factorize(
                last_ids[positions[pending] - length[candidates]].astype(np.int64)
                * self._size
                + candidates
            )
            pending = pending[
                ~self._stay_apart(*np.divmod(pairs, self._size), len(self._merges))[
                    codes
                ]
            ]
            tokens[pending] = self._endings.shorter[tokens[pending]]
        return tokens

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the compatible token pairs.

        Undo each pair's merges in reverse rank order, checking for an earlier merge across the boundary.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            rank = self._merges.get_indexer(left * self._size + right)
            is_merged = (rank >= 0) & (rank < rank_limit)
            is_compatible[pairs[is_merged]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            left_is_later = left_rank > right_rank
            pending = np.flatnonzero(~is_merged & (left_is_later | (right_rank >= 0)))
            left = np.where(left_is_later, self._right[left], left)[pending]
            right = np.where(left_is_later, right, self._left[right])[pending]
            # On a rank tie the leftmost merge applies first, which here is the one across the boundary.
            rank_limit = np.where(left_is_later, left_rank, right_rank + 1)[pending]
            pairs = pairs[pending]
        return is_compatible

    def _read_back(self, last_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        is_token_end = np.zeros(len(last_ids), bool)
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._endings.length[last_ids[positions]]
            in_bounds = positions >= starts
            starts = starts[in_bounds]
            positions = positions[in_bounds]
        byte_offsets = (
            lengths_to_offsets(is_token_end)[offsets] * ID_TYPE.itemsize
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(last_ids[is_token_end]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def _walk_alone(self, word: bytes) -> bytes:
        """Encode a single word, one symbol at a time. Scalar version of `_walk`."""
        matcher, state, last_ids = self._endings, 0, []
        longest, shorter, length = map(
            memoryview, (matcher.longest, matcher.shorter, matcher.length)
        )
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._pair_stays_apart)
        for depth, symbol in enumerate([*word[:-1], word[-1] + self._end], 1):
            state = matcher.follow_one(state, symbol)
            token = longest[state]
            while 1 < length[token] < depth and not is_compatible(
                last_ids[-length[token]], token
            ):
                token = shorter[token]
            last_ids.append(token)
        tokens = []
        while depth:
            tokens.append(last_ids[depth - 1])
            depth -= length[tokens[-1]]
        return np.array(tokens[::-1], ID_TYPE).tobytes()

    def _pair_stays_apart(self, left: int, right: int) -> bool:
        """Return whether a single token pair is compatible. Scalar version of `_stay_apart`."""
        rank_limit = len(self._merges)
        while (
            pair := left * self._size + right
        ) not in self._merges or self._merges.get_loc(pair) >= rank_limit:
            left_rank = self._rank.item(left)
            right_rank = self._rank.item(right)
            if left_rank > right_rank:
                left = self._right.item(left)
                rank_limit = left_rank
            elif right_rank >= 0:
                right = self._left.item(right)
                rank_limit = right_rank + 1
            else:
                return True
        return False


class _SuffixMatcher:
    """Aho-Corasick automaton that finds the tokens that are suffixes of a text.

    A state represents the text's longest suffix that is also a token prefix, or 0 if there is none.
    To list the matches, start at `longest[state]` and follow `shorter[token]` repeatedly.
    """

    def __init__(self, tokens: dict[str, int], size: int):
        prefixes = sorted(
            {text[:end] for text in tokens for end in range(len(text) + 1)}, key=len
        )
        states = {text: state for state, text in enumerate(prefixes)}
        edges, fallbacks, longest = [-1], [0], [-1]
        for text in prefixes[1:]:
            suffix = text[1:]
            while suffix not in states:
                suffix = suffix[1:]
            edges.append(states[text[:-1]] * _ALPHABET_SIZE + ord(text[-1]))
            fallbacks.append(states[suffix])
            longest.append(tokens.get(text, longest[states[suffix]]))
        self._edges = pd.Index(edges)
        self._fallbacks = np.array(fallbacks)
        self.longest = np.array(longest)

        token_ids = list(tokens.values())
        self.length, self.shorter = np.zeros((2, size), np.int64)
        self.length[token_ids] = [len(text) for text in tokens]
        self.shorter[token_ids] = self.longest[
            self._fallbacks[[states[text] for text in tokens]]
        ]

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and input symbol."""
        next_states = np.empty_like(states)
        pending = np.arange(len(states))
        while len(pending):
            next_states[pending] = targets = self._edges.get_indexer(
                states * _ALPHABET_SIZE + symbols[pending]
            )
            states = self._fallbacks[states[targets < 0]]
            pending = pending[targets < 0]
        return next_states

    def follow_one(self, state: int, symbol: int) -> int:
        """Return the next state for one input symbol. Scalar version of `follow`."""
        while (edge := state * _ALPHABET_SIZE + symbol) not in self._edges:
            state = self._fallbacks.item(state)
        return self._edges.get_loc(edge)
