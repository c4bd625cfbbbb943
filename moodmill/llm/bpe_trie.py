"""Batch byte-pair encoding of words in a single trie traversal.

Dropping the last token of an encoding gives the encoding of the remaining prefix, and a token sequence is a valid
encoding if and only if every adjacent pair is compatible, i.e. a valid encoding on its own (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). A trie node therefore only needs the last token of its prefix: the
unique suffix that is a token and is compatible with the preceding token. Shared prefixes are encoded once.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

# Words rarely share prefixes beyond this depth, so the remaining suffix is stored as a single edge.
_BRANCHING_DEPTH = 32
# Words are sorted first, so small tries share about as many prefixes as one large trie would.
_WORDS_PER_TRIE = 500
_PAIR_CACHE_SIZE = 1 << 16
# Code point offset that marks an end-of-word symbol by moving it outside the byte-level alphabet.
_WORD_END_SHIFT = 0x1000
_WORD = ""


class TrieEncoder:
    """BPE encoder for words over `alphabet`, equivalent to applying `merges` in rank order, left to right."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        alphabet: Iterable[str],
        word_suffix: str,
    ):
        self._shift = _WORD_END_SHIFT if word_suffix else 0
        id_to_symbols = {}
        for symbol in alphabet:
            if symbol not in vocabulary or symbol + word_suffix not in vocabulary:
                raise ValueError(f"the vocabulary lacks the symbol {symbol!r}")
            id_to_symbols[vocabulary[symbol]] = symbol
            id_to_symbols[vocabulary[symbol + word_suffix]] = self._symbols(symbol)
        self._rank_of_pair: dict[tuple[int, int], int] = {}
        self._origin = dict.fromkeys(id_to_symbols, (-1, None, None))
        forward_refs = set()
        for rank, (first, second) in enumerate(merges):
            left, right, merged = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if left not in id_to_symbols or right not in id_to_symbols:
                forward_refs.update(
                    token_id
                    for token_id in (left, right)
                    if token_id not in id_to_symbols
                )
            elif self._stay_apart(left, right):
                id_to_symbols[merged] = id_to_symbols[left] + id_to_symbols[right]
                self._origin[merged] = rank, left, right
                self._rank_of_pair[left, right] = rank
        if forward_refs & id_to_symbols.keys():
            raise ValueError("a merge uses a token that only a later merge makes")
        self._tokens = {
            symbols: token_id for token_id, symbols in id_to_symbols.items()
        }
        self._longest = max(map(len, self._tokens))
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def encode(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Return the token ids of each distinct word. Words must be non-empty."""
        unique_words, encodings = sorted(set(words)), {}
        for start in range(0, len(unique_words), _WORDS_PER_TRIE):
            self._walk(
                self._trie(unique_words[start : start + _WORDS_PER_TRIE]), encodings
            )
        return encodings

    def _symbols(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._shift)

    def _trie(self, words: Iterable[str]) -> dict:
        """Build a trie of nested dicts keyed by edge label. Terminal nodes store their word under `_WORD`."""
        root = {}
        for word in words:
            node, edges = root, self._symbols(word)
            if len(edges) > _BRANCHING_DEPTH:
                edges = [*edges[:_BRANCHING_DEPTH], edges[_BRANCHING_DEPTH:]]
            for edge in edges:
                node = node.get(edge) or node.setdefault(edge, {})
            node[_WORD] = word
        return root

    def _walk(self, root: dict, encodings: dict[str, tuple[int, ...]]) -> None:
        """Fill `encodings` depth first. `path[n]` holds the last token of the first n symbols and its start offset."""
        get_token_id = self._tokens.get
        is_compatible = self._may_follow
        max_token_length = self._longest
        path: list[tuple] = [()]
        stack = [(0, "", edge, node) for edge, node in root.items()]
        while stack:
            depth, suffix, edge, node = stack.pop()
            del path[depth + 1 :]
            for symbol in edge:
                suffix = suffix[-max_token_length:] + symbol
                depth += 1
                for start in range(depth - 1, -1, -1):
                    token_id = get_token_id(suffix[start - depth :])
                    if token_id is not None and (
                        start == 0 or is_compatible(path[start][0], token_id)
                    ):
                        path.append((token_id, start))
                        break
            for edge, child in node.items():
                if edge != _WORD:
                    stack.append((depth, suffix, edge, child))
                    continue
                ids, start = [], depth
                while start:
                    token_id, start = path[start]
                    ids.append(token_id)
                encodings[child] = tuple(reversed(ids))

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary of two adjacent tokens at any point in their merge history.

        Repeatedly splits whichever token was merged later. Merges of equal rank apply leftmost first.
        """
        rank_limit = math.inf
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, inner_left
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, inner_right
            else:
                return True
        return False
