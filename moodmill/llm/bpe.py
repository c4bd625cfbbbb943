"""Encode text to token ids and decode it back, using a byte-level BPE file from the tokenizers library.

Each task pre-tokenizes its texts and encodes the distinct words with a trie (`bpe_trie`). The library only
supplies the file's normaliser, pre-tokenizer and decoder. No shuffle is required.

Every input row produces one output row, including duplicates and rows with null ids, and other columns are
preserved. Null text is treated as empty and has no tokens. Texts and words are never truncated. Existing columns
with the same name as an output column are overwritten.
"""

import json
import re
import string
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from moodmill.llm.arrays import to_list_array, list_offsets, lengths_to_offsets, slices
from moodmill.llm.bpe_trie import TrieEncoder
from moodmill.llm.tasks import BATCH_BYTES, WordCache, sanitise_text, with_arrow_columns
from moodmill.llm.tokenizer_files import TokenizerFile

_IDS = "token_ids array<int>"
_DECODED = "decoded string"
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_DECODE_BATCH_TOKENS = 1 << 18

# Most whitespace-delimited chunks of Western prose are Latin-1 letters followed by at most one punctuation mark.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
_is_plain = re.compile(f"[{_LETTERS}]+[{_PUNCTUATION}]?").fullmatch


def encode(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add a `token_ids` column to `df`. Special tokens in the text are recognised, but none are inserted."""
    file = TokenizerFile.ship(df.sparkSession, tokenizer_path, Codec)
    return with_arrow_columns(
        df,
        sanitise_text(text_col),
        lambda codec, texts: [codec.encode(texts)],
        _IDS,
        BATCH_BYTES,
        file,
    )


def decode(
    df: DataFrame, tokenizer_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` text column to `df`. Null lists are treated as empty; null and unknown ids are skipped."""
    file = TokenizerFile.ship(df.sparkSession, tokenizer_path, Codec)
    ids = F.col(token_ids_col).cast("array<bigint>")
    return with_arrow_columns(
        df, ids, lambda codec, id_lists: [codec.decode(id_lists)], _DECODED, load=file
    )


def round_trip(df: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Encode and decode in a single pass, to show each text as a model will see it."""
    file = TokenizerFile.ship(df.sparkSession, tokenizer_path, Codec)

    def encode_and_decode(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return with_arrow_columns(
        df,
        sanitise_text(text_col),
        encode_and_decode,
        f"{_IDS}, {_DECODED}",
        BATCH_BYTES,
        file,
    )


class Codec:
    """Encodes and decodes Arrow arrays using a single tokenizer file."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        _check_supported(model, added_tokens)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._encoder = TrieEncoder(
            model["vocab"],
            merges,
            ByteLevel.alphabet(),
            model.get("end_of_word_suffix") or "",
        )

        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._decoder = tokenizer.decoder
        self._special = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        id_to_token = {
            token_id: token
            for token, token_id in chain(model["vocab"].items(), self._special.items())
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        sample = " ".join(["a b\t1\n2\v.\f.\r", *self._special])
        self._drops_space = self._words(sample) == [
            word for chunk in sample.split() for word in self._words(chunk)
        ]
        self._plain_spelling = self._spelling_by_character()
        self._encode_words = WordCache(self._walk_trie)
        self._encode_runs = WordCache(self._encode_texts)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. If whitespace is only a delimiter, each distinct chunk is tokenized once."""
        if not self._drops_space:
            return self._encode_texts(texts.to_pylist())
        return _encode_and_concat(pc.ascii_split_whitespace(texts), self._encode_runs)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids, including special tokens. Without a decoder, tokens are joined by spaces."""
        chunks = [
            self._decode_slice(ids[row_slice])
            for row_slice in slices(list_offsets(ids), _DECODE_BATCH_TOKENS)
        ]
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    def _decode_slice(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        offsets = list_offsets(ids)
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._names))
        )
        tokens = self._names.take(pc.if_else(in_range, flat_ids, None))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        token_lists = to_list_array(offsets, tokens)
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self._decoder.decode(row) for row in token_lists.to_pylist()], pa.string()
        )

    def _words(self, text: str) -> list[str]:
        """Split `text` into byte-level words. A special token becomes a tab (not in the alphabet) plus its id."""
        words = []
        for part in self._around_special(text):
            if part in self._special:
                words.append(f"\t{self._special[part]}")
            else:
                words += [word for word, _ in self._split(self._normalise(part))]
        return words

    def _spelling_by_character(self) -> dict[int, str] | None:
        """Build a translation table from `_is_plain` text to its space-separated `_words`, or None if unsupported."""
        table = {
            ord(char): " " * (char in _PUNCTUATION) + "".join(self._words(char))
            for char in _LETTERS + _PUNCTUATION
        }
        samples = [_LETTERS + _LETTERS[::-1] + mark for mark in _PUNCTUATION]
        is_valid = all(
            sample.translate(table).split(" ") == self._words(sample)
            for sample in samples
        )
        return (
            table
            if is_valid
            and all(
                set(token).difference(_LETTERS, _PUNCTUATION) for token in self._special
            )
            else None
        )

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        table = self._plain_spelling
        pretokenized = (
            (
                text.translate(table)
                if table and _is_plain(text)
                else " ".join(self._words(text))
            )
            for text in texts
        )
        return _encode_and_concat(
            pc.split_pattern(pa.array(pretokenized, pa.string()), " "),
            self._encode_words,
        )

    def _walk_trie(self, words: list[str]) -> pa.ListArray:
        encodings = self._encoder.encode(
            word for word in words if word and word[0] != "\t"
        )
        encodings |= {
            "": (),
            **{f"\t{token_id}": (token_id,) for token_id in self._special.values()},
        }
        return pa.array([encodings[word] for word in words], pa.list_(pa.int32()))


def _encode_and_concat(parts: pa.ListArray, encode_parts: WordCache) -> pa.ListArray:
    """Encode the strings in each row of `parts` and concatenate their token ids."""
    ids = encode_parts(parts.flatten())
    return to_list_array(list_offsets(ids)[list_offsets(parts)], ids.flatten())


def _check_supported(model: dict, added_tokens: list[dict]) -> None:
    if model.get("type") != "BPE":
        raise ValueError(f"not a BPE tokenizer: {model.get('type')}")
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(
            f"tokenizer options that are not supported: {', '.join(unsupported)}"
        )
