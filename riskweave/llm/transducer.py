"""Streaming byte-pair encoding (BPE) and decoding, implemented as transducers with constant-size buffers.

Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), show that a merge list needs only bounded
lookahead. Token ids are serialised as little-endian unsigned 32-bit integers, the format that trainers read.
"""

import codecs
import json
import re
import struct
import unicodedata
from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_LENGTH = 48
# Maximum lookahead of the split patterns. A piece that ends at least this far from the end of the buffer is final.
SPLIT_LOOKAHEAD = 4

# Default pre-tokenization pattern for byte-level tokenizers whose config does not define one.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin letters and common punctuation are already normalised and behave the same in all Unicode versions.
_COMMON_CHARS = "".join(map(chr, [*range(0x300), *range(0x2010, 0x2028)]))
_UNCOMMON_CHAR_PATTERN = re.compile(f"[^{re.escape(_COMMON_CHARS)}]")
# Hangul vowels and final consonants, which combine with the preceding letter.
_TRAILING_JAMO = range(0x1160, 0x1200)


class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer, built from the JSON config of the tokenizers library."""

    def __init__(self, config: dict):
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            t[flag]
            for t in added_tokens
            for flag in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if model["type"] != "BPE" or any(unsupported):
            raise ValueError(
                "Only plain BPE with plain special tokens can be streamed."
            )
        self.lowers, pattern = _parse_pretokenizer_rules(config)
        self.common_split = _compile_for_common_chars(pattern)
        vocab = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.special = {token["content"]: token["id"] for token in added_tokens}
        self.tokens = {
            token_id: token for token, token_id in (vocab | self.special).items()
        }
        self.inner_symbols = {
            byte: vocab[char] for char, byte in _build_char_to_byte_map().items()
        }
        self.last_symbols = {
            byte: vocab[char + self.word_end]
            for char, byte in _build_char_to_byte_map().items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.widths, self.lookahead = self._measure(merges)
        self._products = [token for _, _, token in merges]
        self._ranks: dict[int, dict[int, int]] = defaultdict(dict)
        for rank, (left, right, _) in enumerate(merges):
            self._ranks[left][right] = rank
        self.has_decoder = config["decoder"] is not None
        self.text_rules = json.dumps(
            config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to a bounded list of symbols, lowest rank first, with ties going to the leftmost pair."""
        pair_ranks = self._ranks
        merged_ids = self._products
        no_merge = len(self._products)
        tokens = [*symbols, None]
        ranks = list(
            map(
                dict.get,
                map(pair_ranks.__getitem__, symbols),
                tokens[1:],
                repeat(no_merge),
            )
        )
        while (rank := min(ranks)) != no_merge:
            pos = ranks.index(rank)
            del tokens[pos], ranks[pos]
            token = tokens[pos] = merged_ids[rank]
            ranks[pos] = pair_ranks[token].get(tokens[pos + 1], no_merge)
            if pos:
                ranks[pos - 1] = pair_ranks[tokens[pos - 1]].get(token, no_merge)
        return tokens[:-1]

    def _measure(
        self, merges: list[tuple[int, int, int]]
    ) -> tuple[dict[int, int], int]:
        """Return each token's width in symbols, and the lookahead: how far back future input can change a token.

        Instability starts at the end of the input seen so far. A merge with an unstable right token makes its left
        token unstable too, and only later merges can propagate that further. ``lookback`` is the farthest back a
        token can start when it is the first unstable one, so its maximum is the longest such chain.
        """
        widths = dict.fromkeys(
            [*self.inner_symbols.values(), *self.last_symbols.values()], 1
        )
        lookback = dict.fromkeys(widths, 0)
        for left, right, token in merges:
            if left not in widths or right not in widths or token in widths:
                raise ValueError(
                    "Each merge must make a new token from earlier ones, or no lookahead is known."
                )
            widths[token] = widths[left] + widths[right]
            lookback[token] = lookback[left] = max(
                lookback[left], lookback[right] + widths[left]
            )
        return widths, max(lookback.values())


class Encoder:
    """Incremental encoder that takes text in chunks of any size and emits each token id once it is stable.

    Normalisation, pre-tokenization and merging each buffer a bounded suffix. Only a contiguous run of combining
    marks is buffered in full, because normalisation may reorder it. Chunks with uncommon characters are normalised
    and split by the tokenizers library, so that token ids do not depend on Python's Unicode tables.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        # Fitting the longest token guarantees progress. Having as many stable as unstable symbols keeps time linear.
        self._window = vocabulary.lookahead + max(
            vocabulary.lookahead, *vocabulary.widths.values()
        )
        self._rules = Tokenizer.from_str(vocabulary.text_rules)
        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._longest_special = len(special_tokens[0]) if special_tokens else 1
        self._known: dict[str, bytes] = {}
        self._raw = ""
        self._unsplit = ""
        self._unmerged = []

    @property
    def held(self) -> int:
        """The number of buffered characters and symbols."""
        return len(self._raw) + len(self._unsplit) + len(self._unmerged)

    def feed(self, chunk: str) -> bytes:
        """Consume a chunk and return the token ids that are now stable."""
        text = self._raw + chunk
        boundary = self._safe_cut(text)
        self._raw = text[boundary:]
        return self._push(text[:boundary], ends=False)

    def finish(self, chunk: str = "") -> bytes:
        """Consume the final chunk, flush the remaining token ids and reset the encoder for reuse."""
        text, self._raw = self._raw + chunk, ""
        return self._push(text, ends=True)

    def _safe_cut(self, text: str) -> int:
        """Return the last offset that is neither inside a special token nor before a possible combining character."""
        special_spans = [match.span() for match in self._special.finditer(text)]
        for pos in range(len(text) - self._longest_special, 0, -1):
            combines = ord(text[pos]) in _TRAILING_JAMO or unicodedata.category(
                text[pos]
            ) in ("Mn", "Mc", "Me", "Cn")
            if not combines and not any(
                start < pos < end for start, end in special_spans
            ):
                return pos
        return 0

    def _push(self, text: str, ends: bool) -> bytes:
        *segments, tail = self._special.split(text)
        ids = []
        for plain, special in zip(segments[::2], segments[1::2], strict=True):
            ids += [
                self._push_plain(plain, ends=True),
                _pack_ids([self._vocabulary.special[special]]),
            ]
        return b"".join([*ids, self._push_plain(tail, ends)])

    def _push_plain(self, text: str, ends: bool) -> bytes:
        text = self._unsplit + self._normalised(text)
        pieces, partial_piece, self._unsplit = self._pieces(text), "", ""
        start = len(text)
        while pieces and not ends:
            start = text.rindex(pieces[-1], 0, start)
            if start + len(pieces[-1]) <= len(text) - SPLIT_LOOKAHEAD:
                break
            # Only the last few characters of a long piece need to be buffered to find where it ends.
            partial_piece = pieces.pop()[:-SPLIT_LOOKAHEAD]
            self._unsplit = text[start + len(partial_piece) :]
        ids = [self._end_piece(pieces.pop(0))] if pieces and self._unmerged else []
        get_cached = self._known.get
        ids += [get_cached(piece) or self._learn(piece) for piece in pieces]
        return b"".join(ids) + self._extend_piece(partial_piece.encode())

    def _normalised(self, text: str) -> str:
        if self._rules.normalizer and _UNCOMMON_CHAR_PATTERN.search(text):
            return self._rules.normalizer.normalize_str(text)
        return text.lower() if self._vocabulary.lowers else text

    def _pieces(self, text: str) -> list[str]:
        if _UNCOMMON_CHAR_PATTERN.search(text):
            return [
                text[start:end]
                for _, (start, end) in self._rules.pre_tokenizer.pre_tokenize_str(text)
            ]
        return self._vocabulary.common_split.findall(text)

    def _learn(self, piece: str) -> bytes:
        ids = self._end_piece(piece)
        if len(self._known) >= MAX_CACHED_PIECES:
            self._known.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self._known[piece] = ids
        return ids

    def _end_piece(self, suffix: str) -> bytes:
        data = suffix.encode()
        stable_ids = self._extend_piece(data[:-1])
        symbols, self._unmerged = [
            *self._unmerged,
            self._vocabulary.last_symbols[data[-1]],
        ], []
        return stable_ids + _pack_ids(self._vocabulary.merge(symbols))

    def _extend_piece(self, data: bytes) -> bytes:
        """Merge each full window of symbols and emit the tokens that end at least ``lookahead`` before its end."""
        vocabulary = self._vocabulary
        symbols = self._unmerged
        symbols += map(vocabulary.inner_symbols.get, data)
        if len(symbols) < self._window:
            return b""
        ids, consumed = [], 0
        while (end := consumed + self._window) <= len(symbols):
            for token in vocabulary.merge(symbols[consumed:end]):
                if consumed + vocabulary.widths[token] > end - vocabulary.lookahead:
                    break
                ids.append(token)
                consumed += vocabulary.widths[token]
        del symbols[:consumed]
        return _pack_ids(ids)


class Decoder:
    """Incremental decoder from chunks of token ids to text. It buffers only the bytes of an incomplete character.

    Like the tokenizers library, it joins the raw tokens with spaces if the config defines no decoder. With
    ``readable``, it decodes their bytes instead and replaces each end-of-word suffix with a space. Unknown ids are
    skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        char_to_byte = _build_char_to_byte_map() | {" ": ord(" ")}
        self._separator = b"" if readable or vocabulary.has_decoder else b" "

        def token_to_bytes(token: str) -> bytes:
            if self._separator or token in vocabulary.special:
                return self._separator + token.encode()
            if readable and vocabulary.word_end and token.endswith(vocabulary.word_end):
                token = token.removesuffix(vocabulary.word_end) + " "
            return bytes(map(char_to_byte.get, token))

        tokens = map(vocabulary.tokens.get, range(max(vocabulary.tokens) + 2))
        self._bytes = pa.array(
            [token_to_bytes(token) if token else b"" for token in tokens], pa.binary()
        )
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = False

    def feed(self, ids: bytes) -> str:
        """Consume token ids and return the characters that are now complete."""
        tokens = self._bytes.take(
            np.minimum(np.frombuffer(ids, "<u4"), len(self._bytes) - 1)
        )
        data = tokens.buffers()[2].to_pybytes()[: tokens.total_values_length]
        if data and not self._begun:
            data, self._begun = data.removeprefix(self._separator), True
        return self._characters.decode(data)

    def finish(self, ids: bytes = b"") -> str:
        """Consume the final token ids, flush the remaining characters and reset the decoder for reuse."""
        text, self._begun = self.feed(ids), False
        return text + self._characters.decode(b"", final=True)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _parse_pretokenizer_rules(config: dict) -> tuple[bool, str]:
    """Return whether text is lowercased, and the split pattern. Raise ``ValueError`` for unsupported rules."""
    normaliser = config["normalizer"] or {"normalizers": []}
    pretokenizer = config["pre_tokenizer"] or {}
    steps = normaliser.get("normalizers", [normaliser])
    supported_steps = [{"type": "NFC"}, {"type": "Lowercase"}]
    match pretokenizer.get("pretokenizers", [pretokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pattern = _BYTE_LEVEL_SPLIT
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if regex.findall(pattern, " a  b ") == ["a", "b"]:
            supported_steps.append(
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
            )
        case _:
            raise ValueError(f"Cannot stream the splitting by {pretokenizer}.")
    if any(step not in supported_steps for step in steps):
        raise ValueError(f"Cannot stream the normalising by {normaliser}.")
    return {"type": "Lowercase"} in steps, pattern


def _compile_for_common_chars(pattern: str) -> re.Pattern:
    """Compile the pattern with each character class expanded to its common characters, which is several times faster."""

    def expand_char_class(match: re.Match) -> str:
        return f"[{re.escape(''.join(regex.findall(match[0], _COMMON_CHARS)))}]"

    return re.compile(
        re.sub(r"\[[^\]]+\]|\\p\{\w+\}|\\[sS]", expand_char_class, pattern)
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }
