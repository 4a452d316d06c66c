"""Tokenizer files, loaded as encoders that also tell where each token starts."""

import json
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import regex
import sentencepiece
import tiktoken
import tokenizers

# The byte-level pre-tokenizer's split rule. The alternatives that need no look-ahead are grouped, which lets the regex
# engine match them without backtracking.
BYTE_LEVEL_SPLIT = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# Places that a pre-tokenizer splits whatever stands further left or right. Every supported one splits before a single
# space between two visible characters. No alternative of the byte-level rule runs from a visible character into white
# space, or from a letter or digit into punctuation, so it also splits there.
VISIBLE_CHAR_PATTERN = r"[\p{L}\p{N}\p{P}]"
WORD_BOUNDARY = regex.compile(
    rf"(?<={VISIBLE_CHAR_PATTERN})(?= {VISIBLE_CHAR_PATTERN})"
)
BYTE_LEVEL_PIECE_BOUNDARY = regex.compile(
    r"(?<=[\p{L}\p{N}\p{P}\p{S}])(?=[\x20\x09-\x0D])|(?<=[\p{L}\p{N}])(?=\p{P})"
)

# tiktoken's regex engine runs out of stack on endless white space, so longer strings go to `tokenizers` instead.
TIKTOKEN_CHARS = 100_000


class Encoder(ABC):
    """Turns text into token ids, adding no special tokens and neither truncating nor padding."""

    stable_boundary = WORD_BOUNDARY
    longest_special = 0

    @abstractmethod
    def ids(self, text: str) -> np.ndarray:
        """The ids, as unsigned 32-bit numbers."""

    @abstractmethod
    def ids_and_starts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids, and for each the index of the character in which its token starts."""


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file, which travels with the tasks."""

    suffix: str
    content: bytes
    byte_ranks: dict[bytes, int] | None = None
    special_ids: dict[str, int] | None = None

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read the file `name` in `folder`, by default the folder that ``TOKENIZER_DIR`` names."""
        suffix = os.path.splitext(name)[1]
        if suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        with open(
            os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), name), "rb"
        ) as file:
            content = file.read()
        if suffix == ".json" and _is_plain_byte_bpe(definition := json.loads(content)):
            return cls(suffix, content, *_byte_ranks(definition))
        return cls(suffix, content)

    def encoder(self) -> Encoder:
        """A new encoder for this tokenizer."""
        if self.suffix == ".model":
            return SentencePieceEncoder(self.content)
        return ByteLevelEncoder(self) if self.byte_ranks else JsonEncoder(self.content)


class JsonEncoder(Encoder):
    """Any tokenizer of the `tokenizers` library."""

    def __init__(self, content: bytes) -> None:
        self.tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.longest_special = max((len(token.content) for token in added), default=0)

    def ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def ids_and_starts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, np.uint32), np.array(
            [start for start, _ in encoding.offsets], np.int64
        )


class ByteLevelEncoder(Encoder):
    """A plain byte-level BPE, run by tiktoken, which gives the ids of `tokenizers` in a tenth of the time."""

    stable_boundary = BYTE_LEVEL_PIECE_BOUNDARY

    def __init__(self, file: TokenizerFile) -> None:
        self.file = file
        self.encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=file.byte_ranks,
            special_tokens=file.special_ids,
        )
        self.longest_special = max(map(len, file.special_ids), default=0)
        tokens = file.byte_ranks | {
            name.encode(): token_id for name, token_id in file.special_ids.items()
        }
        self.token_bytes = np.zeros(self.encoding.n_vocab, np.int64)
        self.token_bytes[list(tokens.values())] = list(map(len, tokens))
        self.for_long_texts: JsonEncoder | None = None

    def ids(self, text: str) -> np.ndarray:
        if len(text) <= TIKTOKEN_CHARS:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        self.for_long_texts = self.for_long_texts or JsonEncoder(self.file.content)
        return self.for_long_texts.ids(text)

    def ids_and_starts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self.ids(text)
        lengths = self.token_bytes[ids]
        character_of_byte = (
            np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80) - 1
        )
        return ids, character_of_byte[np.cumsum(lengths) - lengths]


class SentencePieceEncoder(Encoder):
    """A sentencepiece model."""

    def __init__(self, content: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.processor.encode(text), np.uint32)

    def ids_and_starts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self.processor.encode(text, return_type="offset_mapping")
        return np.array(encoding["ids"], np.uint32), np.array(
            [start for start, _ in encoding["offsets"]], np.int64
        )


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Whether the tokenizer only splits by the byte-level rule and then merges in the order of its ids."""
    model = definition["model"]
    splitter = definition.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or splitter.get("type") != "ByteLevel"
        or not splitter.get("use_regex", True)
    ):
        return False
    options = [definition.get("normalizer"), splitter.get("add_prefix_space")]
    options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        token[name]
        for token in definition["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"][left + right] for left, right in pairs]
    ordinary = model["vocab"].keys() - {
        token["content"] for token in definition["added_tokens"]
    }
    return (
        not any(options)
        and merged_ids == sorted(merged_ids)
        and len(ordinary) == 256 + len(merged_ids)
    )


def _byte_ranks(definition: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    # A byte-level vocabulary spells printable Latin-1 bytes as themselves, and the others as U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {
        0x100 + place: byte
        for place, byte in enumerate(sorted(set(range(0x100)) - set(printable)))
    }
    special_ids = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    vocabulary = definition["model"]["vocab"].items()
    ranks = {
        name.translate(byte_of).encode("latin-1"): rank
        for name, rank in vocabulary
        if name not in special_ids
    }
    return ranks, special_ids
