"""Flat-array representation of texts split into sentences, where each sentence is a set of words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthline.llm.batches import run_start_mask

# Maximum words per sentence. Longer sentences are split so that unpunctuated text does not form one unbounded sentence.
SENTENCE_WORDS = 24

# Minimum number of consecutive single letters that are merged into one spelled-out word.
SPELLED_OUT_LETTERS = 4


@dataclass(frozen=True)
class Sentences:
    """`words` indexes `vocabulary`. Sentence i begins at ``words[starts[i]]`` and belongs to text ``texts[i]``."""

    vocabulary: list[str]
    words: np.ndarray
    starts: np.ndarray
    texts: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts at line breaks and terminal punctuation. Words are lowercased and stripped of non-alphanumerics."""
        tokens_by_text = pc.utf8_split_whitespace(
            pc.replace_substring(texts, "\n", " . ")
        )
        tokens = tokens_by_text.flatten().dictionary_encode()
        text_ids = tokens_by_text.value_parent_indices().to_numpy()
        unique_tokens = tokens.dictionary
        token_ids = tokens.indices.to_numpy()
        is_sentence_end = pc.match_substring_regex(unique_tokens, r"[.!?。]$").to_numpy(
            zero_copy_only=False
        )[token_ids]
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(unique_tokens), r"[^\pL\pM\pN]+", ""
        ).dictionary_encode()
        vocabulary, word_ids = (
            normalized.dictionary.to_pylist(),
            normalized.indices.to_numpy()[token_ids],
        )
        word_lengths = pc.utf8_length(normalized.dictionary).to_numpy()[word_ids]

        is_word = word_lengths > 0
        run_starts = np.flatnonzero(run_start_mask(word_lengths == 1, text_ids))
        run_lengths = np.diff(run_starts, append=len(word_ids))
        is_spelled_out = (word_lengths[run_starts] == 1) & (
            run_lengths >= SPELLED_OUT_LETTERS
        )
        for start, end in zip(
            run_starts[is_spelled_out],
            (run_starts + run_lengths)[is_spelled_out],
            strict=True,
        ):
            vocabulary.append(
                "".join(vocabulary[letter_id] for letter_id in word_ids[start:end])
            )
            word_ids[start], is_word[start + 1 : end] = len(vocabulary) - 1, False

        word_ids, text_ids, segment_ids = (
            word_ids[is_word],
            text_ids[is_word],
            (np.cumsum(is_sentence_end) - is_sentence_end)[is_word],
        )
        positions = np.arange(len(word_ids))
        segment_offsets = positions - np.maximum.accumulate(
            positions * run_start_mask(text_ids, segment_ids)
        )
        is_sentence_start = segment_offsets % SENTENCE_WORDS == 0
        packed_keys = np.sort(np.cumsum(is_sentence_start) << 32 | word_ids)
        sentence_ids, word_ids = np.divmod(
            packed_keys[run_start_mask(packed_keys)], 1 << 32
        )
        return cls(
            vocabulary,
            word_ids.astype(np.int32),
            np.flatnonzero(run_start_mask(sentence_ids)),
            text_ids[is_sentence_start],
            len(texts),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of distinct words in each sentence."""
        return np.diff(self.starts, append=len(self.words))
