"""Numeric line-level features. They require no vocabulary, so they apply to any language."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from furrowlake.llm.arrays import (
    as_bytes,
    bounds,
    list_sizes,
    expand_run_lengths,
    split_words,
)

FEATURES = (
    "log_length",
    "is_blank",
    "capitals",
    "digits",
    "pauses",
    "symbols",
    "log_word_length",
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_word_pairs",
    "starts_with_capital",
    "ends_with_pause",
    "repeats_earlier_line",
)

_SPACE, _LETTER, _CAPITAL, _DIGIT, _PAUSE, _SYMBOL = _KINDS = range(6)

# Full stops and commas of Latin, Chinese, Arabic and Indic scripts. All other punctuation counts as symbols.
_PAUSE_PUNCTUATION = ".,。，、،।"
_SHORT_WORD_LENGTH = 3


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _SPACE
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    return _PAUSE if character in _PAUSE_PUNCTUATION else _SYMBOL


def _classify_line_characters(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's class and each line's character count, including a newline appended to every line."""
    joined = b"\n".join([*as_bytes(lines), b""]).decode(errors="replace")
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(unique_code_points[-1] + 1, np.uint8)
    class_lookup[unique_code_points] = [
        _classify_character(chr(code)) for code in unique_code_points.tolist()
    ]
    return class_lookup[code_points], np.diff(
        np.flatnonzero(code_points == ord("\n")), prepend=-1
    )


def _find_duplicates_in_group(
    group: np.ndarray, value: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of values already seen in their group, and the dictionary code of each (group, value) pair."""
    codes = (
        pa.array(group * (value.max(initial=0) + 1) + value)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    # Dictionary codes are assigned in order of first appearance.
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0, codes


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's ``FEATURES``, each line's length excluding whitespace, and each text's line count."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(lines_by_text.flatten())
    line_counts = list_sizes(lines_by_text)

    char_classes, char_counts = _classify_line_characters(lines)
    flat_indices = (
        np.repeat(np.arange(len(lines)) * len(_KINDS), char_counts) + char_classes
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(lines) * len(_KINDS)
    ).reshape(-1, len(_KINDS))
    lengths = char_counts - class_counts[:, _SPACE]
    line_offsets = bounds(char_counts)

    words, word_counts = split_words(lines)
    word_line_ids = expand_run_lengths(word_counts)[0]
    encoded = words.dictionary_encode()
    is_repeated, word_ids = _find_duplicates_in_group(
        word_line_ids, encoded.indices.to_numpy()
    )
    prev_word_ids = np.concatenate([[-1], word_ids])[:-1]
    is_short = (
        pc.utf8_length(encoded.dictionary).to_numpy()[encoded.indices.to_numpy()]
        <= _SHORT_WORD_LENGTH
    )

    def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.bincount(word_line_ids[mask], minlength=len(lines)) / np.maximum(
            word_counts, 1
        )

    def compute_char_ratio(char_class: int) -> np.ndarray:
        return class_counts[:, char_class] / np.maximum(lengths, 1)

    features = {
        "log_length": np.log1p(lengths),
        "is_blank": lengths == 0,
        "capitals": compute_char_ratio(_CAPITAL),
        "digits": compute_char_ratio(_DIGIT),
        "pauses": compute_char_ratio(_PAUSE),
        "symbols": compute_char_ratio(_SYMBOL),
        "log_word_length": np.log1p(lengths / np.maximum(word_counts, 1)),
        "short_words": compute_word_ratio(is_short),
        "stuttered_words": compute_word_ratio(word_ids == prev_word_ids),
        "repeated_words": compute_word_ratio(is_repeated),
        "repeated_word_pairs": compute_word_ratio(
            _find_duplicates_in_group(prev_word_ids, word_ids)[0]
        ),
        "starts_with_capital": char_classes[line_offsets[:-1]] == _CAPITAL,
        "ends_with_pause": char_classes[line_offsets[1:] - 2] == _PAUSE,
        "repeats_earlier_line": _find_duplicates_in_group(
            expand_run_lengths(line_counts)[0],
            lines.dictionary_encode().indices.to_numpy(),
        )[0],
    }
    return np.column_stack([features[name] for name in FEATURES]), lengths, line_counts
