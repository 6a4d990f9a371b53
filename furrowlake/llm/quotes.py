"""Separate a message's own content from quoted text."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby

import xxhash

_QUOTE_PREFIX = re.compile(r"(?:[ \t]*>)*")
_CODE_FENCE = "```"

# Email client attribution lines (English, Spanish, French and German) and original or forwarded message headers.
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|escribió|a écrit|schrieb\b.{0,200}) ?:\s*$"
)
_ORIGINAL_MESSAGE_HEADER = re.compile(
    r"\s*-{2,} ?(?:original|forwarded) message ?-{2,}\s*$", re.IGNORECASE
)

# Matches a sentence end or a blank line. The leading character class lets the regex engine skip all other characters.
_PASSAGE_END = re.compile(r"[.!?。！？\n](?:(?<=[.!?])\s+|(?<=[。！？])|(?<=\n)\s*\n)")
_NON_WORD_CHARS = re.compile(r"[^\w\0]+")
_ASCII_NON_WORD_BYTES = bytes(
    code for code in range(128) if _NON_WORD_CHARS.match(chr(code))
)


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and its text without the quote prefix. Attribution lines are dropped.

    Each leading ``>`` adds a level, as does each preceding "Original Message" header, except inside fenced code.
    """
    lines, header_count, in_code_block = [], 0, False
    for line in text.split("\n"):
        prefix = "" if in_code_block else _QUOTE_PREFIX.match(line)[0]
        in_code_block ^= line.lstrip().startswith(_CODE_FENCE)
        if not in_code_block and _ORIGINAL_MESSAGE_HEADER.match(line):
            header_count += 1
            continue
        level = header_count + prefix.count(">")
        if lines and level > lines[-1][0]:
            prev_idx = -2 if len(lines) > 1 and not lines[-1][1].strip() else -1
            if lines[prev_idx][0] < level and _ATTRIBUTION.search(lines[prev_idx][1]):
                del lines[prev_idx]
        lines.append((level, line[len(prefix) :]))
    return lines


def _normalize_text(text: str) -> str:
    if text.isascii():
        return text.encode().lower().translate(None, _ASCII_NON_WORD_BYTES).decode()
    return _NON_WORD_CHARS.sub(
        "", unicodedata.normalize("NFKC", text).casefold().replace(" ", "")
    )


def passages(text: str) -> Iterator[str]:
    """Split text into sentences, normalized to lowercase word characters to ignore line wrapping and typography."""
    return filter(None, _normalize_text(_PASSAGE_END.sub("\0", text)).split("\0"))


def parse_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the unquoted text, and the quote level (0 if unquoted), hash and length of each distinct passage."""
    unquoted_blocks, fingerprints = [], set()
    for level, lines in groupby(parse_quote_levels(text), key=lambda line: line[0]):
        block = "\n".join(line for _, line in lines)
        fingerprints.update(
            (level, xxhash.xxh3_64_intdigest(passage) - 2**63, len(passage))
            for passage in passages(block)
        )
        if level == 0 and block.strip():
            unquoted_blocks.append(block.strip("\r\n"))
    return "\n\n".join(unquoted_blocks), sorted(fingerprints)
