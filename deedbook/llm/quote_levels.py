"""Split messages into original and quoted text by quote level, and hash their passages for matching."""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import xxhash

_QUOTE_PREFIX = re.compile(r"(?:[ \t]*+>(?!=))++ ?")
_CODE_FENCE = re.compile(r" {0,3}(?:```|~~~)")
# Attribution lines that email clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION_VERB = re.compile(r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b")
_ATTRIBUTION_DATE = re.compile(r"(?:On|Am|Le|El) \D*+\d")
_ORIGINAL_MESSAGE_SEPARATOR = re.compile(
    r"\s*+-{2,}+ ?(?:Original Message|Ursprüngliche Nachricht|Message d'origine|Mensaje original) ?-{2,}\s*$",
    re.IGNORECASE,
)
_EMAIL_HEADER = re.compile(
    r"(?:From|Sent|Date|To|Cc|Subject|Von|Gesendet|An|Betreff|De|Envoyé|À|Objet|Para|Asunto) ?: "
)
_PARAGRAPH_END = re.compile(r"\n\s*\n")
_SENTENCE_END = re.compile(r"(?<=[.!?]) ")


class MessagePart(NamedTuple):
    """A block of raw message lines, treated as a quote if any of its ``levels`` is linked to a source message."""

    levels: list[int]
    text: str


class Message(NamedTuple):
    """A parsed message: the text of each quote level with markers stripped, and the message parts.

    Parts for quotes introduced by an attribution or separator have empty text.
    """

    levels: dict[int, str]
    parts: list[MessagePart]


def split_message(text: str) -> Message:
    """Group a message's lines by quote level. Level 0 is the author's own text; attribution lines are dropped.

    A line's level is its number of leading ``>`` markers, plus one for each preceding "Original Message" separator.
    A fenced code block keeps the level of its opening fence, and ``>=`` is not a marker. Marked lines that follow
    neither a separator nor an attribution could be a prompt or an arrow, so their text is retained in the parts.
    """
    blocks = [
        (level, list(lines))
        for level, lines in groupby(_parse_lines(text), itemgetter(0))
    ]
    levels = defaultdict(list)
    parts = []
    is_attributed = False
    for (level, lines), (next_level, _) in zip(blocks, [*blocks[1:], (0, None)]):
        _, after_separator, contents, raw_lines = zip(*lines)
        block_text = body = "\n".join(contents).rstrip().lstrip("\n")
        if next_level > level:
            body = _strip_attribution(block_text)
        if body:
            levels[level].append(body)
        if not level:
            parts.append(
                MessagePart([], "\n".join(raw_lines) if body == block_text else body)
            )
            is_attributed = body != block_text or is_attributed and not body
        elif is_attributed or any(after_separator):
            parts.append(MessagePart([level], ""))
        elif parts and parts[-1].levels:
            # Adjacent quoted blocks share the same levels list, so they are kept or removed together.
            parts[-1].levels.append(level)
            parts.append(MessagePart(parts[-1].levels, "\n".join(raw_lines)))
        else:
            parts.append(MessagePart([level], "\n".join(raw_lines)))
    merged_parts = [
        MessagePart(sorted({*part_levels}), "\n".join(part.text for part in group))
        for part_levels, group in groupby(parts, itemgetter(0))
    ]
    return Message(
        {level: "\n\n".join(levels[level]) for level in sorted(levels)}, merged_parts
    )


def hash_passages(levels: dict[int, str]) -> tuple[list[tuple], list[tuple]]:
    """Return two lists of ``(level, hash, weight)`` tuples for quote matching: full levels and individual sentences.

    Hashing ignores differences in case, whitespace and line breaks. A full level has weight 1, and a second hash that
    includes the next deeper level has weight 3: many messages say "Yes.", but few in reply to the same question.
    A sentence is weighted by its fraction of the level's length.
    """
    paragraphs = {
        level: list(map(_normalize_text, _PARAGRAPH_END.split(text)))
        for level, text in levels.items()
    }
    texts = {
        level: " ".join(filter(None, parts)) for level, parts in paragraphs.items()
    }
    level_hashes = [(level, _hash(text), 1) for level, text in texts.items()]
    level_hashes += [
        (level, _hash(f"{text}\n{texts[level + 1]}"), 3)
        for level, text in texts.items()
        if level + 1 in texts
    ]
    sentence_weights = Counter()
    for level, parts in paragraphs.items():
        sentences = [
            sentence for part in parts if part for sentence in _SENTENCE_END.split(part)
        ]
        total_length = sum(map(len, sentences))
        for sentence in sentences:
            sentence_weights[level, _hash(sentence)] += len(sentence) / total_length
    return level_hashes, [(*key, weight) for key, weight in sentence_weights.items()]


def _parse_lines(text: str) -> Iterator[tuple[int, bool, str, str]]:
    """Yield each line's quote level, whether it follows a separator, its content without markers, and the raw line."""
    separator_count = 0
    fence_depth = None
    in_headers = False
    for line in text.splitlines():
        prefix = prefix_match[0] if (prefix_match := _QUOTE_PREFIX.match(line)) else ""
        depth = prefix.count(">")
        content = line[len(prefix) :]
        if fence_depth is not None and depth > fence_depth:
            depth = fence_depth
            content = line.split(">", fence_depth)[-1]
        if _CODE_FENCE.match(content):
            fence_depth = None if depth == fence_depth else depth
        elif depth != fence_depth:
            fence_depth = None
        if _ORIGINAL_MESSAGE_SEPARATOR.match(content):
            separator_count = separator_count + 1
            in_headers = True
        elif not (in_headers := in_headers and bool(_EMAIL_HEADER.match(content))):
            yield separator_count + depth, separator_count > 0, content, line


def _strip_attribution(text: str) -> str:
    """Remove a trailing attribution such as "Kim wrote:", including its date if that is wrapped onto its own line."""
    before_last, _, last_line = text.rpartition("\n")
    if not (last_line.endswith(":") and _ATTRIBUTION_VERB.search(last_line)):
        return text
    before_previous, _, previous_line = before_last.rpartition("\n")
    is_wrapped = (
        _ATTRIBUTION_DATE.match(previous_line)
        and previous_line[-1] not in ".!?"
        and not _ATTRIBUTION_DATE.match(last_line)
    )
    return (before_previous if is_wrapped else before_last).rstrip()


def _normalize_text(text: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def _hash(passage: str) -> int:
    return xxhash.xxh3_64_intdigest(passage.encode()) - (1 << 63)
