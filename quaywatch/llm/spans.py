"""SQL expression builders for finding text spans by regex and replacing them. Offsets are in code points.

Spark has no function that returns the positions of all matches, and its `substr` scans from the start of the
string. These expressions run in near-linear time in the text length, regardless of the number of spans.
"""

from __future__ import annotations

from quaywatch.llm.rows import let, prefix_scan

CONTEXT_CHARACTERS = 40
_CHUNK_SIZE = 512


def find_matches(text: str, pattern: str) -> str:
    """Build SQL that returns the leftmost non-overlapping matches of `pattern`.

    Each match is a struct of `start`, `end`, `value` and `before` (the immediately preceding text).
    """
    span = (
        "named_struct('start', ends[place] - length(own), 'end', ends[place], 'value', own,"
        f" 'before', right(concat_ws('', get(found, place - 1), gaps[place]), {CONTEXT_CHARACTERS}))"
    )
    spans = let(
        f"transform(found, (own, place) -> {span})",
        gaps=f"split({text}, r'{pattern}')",
        ends=prefix_scan(
            "transform(found, (own, place) -> length(gaps[place]) + length(own))",
            "{a} + {b}",
        ),
    )
    return let(
        f"if(size(found) = 0, array(), {spans})",
        found=f"regexp_extract_all({text}, r'{pattern}', 0)",
    )


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Build SQL that replaces `spans` in `text`. The spans must be sorted by `start`.

    `replacement` may reference `span` and `width`, the length of the part not covered by an earlier span.
    A span that is fully covered by earlier spans produces no replacement.
    """
    unchanged_text = _substring(
        "reached", f"coalesce(span.start, size(chunks) * {_CHUNK_SIZE}) - reached"
    )
    segment = let(
        f"concat({unchanged_text}, if(width > 0, {replacement}, ''))",
        span=f"get({spans}, place)",
        reached="coalesce(get(reaches, place - 1), 0)",
        width="span.end - greatest(span.start, reached)",
    )
    replaced_text = let(
        f"concat_ws('', transform(sequence(0, size({spans})), place -> {segment}))",
        chunks=f"regexp_extract_all({text}, '(?s).{{1,{_CHUNK_SIZE}}}+', 0)",
        reaches=prefix_scan(f"{spans}.end", "greatest({a}, {b})"),
    )
    return f"if(size({spans}) = 0, {text}, {replaced_text})"


def _substring(start: str, length: str) -> str:
    covering_chunks = f"slice(chunks, int({start} DIV {_CHUNK_SIZE}) + 1, int(greatest({length}, 0) DIV {_CHUNK_SIZE}) + 2)"
    return f"substr(concat_ws('', {covering_chunks}), {start} % {_CHUNK_SIZE} + 1, {length})"
