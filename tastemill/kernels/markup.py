"""Extract elements from an HTML page with a lenient, single-pass parser.

Spark's `xpath` functions reject malformed markup, and most crawled pages are malformed. This parser closes
an element at its own end tag, an ancestor's end tag or the end of the page, and ignores unmatched end tags.
The contents of comments, scripts and styles are not parsed and are excluded from the surrounding text.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from tastemill.functions.text import WHITE_SPACE

# The HTML elements that never have content.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG_BODY = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_COMMENT = r"!--.*?(?:-->|\Z)"
_RAW_ELEMENT = (
    rf"(script|style)(?=[\s/>])({_TAG_BODY})>(.*?)(?:</\1(?=[\s/>])[^>]*+>|\Z)"
)
_TAG = rf"(/?)([a-z][^\s/>]*+)({_TAG_BODY})>"
_DECLARATION_OR_TRUNCATED_TAG = r"[!?/a-z][^>]*+>?"
_MARKUP = re.compile(
    f"<(?:{_COMMENT}|{_RAW_ELEMENT}|{_TAG}|{_DECLARATION_OR_TRUNCATED_TAG})",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
# `_MARKUP.split` alternates between one text segment and the capture groups above.
_STRIDE = _MARKUP.groups + 1
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


@dataclass(frozen=True)
class Selector:
    """The CSS selector `inside tag.css_class[name="value"]:nth-of-type(nth)`; only the tag is required."""

    tag: str
    css_class: str | None = None
    attribute: tuple[str, str] | None = None
    nth: int | None = None
    inside: "Selector | None" = None

    def accepts(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether a start tag matches, ignoring the `nth` and `inside` constraints."""
        has_class = (
            self.css_class is None
            or self.css_class in attributes.get("class", "").split()
        )
        return (
            tag == self.tag
            and has_class
            and (self.attribute is None or self.attribute in attributes.items())
        )


@dataclass(frozen=True)
class Field:
    """A field to extract: the text or an `attribute` of the first match, or of all matches if `every` is set.

    The text of a script or style element is its raw source.
    """

    name: str
    selector: Selector
    attribute: str | None = None
    every: bool = False


@dataclass(eq=False)
class _Step:
    """One selector in a descendant chain, with its matches on the current page."""

    selector: Selector
    outer: "_Step | None"
    matches: "list[_Match]"
    n_open: int = 0


@dataclass(slots=True)
class _Match:
    """An element that matched `steps`. Its text spans the segments in the range [`first_piece`, `end_piece`)."""

    steps: list[_Step]
    attributes: dict[str, str]
    source: str | None
    first_piece: int
    end_piece: int | None = None

    def close(self, segment_idx: int) -> None:
        self.end_piece = segment_idx
        for step in self.steps:
            step.n_open -= 1

    def value(self, attribute: str | None, segments: list[str]) -> str | None:
        if attribute:
            return self.attributes.get(attribute)
        if self.source is not None:
            return self.source
        inner_segments = segments[self.first_piece : self.end_piece]
        return "".join(
            [
                unescape(segment).strip(WHITE_SPACE)
                for segment in inner_segments
                if segment
            ]
        )


class PageReader:
    """Reusable parser that extracts a fixed list of fields from each page."""

    def __init__(self, fields: Sequence[Field]):
        self._steps: list[_Step] = []
        self._fields = [(field, self._add_step(field.selector)) for field in fields]
        self._tags = {step.selector.tag for step in self._steps}
        # Cache parsed start tags, since pages from the same site repeat them heavily.
        self._examine = lru_cache(maxsize=4096)(self._attributes_and_steps)

    def _add_step(self, selector: Selector) -> _Step:
        self._steps.append(
            _Step(selector, selector.inside and self._add_step(selector.inside), [])
        )
        return self._steps[-1]

    def _attributes_and_steps(
        self, tag: str, body: str
    ) -> tuple[dict[str, str], list[_Step]]:
        attributes = {
            name.lower(): unescape("".join(value))
            for name, *value in _ATTRIBUTE.findall(body)
        }
        return attributes, [
            step for step in self._steps if step.selector.accepts(tag, attributes)
        ]

    def _open(
        self, tag: str, body: str, source: str | None, nth: int, segment_idx: int
    ) -> _Match | None:
        """Register an element with every step it matches. `nth` is its position among siblings with the same tag."""
        attributes, candidates = self._examine(tag, body)
        steps = [
            s
            for s in candidates
            if s.selector.nth in (None, nth) and (not s.outer or s.outer.n_open)
        ]
        match = _Match(steps, attributes, source, segment_idx) if steps else None
        for step in steps:
            step.matches.append(match)
            step.n_open += 1
        return match

    def _walk(self, tokens: list[str | None]) -> None:
        """Scan a page's tags and record matches. Elements are identified by the index of the next text segment."""
        stack = [("", 0, None)]
        open_counts = defaultdict(int)
        sibling_counts = defaultdict(int)
        tags = zip(*(tokens[group::_STRIDE] for group in range(1, _STRIDE)))
        for segment_idx, (
            raw_tag,
            raw_body,
            source,
            is_closing,
            tag,
            body,
        ) in enumerate(tags, 1):
            tag = (tag or raw_tag or "").lower()
            if tag and not is_closing:
                match = None
                if tag in self._tags:
                    sibling_key = stack[-1][1], tag
                    sibling_counts[sibling_key] += 1
                    match = self._open(
                        tag,
                        body or raw_body or "",
                        source,
                        sibling_counts[sibling_key],
                        segment_idx,
                    )
                stack.append((tag, segment_idx, match))
                open_counts[tag] += 1
                is_closing = raw_tag or tag in _VOID_ELEMENTS
            while is_closing and open_counts[tag]:
                closed_tag, _, match = stack.pop()
                open_counts[closed_tag] -= 1
                is_closing = closed_tag != tag
                if match:
                    match.close(segment_idx)

    def read(self, html: str | None) -> list[str | list[str | None] | None]:
        """Return one value per field. An element's text is the concatenation of its stripped text segments."""
        for step in self._steps:
            step.matches, step.n_open = [], 0
        tokens = _MARKUP.split(html or "")
        self._walk(tokens)
        segments, result = tokens[::_STRIDE], []
        for field, step in self._fields:
            values = (match.value(field.attribute, segments) for match in step.matches)
            result.append(list(values) if field.every else next(values, None))
        return result
