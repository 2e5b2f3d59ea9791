"""Credentials in text, with multipart linking of weak candidates.

Strong patterns are reported wherever they stand: assignments to a secret's name, cloud access identifiers
and long hexadecimal runs. Many credentials have several parts, though, of which some look harmless alone:
a client id, a bare 40-character key, the address of the service. Such weak candidates are found too, and an
interval join within each text decides: a part is reported only if a complementary part lies in its scope, or it
in that one's. A part's scope is the innermost object in braces or the section of settings that holds it, however long,
and in any text the REACH characters before and after it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportlens.llm.words import blocks

REACH = 200
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ASSIGN_NAMES = (b"passw", b"secret", b"token", b"api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_LONG_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_IDENTIFIER = re.compile(r"""(?i:client|account|tenant|user|access_?key)_?(?i:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{6,}""", re.ASCII)
_IDENTIFIER_NAMES = (b"client", b"account", b"tenant", b"user", b"access")
#: A line break, also as it is written inside a JSON string.
_BREAK = r"(?:(?:\\r)?\\n|\r?\n[\x20\t]*)"
#: A long run, with the long lines that follow it and the short last line of a key in lines.
_KEY = re.compile(
    rf"""(?<![A-Za-z0-9+/=_-])(?:(?<=\\)[nrt])?([A-Za-z0-9+/_-]{{32,}}+(?:{_BREAK}[A-Za-z0-9+/_-]{{32,}}+)*+
    (?:{_BREAK}[A-Za-z0-9+/]++(?:={{1,2}}|(?={_BREAK}-----END)))?={{0,2}})(?![A-Za-z0-9+/=_-])""", re.VERBOSE
)
_ENDPOINT = re.compile(r"(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqps?|ftp)://[^\s\"'<>]+")

_BRACES = re.compile(r"""[{}]|"(?:[^"\\\n]|\\.)*+\"""")
#: Lines of a section of settings: a name with a value, a comment, or a line of a key.
_SETTINGS = re.compile(r"""(?:^[\x20\t]*(?:(?:export\x20+)?["']?[\w.-]+["']?[\x20\t]*[:=].*|[#;].*|-----.*|[A-Za-z0-9+/=_-]{16,})(?:\n|\Z))+""", re.MULTILINE)

SPANS = "array<struct<kind:string,start:long,end:long>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and `spans`, its credentials in text order.

    docs: doc_id, text; other columns are ignored. A span has a kind of KINDS and start and end in code
    points, end exclusive. Spans of one kind don't overlap; those of different kinds may. NULL and empty
    texts have none. Every row gives one row, repeated rows too, and an empty table gives an empty one.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id long, spans {SPANS}")


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """The table with every credential in `text` replaced by the mask; all other columns stay as they are."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and _masked(text, mask) for text in batch["text"].to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(redact, docs.schema)


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every credential in one text."""
    lowered = text.encode().lower()
    named = lambda names: any(name in lowered for name in names)  # far cheaper than the patterns
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6] if named(_ASSIGN_NAMES) else []
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in _LONG_HEX.finditer(text)]
    weak = [(*m.span(), "identifier") for m in _IDENTIFIER.finditer(text)] if named(_IDENTIFIER_NAMES) else []
    weak += [(*m.span(1), "key") for m in _KEY.finditer(text) if _mixed(m[1])]
    weak += [(*m.span(), "endpoint") for m in _ENDPOINT.finditer(text)] if "://" in text else []
    return sorted(found + _linked(text, found, weak), key=lambda s: (s[0], KINDS.index(s[2])))


def _mixed(run: str) -> bool:
    """Random keys mix digits and letters of both cases; words and paths don't."""
    return any(map(str.isdigit, run)) and any(map(str.isupper, run)) and any(map(str.islower, run))


def _linked(text: str, strong: list[tuple[int, int, str]], weak: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The weak candidates that complementary parts confirm.

    An identifier needs a secret in its scope, a bare key an identifier, and an endpoint both.
    """
    identifiers = [s for s in strong if s[2] == "access"] + [s for s in weak if s[2] == "identifier"]
    secrets = [s for s in strong if s[2] != "access"] + [s for s in weak if s[2] == "key"]
    if not weak or not identifiers or not secrets:
        return []
    scopes = _scopes(text, {*strong, *weak})
    identifiers, secrets = _Parts(identifiers, scopes), _Parts(secrets, scopes)
    needs = {"identifier": [secrets], "key": [identifiers], "endpoint": [identifiers, secrets]}
    return [s for s in weak if all(parts.near(s) for parts in needs[s[2]])]


def _scopes(text: str, spans: set[tuple[int, int, str]]) -> dict[tuple[int, int, str], tuple[int, int]]:
    """Start and end of each span's scope. An object that isn't closed ends with the text."""
    blocks, opened = [m.span() for m in _SETTINGS.finditer(text)], []
    for match in _BRACES.finditer(text):
        if match[0] == "{":
            opened.append(match.start())
        elif match[0] == "}" and opened:
            blocks.append((opened.pop(), match.end()))
    blocks += [(start, len(text)) for start in opened]
    scopes, around = {}, []
    blocks.sort(key=lambda block: (block[0], -block[1]))
    at = 0
    for span in sorted(spans):
        while at < len(blocks) and blocks[at][0] <= span[0]:
            around.append(blocks[at])
            at += 1
        while around and around[-1][1] <= span[0]:
            around.pop()
        start, end = around[-1] if around else span[:2]
        scopes[span] = min(start, span[0] - REACH), max(end, span[1] + REACH)
    return scopes


class _Parts:
    """Spans of one part and their scopes, for interval lookups."""

    def __init__(self, spans: list[tuple[int, int, str]], scopes: dict[tuple[int, int, str], tuple[int, int]]):
        self.scopes = scopes
        self.spans, self.reached = _Intervals(spans), _Intervals([scopes[s] for s in spans])

    def near(self, span: tuple[int, int, str]) -> bool:
        """Whether one of the spans lies in this one's scope, or this one in the scope of one of them."""
        return self.spans.meet(*self.scopes[span]) or self.reached.meet(*span[:2])


class _Intervals:
    """Intervals sorted by both ends."""

    def __init__(self, intervals: list[tuple]):
        self.starts, self.ends = sorted(s[0] for s in intervals), sorted(s[1] for s in intervals)

    def meet(self, start: int, end: int) -> bool:
        """Whether one of them meets [start, end]: all that begin early enough, less those that end too early."""
        return bisect_right(self.starts, end) > bisect_left(self.ends, start)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in (part for whole in batches for part in blocks(whole)):
        spans = [[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(text or "")] for text in batch["text"].to_pylist()]
        yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(spans, kind)], ["doc_id", "spans"])


def _masked(text: str, mask: str) -> str:
    parts, at = [], 0
    for start, end, _ in secret_spans(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]
