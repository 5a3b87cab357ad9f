"""Secrets in text: known forms, and strings that compression finds novel where secrets stand.

Passwords, tokens and keys in their usual written forms are found by patterns.
Others have no fixed form, but they are random and stand near a word such as
"key" or "credential". Each long unbroken string in such a place is measured by
how many bytes it adds when zstandard compresses it together with the text
around it, primed with a dictionary of identifiers. A name or a path adds little; a random
string adds nearly all of its information. Beside a copy of itself even a random
string adds little, but so does a name that a text uses often. A string whose
letter pairs are too rare for a name is therefore measured without its copies.

Secrets are often wrapped. A word's reach therefore passes line breaks, also
escaped ones, and goes on as long as each line brings another long string. The
whole body of a key block, from its BEGIN line to its END line, is within reach.
Random lines teach the compressor the letters of the next, so such lines are
measured beside the text around their run, not beside each other.

Keys of one kind often share a beginning, such as the name of a service or the
header of a signed token. Beside each other, only their random parts are novel, so
these are measured by themselves too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import log2
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.batches import sliced

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

# Parts of words near which a random string is likely to be a secret.
SENSITIVE = ("auth", "bearer", "credential", "key", "passphrase", "passwd", "password", "private", "pwd", "secret", "signature", "token")
NEAR = re.compile("|".join(SENSITIVE), re.IGNORECASE | re.ASCII)
SHORTEST = 16
# The letter of an escaped line break or tab belongs to no string.
UNESCAPED = r"(?:(?<!\\)|(?![nrt]))"
CANDIDATE = re.compile(rf"{UNESCAPED}[A-Za-z0-9+/_=~.-]{{{SHORTEST},}}")
WRAP = re.compile(r"(?=[\W_]*?(?:\n|\\n|\\r))(?:\\[nrt]|[\W_])*+")

# Key blocks: their border lines, and the pieces of their bodies, in which a slash may be escaped.
BORDER = re.compile(r"-{4,5} ?(BEGIN|END) ([A-Z0-9 ]+?) ?-{4,5}")
PIECE = re.compile(rf"{UNESCAPED}(?:[A-Za-z0-9+/=]|\\/)+")

# Bits of surprise from which a string is no name. Single words vary more than whole names.
RANDOM = 5.0
RANDOM_PART = 5.5
# The shortest part of a string that is judged by itself.
SHORTEST_PART = 12

# Words that make up the names of things in code and settings.
IDENTIFIERS = (
    "access account address admin application array authorization backend background boolean browser buffer build "
    "bytes cache callback certificate channel character charset class client cluster column command commit component "
    "config configuration connection const container content context controller counter credentials customer database "
    "default delete description development directory document domain download element email encoding encryption "
    "endpoint environment error event example execute export expression extension factory false field filename filter "
    "format function generator github group handler header hidden host html http https identifier image implementation "
    "import index information instance integer interface internal iterator javascript json key language length library "
    "license listener local location logger manager master message metadata method module namespace network node "
    "notification null number object operation option organization package page parameter parent parser password path "
    "pattern payload permission placeholder platform plugin point policy position prefix private process production "
    "profile project property protocol provider public query queue reader reference register registry release remote "
    "repository request resource response return route schema script search secret section secure select sequence "
    "server service session settings signature size source stack standard static status storage stream string struct "
    "style subscription support system table target template temporary test thread timeout timestamp token transaction "
    "transform true type undefined unique update upload user username utils valid validation value variable version "
    "vertical view virtual visible width window wrapper writer www.example.com/index.html"
)


class Span(NamedTuple):
    """Code points ``start`` to ``end`` of a text; the secret itself begins at ``secret_start``."""

    kind: str
    start: int
    end: int
    secret_start: int


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=12, dict_data=primed)


def marginal_bytes(candidate: str, before: str, after: str) -> int:
    """How many bytes the candidate adds to the compressed text around it."""
    size = lambda text: len(_compressor().compress(text.encode()))
    return size(before + after + candidate) - size(before + after)


def _folded(text: str) -> str:
    return re.sub(r"[^a-z0]+", " ", re.sub(r"[0-9]", "0", text.lower()))


@lru_cache(maxsize=1)
def _pairs() -> tuple[Counter, Counter]:
    known = _folded(IDENTIFIERS)
    return Counter(zip(known, known[1:])), Counter(known)


def surprise(candidate: str) -> float:
    """Mean bits of a character after the one before it, by the identifiers: about 4 in names, over 5 in random strings."""
    pairs, single = _pairs()
    text = _folded(candidate)
    bits = [-log2((pairs[a, b] + 0.1) / (single[a] + 2.8)) for a, b in zip(text, text[1:])]
    return sum(bits) / max(1, len(bits))


def random_parts(candidate: str) -> list[str]:
    """The parts of a candidate between dots or other punctuation marks that are too random for words, longest first."""
    parts = {part for marks in (r"[.=]", r"[=._~+/-]") for part in re.split(marks, candidate) if len(part) >= SHORTEST_PART}
    return sorted((part for part in parts if surprise(part) >= RANDOM_PART), key=lambda part: (-len(part), part))


def is_random(candidate: str) -> bool:
    """Whether the candidate, or a long part of it, is no name."""
    return surprise(candidate) >= RANDOM or bool(random_parts(candidate))


def _is_novel(text: str, start: int, end: int, run: tuple[int, int], around: int, novelty: float) -> bool:
    """Whether a part of the text adds at least ``novelty`` bytes a character to what stands around it.

    If it is no name, copies of it and the other lines of its run don't count as text around it.
    """
    candidate = text[start:end]
    least = novelty * len(candidate)
    if marginal_bytes(candidate, text[max(0, start - around) : start], text[end : end + around]) >= least:
        return True
    if not is_random(candidate):
        return False
    # Blanks of equal length keep the distances; the margin holds copies that the border would cut.
    margin = around + end - start
    before, after = text[max(0, run[0] - margin) : run[0]], text[run[1] : run[1] + margin]
    for copy in {candidate, _value(candidate)}:
        before, after = (part.replace(copy, " " * len(copy)) for part in (before, after))
    before, after = before[-around:], after[:around]
    if marginal_bytes(candidate, before, after) >= least:
        return True
    return any(marginal_bytes(part, before, after) >= novelty * len(part) for part in random_parts(candidate))


def _value(candidate: str) -> str:
    """What a candidate assigns, without punctuation at its ends, if that is long enough to be one itself."""
    value = candidate.strip("=._~-+/").rpartition("=")[2]
    return value if len(value) >= SHORTEST else candidate


def _blocks(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the body of every block whose BEGIN line holds a sensitive word."""
    begin = None
    for border in BORDER.finditer(text):
        if border[1] == "END" and begin and NEAR.search(begin[2]):
            yield begin.end(), border.start()
        begin = border if border[1] == "BEGIN" else None


def _occurrences(text: str, values: set[str]) -> Iterator[tuple[int, int]]:
    """Start and end of every place where one of the values stands, the longest if several do."""
    lengths: dict[str, set[int]] = {}
    for value in values:
        lengths.setdefault(value[:SHORTEST], set()).add(len(value))
    for run in CANDIDATE.finditer(text) if values else ():
        at = run.start()
        while at <= run.end() - SHORTEST:
            fitting = lengths.get(text[at : at + SHORTEST], ())
            size = max((n for n in fitting if text[at : at + n] in values), default=0)
            if size:
                yield at, at + size
            at += size or 1


def find_spans(text: str, around: int = 256, near: int = 48, novelty: float = 0.7) -> list[Span]:
    """All secrets of a text by start, then kind.

    A candidate is novel if it is within reach of a sensitive word and adds at
    least ``novelty`` bytes for each character of its own. A word reaches over
    ``near`` characters, line breaks and indents not counted, and on through
    candidates on adjoining lines; below its own line, names don't count.
    Candidates inside a span of a known form are not measured.
    What is novel in one place, and no name, is reported wherever it stands in the text.
    """
    lower = text.lower()
    spans = []
    if any(word in lower for word in ("password", "passwd", "secret", "token", "apikey", "api_key")):
        found = ((m, m.start(2)) for m in ASSIGN.finditer(text))
        spans += [Span("assign", m.start(), m.end(), at) for m, at in found if m.end() - at >= 6]
    if "AKIA" in text:
        spans += [Span("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text)]
    spans += [Span("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    if any(word in lower for word in SENSITIVE):
        taken = bytearray(len(text))
        for span in spans:
            taken[span.start : span.end] = b"\1" * (span.end - span.start)
        values = set()

        def report(start: int, end: int) -> None:
            spans.append(Span("novel", start, end, start))
            taken[start:end] = b"\1" * (end - start)

        def measure(start: int, end: int, run: tuple[int, int]) -> bool:
            if taken.find(1, start, end) >= 0 or not _is_novel(text, start, end, run, around, novelty):
                return False
            report(start, end)
            value = _value(text[start:end])
            values.update([v for v in (value, text[start:end]) if is_random(v)][:1])
            return True

        for block in _blocks(text):
            novel = False
            for piece in PIECE.finditer(text, *block):
                if len(piece[0]) >= SHORTEST:
                    novel = measure(*piece.span(), block)
                elif novel:  # the short end of the string before it
                    report(*piece.span())
        reach = re.compile(rf"(?:(?:\n\s*+)?[^\n]){{0,{near}}}(?:\n\s*+)?")
        upto = 0
        for word in NEAR.finditer(text):
            stop = reach.match(text, word.end()).end()
            upto = max(upto, word.end())
            while found := CANDIDATE.search(text, upto, stop + SHORTEST):
                run = []
                while found:
                    run.append(CANDIDATE.match(text, found.start()).span())
                    upto = run[-1][1]
                    wrap = WRAP.match(text, upto)
                    found = wrap and CANDIDATE.search(text, upto, wrap.end() + SHORTEST)
                for start, end in run:
                    # Names are common on the lines below a word, secrets are not.
                    if text.find("\n", word.end(), start) < 0 or is_random(text[start:end]):
                        measure(start, end, (run[0][0], upto))
        spans += [Span("novel", a, b, a) for a, b in _occurrences(text, values) if taken.find(0, a, b) >= 0]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_secrets(df: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """The ``keys`` columns of every row and ``spans``: kind, start, end and secret_start of each secret.

    A null or empty text has no spans.
    """
    selected = df.select(*keys, F.col(text).alias("_text"))
    empty = F.expr("cast(array() as array<struct<kind:string,start:bigint,end:bigint,secret_start:bigint>>)")
    schema = df.select(*keys, empty.alias("spans")).schema
    kind = pa.list_(pa.struct([("kind", pa.string()), *[(n, pa.int64()) for n in ("start", "end", "secret_start")]]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "_text"):
            spans = [[s._asdict() for s in find_spans(t or "")] for t in batch.column("_text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, kind)], [*keys, "spans"])

    return selected.mapInArrow(run, schema)


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every secret replaced; the words that introduce it stay."""
    parts, upto = [], 0
    for _, _, end, start in sorted(find_spans(text), key=lambda s: s.secret_start):
        if end <= upto:
            continue
        if start >= upto:
            parts += [text[upto:start], mark]
        upto = end
    return "".join([*parts, text[upto:]])


def redact_secrets(df: DataFrame, text: str, length: str | None = None) -> DataFrame:
    """All rows and columns with secrets replaced in ``text``; ``length`` names a column that counts its characters."""
    order = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, text):
            texts = [t and redact(t) for t in batch.column(text).to_pylist()]
            own = {text: pa.array(texts, batch.schema.field(text).type)}
            if length:
                field = batch.schema.field(length).type
                counts = [old if t is None else len(t) for t, old in zip(texts, batch.column(length).to_pylist())]
                own[length] = pa.array(counts, field)
            yield pa.RecordBatch.from_arrays([own.get(n, c) for n, c in zip(order, batch.columns)], order)

    return df.mapInArrow(run, df.schema)
