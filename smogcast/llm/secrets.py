"""Find credentials in texts: known shapes, and literals assigned to sensitive names.

Three fixed patterns find assignments to a few well-known names, access keys and long
hexadecimal strings.  Beside them, the assignments of source code and configuration
are read as pairs of a name and a literal: quoted strings, joined strings, bare values
and references to names that were given a literal earlier.  Each literal is scored by
the words of the name it ends up in and by its own characters.  A constant that flows
into a sensitive name is reported where its literal stands.  In ``name: type = literal``
the name before the colon gets the literal.  Time and memory grow with the text's length,
whatever it holds.

Offsets count code points.  Null texts are empty; they have no secrets.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Shorter runs can't contain a match, so the lengths may stand in the patterns.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# Possessive repeats and the look behind keep every pattern below linear in the text.
TARGET = re.compile(r"""(?<![\w.-])[\d.-]*+([A-Za-z_][\w.-]*+)["'\]]{0,2}+[ \t]*+(:=|=>|[:=])""", re.ASCII)
# What may be a type and the equals sign after it, as in ``: Optional[str] =`` or ``: &'static str =``.
ANNOTATION = re.compile(r"""[ \t]*+(&?[^\n=:;"&]++)(=)(?![=>])(?=([ \t]*+)(\S))""")
TYPE = re.compile(r"""(?:&(?:'\w++[ \t]++)?+)?+[A-Za-z_][\w.]*+\??+[ \t]*+(?:\|[ \t]*+[A-Za-z_][\w.]*+\??+[ \t]*+)*+""", re.ASCII)
STRING = re.compile(r'"((?:[^"\\\n]|\\.)*+)"|\'((?:[^\'\\\n]|\\.)*+)\'')
REFERENCE = re.compile(r"\$?\{?([A-Za-z_][\w.]*+)\}?", re.ASCII)
BARE = re.compile(r"[^\s\"'`,;(){}\[\]<>$][^\s\"'`,;(){}\[\]<>]*+")
# ``b=`` in ``a=b=c``: another assignment, whose value belongs to both names.
CHAINED = re.compile(r"[A-Za-z_][\w.-]*+=(?![=\s])", re.ASCII)
GAP = re.compile(r"[ \t]*+(?:\+[ \t]*+)?")
# How strongly a word in a name says that the value is a credential.
NAME_WORDS = {
    "apikey": 3, "auth": 1, "cred": 2, "credential": 3, "credentials": 3, "key": 1, "pass": 2, "passphrase": 3,
    "passwd": 3, "password": 3, "private": 1, "pwd": 3, "secret": 3, "signing": 1, "token": 2, "access": 1,
}
PLACEHOLDER = re.compile(r"(?i)(change_?me|example|placeholder|redacted|your[_-]|todo|none|null|true|false|\*+|x+|\.+)")
LEAST_CHARS, LEAST_SCORE = 6, 5
HEAD = 12  # longer than any placeholder word
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,value_start:int,value_end:int>>"
REPLACEMENT = "[secret]"

Span = tuple[int, int, int, int, int]  # start, kind's place, end, start and end of the value


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns."""
    found: list[Span] = []
    low = text.lower()
    if any(h in low for h in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end(), *m.span(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), *m.span()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end(), *m.span()) for m in HEX.finditer(text)]


def name_score(name: str) -> int:
    words = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower()
    return sum(NAME_WORDS.get(w, 0) for w in re.split(r"[^a-z]+", words))


@dataclass(eq=False)
class Value:
    """What a name was given: one literal, or earlier values joined together.

    Joined values refer to their parts, so a constant that grows line by line takes no copies.
    """

    size: int
    head: str
    spaces: bool
    kinds: int
    counts: Counter[str]
    span: tuple[int, int] | None = None
    parts: tuple[Value, ...] = ()

    @staticmethod
    def literal(text: str, start: int, end: int) -> Value:
        value = text[start:end]
        kinds = sum(1 << i for i, k in enumerate(("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")) if re.search(k, value))
        return Value(len(value), value[:HEAD], bool(re.search(r"\s", value)), kinds, Counter(value), (start, end))

    @staticmethod
    def joined(parts: list[Value]) -> Value:
        if len(parts) == 1:
            return parts[0]
        counts, kinds = parts[0].counts.copy(), 0
        for part in parts[1:]:
            for c, n in part.counts.items():
                counts[c] += n
        for part in parts:
            kinds |= part.kinds
        return Value(sum(p.size for p in parts), "".join(p.head if p.size <= HEAD else p.head + " " for p in parts)[:HEAD],
                     any(p.spaces for p in parts), kinds, counts, None, tuple(parts))

    def score(self) -> int:
        """0 for words and placeholders, up to 4 for long random strings."""
        if self.size < LEAST_CHARS or self.spaces or self.size <= HEAD and PLACEHOLDER.fullmatch(self.head):
            return 0
        bits = -sum(n / self.size * math.log2(n / self.size) for n in self.counts.values())
        kinds = self.kinds.bit_count()
        return (kinds >= 2) + (kinds >= 3) + (bits >= 2.5) + (bits >= 3.5)


def after_type(text: str, at: int) -> int:
    """Where the value starts in ``name: type = value``, from the colon on; ``at`` itself if there is no type."""
    found = ANNOTATION.match(text, at)
    if not found or not (found[1][-1] in " \t" or found[4] in "\"'"):
        return at
    outside, depth = [], 0
    for piece in re.split(r"([\[\]<>])", found[1]):
        if piece in ("[", "<"):
            depth += 1
        elif piece in ("]", ">"):
            depth -= 1
        elif not depth:
            outside.append(piece)
        if depth < 0:
            return at
    return found.end(2) if not depth and TYPE.fullmatch("".join(outside)) else at


def assignments(text: str) -> list[tuple[str, Value]]:
    """Each assignment's name and value in order; a name seen before stands for its value."""
    constants: dict[str, Value] = {}
    out: list[tuple[str, Value]] = []
    chain: list[tuple[str, Value]] = []
    begin = 0

    def assign(name: str, value: Value) -> None:
        constants[name] = value
        out.append((name, value))

    for target in TARGET.finditer(text):
        if target.start(2) < begin:  # the equals sign after a type
            continue
        name, begin = target[1], target.end()
        if target[2] == ":":
            begin = after_type(text, begin)
        at, parts = GAP.match(text, begin).end(), []
        if chained := CHAINED.match(text, at):
            chain.append((name, Value.literal(text, *chained.span())))
            continue
        while True:
            if m := STRING.match(text, at):
                parts.append(Value.literal(text, *m.span(1 if m[1] is not None else 2)))
            elif (m := REFERENCE.match(text, at)) and m[1] in constants:
                parts.append(constants[m[1]])
            elif not parts and (m := BARE.match(text, at)):
                parts.append(Value.literal(text, *m.span()))
            else:
                break
            gap = GAP.match(text, m.end())
            if "+" not in gap[0]:
                break
            at = gap.end()
        value = Value.joined(parts) if parts else None
        if value:
            assign(name, value)
        for outer, start in reversed(chain):
            value = Value.joined([start, value]) if value else start
            assign(outer, value)
        chain.clear()
    return out


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans' union, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def assigned_spans(text: str, taken: list[Span]) -> list[Span]:
    """Literals of sensitive names, unless a fixed pattern covers all of them.

    A literal of which a fixed pattern takes only the start counts whatever its score.
    """
    covered, known = merged((s[0], s[2]) for s in taken), merged((s[3], s[4]) for s in taken)

    def around(spans: list[tuple[int, int]], at: int) -> tuple[int, int]:
        i = bisect_right(spans, (at, math.inf))
        return spans[i - 1] if i else (0, 0)

    found: set[tuple[int, int]] = set()
    seen: set[int] = set()
    for name, value in assignments(text):
        if not (sensitive := name_score(name)):
            continue
        if sensitive + value.score() >= LEAST_SCORE:
            waiting = [value]
        else:
            waiting = [v for v in (value, *value.parts) if v.span and around(known, v.span[0])[1] > v.span[0]]
        while waiting:
            if id(part := waiting.pop()) in seen:
                continue
            seen.add(id(part))
            waiting += part.parts
            if part.span and part.span[0] < part.span[1] and around(covered, part.span[0])[1] < part.span[1]:
                found.add(part.span)
    return [(start, 3, end, start, end) for start, end in found]


def find_secrets(text: str) -> list[Span]:
    """All spans by start, then by kind."""
    spans = base_spans(text)
    if "=" in text or ":" in text:
        spans += assigned_spans(text, spans)
    return sorted(spans)


def secret_spans(text: Column) -> Column:
    """Spans of the secrets in a text column."""

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "value_start", "value_end")
        kind = pa.list_(pa.struct([(n, pa.string() if n == "kind" else pa.int32()) for n in names]))
        return pa.array([[dict(zip(names, (KINDS[k], a, b, c, d))) for a, k, b, c, d in find_secrets(t.as_py() or "")]
                         for t in texts], kind)

    return spans(text)


def redact_text(text: str) -> str:
    """The text with the value of each secret replaced."""
    out, at = [], 0
    for start, end in merged((s[3], s[4]) for s in find_secrets(text)):
        out += [text[at:start], REPLACEMENT]
        at = end
    return "".join([*out, text[at:]])


def redact_secrets(text: Column) -> Column:
    """A text column without its secrets; nulls stay null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([None if (s := t.as_py()) is None else redact_text(s) for t in texts], pa.string())

    return redact(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s.kind != KINDS[-1])
    return found.select("doc_id", *[count(k) for k in KINDS[:3]], F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))
