"""Finding passwords, tokens and keys in texts, by what a literal is assigned to.

Three fixed patterns find the usual shapes: a value after a telling word,
access key ids, and long hexadecimal strings. Beyond them, source code and
configuration are read as assignments: every ``name = value``, ``"name":
value``, ``name[...] = value`` or ``name: type = value`` gives a name and the
literals and other names its value is made of. Literals are then followed
through the names: in ``K = "..."`` and ``client.password = K`` the literal
belongs to a password. A literal counts as a secret when one of the names it
reaches is sensitive and its own text is random enough for that.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tillscope.llm.batches import runs_of_rows
from tillscope.llm.storage import free_name

# Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_LENGTH = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

# A name, with a closing quote or bracket, and an assignment sign that is no comparison, scope or address.
TARGET = re.compile(r"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)["'`]?\]?[ \t]*+(:=|=>|=(?![=~])|:(?![:/]))[ \t]*+""", re.ASCII)
# A string in triple quotes may go over several lines. A bare value ends before the next assignment sign, but
# keeps the equals signs that pad encoded bytes.
STRING = re.compile(
    r"""[bfruBFRU]{0,2}(?:(\"{3}|'{3})(?P<long>(?:\\[\s\S]|(?!\1)[^\\])*+)\1|(["'`])(?P<short>(?:\\.|(?!\3)[^\\\n])*+)\3)"""
)
BARE = re.compile(r"""[^\s"'`,;#(){}\[\]<>|&=:]++(?:=++(?![\w"'`]))?""")
NAME = re.compile(r"[A-Za-z_$][\w$.]*", re.ASCII)
# What may follow an operand: another one to join, or the sign that shows it was a type.
JOIN = re.compile(r"[ \t]*+(?:\\?\n[ \t]*+)?[+&][ \t]*+(?:\\?\n[ \t]*+)?")
AFTER_TYPE = re.compile(r"[ \t]*+=(?!=)[ \t]*+")

NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Words that make a name sensitive; "key" does so after one of the second group only.
SENSITIVE = {"password", "passwd", "passphrase", "pwd", "secret", "token", "credential", "credentials", "apikey"}
KEY_KINDS = {"access", "account", "api", "auth", "client", "encryption", "master", "private", "secret", "signing"}
# Last words of names that hold something about a secret, not the secret.
ABOUT = {
    "count", "env", "expiry", "field", "file", "header", "hint", "id", "label", "length", "limit", "name", "path",
    "policy", "prompt", "size", "ttl", "type", "uri", "url",
}
PLACEHOLDER = re.compile(r"\$\{|\{\{|<|%\(|\*\*\*|change.?me|example|placeholder|your[_-]|xxxx", re.IGNORECASE)
# Bits of randomness, by the frequencies of a literal's own characters, that make it a secret.
ENOUGH_BITS = 28


class Span(NamedTuple):
    start: int
    rank: int
    end: int
    target: str | None


def is_sensitive(name: str) -> bool:
    """Whether something of this name should not be public."""
    parts = [p.lower() for p in NAME_PARTS.findall(name)]
    if not parts or parts[-1] in ABOUT:
        return False
    return any(p in SENSITIVE or (p == "key" and i and parts[i - 1] in KEY_KINDS) for i, p in enumerate(parts))


def looks_random(literal: str, quoted: bool) -> bool:
    """Whether a literal could be a secret rather than a word, a path or a gap to fill in."""
    if re.search(r"\s", literal) or PLACEHOLDER.search(literal):
        return False
    if not quoted or literal.isalpha():
        # Plain words are values of other kinds: digits or mixed case are needed.
        mixed = re.search(r"\d", literal) if not literal.isalpha() else re.search(r"[a-z][A-Z]", literal)
        if not mixed or not re.search(r"[A-Za-z]", literal):
            return False
    size = len(literal)
    bits = -sum(n * math.log2(n / size) for n in Counter(literal).values())
    return bits >= ENOUGH_BITS


class Assignment(NamedTuple):
    name: str
    literals: list[tuple[int, int, bool]]  # start, end, quoted
    names: list[str]


def assignments(text: str) -> Iterator[Assignment]:
    """Every assignment in ``text`` with the literals and names that its value joins."""
    for target in TARGET.finditer(text):
        literals, names, at, may_be_type = [], [], target.end(), target[2] == ":"
        while True:
            if found := STRING.match(text, at):
                literals.append((*found.span("short" if found["short"] is not None else "long"), True))
            elif found := BARE.match(text, at):
                if may_be_type and (typed := AFTER_TYPE.match(text, found.end())):
                    at, may_be_type = typed.end(), False
                    continue
                if NAME.fullmatch(found[0]):
                    names.append(found[0])
                if text[found.end() : found.end() + 1] not in ("(", "["):  # neither a call nor a look-up
                    literals.append((*found.span(), False))
            if not found or not (joined := JOIN.match(text, found.end())):
                break
            at = joined.end()
        yield Assignment(target[1], literals, names)


def assigned_secrets(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, name) of every literal that reaches a sensitive name."""
    found = list(assignments(text))
    sources = defaultdict(set)
    for one in found:
        sources[one.name].update(one.names)
        sources[one.name.rpartition(".")[2]].update(one.names)
    # From each sensitive name back to all names whose value it takes.
    reached: dict[str, str] = {}
    waiting = [(name, name) for name in sorted(sources) if is_sensitive(name)]
    while waiting:
        name, target = waiting.pop()
        if name not in reached:
            reached[name] = target
            waiting += [(source, target) for source in sorted(sources.get(name, ()))]
    for one in found:
        target = reached.get(one.name) or reached.get(one.name.rpartition(".")[2])
        if target:
            whole = "".join(text[start:end] for start, end, _ in one.literals)
            if looks_random(whole, any(quoted for *_, quoted in one.literals)):
                yield from ((start, end, target) for start, end, _ in one.literals)


def find_secrets(text: str) -> list[Span]:
    """All spans of ``text`` that hold a secret, by start, then kind."""
    spans = [Span(m.start(), 1, m.end(), None) for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end(), None) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        assigned = [Span(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
        spans += assigned
        fixed, reach, next_fixed = sorted(spans), 0, 0
        for start, end, name in sorted(set(assigned_secrets(text))):
            while next_fixed < len(fixed) and fixed[next_fixed].start <= start:
                reach = max(reach, fixed[next_fixed].end)
                next_fixed += 1
            if end > reach:
                spans.append(Span(start, 3, end, name))
    return sorted(spans, key=lambda s: s[:3])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a new column ``secrets``: an array of (kind, start, end, target).

    Positions count code points, the end is exclusive. ``kind`` is "assign",
    "access" or "hex" for the fixed patterns and "literal" for a literal found
    by the names it reaches, which is left out where a fixed pattern covers it;
    ``target`` is the telling word or name. Null and empty texts have an empty
    array. Every row is kept with its columns; whole texts are read.
    """
    name = free_name(docs, "secrets")
    at = docs.columns.index("text")
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("target", pa.string())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs_of_rows(batches, at):
            found = [
                [{"kind": KINDS[s.rank], "start": s.start, "end": s.end, "target": s.target} for s in find_secrets(text or "")]
                for text in batch.column(at).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(span))], [*batch.schema.names, name])

    fields = [("kind", StringType()), ("start", LongType()), ("end", LongType()), ("target", StringType())]
    added = StructField(name, ArrayType(StructType([StructField(*f) for f in fields])))
    return docs.mapInArrow(add, StructType([*docs.schema.fields, added]))
