"""Secrets in source code, configuration and prose.

Fixed patterns catch well-known forms: credentials assigned to a telling name,
cloud access keys, long hexadecimal strings.  A small lexer goes further.  It
reads every ``name = literal`` and ``name: literal`` pair, follows names that
are assigned from other names back to the literal, and scores a literal by how
sensitive the names are that it ends up in and by how random it looks.  A quoted
literal under a name that surely holds a secret counts however plain it looks.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegrid.llm.common import documents, slices, texts

KINDS = ("assign", "access", "hex", "literal")  # the order of spans that start together

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

OPERATOR = re.compile(r"=>|:=|[:=]")
LITERAL = re.compile(r"""[\x20\t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"'`,;(){}\[\]<>]+))""")
PLACEHOLDER = re.compile(r"\$?[\[<{(%].*[\]>})%]")
NAME_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_-.$")
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")

# How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0,
    "credential": 1.0, "credentials": 1.0, "pass": 0.8, "private": 0.6, "auth": 0.6, "access": 0.4, "key": 0.6,
    "signing": 0.4, "encryption": 0.4, "api": 0.4, "client": 0.2, "session": 0.3, "bearer": 0.8, "salt": 0.6,
}
THRESHOLD = 1.4  # least sum of the name's and the literal's score
SHORTEST = 6  # characters from which a quoted literal counts by its name alone


class Span(NamedTuple):
    """A find: its kind, its place in code points, and the place of the secret value in it."""

    kind: str
    start: int
    end: int
    value_start: int
    value_end: int


def name_score(name: str) -> float:
    """0 for an ordinary name to 1 for one that surely holds a secret."""
    return min(1.0, sum(SENSITIVE.get(part.lower(), 0.0) for part in set(NAME_PARTS.findall(name))))


def literal_score(value: str) -> float:
    """0 for an ordinary value to 1 for a long random one; words, numbers and placeholders stay low."""
    if len(value) < 8 or any(c.isspace() for c in value) or PLACEHOLDER.fullmatch(value):
        return 0.0
    classes = sum(any(test(c) for c in value) for test in (str.islower, str.isupper, str.isdigit)) + any(not c.isalnum() for c in value)
    if classes < 2:
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    return min(1.0, bits / 4)


def name_before(text: str, at: int) -> str:
    """The name that ends before position ``at``, past blanks and a closing quote; empty if there is none."""
    end = at
    while end and text[end - 1] in " \t":
        end -= 1
    if end and text[end - 1] in "\"'":
        end -= 1
    start = end
    while start and text[start - 1] in NAME_CHARS:
        start -= 1
    return text[start:end]


def named_literals(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """(name, start, end, quoted) of every literal and every name it reaches, constants followed through names."""
    constants: dict[str, tuple[int, int, bool]] = {}
    after = 0
    for operator in OPERATOR.finditer(text):
        at, end = operator.span()
        if at < after or text[end : end + 1] == "=" or at and text[at - 1] in "=!<>+*/" or text.startswith("//", end):
            continue
        name = name_before(text, at)
        found = name and LITERAL.match(text, end)
        if not found:
            continue
        start, end = found.span(found.lastindex)
        quoted = found.lastindex < 3
        if found.lastindex == 3 and (held := constants.get(found[3])):
            start, end, quoted = held
        elif quoted:
            after = found.end()  # signs inside a quoted literal assign nothing
        constants[name] = (start, end, quoted)
        yield name, start, end, quoted


def find_secrets(text: str) -> list[Span]:
    """All finds in order of their start, then in the order of ``KINDS``."""
    found: list[Span] = []
    low = text.lower()
    if any(name in low for name in ASSIGN_NAMES):
        found += [Span("assign", *m.span(), *m.span(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Span("access", *m.span(), *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [Span("hex", *m.span(), *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        values = {(s.value_start, s.value_end) for s in found}
        for name, start, end, quoted in named_literals(text):
            sensitive = name_score(name)
            if not sensitive or (start, end) in values:
                continue
            value = text[start:end]
            by_name = quoted and sensitive >= 1 and len(value.strip()) >= SHORTEST and not PLACEHOLDER.fullmatch(value)
            if by_name or sensitive + literal_score(value) >= THRESHOLD:
                values.add((start, end))
                found.append(Span("literal", start, end, start, end))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` of every row of ``docs``: the finds in its whole text.

    Spans count code points, ends exclusive.  Kinds may overlap: a credential
    assigned to a telling name can also be a long hexadecimal string.  Missing
    and empty texts have no spans; rows repeat as they come.
    """
    fields = ("kind", "start", "end", "value_start", "value_end")
    kind = pa.list_(pa.struct([("kind", pa.string()), *((f, pa.int64()) for f in fields[1:])]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            spans = pa.array([[s._asdict() for s in find_secrets(t)] for t in texts(part["text"])], kind)
            yield pa.RecordBatch.from_arrays([part["doc_id"], spans], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        work, f"doc_id long, spans array<struct<kind: string, {', '.join(f'`{f}`: long' for f in fields[1:])}>>"
    )


def redact_text(text: str, mark: str = "[secret]") -> str:
    """The text with every secret value replaced by ``mark``; overlapping values give one mark."""
    kept, at = [], 0
    for start, end in sorted((s.value_start, s.value_end) for s in find_secrets(text)):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join(kept) + text[at:] if kept else text


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with secret values masked in ``text`` and ``n_chars`` brought up to date; missing texts stay missing."""

    @F.pandas_udf("string")
    def masked(column):
        return column.map(redact_text, na_action="ignore")

    out = docs.withColumn("text", masked(F.col("text").cast("string")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))
    return out.select(docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the whole texts of ``documents``, one row per document.

    n_assign, n_access and n_hex count the fixed patterns' finds; base_sha256
    digests their places, written kind:start:end and joined by commas; spans
    lists all finds in the same form.
    """

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = scan(documents(spark, root))
    base = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), count("literal"),
    )
