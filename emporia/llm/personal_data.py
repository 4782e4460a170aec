"""Personal data found by anchor expansion.

One Aho-Corasick pass finds the places where personal data can be: at-signs,
schemes, digits and words that announce an identifier. Small parsers expand
each anchor to the boundaries of an address, number or account and validate it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.common import documents, text_slices

#: Kinds in the order in which spans are listed; the last three are named by a scheme or a cue.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "secret")

LETTERS_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
MAILBOX = LETTERS_DIGITS + "._%+-"
#: Every number below consists of these characters only.
NUMBER = "0123456789 .()+-"

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Tried once for each run of digits, so that a long one takes no time at each of its places.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER_RUN = re.compile(r"[0-9 .()+-]+")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/?#]+")
IBAN = re.compile(r"[\s:=\"']*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
SECRET = re.compile(r"[\s\"']*[:=][\s\"']*([A-Za-z0-9_+/=.-]{12,})")

CUES = {"iban": "iban", "token": "secret", "secret": "secret", "password": "secret", "passwd": "secret",
        "api_key": "secret", "api key": "secret", "apikey": "secret", "access_key": "secret"}


@cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, "number")
    found.add_word("@", "email")
    found.add_word("://", "login")
    for cue, kind in CUES.items():
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, kind)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def valid_iban(account: str) -> bool:
    bare = account.replace(" ", "")
    return 15 <= len(bare) <= 34 and int("".join(str(int(c, 36)) for c in bare[4:] + bare[:4])) % 97 == 1


def run_start(text: str, end: int, least: int, letters: str) -> int:
    """Where the run of ``letters`` that ends at ``end`` begins, not before ``least``."""
    width = 64
    while True:
        low = max(least, end - width)
        start = low + len(text[low:end].rstrip(letters))
        if start > low or low == least:
            return start
        width *= 4


def numbers(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Addresses, cards and phone numbers in a run of number characters."""
    for m in IP.finditer(text, start, end):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text, start, end):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    for m in PHONE.finditer(text, start, end):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", m.start(), m.end()


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points, end exclusive) of all personal data, by kind as in ``KINDS``, then start."""
    found: list[tuple[str, int, int]] = []
    done = dict.fromkeys((*KINDS, "number"), 0)
    for last, kind in anchors().iter(text):
        if last < done[kind]:
            continue
        if kind == "number":
            start, end = run_start(text, last, done[kind], NUMBER), NUMBER_RUN.match(text, last).end()
            found += numbers(text, start, end)
            done[kind] = end
            continue
        if kind == "email":
            start, m = run_start(text, last, done[kind], MAILBOX), DOMAIN.match(text, last + 1)
            span = (start, m.end()) if m and start < last else None
        elif kind == "login":
            m = LOGIN.match(text, last + 1)
            span = m and m.span()
        else:
            m = (IBAN if kind == "iban" else SECRET).match(text, last + 1)
            good = m and (valid_iban(m[1]) if kind == "iban" else any(map(str.isdigit, m[1])))
            span = m.span(1) if good else None
        if span:
            found.append((kind, *span))
            done[kind] = span[1]
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def masked(text: str) -> str:
    """``text`` with a label such as ``[EMAIL]`` in place of each stretch of personal data."""
    out, at = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every row of ``docs``.

    Returns ``doc_id``, a count per basic kind, ``base_sha256`` (digest of the
    basic kinds' spans) and ``spans``, all spans as ``kind:start:end`` joined
    by commas. A null or empty text has none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            spans = [find_spans(t) for t in part["text"].to_pylist()]
            base = [[s for s in row if s[0] in BASE_KINDS] for row in spans]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array([sum(s[0] == k for s in row) for row in base], pa.int64()) for k in BASE_KINDS),
                 pa.array([hashlib.sha256(listed(row).encode()).hexdigest() for row in base], pa.string()),
                 pa.array([listed(row) for row in spans], pa.string())],
                ["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by labels in ``text`` and, where there is one, ``n_chars`` counted anew.

    Null texts stay null and texts without personal data stay as they are.
    """
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t is None else masked(t) for t in batch["text"].to_pylist()]
            yield batch.set_column(names.index("text"), batch.schema.field("text"), pa.array(texts, batch["text"].type))

    clean = docs.mapInArrow(run, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else clean


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(documents(spark, data_dir))
