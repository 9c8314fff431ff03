"""Finds personal data and credentials in texts.

An Aho-Corasick automaton reports the anchors that such data cannot do
without: at-signs, plus signs, digits, URL schemes and the words that introduce
an identifier.  From each anchor a small parser expands to the left and right
as far as the form allows and checks the result, so the cost follows the
anchors and not the length of the text.
"""

import hashlib
import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postflow.llm.columns import text_column, with_results
from postflow.llm.words import lower_ascii
from postflow.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("login", "secret", "account")
#: Words that introduce a secret or an account number, in lower case.
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "apikey", "api key")
ACCOUNT_CUES = ("iban", "account no", "account number", "passport no", "ssn")
KEY_CUES = ("akia", "ghp_", "xoxb-")

RESULTS = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
REDACTED = "[{}]"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_DIALLED = re.compile(r"\+[0-9][ ().0-9-]++")
_ASSIGNED = re.compile(r"""["']?\s{0,3}[=:]\s{0,3}["']?([^\s"',;]{8,})""")
_NUMBERED = re.compile(r"""\s{0,3}[.:#=]?\s{0,3}([A-Za-z]{0,2}[0-9][A-Za-z0-9-]{6,33})(?![A-Za-z0-9])""")
_KEY = re.compile(r"(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36}|xoxb-[A-Za-z0-9-]{20,})(?![A-Za-z0-9])")
_LOGIN = re.compile(r"://([^\s/@:?#]+:[^\s/@?#]+)@")

Span = tuple[str, int, int]


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    cues = {"@": "at", "+": "plus", "://": "scheme", **dict.fromkeys("0123456789", "digit"),
            **dict.fromkeys(SECRET_CUES, "secret"), **dict.fromkeys(ACCOUNT_CUES, "account"),
            **dict.fromkeys(KEY_CUES, "key")}
    for cue, kind in cues.items():
        automaton.add_word(cue, (kind, len(cue)))
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_spans(text: str) -> list[Span]:
    """Kind, start and end (exclusive) of everything found, in code points, by kind and then start.

    Matches of one kind do not overlap; those of different kinds may.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS + ADDED_KINDS}
    email_end = dotted_end = grouped_end = 0
    for last, (cue, length) in _anchors().iter(lower_ascii(text)):
        at = last + 1 - length
        if cue == "digit":
            if at >= dotted_end:
                run = _DOTTED.match(text, at)
                dotted_end = run.end()
                parts = run.group().split(".")
                start = at
                for i in range(0, len(parts) - 3, 4):
                    four = parts[i:i + 4]
                    end = start + sum(map(len, four)) + 3
                    if all(len(n) <= 3 and int(n or 0) <= 255 for n in (p.lstrip("0") for p in four)):
                        found["ip"].append((start, end))
                    start = end + 1
            if at >= grouped_end:
                run = _GROUPED.match(text, at)
                grouped_end = run.end()
                digits = run.group().replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and _luhn(digits):
                    found["card"].append(run.span())
        elif cue == "at":
            start = at
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                email_end = domain.end()
                found["email"].append((start, email_end))
        elif cue == "plus":
            if run := _DIALLED.match(text, at):
                number = run.group().rstrip(" ().-")
                if len(number) >= 4 and 9 <= sum(map(str.isdigit, number)) <= 15:
                    found["phone"].append((at, at + len(number)))
        else:
            kind, form, where = {"scheme": ("login", _LOGIN, at), "key": ("secret", _KEY, at),
                                 "secret": ("secret", _ASSIGNED, last + 1),
                                 "account": ("account", _NUMBERED, last + 1)}[cue]
            # A cue within what the last one introduced says nothing new.
            if found[kind] and where < found[kind][-1][1]:
                continue
            if match := form.match(text, where):
                start, end = match.span(match.lastindex or 0)
                if not found[kind] or start >= found[kind][-1][1]:
                    found[kind].append((start, end))
    return [(kind, *span) for kind, spans in found.items() for span in spans]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Every row with its numbers of e-mail addresses, IP addresses, card and phone numbers and all spans.

    `spans` lists kind:start:end of these and of logins in URLs, secrets and
    account numbers; `base_sha256` is the digest of the four counted kinds'
    spans alone.  Rows are judged one by one.  Null and empty texts have no
    spans.  Input columns named like a result give way to it.
    """
    def scan(batch):
        spans = [find_spans(t) if t else [] for t in batch.column(text).to_pylist()]
        base = [[s for s in own if s[0] in KINDS] for own in spans]
        counts = {f"n_{k}": pa.array([sum(s[0] == k for s in own) for own in base], pa.int64()) for k in KINDS}
        return {
            **counts,
            "base_sha256": pa.array([hashlib.sha256(_written(own).encode()).hexdigest() for own in base], pa.string()),
            "spans": pa.array([_written(own) for own in spans], pa.string()),
        }

    return with_results(text_column(documents, text), RESULTS, scan)


def redact(text: str) -> str:
    """The text with each stretch of personal data replaced by its kind in brackets.

    Where spans overlap, the stretch they cover together is replaced once, under the kind that starts first.
    """
    out, done = [], 0
    merged: list[list] = []
    for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if merged and start < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([kind, start, end])
    for kind, start, end in merged:
        out += [text[done:start], REDACTED.format(kind)]
        done = end
    return "".join([*out, text[done:]])


def redact_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data taken out of the text; a null text stays null."""
    def clean(batch):
        return {text: pa.array([t and redact(t) for t in batch.column(text).to_pylist()], pa.string())}

    columns = documents.columns
    return with_results(text_column(documents, text), f"`{text}` string", clean).select(*(f"`{c}`" for c in columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data or credentials."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return find_personal_data(documents).drop("text")
