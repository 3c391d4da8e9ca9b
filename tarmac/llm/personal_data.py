"""Finding personal data and credentials by weak supervision.

Fixed formats (mail and IP addresses, card and phone numbers) are always reported.
Strings that may be credentials have no such format.  For them, as for the fixed formats,
three labelers vote yes, no or nothing: one on the format, one on a word list, one on the
characters around the string.  Expectation-maximisation estimates from all votes of the
corpus how reliable each labeler is and how likely each combination of votes means private
data; a logistic classifier trained on these estimates then decides about each span.

Spans are described by a few small numbers.  Both fits work on the counts of their
combinations over the whole corpus: a table of a few thousand rows, whatever its size.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import saved

#: Reported kinds, in the order in which a document's spans are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind:int,start:long,end:long,code:int>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{12,}+")
#: Words that announce each kind.
_ANNOUNCE = {0: ("mail", "contact", "write to"), 1: ("ip", "host", "address", "server"), 2: ("card", "visa", "payment"),
             3: ("phone", "call", "tel", "fax"), 4: ("token", "password", "passwd", "secret", "key", "pwd", "auth")}


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the longest run of address characters before it and a domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


def formatted_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of mail and IP addresses, card and phone numbers."""
    found = [(0, *s) for s in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((1, *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, *m.span()))
        for m in _PHONE.finditer(text):
            if 8 <= len(_DIGIT.findall(m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def _votes(text: str, kind: int, start: int, end: int) -> tuple[int, int, int]:
    """Votes on a span: 0 for nothing, 1 for no, 2 for yes."""
    span, before = text[start:end], text[max(0, start - 24):start].lower()
    after = text[end:end + 1]
    if kind < 4:
        by_format = 2
    else:
        digits = len(_DIGIT.findall(span))
        by_format = 2 if len(span) >= 16 and 4 * digits >= len(span) else 1 if digits < 3 else 0
    by_list = 2 if any(w in before for w in _ANNOUNCE[kind]) else 0
    if kind < 4:
        by_context = 2 if not before or before[-1].isspace() else 1 if before[-1].isalnum() else 0
    else:
        by_context = 2 if before.rstrip("\"' ").endswith(("=", ":")) else 1 if after.isalnum() or before[-1:].isspace() else 0
    return by_format, by_list, by_context


def _code(text: str, kind: int, start: int, end: int) -> int:
    """A span's votes, kind and length class in one small number."""
    a, b, c = _votes(text, kind, start, end)
    length = min((end - start) // 8, 7)
    return (((a * 3 + b) * 3 + c) * len(KINDS) + kind) * 8 + length


def find_spans(texts: pd.Series) -> pd.Series:
    """All candidate spans of each text, by kind and start."""
    out = []
    for text in texts.fillna(""):
        found = formatted_spans(text)
        if _DIGIT.search(text):
            taken = sorted((s, e) for _, s, e in found)
            starts, reach = [s for s, _ in taken], [0, *accumulate((e for _, e in taken), max)]
            # Of the spans that begin before a string ends, none may reach into it.
            found += [(4, *m.span()) for m in _SECRET.finditer(text) if reach[bisect_left(starts, m.end())] <= m.start()]
        out.append([(k, s, e, _code(text, k, s, e)) for k, s, e in sorted(found)])
    return pd.Series(out)


def label_reliability(votes: np.ndarray, counts: np.ndarray, steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over combinations of votes and how often they occur.

    Returns how likely each combination means private data, and each labeler's
    probabilities of its votes given clean text and given private data.
    """
    likely = (np.clip((votes == 2).sum(1) - (votes == 1).sum(1), -2, 2) + 3) / 6
    cast = np.eye(3)[votes]                                  # combination, labeler, vote
    for _ in range(steps):
        weight = np.stack([1 - likely, likely]) * counts     # class, combination
        table = np.einsum("kn,nlv->klv", weight, cast) + 0.5
        table /= table.sum(2, keepdims=True)
        prior = (weight.sum(1) + 1) / (weight.sum() + 2)
        score = np.log(prior)[:, None] + np.einsum("nlv,klv->kn", cast, np.log(table))
        likely = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return likely, table


def accepted_codes(counts: pd.DataFrame, threshold: float = 0.5) -> list[int]:
    """Fit both models on the counts of span codes; the codes that mean private data."""
    code, n = counts["code"].to_numpy(np.int64), counts["n"].to_numpy(float)
    if not len(code):
        return []
    length, kind, rest = code % 8, code // 8 % len(KINDS), code // 8 // len(KINDS)
    votes = np.stack([rest // 9, rest // 3 % 3, rest % 3], 1)
    likely, _ = label_reliability(votes, n)
    features = np.hstack([np.ones((len(code), 1)), np.eye(3)[votes].reshape(len(code), 9), np.eye(len(KINDS))[kind], np.eye(8)[length]])
    weight, coefficients = np.sqrt(n) / np.sqrt(n).sum(), np.zeros(features.shape[1])
    for _ in range(30):                                      # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-features @ coefficients))
        slope = features.T @ (weight * (p - likely)) + 1e-4 * coefficients
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-4 * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(curve, slope)
    return [int(c) for c, p in zip(code, 1 / (1 + np.exp(-features @ coefficients))) if p >= threshold]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of each document.

    Kinds count from 0 in the order of :data:`KINDS`.  Spans of fixed formats are always
    in the result; possible credentials are if the classifier accepts them.  A null or
    empty text has no spans; repeated rows have their own results.
    """
    finder = F.pandas_udf(find_spans, SPANS)
    found = saved(docs.select("doc_id", finder("text").alias("spans")), "span-candidates")
    counts = found.select(F.explode("spans.code").alias("code")).groupBy("code").agg(F.count("*").alias("n")).toPandas()
    accepted = F.array(*[F.lit(c) for c in accepted_codes(counts)]).cast("array<int>")
    kept = F.filter("spans", lambda s: (s["kind"] < 4) | F.array_contains(accepted, s["code"]))
    return found.select("doc_id", F.transform(kept, lambda s: s.dropFields("code")).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))
