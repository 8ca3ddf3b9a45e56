"""Finding personal data by weak supervision.

Strict rules find e-mail addresses, IP addresses, card numbers and telephone numbers; these always
stand. Looser rules propose further numbers and credentials. Four labelers, on shape, gazetteer,
context and digits, vote on each proposal or abstain. Expectation-maximisation estimates from how often
each combination of votes occurs how far each labeler can be trusted, and so how likely a proposal is
right. A logistic classifier learns those estimates and takes the final decision.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "number", "credential")
STRICT = KINDS[:4]
# The classifier is fitted to at most this many proposals of each kind.
SAMPLE_ROWS = 20_000

# An address is looked for around its @. Numbers start where a run of digits does: a later start in
# the same run would match no more. Together they find what plain patterns do, in linear time.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# A telephone number without a country code, and a long run of letters and digits.
_NUMBER = re.compile(r"\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}")
_CREDENTIAL = re.compile(r"[A-Za-z0-9_+/-]{20,}")

# Words that announce such data.
GAZETTEER = {
    "number": ("call", "fax", "mobile", "phone", "tel", "telefon", "teléfono", "téléphone"),
    "credential": ("api", "auth", "bearer", "key", "password", "pwd", "secret", "token"),
}
_ANNOUNCED = {kind: re.compile(rf"(?<!\w)(?:{'|'.join(words)})(?!\w)", re.IGNORECASE) for kind, words in GAZETTEER.items()}
_LABELERS = 4


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses without overlap: the longest local part before an @ and a domain after it."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) by the strict rules, in order; each kind leftmost and without overlap."""
    spans = [(0, *span) for span in _emails(text)]
    if _DIGIT.search(text):
        spans += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
        for match in _CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *match.span()))
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _votes(kind: str, text: str, start: int, end: int) -> list[int]:
    """1 for, -1 against, 0 abstains: shape, gazetteer, context and digits."""
    span, before, after = text[start:end], text[max(0, start - 1) : start], text[end : end + 1]
    digits = sum(map(str.isdigit, span))
    if kind == "number":
        shape = 1 if digits == 10 else -1 if digits < 9 else 0
        variety = 1 if len(set(span)) > 4 else -1
    else:
        mixed = any(map(str.isalpha, span)) and digits > 0
        shape = 1 if mixed and len(span) >= 32 else -1 if "/" in span else 0
        variety = 1 if 0.15 < digits / len(span) < 0.9 else -1
    announced = 1 if _ANNOUNCED[kind].search(text, max(0, start - 30), start) else 0
    context = 1 if before in ('"', "'", "=", ":", "(") and before else -1 if before.isalnum() or after.isalnum() else 0
    return [shape, announced, context, variety]


def proposals(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, list[int]]]:
    """(kind, start, end, votes) for looser candidates that touch no strict span."""
    if not _DIGIT.search(text):
        return []
    found, taken = [], [(a, b) for _, a, b in taken]
    for kind, pattern in (("number", _NUMBER), ("credential", _CREDENTIAL)):
        starts, ends = _joined(taken)
        for match in pattern.finditer(text):
            start, end = match.span()
            before = bisect_left(starts, end)  # stretches that start before this one ends
            if _DIGIT.search(match[0]) and not (before and ends[before - 1] > start):
                found.append((KINDS.index(kind), start, end, _votes(kind, text, start, end)))
                taken.append((start, end))
    return found


def _joined(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that ``spans`` cover together."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start), ends.append(end)
    return starts, ends


_SPANS = "array<struct<kind:int,start:int,stop:int,votes:array<int>>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("votes", pa.list_(pa.int32()))]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column(1):
            text = value.as_py() or ""
            strict = strict_spans(text)
            spans = [{"kind": k, "start": a, "stop": b, "votes": None} for k, a, b in strict]
            rows.append(spans + [dict(zip(("kind", "start", "stop", "votes"), x)) for x in proposals(text, strict)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, _ARROW_SPANS)], ["id", "spans"])


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that proposals with each row of ``votes`` are right, by expectation-maximisation.

    Starts from the majority of the votes. Labelers are taken to err independently, and each has
    its own rates of all three answers for right and for wrong proposals.
    """
    right = np.clip(0.5 + votes.sum(axis=1) / (2 * votes.shape[1] + 1), 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for weight in (right * counts, (1 - right) * counts):
            log = np.full(len(votes), np.log(weight.sum() + 1))
            for own in votes.T:
                rates = np.array([weight[own == answer].sum() + 1 for answer in (-1, 0, 1)])
                log += np.log(rates / rates.sum())[own + 1]
            logs.append(log)
        right = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return right


def _features(votes: Column, length: Column) -> Column:
    """Bias, each labeler's votes for and against, and the length."""
    votes = F.flatten(F.transform(votes, lambda v: F.array((v > 0).cast("double"), (v < 0).cast("double"))))
    return F.concat(F.array(F.lit(1.0)), votes, F.array(F.least(length / 64.0, F.lit(2.0))))


def _fit(rows: np.ndarray, target: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic classifier for soft targets, by gradient descent."""
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-rows @ weights)) - target
        weights -= rows.T @ error / len(rows) + 1e-4 * weights
    return weights


def _classifiers(found: DataFrame) -> dict[int, list[float]]:
    """Weights per kind of proposal, learnt from all vote counts and a bounded sample of proposals."""
    open_spans = found.select("id", F.explode("spans").alias("span")).where("span.votes is not null").select("id", "span.*")
    tally = open_spans.groupBy("kind", "votes").count().collect()  # at most 3**4 a kind
    out = {}
    for kind in sorted({row.kind for row in tally}):
        own = [row for row in tally if row.kind == kind]
        right = estimate(np.array([row.votes for row in own]), np.array([row["count"] for row in own]))
        chance = {tuple(row.votes): p for row, p in zip(own, right)}
        sample = open_spans.where(F.col("kind") == kind).orderBy(F.xxhash64("id", "start"), "start").limit(SAMPLE_ROWS)
        rows = sample.select("votes", _features(F.col("votes"), F.col("stop") - F.col("start")).alias("x")).collect()
        out[kind] = _fit(np.array([row.x for row in rows]), np.array([chance[tuple(row.votes)] for row in rows])).tolist()
    return out


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, spans) for every row of ``docs``.

    ``spans`` is an array of (kind, start, stop, strict), by the order of ``KINDS`` and then place.
    Places count code points and ``stop`` is exclusive. Null texts have no spans. Ids are passed on
    as they are, nulls and repeats included.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = stored(texts.mapInArrow(_scan, f"id {texts.schema['id'].dataType.simpleString()}, spans {_SPANS}"), "personal_data")
    weights = _classifiers(found)

    def accepted(span: Column) -> Column:
        verdict = span["votes"].isNull()
        for kind, own in weights.items():
            parts = F.zip_with(_features(span["votes"], span["stop"] - span["start"]), F.array(*map(F.lit, own)), lambda x, w: x * w)
            verdict = verdict | ((span["kind"] == kind) & (F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) > 0))
        return verdict

    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.filter("spans", accepted))
    spans = F.transform(
        ordered,
        lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["votes"].isNull().alias("strict")),
    )
    return found.select(F.col("id").alias(id_col), spans.alias("spans"))
