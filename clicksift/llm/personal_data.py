"""Find personal data and credentials in texts by patterns and weak supervision."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds found by pattern alone, in the order of the report; weak supervision adds the last.
KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMERIC = re.compile(r"[0-9+][0-9 ().+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: What may be a credential: a run of signs with a digit in it.
_CANDIDATE = re.compile(r"[A-Za-z0-9_/+-]*+")
#: Names that come before a credential, and beginnings that well-known services give theirs.
SECRET_NAMES = ("password", "passwd", "pwd", "passwort", "contraseña", "secret", "token", "api_key", "apikey", "api key", "access key", "private key", "credential")
SECRET_BEGINNINGS = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "sk-", "AIza", "eyJ")
_CONTEXT_CHARS = 24
#: Least probability of a span that is reported.
CERTAINTY = 0.5


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, IPv4 addresses, payment card and phone numbers, as kind, start and end, sorted by kind and start."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            found["email"].append((start, done))
        at = text.find("@", max(at + 1, done))
    for part in _NUMERIC.finditer(text):
        if part.end() - part.start() < 7:
            continue
        span = part.span()
        found["ip"] += [m.span() for m in _IP.finditer(text, *span) if all(len(n.lstrip("0")) <= 3 and int(n) <= 255 for n in m[0].split("."))]
        found["card"] += [m.span() for m in _CARD.finditer(text, *span) if _is_card(m[0])]
        found["phone"] += [m.span() for m in _PHONE.finditer(text, *span) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def _is_card(text: str) -> bool:
    """13 to 19 digits with a valid Luhn sum."""
    digits = [int(c) for c in text if c.isdigit()]
    return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def candidates(text: str) -> Iterator[tuple[int, int, tuple[int, int, int], tuple[int, ...]]]:
    """Possible credentials with the votes of three labelers (-1, 0 or 1) and the features of the span classifier.

    The labelers look at the form of the span, at lists of known beginnings and names, and at the
    words before it.
    """
    for start, end in _runs(text):
        span = text[start:end]
        digits, upper, lower = (sum(map(test, span)) for test in (str.isdigit, str.isupper, str.islower))
        before = text[max(0, start - _CONTEXT_CHARS) : start].lower()
        named = any(name in before for name in SECRET_NAMES)
        assigned = before.rstrip(" \"'").endswith(("=", ":"))
        mixed = digits >= 2 and upper + lower >= 4
        hexadecimal = all(c in "0123456789abcdef" for c in span.lower())
        form = 1 if mixed and len(span) >= 16 else -1 if not mixed else 0
        known = 1 if span.startswith(SECRET_BEGINNINGS) else 1 if named and mixed else -1 if len(span) < 12 else 0
        context = 1 if named and assigned else -1 if not named and not assigned else 0
        yield start, end, (form, known, context), (min(len(span) // 8, 5), min(4 * digits // len(span), 3), int(upper > 0), int(lower > 0), int(hexadecimal), int(assigned))


def _runs(text: str) -> Iterator[tuple[int, int]]:
    """Runs of at least eight letters, digits and joining signs with a digit in them."""
    done = 0
    for digit in re.finditer("[0-9]", text):
        if digit.start() < done:
            continue
        start = digit.start()
        while start > done and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "_/+-"):
            start -= 1
        done = _CANDIDATE.match(text, start).end()
        if done - start >= 8:
            yield start, done


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each voting pattern marks a credential, by expectation-maximisation.

    Labelers err independently of one another, each at its own rates for credentials and for other
    spans. The majority's opinion is the start.
    """
    truth = np.clip(0.5 + 0.2 * votes.sum(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        chance = np.ones((2, len(votes)))
        for side, weight in enumerate((1 - truth, truth)):
            weight = weight * counts
            chance[side] *= (weight.sum() + 1) / (counts.sum() + 2)
            for labeler in votes.T:
                for vote in (-1, 0, 1):
                    chance[side, labeler == vote] *= (weight[labeler == vote].sum() + 0.1) / (weight.sum() + 0.3)
        truth = chance[1] / chance.sum(axis=0)
    return truth


def _indicators(features: np.ndarray) -> np.ndarray:
    """Features as columns of 0 and 1, with a constant."""
    sizes = (6, 4, 2, 2, 2, 2)
    return np.hstack([np.ones((len(features), 1)), *(np.eye(n)[features[:, i]] for i, n in enumerate(sizes))])


def fit_span_classifier(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """Weights of a logistic model of credentials, learned from the labelers' votes on all documents.

    Only counts of votes and feature values leave the tasks; there are a few thousand at most.
    """
    texts = documents.select(F.col(text_column).cast("string").alias("text"))
    rows = texts.mapInArrow(_count_candidates, "votes array<int>, features array<int>, n long").groupBy("votes", "features").agg(F.sum("n").alias("n")).collect()
    if not rows:
        return _indicators(np.zeros((1, 6), int))[0] * -1.0
    votes, features, counts = (np.array([r[i] for r in sorted(rows)]) for i in range(3))
    truth, inputs = reliabilities(votes, counts), _indicators(features)
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):  # Newton steps with a small penalty
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (truth - chance)) - 0.1 * weights
        curve = (inputs * (counts * chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Report personal data in every text.

    Pattern matches are always reported. Further spans that look like credentials are judged by a
    classifier trained on the votes of weak labelers; those inside a pattern match are left out. Returns one row per input row: the id and `spans`, an array of `kind`, `start` and `end`
    (characters, end exclusive) in order of kind and start. Null and empty texts have none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit_span_classifier(documents, text_column))
    kind = documents.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in all_spans(text.as_py() or "", shared.value)] for text in batch.column("text")]
            fields = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, pa.list_(fields))], ["id", "spans"])

    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, spans array<struct<kind: string, start: int, end: int>>").withColumnRenamed("id", id_column))


def all_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int]]:
    base = pattern_spans(text)
    more = [x for x in candidates(text) if not any(a <= x[0] and x[1] <= b for _, a, b in base)]
    if more:
        sure = _indicators(np.array([x[3] for x in more])) @ weights > math.log(CERTAINTY / (1 - CERTAINTY))
        base += [(SECRET, x[0], x[1]) for x, yes in zip(more, sure) if yes]
    return base


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every row of `documents`: counts by kind, all spans, and a digest of the pattern matches."""
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.filter("spans", lambda s: s["kind"] != SECRET)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def _count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple, int] = {}
    for batch in batches:
        for text in batch.column("text"):
            for *_, votes, features in candidates(text.as_py() or ""):
                counts[votes, features] = counts.get((votes, features), 0) + 1
    if counts:
        votes, features = zip(*counts)
        yield pa.RecordBatch.from_arrays([pa.array(votes, pa.list_(pa.int32())), pa.array(features, pa.list_(pa.int32())), pa.array(counts.values(), pa.int64())],
                                         ["votes", "features", "n"])
