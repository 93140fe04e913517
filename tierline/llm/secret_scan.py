"""Find leaked secrets: fixed patterns, and a character network that judges every other candidate.

A candidate is a long run of key characters with letters and digits. A small convolutional network
reads the run in overlapping windows, each with the characters around it, and the likeliest window
speaks for the run: a key may stand behind a long path. The network is trained on findings that carry a label:
a table of reviewed findings, runs that a fixed pattern confirms, and generated runs, which are keys of
published formats or names, paths and dates. A run that merely no pattern confirms is never taught as
harmless. Scores are calibrated on findings the network has not seen, and the threshold is the highest one that
still recalls the asked share of them. Scanning runs in Arrow batches with numpy.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Kinds in their order: name, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}"), 0, 32),
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEARNED = "learned"
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_MIXED = re.compile(r"[A-Za-z+/_=-]*[0-9]"), re.compile(r"[^A-Za-z]*[A-Za-z]")
BEFORE, INSIDE, AFTER = 24, 40, 8
STEP = INSIDE // 2
MOST_WINDOWS = 1 << 14

ALPHANUMERIC = string.ascii_letters + string.digits
#: Key formats of common services: how a key begins, the characters of the rest, and their number.
KEY_FORMATS = (
    ("", string.ascii_uppercase + string.digits, 24),
    ("", ALPHANUMERIC, 32),
    ("", ALPHANUMERIC + "+/", 40),
    ("", ALPHANUMERIC + "-_", 43),
    ("AIza", ALPHANUMERIC + "-_", 35),
    ("ghp_", ALPHANUMERIC, 36),
    ("glpat-", ALPHANUMERIC + "-_", 20),
    ("hf_", string.ascii_letters, 34),
    ("npm_", ALPHANUMERIC, 36),
    ("shpat_", string.hexdigits[:16], 32),
    ("sk_live_", ALPHANUMERIC, 24),
    ("xoxb-", ALPHANUMERIC, 48),
)
#: Words that names and paths in texts about software are made of.
NAME_WORDS = (
    "about account api app archive article assets backup blog branch build cache category chapter client code common config content "
    "core customer data default deploy design dist docs download draft edit email error event example export feature file final first "
    "format function get github guide handler help history home html http image import index info install internal item java json kernel "
    "large last layer lib library linux list local log login main manager media message model module monthly network news node notes "
    "number object online order output package page parser patch photo player plugin post price product profile project public python "
    "query quick release report request resource response result review sample schedule schema screenshot script search second section "
    "server service session set settings shared simple site source spring src static status storage string strength style summary "
    "support system table task team template test text theme thread through title tools tracking travel tutorial type update upload "
    "user usr utils value version video view weather website week window with world writing year"
).split()


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's rank, end) of every pattern match that is long enough, in order."""
    lower = text.lower()
    present = (any(w in lower for w in ASSIGN_WORDS), "AKIA" in text, True)
    spans = []
    for rank, (_, pattern, group, least) in enumerate(PATTERNS):
        if present[rank]:
            spans += [(m.start(), rank, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(spans)


def window(text: str, start: int, end: int) -> bytes:
    """The first INSIDE characters of a span and those around it, one byte each, at fixed places."""
    parts = (text[max(0, start - BEFORE) : start].rjust(BEFORE), text[start : min(end, start + INSIDE)].ljust(INSIDE), text[end : end + AFTER].ljust(AFTER))
    return "".join(parts).encode("latin-1", "replace")


def pieces(start: int, end: int) -> Iterator[tuple[int, int]]:
    """Overlapping spans of at most INSIDE characters that cover a run; the last ends where it ends."""
    last = max(start, end - INSIDE)
    for at in chain(range(start, last, STEP), (last,)):
        yield at, min(end, at + INSIDE)


@dataclass
class CharacterNet:
    """Embedding, one convolution, maximum and mean over places, and a logistic output."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5
    width: int = 5

    @classmethod
    def fresh(cls, rng: np.random.Generator, dims: int = 8, n_filters: int = 16, width: int = 5) -> CharacterNet:
        return cls(
            rng.normal(0, 0.5, (256, dims)), rng.normal(0, (width * dims) ** -0.5, (width * dims, n_filters)),
            np.zeros(n_filters), rng.normal(0, 0.2, 2 * n_filters + 1), width=width,
        )

    def _forward(self, codes: np.ndarray):
        places = np.lib.stride_tricks.sliding_window_view(codes, self.width, axis=1)
        seen = self.embed[places].reshape(*places.shape[:2], -1)
        active = np.maximum(seen @ self.filters + self.bias, 0)
        top = active.argmax(axis=1)
        pooled = np.concatenate([np.take_along_axis(active, top[:, None], 1)[:, 0], active.mean(axis=1), np.ones((len(codes), 1))], axis=1)
        return places, seen, active, top, pooled, pooled @ self.out

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window holds a secret."""
        parts = [self._forward(codes[k : k + 512])[-1] for k in range(0, len(codes), 512)]
        logits = np.concatenate([np.zeros(0), *parts])
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * logits + self.scale[1], -30, 30)))

    def step(self, codes: np.ndarray, labels: np.ndarray, rate: float, state: dict) -> None:
        """One Adam step on the logistic loss."""
        places, seen, active, top, pooled, logits = self._forward(codes)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels) / len(labels)
        n = len(self.bias)
        grad = np.repeat((error[:, None] * self.out[n : 2 * n])[:, None] / active.shape[1], active.shape[1], axis=1)
        rows, kinds = np.arange(len(codes))[:, None], np.arange(n)[None]
        grad[rows, top, kinds] += error[:, None] * self.out[:n]
        grad *= active > 0
        back = (grad @ self.filters.T).reshape(*places.shape, -1)
        embed = np.zeros_like(self.embed)
        np.add.at(embed, places, back)
        grads = {"out": pooled.T @ error, "filters": np.tensordot(seen, grad, axes=((0, 1), (0, 1))), "bias": grad.sum(axis=(0, 1)), "embed": embed}
        state["t"] = state.get("t", 0) + 1
        for name, g in grads.items():
            first, second = state.get(name, (0.0, 0.0))
            state[name] = first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
            value = getattr(self, name)
            value -= rate * (first / (1 - 0.9 ** state["t"])) / (np.sqrt(second / (1 - 0.999 ** state["t"])) + 1e-8)


def train(windows: list[bytes], labels: list[bool], recall: float = 0.98, steps: int = 300, seed: int = 5) -> CharacterNet | None:
    """Fit, calibrate and set the threshold; None without findings of both labels in both parts.

    A fifth of the findings is held out for calibration and threshold. In half of the windows the
    surroundings are blanked, so that the network must also know a secret by its own characters.
    """
    rng = np.random.default_rng(seed)
    codes, truth = np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1), np.array(labels, float)
    held = np.arange(len(codes)) % 5 == 0
    if any(len(np.unique(truth[part])) < 2 for part in (held, ~held)):
        return None
    groups = [np.flatnonzero(~held & (truth == label)) for label in (0, 1)]
    net, state = CharacterNet.fresh(rng), {}
    for _ in range(steps):
        pick = np.concatenate([rng.choice(g, 64) for g in groups])
        batch = codes[pick].copy()
        batch[::2, :BEFORE] = batch[::2, BEFORE + INSIDE :] = 32
        net.step(batch, truth[pick], 0.01, state)
    logits, real = net._forward(codes[held])[-1], truth[held]
    a, b = 1.0, 0.0
    for _ in range(200):
        error = 1 / (1 + np.exp(-np.clip(a * logits + b, -30, 30))) - real
        a, b = a - 0.05 * (error * logits).mean(), b - 0.05 * error.mean()
    net.scale = (float(a), float(b))
    positive = np.sort(net.probability(codes[held])[real == 1])
    net.threshold = float(positive[int((1 - recall) * len(positive))])
    return net


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Runs of 16 or more key characters with at least one letter and one digit."""
    for m in CANDIDATE.finditer(text):
        if all(part.match(m[0]) for part in _MIXED):
            yield m.span()


def generated_findings(count: int = 4000, formats: Sequence[tuple[str, str, int]] = KEY_FORMATS, seed: int = 9) -> tuple[list[bytes], list[bool]]:
    """``count`` labelled windows, half of random keys of the given formats, half of ordinary runs.

    Ordinary runs are words joined as names, titles or paths, with numbers, dates or versions between
    them, and identifiers in groups. Both kinds stand in the same surroundings.
    """
    rng = np.random.default_rng(seed)
    pick = lambda options: options[int(rng.integers(len(options)))]
    digits = lambda n: "".join(pick(string.digits) for _ in range(n))

    def key() -> str:
        begin, letters, length = pick(formats)
        return begin + "".join(pick(letters) for _ in range(length))

    def ordinary() -> str:
        if rng.random() < 0.15:
            return pick("-_").join("".join(pick("0123456789abcdef") for _ in range(n)) for n in (8, 4, 4, 4, 12))
        shape = pick((str.lower, str.lower, str.title, str.upper))
        numbers = (lambda: digits(1), lambda: digits(4), lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}", lambda: f"v{digits(2)}", lambda: digits(8))
        parts = [shape(pick(NAME_WORDS)) for _ in range(rng.integers(2, 12))]
        parts.insert(int(rng.integers(len(parts) + 1)), pick(numbers)())
        return pick(("-", "_", "/", "/", "")).join(parts)

    around = lambda: " ".join(pick(NAME_WORDS) for _ in range(5))
    windows, labels = [], []
    while len(windows) < count:
        secret = len(windows) % 2 == 0
        run, before, after = key() if secret else ordinary(), around() + pick((" ", " ", "\n", ": ", " = '", '("')), pick((" ", "\n", "'", '")', ". ")) + around()
        text, spans = before + run + after, list(pieces(len(before), len(before) + len(run)))
        windows.append(window(text, *pick(spans)))
        labels.append(secret)
    return windows, labels


def _sampled(found: DataFrame, most: int) -> tuple[list[bytes], list[bool]]:
    """At most ``most`` different windows of each label, picked by hash; no more than these reach the driver."""
    groups = 16
    order = Window.partitionBy("secret", F.pmod("pick", F.lit(groups))).orderBy("pick", "piece")
    picked = found.distinct().withColumn("pick", F.xxhash64("piece")).withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= most // groups)
    rows = sorted(picked.collect(), key=lambda r: (r["pick"], r["secret"]))
    unique = {bytes(r["piece"]): r["secret"] for r in rows}
    return list(unique), list(unique.values())


def reviewed_findings(findings: DataFrame, most: int = 4000) -> tuple[list[bytes], list[bool]]:
    """Windows of a table of reviewed findings: ``text``, ``start``, ``end`` (code points) and ``secret``.

    Rows with a NULL are left out. A window labelled both ways counts as a secret.
    """

    def run(batches):
        for batch in batches:
            rows = [(window(r["text"], *piece), r["secret"]) for r in batch.to_pylist() for piece in pieces(r["start"], r["end"])]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.bool_())], ["piece", "secret"])

    known = findings.select(F.col("text").cast("string"), F.col("start").cast("long"), F.col("end").cast("long"), F.col("secret").cast("boolean")).dropna()
    return _sampled(known.mapInArrow(run, "piece binary, secret boolean"), most)


def confirmed_findings(docs: DataFrame, text_col: str = "text", most: int = 4000) -> tuple[list[bytes], list[bool]]:
    """Windows of long runs that a fixed pattern confirms, all of them secrets.

    A run gives the window that holds most of the pattern's span, so that a share of these windows is a
    share of secrets; its other windows may hold none of the secret.
    """

    def run(batches):
        for batch in batches:
            rows = set()
            for text in batch.column(0):
                text = text.as_py() or ""
                known = pattern_spans(text)
                for start, end in (m.span() for m in CANDIDATE.finditer(text)) if known else ():
                    if spans := [(a, b) for a, _, b in known if a < end and start < b]:
                        rows.add(window(text, *max(pieces(start, end), key=lambda p: max(min(b, p[1]) - max(a, p[0]) for a, b in spans))))
            yield pa.RecordBatch.from_arrays([pa.array(sorted(rows), pa.binary()), pa.array([True] * len(rows), pa.bool_())], ["piece", "secret"])

    return _sampled(docs.select(F.col(text_col).cast("string")).mapInArrow(run, "piece binary, secret boolean"), most)


def trained_on(*findings: tuple[list[bytes], list[bool]], recall: float = 0.98) -> CharacterNet | None:
    """A network trained on several lots of labelled windows."""
    return train([w for windows, _ in findings for w in windows], [s for _, labels in findings for s in labels], recall)


def find_secrets(docs: DataFrame, net: CharacterNet | None, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: spans by start and then kind, as (start, rank, end, kind, score).

    Positions are code points, ends exclusive. Pattern spans have the score 1 and always stay; the
    network adds candidates that touch none of them, each with the score of its likeliest window. NULL and empty texts have no spans. Without
    a network only the patterns speak. All rows, repeated ones too, and all columns stay.
    """
    names = [p[0] for p in PATTERNS] + [LEARNED]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())]))

    def run(texts: pa.Array) -> pa.Array:
        found, best, owners, windows = [], {}, [], []

        def judge():
            if windows:
                scores = net.probability(np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1))
                for owner, score in zip(owners, scores.tolist()):
                    best[owner] = max(best.get(owner, 0.0), score)
                owners.clear()
                windows.clear()

        for k, value in enumerate(texts):
            text = value.as_py() or ""
            spans = pattern_spans(text)
            found.append([(*s, 1.0) for s in spans])
            for start, end in candidates(text) if net else ():
                if not any(a < end and start < b for a, _, b in spans):
                    for piece in pieces(start, end):
                        owners.append((k, start, end))
                        windows.append(window(text, *piece))
                        if len(windows) >= MOST_WINDOWS:
                            judge()
        judge()
        for (k, start, end), score in best.items():
            if score >= net.threshold:
                found[k].append((start, len(PATTERNS), end, score))
        return pa.array([[{"start": a, "rank": r, "end": b, "kind": names[r], "score": s} for a, r, b, s in sorted(f)] for f in found], kind)

    scan = F.arrow_udf(run, "array<struct<start:long,rank:int,end:long,kind:string,score:double>>")
    return docs.withColumn("secrets", scan(F.col(text_col).cast("string")))
