"""Finding credentials in text: exact rules plus a character network for the rest.

Three rules find assignments (``password=...``), access keys and long
hexadecimal strings; what they find always counts.  Every other string that
could be a credential is judged with its surroundings by a small convolutional
network over characters: any string of twelve characters or more, and shorter
ones that something is set to (``pwd: ...``).

The network learns from what the rules find, shown with and without its
keyword, and from made-up credentials of many shapes put into the texts, each
beside ordinary words or numbers in the same place.  What the rules leave open
may still hold credentials: it is taught as harmless only where the half-trained
network agrees.  Its output is calibrated to probabilities on
examples it has not seen.  What is more likely a credential than not counts;
where that misses the wanted recall, the threshold is lowered until it is
reached.

Results for odd input: a null text has no findings; repeated rows each get
their row; without texts to learn from only the rules apply; an empty table
gives no rows; columns other than those named are ignored.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.files import extended, written

RULES = ("assign", "access", "hex")
LEARNED = "model"

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Strings long enough to hold a credential, and what follows a colon or an equals sign.
_LONG = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{12,}={0,2}")
_ASSIGNED = re.compile(r"""[=:]\x20?["']?([^\s"'`,;<>(){}\[\]]{6,})""")

# A view shows ROOM characters from a place in a candidate, and CONTEXT more on both sides.
CONTEXT, ROOM = 24, 48
WIDTH = ROOM + 2 * CONTEXT
ALPHABET = 128

# Shapes of made-up credentials: their characters, and the names they are set to.
_DIGITS, _LOWER, _UPPER = string.digits, string.ascii_lowercase, string.ascii_uppercase
_SHAPES = ("0123456789abcdef", _LOWER + _DIGITS, _UPPER + _DIGITS, _LOWER + _UPPER,
           _LOWER + _UPPER + _DIGITS, _LOWER + _UPPER + _DIGITS + "+/",
           _LOWER + _UPPER + _DIGITS + "_-", _LOWER + _UPPER + _DIGITS + "!#$%&*@^")
_NAMES = ("pwd", "pass", "auth", "key", "login", "credential", "passphrase", "bearer")
_SET = ("=", ": ", " = ", ':"', ' = "')


def rule_findings(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the three rules find, by start and then kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text)
                  if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)
                  if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[0], RULES.index(f[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans of strings that could be credentials."""
    spans = [m.span() for m in _LONG.finditer(text)]
    if "=" in text or ":" in text:
        spans += [m.span(1) for m in _ASSIGNED.finditer(text)]
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not found or start >= found[-1][1]:
            found.append((start, end))
    return found


def views(text: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Candidates and their surroundings as character codes, marked where the candidate lies.

    A long candidate has several views, which together show all of it; the
    second array tells which candidate each view belongs to.  Codes beyond
    ASCII share one value.
    """
    places = [(k, p, a, b) for k, (a, b) in enumerate(spans) for p in range(a, b, ROOM)]
    owner, place, start, end = np.array(places, np.int64).reshape(-1, 4).T
    shown = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    padded = np.zeros(len(shown) + CONTEXT + WIDTH, np.uint8)
    padded[CONTEXT:CONTEXT + len(shown)] = np.minimum(shown, ALPHABET - 1)
    at = place[:, None] + np.arange(WIDTH)
    inside = (at >= start[:, None] + CONTEXT) & (at < end[:, None] + CONTEXT)
    return padded[at] + inside * np.uint8(ALPHABET), owner


@dataclass
class CharacterNetwork:
    """Embedding, one convolution with a rectifier, the maximum over places, and a logistic output."""
    embedding: np.ndarray
    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def _windows(self, codes: np.ndarray) -> np.ndarray:
        size = self.kernel.shape[0] // self.embedding.shape[1]
        shown = self.embedding[codes]
        n = codes.shape[1] - size + 1
        return np.concatenate([shown[:, k:k + n] for k in range(size)], axis=2)

    def _forward(self, codes: np.ndarray):
        windows = self._windows(codes)
        active = windows @ self.kernel + self.bias
        best = active.argmax(axis=1)
        top = np.maximum(np.take_along_axis(active, best[:, None], 1)[:, 0], 0)
        return windows, best, top, top @ self.output[:-1] + self.output[-1]

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """The network's output for each view, a block at a time."""
        return np.concatenate([np.zeros(0, np.float32), *(
            self._forward(codes[i:i + 512])[3] for i in range(0, len(codes), 512))])

    def chances(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each view shows a credential."""
        return _logistic(self.slope * self.scores(codes) + self.shift)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_network(codes: np.ndarray, labels: np.ndarray, held: np.ndarray, filters: int = 24,
                  size: int = 5, width: int = 8, steps: int = 1200, rate: float = 0.01,
                  recall: float = 0.95, seed: int = 7) -> CharacterNetwork:
    """Train on the examples that aren't held back; calibrate and set the threshold on those.

    Labels are 1 for credentials, 0 for harmless strings and NaN for strings
    that nobody has judged.  The first half of the steps does without those;
    the second takes as harmless what the network doesn't find suspicious.
    """
    rng = np.random.default_rng(seed)
    network = CharacterNetwork(
        rng.normal(0, 0.3, (2 * ALPHABET, width)).astype(np.float32),
        rng.normal(0, 0.2, (size * width, filters)).astype(np.float32),
        np.zeros(filters, np.float32), np.zeros(filters + 1, np.float32))
    goal = np.nan_to_num(labels)
    trusted = ~np.isnan(labels)
    parts = [network.embedding, network.kernel, network.bias, network.output]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    for step in range(1, steps + 1):
        if step == steps // 2:
            trusted |= network.chances(codes) < 0.5
        if step in (1, steps // 2):
            used = [np.flatnonzero(~held & trusted & (goal == g)) for g in (0, 1)]
        rows = np.concatenate([rng.choice(u, 32) for u in used])
        slopes = _slopes(network, codes[rows], goal[rows], size, width)
        pace = rate * min(1, 2 - 2 * step / (steps + 1))
        for part, slope, (mean, square) in zip(parts, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            part -= pace * (mean / (1 - 0.9 ** step)) \
                / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    _calibrate(network, codes[held & trusted], goal[held & trusted], recall)
    return network


def _slopes(network: CharacterNetwork, codes: np.ndarray, labels: np.ndarray, size: int,
            width: int) -> list[np.ndarray]:
    """Gradients of the log loss for the four arrays of the network."""
    windows, best, top, score = network._forward(codes)
    error = ((_logistic(score) - labels) / len(codes)).astype(np.float32)
    output = np.append(error @ top, error.sum()).astype(np.float32)
    back = error[:, None] * network.output[:-1] * (top > 0)
    seen = np.take_along_axis(windows, best[:, :, None], 1)
    kernel = np.einsum("nf,nfd->df", back, seen)
    embedding = np.zeros_like(network.embedding)
    inner = (back[:, :, None] * network.kernel.T[None]).reshape(*back.shape, size, width)
    places = best[:, :, None] + np.arange(size)
    np.add.at(embedding, codes[np.arange(len(codes))[:, None, None], places], inner)
    return [embedding, kernel, back.sum(axis=0), output]


def _calibrate(network: CharacterNetwork, codes: np.ndarray, labels: np.ndarray,
               recall: float) -> None:
    """Fit slope and shift of the logistic output, then the threshold for the wanted recall."""
    score = network.scores(codes)
    # Targets short of 0 and 1 keep a perfect separation from growing without bound.
    yes, no = labels.sum(), len(labels) - labels.sum()
    goal = np.where(labels == 1, (yes + 1) / (yes + 2), 1 / (no + 2))
    for _ in range(500):
        error = _logistic(network.slope * score + network.shift) - goal
        network.slope -= 0.05 * float((error * score).mean()) / (1 + float((score ** 2).mean()))
        network.shift -= 0.5 * float(error.mean())
    found = np.sort(network.chances(codes)[labels == 1])
    network.threshold = min(0.5, float(found[int((1 - recall) * len(found))]))


def without_keyword(text: str, start: int, end: int) -> tuple[str, str, str]:
    """A finding's surroundings and value with the keyword that gave it away taken out."""
    value = re.search("""[^=:"'\\s]*=*$""", text[start:end])[0]
    before = re.sub("|".join(_KEYWORDS), "", text[max(0, start - CONTEXT):start], flags=re.I)
    return before, value, text[end:end + WIDTH]


def made_up_pair(text: str, rng: random.Random) -> list[tuple[str, str, str]]:
    """A made-up credential and ordinary words or numbers, each in the same place of a text."""
    words = text.split()
    at = rng.randrange(len(words))
    before, after = " ".join(words[max(0, at - 5):at]) + " ", " " + " ".join(words[at:at + 15])
    secret = "".join(rng.choices(rng.choice(_SHAPES), k=rng.randint(8, 64)))
    if rng.random() < 0.3:
        secret = "".join(rng.choices(_LOWER, k=rng.randint(2, 4))) + rng.choice("_-") + secret
    plain = rng.choice("-_./").join(rng.choices(words, k=rng.randint(1, 4)))
    if rng.random() < 0.2:
        plain = plain.upper()
    elif rng.random() < 0.3:
        plain = "".join(rng.choices(_DIGITS + rng.choice("0.-/:"), k=rng.randint(6, 20)))
    if len(secret) < 12 or rng.random() < 0.5:
        before += rng.choice([*_NAMES, rng.choice(words)]) + rng.choice(_SET)
    return [(before, secret, after), (before, plain, after)]


def examples_of(text: str) -> Iterator[tuple[bytes, float | None, int]]:
    """Views to learn from one text, each with its label and a number for the string it shows."""
    found = rule_findings(text)
    shown = [(text, a, b, None) for a, b in candidates(text)
             if not any(x < b and a < y for x, y, _ in found)]
    placed = []
    for a, b, _ in found:
        before, value, after = without_keyword(text, a, b)
        placed.append((before, value, after, 1.0))
        shown.append((text, b - len(value), b, 1.0))
    if text.split():
        secret, plain = made_up_pair(text, random.Random(xxhash.xxh64_intdigest(
            text.encode("utf-8", "surrogatepass"))))
        placed += [(*secret, 1.0), (*plain, 0.0)]
    shown += [(a + v + c, len(a), len(a) + len(v), label) for a, v, c, label in placed]
    for whole, a, b, label in shown:
        near = max(0, a - CONTEXT)
        number = xxhash.xxh64_intdigest(whole[a:b].encode("utf-8", "surrogatepass")) >> 1
        for codes in views(whole[near:b + WIDTH], [(a - near, b - near)])[0]:
            yield codes.tobytes(), label, number


def label_examples(docs: DataFrame, texts: int = 20_000) -> DataFrame:
    """Examples (``codes``, ``label``, ``string``) from about ``texts`` texts, by a keyed hash."""
    total = docs.count()
    draw = F.pmod(F.xxhash64(F.lit("secret sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in filter(None, batch["text"].to_pylist()):
                codes, labels, strings = zip(*examples_of(text)) if text.strip() else [()] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes, "binary"), pa.array(labels, "float64"),
                     pa.array(strings, "int64")], ["codes", "label", "string"])

    return (docs.filter(draw < min(1.0, texts / max(total, 1))).select("text")
            .mapInArrow(label, "codes binary, label double, string long"))


def fit_network(examples: DataFrame, recall: float = 0.95, most: int = 30_000,
                ) -> CharacterNetwork | None:
    """A network trained on at most ``most`` examples of each label; None without any.

    A fifth of all strings is held back to calibrate it, with every view of them.
    """
    examples = written(examples, "secret-examples")
    order = F.xxhash64("codes"), "codes", "string"
    rows = [row for kind in (F.col("label") == 1, F.col("label") == 0, F.isnull("label"))
            for row in examples.filter(kind).orderBy(*order).limit(most).collect()]
    labels = np.array([np.nan if r["label"] is None else r["label"] for r in rows])
    held = np.array([r["string"] % 5 == 0 for r in rows], bool)
    if any(not (side & (np.nan_to_num(labels) == g)).any() for side in (held, ~held) for g in (0, 1)):
        return None
    codes = np.frombuffer(b"".join(r["codes"] for r in rows), np.uint8).reshape(-1, WIDTH)
    return train_network(codes, labels, held, recall=recall)


def judge_candidates(network: CharacterNetwork, text: str, sure: list[tuple[int, int, str]],
                     ) -> list[tuple[int, int, str, float]]:
    """What the network takes for a credential outside the rules' findings."""
    spans = [(a, b) for a, b in candidates(text) if not any(x < b and a < y for x, y, _ in sure)]
    chance = np.zeros(len(spans))
    for i in range(0, len(spans), 4096):
        codes, owner = views(text, spans[i:i + 4096])
        np.maximum.at(chance, owner + i, network.chances(codes))
    return [(*spans[k], LEARNED, float(chance[k]))
            for k in np.flatnonzero(chance >= network.threshold)]


def find_secrets(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """``docs`` with ``findings``: start, end, kind and probability, by start and then kind.

    Offsets count characters, ends exclusive.  What the rules find has
    probability 1; strings that only the network finds have kind ``model``.
    """
    docs = docs.drop("findings")
    shared = docs.sparkSession.sparkContext.broadcast(network)
    schema = extended(docs.schema, {
        "findings": "array<struct<start:bigint,end:bigint,kind:string,chance:double>>"})
    arrow = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()),
                                ("kind", pa.string()), ("chance", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                sure = rule_findings(text) if text else []
                found.append([(a, b, k, 1.0) for a, b, k in sure])
                if text and shared.value:
                    found[-1] += judge_candidates(shared.value, text, sure)
            order = (*RULES, LEARNED)
            rows = [[dict(zip(("start", "end", "kind", "chance"), f)) for f in
                     sorted(fs, key=lambda f: (f[0], order.index(f[2])))] for fs in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, arrow)],
                                             [*batch.schema.names, "findings"])

    return docs.mapInArrow(scan, schema)
