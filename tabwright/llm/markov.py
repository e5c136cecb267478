"""Character Markov models of random strings and of ordinary identifiers, in DataFrame functions only."""

import math
from collections import Counter
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    col,
    concat,
    initcap,
    inline,
    instr,
    lit,
    lower,
    pmod,
    sha1,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from tabwright.functions.sql import typed_literal
from tabwright.llm.columns import let, text_or_empty
from tabwright.operators.sampling import sample_rows

CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
ALPHABET = "".join(CHARACTER_CLASSES)

# State 0 is the start of a string or a foreign character. The others follow the alphabet.
_CLASS_BY_STATE = (
    0,
    *(number for number, members in enumerate(CHARACTER_CLASSES, 1) for _ in members),
)
_STATES = range(len(_CLASS_BY_STATE))

# How many observed transitions the estimate by character classes is worth, for each preceding character.
BACKOFF_COUNT = 30

# Common parts of names in code, paths and settings, which prose alone would not teach.
IDENTIFIER_PARTS = (
    "abstract",
    "account",
    "adapter",
    "address",
    "api",
    "application",
    "async",
    "auth",
    "backup",
    "base64",
    "buffer",
    "build",
    "cache",
    "check",
    "child",
    "client",
    "config",
    "connection",
    "context",
    "controller",
    "count",
    "create",
    "data",
    "debug",
    "default",
    "delete",
    "docs",
    "download",
    "element",
    "error",
    "event",
    "example",
    "exception",
    "factory",
    "file",
    "format",
    "get",
    "group",
    "handler",
    "html",
    "http",
    "id",
    "image",
    "index",
    "input",
    "java",
    "job",
    "json",
    "key",
    "length",
    "lib",
    "list",
    "local",
    "manager",
    "max",
    "message",
    "model",
    "name",
    "network",
    "number",
    "object",
    "page",
    "path",
    "project",
    "proxy",
    "public",
    "query",
    "queue",
    "read",
    "release",
    "report",
    "request",
    "response",
    "result",
    "retry",
    "service",
    "session",
    "set",
    "sha256",
    "size",
    "src",
    "status",
    "string",
    "system",
    "table",
    "test",
    "timeout",
    "type",
    "update",
    "url",
    "user",
    "utf8",
    "v1",
    "v2",
    "value",
    "version",
    "view",
    "window",
    "worker",
    "write",
    "x86",
    "xml",
    "zone",
)


@dataclass(frozen=True)
class RandomnessModel:
    """For each pair of states, ln P(transition | random string) - ln P(transition | ordinary identifier)."""

    log_ratios: list[list[float]]

    def log_likelihood_ratio(self, string: Column) -> Column:
        """Positive where the string is likelier random than ordinary. 0 for the empty string and null for null."""
        table = typed_literal(self.log_ratios, "array<array<double>>")
        return aggregate(
            _extract_transitions(string),
            lit(0.0),
            lambda total, step: total + table[step["previous"]][step["next"]],
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Count the transitions of labelled strings (``sample``, ``is_random``). Rows with a null are ignored."""
    steps = (
        samples.select("sample", "is_random")
        .dropna()
        .select("is_random", inline(_extract_transitions(col("sample"))))
    )
    counts = {True: Counter(), False: Counter()}
    # At most two rows per pair of states.
    for is_random, previous, following, count in (
        steps.groupBy("is_random", "previous", "next").count().collect()
    ):
        counts[bool(is_random)][previous, following] += count
    random = _estimate_transition_probabilities(counts[True])
    ordinary = _estimate_transition_probabilities(counts[False])
    ratios = [
        [
            round(math.log(random[a][b] / ordinary[a][b]), 3) if b else 0.0
            for b in _STATES
        ]
        for a in _STATES
    ]
    # Repeating a character is no sign of randomness, or rulers and padding would count as secrets.
    for state in _STATES:
        ratios[state][state] = min(ratios[state][state], 0.0)
    return RandomnessModel(ratios)


def generate_default_samples(
    docs: DataFrame,
    text_col: str = "text",
    max_training_docs: int = 500,
    max_samples: int = 10_000,
) -> DataFrame:
    """Labelled strings for a corpus that comes without any, at most ``max_samples`` of each of three kinds.

    Ordinary identifiers are written, in the usual naming styles, from neighbouring words of at most
    ``max_training_docs`` documents and from ``NAME_PARTS``. Random strings are digests in the usual encodings.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    phrases = (
        sample_rows(texts, ["text"], max_training_docs, docs.count())
        .selectExpr(
            "explode(regexp_extract_all(lower(text), r'(?<!\\S)[a-z]{1,19}+(?: [a-z]{1,19}+){2}(?!\\w)', 0))"
        )
        .distinct()
        .select(xxhash64("col").alias("draw"), split("col", " ").alias("parts"))
        .orderBy("draw")
        .limit(max_samples)
    )
    draws = docs.sparkSession.range(max_samples).select(xxhash64("id").alias("draw"))
    names = draws.withColumn(
        "parts", array(*(_random_identifier_part(place) for place in range(3)))
    )
    ordinary = phrases.unionByName(names).select(
        _apply_naming_style(col("parts")), lit(False)
    )
    return ordinary.union(draws.select(_random_string(), lit(True))).toDF(
        "sample", "is_random"
    )


def _extract_transitions(string: Column) -> Column:
    states = transform(
        split(string, ""), lambda char: when(char != "", instr(lit(ALPHABET), char))
    )
    return let(
        array_prepend(array_compact(states), 0),
        lambda path: transform(
            F.slice(path, 2, size(path)),
            lambda state, place: struct(
                path[place].alias("previous"), state.alias("next")
            ),
        ),
    )


def _estimate_transition_probabilities(counts: Counter) -> list[list[float]]:
    """Transition probabilities that fall back on those between character classes where little was seen."""
    class_sizes = Counter(_CLASS_BY_STATE)
    by_class = Counter()
    for (previous, following), count in counts.items():
        by_class[_CLASS_BY_STATE[previous], _CLASS_BY_STATE[following]] += count
    rows = []
    for previous, own_class in enumerate(_CLASS_BY_STATE):
        prior = [
            by_class[own_class, other] / class_sizes[other] + 1
            for other in _CLASS_BY_STATE
        ]
        smoothed = [
            counts[previous, state] + BACKOFF_COUNT * prior[state] / sum(prior)
            for state in _STATES
        ]
        rows.append([count / sum(smoothed) for count in smoothed])
    return rows


def _random_choice(choices: Column, purpose: str) -> Column:
    return choices[pmod(F.hash("draw", lit(purpose)), size(choices))]


def _random_identifier_part(place: int) -> Column:
    number = pmod(F.hash("draw", lit(place)), lit(30_000))
    return when(number < 2100, number.cast("string")).otherwise(
        _random_choice(lit(list(IDENTIFIER_PARTS)), f"part {place}")
    )


def _apply_naming_style(parts: Column) -> Column:
    capitalized = transform(parts, lambda part: initcap(part))
    styles = [array_join(parts, separator) for separator in ("", "_", "-", "/")]
    styles += [upper(array_join(parts, separator)) for separator in ("", "_")]
    styles += [array_join(capitalized, separator) for separator in ("", "_", "-", "/")]
    styles.append(concat(parts[0], array_join(F.slice(capitalized, 2, 2), "")))
    return _random_choice(array(*styles), "style")


def _random_string() -> Column:
    digest = sha1(col("draw").cast("string"))
    base64 = F.base64(unhex(digest))
    alphanumeric = translate(base64, "+/=", "")
    encodings = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/=", "-_"),
        alphanumeric,
    ]
    return _random_choice(
        array(*encodings, lower(alphanumeric), upper(alphanumeric)), "encoding"
    )
