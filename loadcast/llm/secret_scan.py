"""Detect and mask credentials, matching all rules in a single pass over each text's bytes."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length

from loadcast.llm.automaton import SEPARATOR, compile_matcher, compile_reverse_matcher
from loadcast.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    is_code_point_start,
    slice_by_text_size,
)
from loadcast.llm.corpus import sanitize_text


@dataclass(frozen=True)
class Rule:
    """A detection rule for a ``secret`` of at least ``min_length`` characters immediately after a ``context``.

    Both patterns are regular expressions over UTF-8 bytes with longest-match semantics. A rule's matches are taken left
    to right without overlap, then filtered by ``min_length``, which excludes the context. The reported span covers only
    the secret, or the context as well if ``whole_match`` is set.
    """

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        12,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of common keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github_token", r"(gh[opsur]|github_pat)_[A-Za-z0-9_]+", 40),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("google_key", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 32),
    Rule("bearer_token", r"[A-Za-z0-9+/_.=~-]+", 20, r"Bearer +"),
    Rule("url_login", r"[A-Za-z0-9._%-]+:[^\s:/@]+@", 6, r"://"),
)

RULES = BASE_RULES + FORMAT_RULES
MASK = "[SECRET]"

# (start, rule index, end) of a secret. A text's secrets are sorted by this tuple.
Span = tuple[int, int, int]

# (rule index, context start, secret start, end) of a match, with offsets in bytes.
_Match = tuple[int, int, int, int]


class Scanner:
    """Finds match starts for all rules with one automaton, then resolves full matches only at those positions."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = tuple(rules)
        self.combined = compile_reverse_matcher(
            [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        )
        self._parts = [
            (compile_matcher(rule.context), compile_matcher(rule.secret))
            for rule in rules
        ]
        for rule, (_, secret_matcher) in zip(rules, self._parts):
            if secret_matcher.accepts[0].any():
                raise ValueError(f"the secret of rule {rule.kind} may be empty")

    def scan(self, texts: Sequence[bytes]) -> list[list[Span]]:
        """Return the sorted secret spans of each text, with offsets in code points."""
        data = SEPARATOR.join(texts)
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        states = self.combined.states(data[::-1])[::-1]
        match_starts = np.flatnonzero(self.combined.accepts.any(axis=1)[states])

        matches_by_text: list[list[_Match]] = [[] for _ in texts]
        for rule_idx, is_start in enumerate(
            self.combined.accepts[states[match_starts]].T
        ):
            for start, secret_start, end in self._matches(
                rule_idx, data, match_starts[is_start].tolist()
            ):
                row = offsets.searchsorted(start, "right") - 1
                matches_by_text[row].append(
                    (
                        rule_idx,
                        start - offsets[row],
                        secret_start - offsets[row],
                        end - offsets[row],
                    )
                )
        return [
            self._long_enough(text, matches) if matches else []
            for text, matches in zip(texts, matches_by_text)
        ]

    def _matches(
        self, rule_idx: int, data: bytes, starts: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        context_matcher, secret_matcher = self._parts[rule_idx]
        last_end = 0
        for start in starts:
            if start < last_end:
                continue
            for secret_start in reversed(list(context_matcher.match_ends(data, start))):
                if end := max(secret_matcher.match_ends(data, secret_start), default=0):
                    yield start, secret_start, end
                    last_end = end
                    break

    def _long_enough(self, text: bytes, matches: list[_Match]) -> list[Span]:
        char_offsets = lengths_to_offsets(
            is_code_point_start(np.frombuffer(text, np.uint8))
        )
        return sorted(
            (
                int(
                    char_offsets[
                        start if self.rules[rule_idx].whole_match else secret_start
                    ]
                ),
                rule_idx,
                int(char_offsets[end]),
            )
            for rule_idx, start, secret_start, end in matches
            if char_offsets[end] - char_offsets[secret_start]
            >= self.rules[rule_idx].min_length
        )


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each ``doc_id`` with its ``secrets``: their ``kind``, ``start`` and exclusive ``end``, in code points.

    Secrets are sorted by start, then by rule order. Matches from different rules may overlap. Empty or null text gives
    an empty array. The secret values themselves aren't returned, and no shuffle is required.
    """
    scanner = Scanner(rules)
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )

    @arrow_udf("array<struct<kind string, start long, end long>>")
    def detect_secrets(texts: pa.Array) -> pa.Array:
        results = (spans for _, spans in _scan_column(scanner, texts))
        return pa.array(
            [
                [(rules[rule_idx].kind, start, end) for start, rule_idx, end in spans]
                for spans in results
            ],
            spans_type,
        )

    return docs.select("doc_id", detect_secrets(sanitize_text()).alias("secrets"))


def mask_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace secrets with ``mask``, merging overlapping or adjacent spans and preserving all rows and columns.

    Null text stays null. If there is an ``n_chars`` column, it is recomputed for the texts that change.
    """
    scanner = Scanner(rules)

    @arrow_udf("string")
    def mask_or_null(texts: pa.Array) -> pa.Array:
        results = _scan_column(scanner, texts)
        return pa.array(
            [
                _mask_spans(text.decode(), spans, mask) if spans else None
                for text, spans in results
            ],
            pa.string(),
        )

    masked_text = mask_or_null(sanitize_text())
    updates = {"text": masked_text, "n_chars": length(masked_text)}
    return docs.withColumns(
        {
            name: coalesce(value, name)
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def _scan_column(
    scanner: Scanner, column: pa.Array
) -> Iterator[tuple[bytes, list[Span]]]:
    for rows in slice_by_text_size(column):
        texts = as_bytes(column[rows])
        yield from zip(texts, scanner.scan(texts))


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, last_end = [], 0
    for start, _, end in spans:
        if start > last_end or not parts:
            parts += [text[last_end:start], mask]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])
