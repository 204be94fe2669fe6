"""URL filtering with allow and block rules, at a cost nearly independent of the number of rules.

A token is a run of ASCII letters and digits. Each rule is indexed by one token that every matching
URL must contain: the least frequent among the URLs. A URL's tokens look up its candidate rules, and
only their regexes are evaluated. The rules are serialized with each task; URLs are not shuffled.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.batches import batch_udf_column, text_column, with_fields
from gaugelake.llm.common.words import as_list

Verdict = Literal["allow", "block"]

# Each task holds all rules in memory, at about half a kilobyte per rule.
MAX_RULES = 500_000

# Hostname keywords that indicate adult content, gambling, drugs, advertising or spam.
BLOCKED_HOST_KEYWORDS = (
    *("adult", "porn", "xxx", "escort"),
    *("casino", "bets", "betting", "poker"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
)

_TOKEN = re.compile("[a-z0-9]+")
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_HOST_OR_SUBDOMAIN = r"\A(?:[^/?]*\.)?"
_SEPARATOR = r"(?:[^a-z0-9]|\A|\Z)"


@dataclass(frozen=True)
class UrlRule:
    """A regex rule over a URL's host, path and query. Create one with ``site`` or ``pattern``.

    When several rules match, site rules take precedence, then the longest name, then ``block``.
    """

    name: str
    verdict: Verdict
    is_site: bool
    expression: str
    tokens: tuple[str, ...]
    host_only: bool = False

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")

    @classmethod
    def site(cls, verdict: Verdict, host: str, path: str = "/") -> "UrlRule":
        """Create a rule that matches ``host`` and its subdomains with the path prefix ``path``."""
        name = host.translate(_LOWER_CASE) + path
        expression = (
            _HOST_OR_SUBDOMAIN + re.escape(name) + ("" if path else "(?![^/?])")
        )
        return cls(
            name, verdict, True, expression, _whole_tokens(f"{name}*" if path else name)
        )

    @classmethod
    def pattern(
        cls, verdict: Verdict, pattern: str, host_only: bool = False
    ) -> "UrlRule":
        """Create a rule that matches ``pattern`` anywhere, ignoring ASCII case.

        ``*`` matches any text, and ``^`` matches the start, the end or a non-token character.
        """
        segments = (
            _SEPARATOR.join(map(re.escape, part.split("^")))
            for part in pattern.split("*")
        )
        # Emulate atomic groups with a lookahead and backreference to prevent backtracking.
        groups = (
            f"(?=(.*?{segment}))(?:\\{number})"
            for number, segment in enumerate(segments, 1)
        )
        expression = r"(?ais)\A" + "".join(groups)
        return cls(
            pattern,
            verdict,
            False,
            expression,
            _whole_tokens(f"*{pattern}*"),
            host_only,
        )

    def fits(self, address: str) -> bool:
        """Return whether the rule matches ``address``, a URL without its scheme and fragment."""
        subject = (
            address.partition("/")[0].partition("?")[0] if self.host_only else address
        )
        return self._compiled.match(subject) is not None

    @cached_property
    def _compiled(self) -> re.Pattern:
        return re.compile(self.expression)


class RuleIndex:
    """An index of rules by rarest token. Rules with no whole token are candidates for every URL."""

    def __init__(
        self, rules: Iterable[UrlRule], url_count_by_token: Mapping[str, int]
    ) -> None:
        self._rules = sorted(set(rules), key=_precedence)
        self._by_token: dict[str, list[int]] = defaultdict(list)

        def estimate_cost(token: str) -> tuple[int, int]:
            return url_count_by_token.get(token, 0), len(self._by_token.get(token, ()))

        for rank, rule in enumerate(self._rules):
            self._by_token[min(rule.tokens, key=estimate_cost, default="")].append(rank)

    def candidates(self, address: str) -> list[UrlRule]:
        """Return the rules that may match, highest precedence first."""
        tokens = {"", *_TOKEN.findall(address.translate(_LOWER_CASE))}
        ranks = chain.from_iterable(self._by_token.get(token, ()) for token in tokens)
        return [self._rules[rank] for rank in sorted(ranks)]

    def deciding_rule(self, address: str) -> UrlRule | None:
        """Return the matching rule with the highest precedence, if any."""
        return next(
            (rule for rule in self.candidates(address) if rule.fits(address)), None
        )


def default_blocklist_rules() -> list[UrlRule]:
    """Return default rules that block hosts with one of ``BLOCKED_HOST_KEYWORDS`` as a token."""
    return [
        UrlRule.pattern("block", f"^{word}^", host_only=True)
        for word in BLOCKED_HOST_KEYWORDS
    ]


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: Verdict = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matched ``rule`` or ``pattern``, and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no
    rule matches, the verdict is ``default``. Existing columns with the same names are replaced.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"{len(rules)} rules are more than the {MAX_RULES} that a task can hold"
        )
    host, path, query = (
        F.regexp_extract(text_column("url"), "://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    parsed = pages.withColumns({"host": _lower_ascii(host), "path": path})
    address = F.concat("host", "path", query)
    index = RuleIndex(
        rules, _count_tokens(parsed.select(address.alias("address")), rules)
    )

    def classify_batch(addresses: pa.Array) -> list[pa.Array]:
        matched_rules = [index.deciding_rule(address) for address in as_list(addresses)]
        columns = (
            [rule.name if rule and rule.is_site else None for rule in matched_rules],
            [
                rule.name if rule and not rule.is_site else None
                for rule in matched_rules
            ],
            [rule.verdict if rule else default for rule in matched_rules],
        )
        return [pa.array(column, pa.string()) for column in columns]

    output_schema = "rule string, pattern string, verdict string"
    return with_fields(parsed, batch_udf_column(address, classify_batch, output_schema))


def _count_tokens(addresses: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """Count the URLs that contain each rule token. Collects at most one row per rule token."""
    tokens = pa.array(
        sorted({token for rule in rules for token in rule.tokens}), pa.string()
    )
    rule_tokens = addresses.sparkSession.createDataFrame(pa.table({"token": tokens}))
    extracted = F.regexp_extract_all(F.lower("address"), F.lit(_TOKEN.pattern), 0)
    url_tokens = addresses.select(F.explode(F.array_distinct(extracted)).alias("token"))
    return dict(
        url_tokens.join(F.broadcast(rule_tokens), "token")
        .groupBy("token")
        .count()
        .collect()
    )


def _whole_tokens(pattern: str) -> tuple[str, ...]:
    """Return the tokens of a pattern that are not adjacent to a wildcard."""
    tokens = re.findall("[a-z0-9*]+", pattern.translate(_LOWER_CASE))
    return tuple(token for token in tokens if "*" not in token)


def _precedence(rule: UrlRule) -> tuple:
    return not rule.is_site, -len(rule.name), rule.verdict != "block", rule.name


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
