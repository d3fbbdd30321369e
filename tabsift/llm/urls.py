"""Allow or block pages by matching glob rules against their canonical URL (host followed by path)."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsift.functions.names import unique_column_name
from tabsift.functions.values import typed_literal
from tabsift.llm.globs import GlobAutomaton, escape
from tabsift.llm.text import batch_text_udf, sanitize_text

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult content, pill sales, spam or tracking.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
# Paths of non-content pages: login forms, shopping carts, admin pages and executables.
BLOCKED_PATHS = (
    "login",
    "login/**",
    "cart",
    "cart/**",
    "wp-admin/**",
    "**.apk",
    "**.exe",
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Assigns ``verdict`` to URLs that match any of ``patterns``; see :mod:`tabsift.llm.globs`."""

    name: str
    verdict: str
    patterns: tuple[str, ...]

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @classmethod
    def site(cls, verdict: str, host: str, path: str = "/") -> "Rule":
        """Create a rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""
        name = host.lower() + path
        suffixes = ["**"] if path else ["", "/**"]
        return cls(
            name,
            verdict,
            tuple(
                f"{prefix}{escape(name)}{suffix}"
                for prefix in ("", "*.")
                for suffix in suffixes
            ),
        )

    @classmethod
    def host_word(cls, verdict: str, word: str) -> "Rule":
        """Create a rule for hosts with ``word`` as a dot- or hyphen-delimited token: 'ads' does not match 'roads'."""
        hosts = [
            f"{prefix}{escape(word)}{suffix}"
            for prefix in ("", "*.", "*-")
            for suffix in ("", ".*", "-*")
        ]
        return cls(
            f"host:{word}",
            verdict,
            tuple(host + path for host in hosts for path in ("", "/**")),
        )


BLOCKLIST_RULES = (
    *(Rule.host_word(BLOCK, word) for word in BLOCKED_HOST_WORDS),
    *(Rule(f"path:{path}", BLOCK, (f"*/{path}",)) for path in BLOCKED_PATHS),
)


def sort_by_specificity(rules: Sequence[Rule]) -> list[Rule]:
    """Sort site rules from most to least specific. Block rules take precedence on ties."""
    return sorted(rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK))


def parse_host_and_path(url: Column, bare_host: bool = True) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``, excluding query and fragment.

    ``bare_host`` also strips credentials, port and trailing dot, and defaults a missing path to ``/``.
    """
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    if not bare_host:
        return host, path
    hostname = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    return hostname, F.when((path == "") & (host != ""), "/").otherwise(path)


def with_url_verdicts(
    pages: DataFrame,
    rules: Sequence[Rule] = BLOCKLIST_RULES,
    url: str = "url",
    default: str = ALLOW,
    bare_host: bool = True,
) -> DataFrame:
    """Add ``host``, ``path``, the name of the first matching ``rule`` and its ``verdict``.

    If no rule matches, ``rule`` is null and the verdict is ``default``. Null URLs and URLs without ``://`` get
    an empty host and path. Duplicate rows are preserved, existing output columns are overwritten, and empty
    input produces empty output. All rules are evaluated in a single pass over each URL, without truncation.
    """
    pattern_rules = [rule for rule in rules for _ in rule.patterns]
    automaton = GlobAutomaton([pattern for rule in rules for pattern in rule.patterns])
    host, path = parse_host_and_path(sanitize_text(url), bare_host)
    index_col = unique_column_name("winner", pages)
    matched = pages.withColumns({"host": host, "path": path}).withColumn(
        index_col,
        batch_text_udf(automaton.first_matches, "int")(F.concat("host", "path")) + 1,
    )
    names = typed_literal(
        [None, *(rule.name for rule in pattern_rules)], "array<string>"
    )
    verdicts = typed_literal(
        [default, *(rule.verdict for rule in pattern_rules)], "array<string>"
    )
    return matched.withColumns(
        {"rule": names[F.col(index_col)], "verdict": verdicts[F.col(index_col)]}
    ).drop(index_col)
